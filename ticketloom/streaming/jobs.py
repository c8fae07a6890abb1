"""Base classes for starting and resuming streaming jobs and publishing their results."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketloom.sources.commits import BatchLog
from ticketloom.sources.keyed import KeyedTable

STATE_PARTITIONS_SETTING = "spark.ticketloom.statePartitions"
_START_LOCK = threading.Lock()


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a new job, which is fixed for its lifetime.

    State partitions write files in every batch and are never coalesced, so one per core is best.
    On a cluster, executors may not be allocated yet when a job starts, so the default there is the
    number of shuffle partitions. `STATE_PARTITIONS_SETTING` overrides the default.
    """
    default = spark.conf.get("spark.sql.shuffle.partitions")
    if spark.sparkContext.master.startswith("local"):
        default = spark.sparkContext.defaultParallelism
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default)))


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and results under `path`.

    Restarting a job with the same path resumes it. An interrupted batch is replayed from the
    checkpoint, and every job writes its batches idempotently to avoid double counting.
    """

    # Required columns of the input stream.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = self.writer(stream.select(*self.columns))
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()


class AggregateJob(StreamJob):
    """A streaming aggregation whose result is written after every batch.

    Without `keys`, the job assumes few groups and writes them all in complete output mode. With
    `keys`, it uses update mode and upserts only the changed groups.
    """

    keys: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        results_path = f"{path}/results"
        if self.keys:
            table = KeyedTable(spark, results_path, self.keys)
            self._mode = "update"
            self._store = table.upsert
            self._stored = table.read
        else:
            batch_log = BatchLog(spark, results_path)
            self._mode = "complete"
            self._store = batch_log.write
            self._stored = batch_log.latest

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Define the streaming aggregation."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode(self._mode)
            .foreachBatch(self._publish)
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        # A query reads its state partition count from the session config at startup.
        conf = stream.sparkSession.conf
        key = "spark.sql.shuffle.partitions"
        with _START_LOCK:
            original_partitions = conf.get(key)
            conf.set(key, get_state_partitions(stream.sparkSession))
            try:
                return super().start(stream, **trigger)
            finally:
                conf.set(key, original_partitions)

    def read(self) -> DataFrame:
        return self._stored()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._store(batch_df, batch_id):
            # The batch was committed before a restart, but must run to update aggregation state.
            batch_df.write.format("noop").mode("append").save()
