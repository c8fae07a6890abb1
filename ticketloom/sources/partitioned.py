"""A partitioned Parquet table that supports partition overwrites without deleting files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketloom.sources import files
from ticketloom.sources.commits import CommitLog


class PartitionedTable:
    """A table partitioned by a string column, exposing only current rows to any Parquet reader.

    Each new version is staged under `_editions`, which readers ignore, and then committed. Its
    partitions are swapped with the live ones, which are archived in its `replaced` directory. A
    write interrupted before the commit has no effect; after the commit, the next write completes it.
    """

    def __init__(self, spark: SparkSession, path: str, column: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.column = column
        self.schema = schema
        self._commits = CommitLog(spark, path)

    def replace_partitions(self, df: DataFrame, also: Sequence[str] = ()) -> None:
        """Overwrite the partitions in `df`, and clear any in `also` that have no new rows."""
        self._put_in_place()
        version = self._commits.attempt(self._commits.last() + 1)
        staging_path = f"{self.path}/_editions/{version}/new"
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        rebalanced_df = df.select(self.schema.names).hint("rebalance", self.column)
        rebalanced_df.write.partitionBy(self.column).parquet(staging_path)
        extra_partitions = {f"{self.column}={value}" for value in also}
        for partition in extra_partitions.intersection(self._partitions(self.path)):
            files.make_folder(self.spark, f"{staging_path}/{partition}")
        self._commits.mark(version)
        self._put_in_place()

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on the partition column enables partition pruning."""
        if not self._partitions(self.path):
            return self.spark.createDataFrame([], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def _put_in_place(self) -> None:
        """Apply any pending partition moves for the latest committed version. Idempotent."""
        if not (versions := self._commits.names()):
            return
        version_path = f"{self.path}/_editions/{versions[max(versions)]}"
        live_partitions = self._partitions(self.path)
        for name in self._partitions(f"{version_path}/new"):
            if name in live_partitions:
                files.move(
                    self.spark, f"{self.path}/{name}", f"{version_path}/replaced/{name}"
                )
            if files.list_names(self.spark, f"{version_path}/new/{name}"):
                files.move(
                    self.spark, f"{version_path}/new/{name}", f"{self.path}/{name}"
                )

    def _partitions(self, directory: str) -> list[str]:
        names = files.list_names(self.spark, directory)
        return [name for name in names if name.startswith(f"{self.column}=")]
