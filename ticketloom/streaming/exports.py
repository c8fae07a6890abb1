"""Streaming jobs that process JSON export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketloom.operators.nested import explode_repo_entries
from ticketloom.schema import CLEAN_SCHEMA, FIELDS, PARSED_FIELDS
from ticketloom.sources.json_lines import (
    MALFORMED,
    RECORD,
    parse_lines,
    drop_blank_lines,
)
from ticketloom.streaming.jobs import AggregateJob, StreamJob
from ticketloom.tickets.cleaning import STANDARD_RULES, CleaningRules, clean_scalars
from ticketloom.tickets.ingest import clean_lines, unparseable_fields


class CleanLinesJob(StreamJob):
    """Appends clean records to `status=record` and quarantines bad lines in `status=malformed`.

    Both partitions share one file sink, so each line is parsed once and they commit atomically.
    Rows keep any lineage columns the stream provides; lines read from files have no `line_id`.
    """

    _origin = {"line_id": "bigint", "file_name": "string"}
    columns = (*_origin, "payload")

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = STANDARD_RULES
    ):
        super().__init__(spark, path)
        self.rules = rules

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        missing_columns = {
            c: lit(None).cast(t)
            for c, t in self._origin.items()
            if c not in stream.columns
        }
        return super().start(stream.withColumns(missing_columns), **trigger)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        bad_payload = when(col("status") == MALFORMED, col("payload")).alias("payload")
        df = clean_lines(stream, self.rules).select(
            *self._origin, *FIELDS, bad_payload, "status"
        )
        sink = df.writeStream.format("parquet").option("path", f"{self.path}/table")
        return sink.partitionBy("status")

    def read(self) -> DataFrame:
        return self.with_file_names().drop("file_name")

    def with_file_names(self) -> DataFrame:
        """Return the clean rows written so far, with their source file names."""
        return self._with_status(RECORD).select(*self._origin, *FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._with_status(MALFORMED).select(*self.columns)

    def _with_status(self, status: str) -> DataFrame:
        lineage_ddl = ", ".join(map(" ".join, self._origin.items()))
        schema = f"{lineage_ddl}, {CLEAN_SCHEMA.toDDL()}, payload string, status string"
        stored_df = self.spark.read.schema(schema).parquet(f"{self.path}/table")
        return stored_df.filter(col("status") == status)


class RepoLinesJob(AggregateJob):
    """Aggregates total and completed lines per repo and flags the top repos."""

    columns = ("payload",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        tickets = clean_scalars(parse_lines(stream, ["completed", "lines_per_repo"]))
        return (
            explode_repo_entries(tickets, "completed")
            .groupBy("repo")
            .agg(
                F.sum("lines").alias("lines"),
                F.sum(when(col("completed"), col("lines"))).alias("completed_lines"),
            )
        )

    def read(self) -> DataFrame:
        df = super().read()
        return df.withColumn("is_top", col("lines") == df.agg(F.max("lines")).scalar())


class QualityMonitorJob(AggregateJob):
    """Counts malformed and unparseable lines per file and alerts on a high error rate."""

    columns = ("file_name", "payload")
    keys = ("file_name",)
    alert_share = 0.25

    def aggregate(self, stream: DataFrame) -> DataFrame:
        error_count = col("malformed") + col("unreadable")
        raw = parse_lines(drop_blank_lines(stream), PARSED_FIELDS)
        return (
            raw.groupBy("file_name")
            .agg(
                count("*").alias("records"),
                count_if(col("status") == MALFORMED).alias("malformed"),
                count_if(unparseable_fields(raw) != "").alias("unreadable"),
            )
            .withColumn("alert", error_count > col("records") * self.alert_share)
        )
