"""Streaming jobs for the record change feed, whose events can be duplicated, late or reordered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.operators import filters
from ticketloom.operators.joins import join_group_columns
from ticketloom.sources.keyed import KeyedTable
from ticketloom.streaming.jobs import AggregateJob, StreamJob
from ticketloom.tickets.cleaning import clean_scalars
from ticketloom.tickets.totals import OpenWork
from ticketloom.tickets.updates import (
    VERSION_COLUMNS,
    RECORD_KEY,
    RecordStore,
    is_late,
    flag_reopenings,
)
from ticketloom.workspace import materialized


class DailyUpdatesJob(AggregateJob):
    """Counts updates, deletes and late arrivals per event date, deduplicated by `update_id`."""

    columns = ("update_id", "updated_at", "received_at", "is_deleted")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropDuplicates(["update_id"])
            .groupBy(col("updated_at").cast("date").alias("day"))
            .agg(
                count("*").alias("updates"),
                count_if("is_deleted").alias("removals"),
                count_if(is_late()).alias("late_updates"),
            )
        )


class OpenWorkByEngineerJob(StreamJob):
    """Maintains open record counts and hours per engineer.

    The latest version of every record is stored. Each batch retracts its records' previous
    contributions from the totals and adds their new ones.
    """

    columns = (RECORD_KEY, *VERSION_COLUMNS, "is_deleted", *OpenWork.fields)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = RecordStore(spark, f"{path}/records")
        self._totals = OpenWork(spark, f"{path}/results", self.records)

    def load(self, raw: DataFrame) -> None:
        """Load the initial snapshot that the change feed applies to; a no-op when resuming."""
        self.records.load(clean_scalars(raw.select(RECORD_KEY, *OpenWork.fields)))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return clean_scalars(stream).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._totals.per_engineer()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.records.merge(batch_df)
        self._totals.refresh()


class ReopeningsJob(StreamJob):
    """Detects updates that reopen a completed record.

    A late update can fall between two others, so each batch re-evaluates the affected records from
    their update history, reading only their id ranges. Upserting the results adds, corrects or
    retracts reopenings.
    """

    columns = (RECORD_KEY, *VERSION_COLUMNS, "is_deleted", "completed", "engineer")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._updates = KeyedTable(spark, f"{path}/updates", [RECORD_KEY, "update_id"])
        self._verdicts = KeyedTable(spark, f"{path}/results", [RECORD_KEY, "update_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates_df = filters.not_null(stream, "completed").filter(~col("is_deleted"))
        return clean_scalars(updates_df.drop("is_deleted")).writeStream.foreachBatch(
            self._judge
        )

    def read(self) -> DataFrame:
        return filters.filter_true(self._verdicts.read(), "reopens").drop("reopens")

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._updates.upsert(batch_df.distinct(), batch_id)
        changed_keys_df = self._updates.changed_between(batch_id - 1, batch_id).select(
            RECORD_KEY
        )
        candidates_df = self._updates.read(batch_id, around=changed_keys_df)
        with materialized(
            join_group_columns(
                candidates_df, changed_keys_df.distinct(), [RECORD_KEY], "left_semi"
            ),
            "edits",
        ) as history_df:
            self._verdicts.upsert(flag_reopenings(history_df), batch_id)
