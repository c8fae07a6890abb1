"""Streaming jobs that process raw ticket records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.functions.scalars import is_finite, format_month
from ticketloom.operators import filters
from ticketloom.operators.joins import join_group_columns
from ticketloom.sources.commits import BatchLog
from ticketloom.sources.keyed import KeyedTable
from ticketloom.streaming.jobs import AggregateJob, StreamJob
from ticketloom.tickets.answers import (
    build_engineer_answers,
    aggregate_engineer_initiative_metrics,
)
from ticketloom.tickets.cleaning import clean_scalars
from ticketloom.workspace import materialized


class EngineerAnswersJob(AggregateJob):
    """Maintains each engineer's maximum message count and revenue per initiative."""

    columns = ("engineer", "num_slack_messages", "kpis")
    keys = ("engineer", "initiative")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return aggregate_engineer_initiative_metrics(
            filters.not_null(clean_scalars(stream), "engineer")
        )

    def read(self) -> DataFrame:
        return build_engineer_answers(super().read())


class MonthlyMeanHoursJob(StreamJob):
    """Maintains the ticket count and mean hours per ticket for each month.

    The mean of per-ticket sums equals total hours divided by ticket count, so per-ticket sums never
    need updating. Each batch adds its hours and counts only the tickets that are new to the month.
    """

    columns = ("jira_ticket_id", "date", "num_hours")
    _key = ("jira_ticket_id", "month")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = KeyedTable(spark, f"{path}/tickets", self._key)
        self._totals = BatchLog(spark, f"{path}/results")

    @classmethod
    def ticket_hours(cls, raw: DataFrame) -> DataFrame:
        """Sum `hours` per ticket and month; hot keys are pre-aggregated before the shuffle."""
        return (
            filters.not_null(clean_scalars(raw), "date")
            .filter(is_finite("num_hours"))
            .withColumn("month", format_month(col("date")))
            .groupBy(*cls._key)
            .agg(F.sum("num_hours").alias("hours"))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self._totals.latest().selectExpr(
            "month", "tickets", "hours / tickets AS mean_hours"
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.ticket_hours(batch_df), "ticket-hours") as hours_df:
            new_keys_df, subtotals_df = hours_df.drop("hours"), hours_df.selectExpr(
                "month", "0L AS tickets", "hours"
            )
            if batch_id > 0:
                new_keys_df = join_group_columns(
                    new_keys_df,
                    self._seen.read(batch_id - 1, around=hours_df),
                    self._key,
                    "left_anti",
                )
                subtotals_df = subtotals_df.union(self._totals.read([batch_id - 1]))
            self._seen.upsert(new_keys_df, batch_id)
            increments_df = self._seen.changed_between(
                batch_id - 1, batch_id
            ).selectExpr("month", "1L", "0D")
            totals_df = (
                subtotals_df.union(increments_df)
                .groupBy("month")
                .sum("tickets", "hours")
            )
            self._totals.write(totals_df.toDF(*subtotals_df.columns), batch_id)
