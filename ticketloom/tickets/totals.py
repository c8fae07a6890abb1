"""Materialized aggregates maintained incrementally from the changed records of a `RecordStore`."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, when

from ticketloom.functions.scalars import finite_or_null
from ticketloom.operators.nested import explode_repo_entries
from ticketloom.sources.commits import BatchLog
from ticketloom.tickets.updates import RecordStore


class StoredTotals(ABC):
    """Sums grouped by `keys`, with each snapshot saved under the store version it reflects.

    This lets the next refresh catch up after a skipped or interrupted one without double-counting
    any change.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str, store: RecordStore):
        self.store = store
        self._editions = BatchLog(spark, path)

    @abstractmethod
    def contributions(self, records_df: DataFrame) -> DataFrame:
        """Return the rows to aggregate: the `keys`, `sign` and one column per measure."""

    def refresh(self) -> None:
        """Update the totals to the store's current version."""
        last_version = self._editions.commits.last()
        current_version = self.store.version
        if last_version == current_version:
            return
        if last_version < 0:
            signed_df = self._signed(
                self.store.current(current_version).withColumn("sign", lit(1))
            )
        else:
            signed_df = self._signed(self.store.changes(last_version, current_version))
            signed_df = signed_df.unionByName(self.read(last_version))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in signed_df.columns
            if name not in self.keys
        ]
        totals_df = (
            signed_df.groupBy(*self.keys).agg(*sum_exprs).filter(col("count") > 0)
        )
        self._editions.write(totals_df, current_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the `keys`, sums and row `count` at `version`, defaulting to the latest snapshot."""
        return (
            self._editions.latest()
            if version is None
            else self._editions.read([version])
        )

    def _signed(self, records_df: DataFrame) -> DataFrame:
        contributions_df = self.contributions(records_df)
        sign = col("sign")
        measures = [
            name
            for name in contributions_df.columns
            if name not in (*self.keys, "sign")
        ]
        signed_measures = [(sign * col(name)).alias(name) for name in measures]
        return contributions_df.select(
            *self.keys, sign.alias("count"), *signed_measures
        )


class RepoTotals(StoredTotals):
    """Total `lines` and `completed_lines` per repo."""

    keys = ("repo",)
    fields = ("completed", "lines_per_repo")

    def contributions(self, records_df: DataFrame) -> DataFrame:
        completed_lines = when(col("completed"), col("lines")).otherwise(0)
        entries_df = explode_repo_entries(records_df, "sign", "completed")
        return entries_df.select(
            "repo", "sign", "lines", completed_lines.alias("completed_lines")
        )

    def since(self, version: int) -> DataFrame:
        """Compare each repo's totals at `version` with its current totals."""
        before_df = self.read(version).selectExpr("repo", "lines AS lines_before")
        after_df = self.read().selectExpr(
            "repo", "lines AS lines_after", "completed_lines AS completed_lines_after"
        )
        return before_df.join(after_df, "repo", "full").fillna(0)


class OpenWork(StoredTotals):
    """Open record count and hours per engineer.

    Hours are bucketed by order of magnitude. Otherwise, adding and then retracting an extreme
    outlier would lose the small values to floating-point rounding.
    """

    keys = ("engineer", "magnitude")
    fields = ("completed", "num_hours", "engineer")

    def contributions(self, records_df: DataFrame) -> DataFrame:
        hours = finite_or_null(col("num_hours")).cast("double")
        magnitude = floor(log2(hours + 1) / 8).alias("magnitude")
        open_df = records_df.filter(~col("completed"))
        return open_df.select("engineer", magnitude, "sign", hours.alias("hours"))

    def per_engineer(self) -> DataFrame:
        """Return `open_records` and `open_hours` for each engineer with open work."""
        return (
            self.read()
            .groupBy("engineer")
            .agg(
                F.sum("count").alias("open_records"), F.sum("hours").alias("open_hours")
            )
        )
