"""Process the change feed: merge updates, diff records and build version history.

Input records and updates must already be cleaned. A record's latest update is the one with the
greatest `updated_at`, with ties broken by `update_id`. Arrival time and duplicate deliveries do
not affect which update is the latest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from ticketloom.functions.lists import concat_matching_names
from ticketloom.operators.ordered import WindowOps, apply_over_ordered_groups
from ticketloom.operators.ranking import get_latest_per_key
from ticketloom.schema import FIELDS
from ticketloom.sources.keyed import KeyedTable
from ticketloom.tickets.consolidation import normalize_for_comparison
from ticketloom.workspace import materialize

RECORD_KEY = "record_id"
VERSION_COLUMNS = ("updated_at", "update_id")


def is_late() -> Column:
    """Return whether an update was received more than 24 hours after its `updated_at`."""
    return expr("received_at > updated_at + INTERVAL 24 HOURS")


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each record."""
    return get_latest_per_key(updates_df, [RECORD_KEY], VERSION_COLUMNS)


def as_initial_version(records_df: DataFrame) -> DataFrame:
    """Add update metadata columns so that exported records sort before all real updates."""
    return records_df.withColumns(
        {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
    )


class RecordStore:
    """A versioned table holding the current state of every record.

    Each row tracks the update that produced it, and deleted records are kept as tombstones. A
    stale, late-arriving update therefore cannot overwrite or restore a record, which makes merges
    idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [RECORD_KEY])

    @property
    def version(self) -> int:
        """The current table version: 0 after `load`, incremented by each `merge`."""
        return self._table.version

    def load(self, records_df: DataFrame) -> None:
        """Write the initial snapshot, which defines the schema. Subsequent calls are no-ops."""
        self._table.upsert(as_initial_version(records_df), 0)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch of updates atomically.

        Reads only the affected ID ranges and writes only the changed records.
        """
        version = self.version
        target_df = self._table.read(version, around=updates_df)
        version_key = struct(*VERSION_COLUMNS)
        applied_df = target_df.filter(col("update_id").isNotNull()).select(
            RECORD_KEY, version_key.alias("_applied")
        )
        newer_df = (
            get_latest_updates(updates_df.select(target_df.columns))
            .join(applied_df, RECORD_KEY, "left")
            .filter(col("_applied").isNull() | (version_key > col("_applied")))
        )
        self._table.upsert(newer_df.select(target_df.columns), version + 1)

    def current(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted records as of `version`, defaulting to the latest."""
        return _drop_tombstones(self._table.read(version))

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the pre-images (`sign` -1) and post-images (`sign` +1) of changed records."""
        after_df = self._table.changed_between(from_version, to_version)
        before_df = _drop_tombstones(
            self._table.read(from_version, around=after_df)
        ).join(after_df, RECORD_KEY, "left_semi")
        return before_df.withColumn("sign", lit(-1)).unionByName(
            _drop_tombstones(after_df).withColumn("sign", lit(1))
        )


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(~col("is_deleted")).drop("is_deleted", *VERSION_COLUMNS)


def _filter_updated_records(records_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return records_df.join(
        updates_df.select(RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
    )


def diff_records(records_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the records `added`, `removed` or `changed` by the updates, with `changed_fields`."""
    before_df = normalize_for_comparison(
        _filter_updated_records(records_df, updates_df)
    ).select(RECORD_KEY, struct(*FIELDS).alias("old"))
    after_df = normalize_for_comparison(get_latest_updates(updates_df)).select(
        RECORD_KEY, when(~col("is_deleted"), struct(*FIELDS)).alias("new")
    )
    existed = col("old").isNotNull()
    exists = col("new").isNotNull()
    changed_fields = concat_matching_names(
        {f: expr(f"old.{f} IS DISTINCT FROM new.{f}") for f in FIELDS}
    )
    change_type = (
        when(exists & ~existed, "added")
        .when(existed & ~exists, "removed")
        .when(col("changed_fields") != "", "changed")
    )
    return (
        after_df.join(before_df, RECORD_KEY, "left")
        .withColumn("changed_fields", when(existed & exists, changed_fields))
        .select(RECORD_KEY, change_type.alias("change"), "changed_fields")
        .filter(col("change").isNotNull())
    )


def build_version_history(records_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each updated record's engineer, completion and deletion."""
    state = struct("is_deleted", "completed", "engineer").alias("state")
    initial_df = as_initial_version(_filter_updated_records(records_df, updates_df))
    states_df = initial_df.select(RECORD_KEY, *VERSION_COLUMNS, state).union(
        updates_df.select(RECORD_KEY, *VERSION_COLUMNS, state).distinct()
    )

    def build_versions(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        lagged_df = window_ops.with_previous(df, col("state"), "previous")
        changes_df = lagged_df.filter("state IS DISTINCT FROM previous")
        intervals_df = window_ops.with_next(changes_df, col("updated_at"), "valid_to")
        return window_ops.with_totals(intervals_df, lit(1))

    return apply_over_ordered_groups(
        materialize(states_df, "states"), [RECORD_KEY], VERSION_COLUMNS, build_versions
    ).select(
        RECORD_KEY,
        (col("before") + 1).cast("int").alias("version"),
        col("updated_at").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def flag_reopenings(updates_df: DataFrame) -> DataFrame:
    """Flag whether each non-completed update that has a predecessor `reopens` its record.

    `updates_df` must not contain duplicates, deletes or null `completed` flags.
    """
    state = struct("completed", "updated_at")
    lagged_df = apply_over_ordered_groups(
        updates_df,
        [RECORD_KEY],
        VERSION_COLUMNS,
        lambda df, window_ops: window_ops.with_previous(df, state, "previous"),
    )
    return lagged_df.filter(~col("completed") & col("previous").isNotNull()).select(
        "update_id",
        RECORD_KEY,
        "engineer",
        col("previous.updated_at").alias("previous_at"),
        col("updated_at").alias("reopened_at"),
        col("previous.completed").alias("reopens"),
    )
