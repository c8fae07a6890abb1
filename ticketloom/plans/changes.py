"""Jobs that apply the change feed to the exported records."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import inputs
from ticketloom.sources.tables import store_table
from ticketloom.tickets.totals import RepoTotals
from ticketloom.tickets.updates import (
    RECORD_KEY,
    RecordStore,
    diff_records,
    build_version_history,
    is_late,
)
from ticketloom.workspace import new_shared_path


def upsert_ticket_updates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored clean table and return it.

    On-time updates are merged as one batch, followed by late-arriving updates as a second.
    """
    store = RecordStore(spark, output_dir or new_shared_path(spark, "records"))
    store.load(inputs.records(spark, data_dir))
    updates = inputs.read_updates(spark, data_dir)
    for batch_filter in (~is_late(), is_late()):
        store.merge(updates.filter(batch_filter))
    return store.current()


def refresh_repo_totals(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally refresh the stored line totals and return their before and after values."""
    base_dir = output_dir or new_shared_path(spark, "repo-totals")
    store = RecordStore(spark, f"{base_dir}/records")
    totals = RepoTotals(spark, f"{base_dir}/totals", store)
    store.load(inputs.records(spark, data_dir).select(RECORD_KEY, *totals.fields))
    totals.refresh()
    store.merge(inputs.read_updates(spark, data_dir))
    totals.refresh()
    return totals.since(0)


def diff_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the updates added, removed or changed, ignoring formatting differences."""
    return diff_records(
        inputs.records(spark, data_dir), inputs.read_updates(spark, data_dir)
    )


def record_history(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write a dated history of each updated record's assignee, completion and deletion status."""
    versions = build_version_history(
        inputs.tickets(spark, data_dir), inputs.read_updates(spark, data_dir)
    )
    return store_table(versions, output_dir or new_shared_path(spark, "history"))
