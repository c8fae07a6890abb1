"""Jobs that transform the raw records into clean tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import inputs
from ticketloom.sources.tables import store_table
from ticketloom.tickets import cleaning, consolidation, revenue
from ticketloom.tickets.publishing import MonthlyTicketTable
from ticketloom.workspace import new_shared_path

TIMESHEET_COLUMNS = ("record_id", "engineer", "jira_ticket_id", "date", "num_hours")


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all nine column cleaning rules without adding or dropping rows."""
    return cleaning.clean_tickets(inputs.read_raw(spark, data_dir))


def clean_tickets_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records and attach each ticket's combined repo entries to all of its rows."""
    return cleaning.select_columns(
        cleaning.pool_entries(inputs.tickets(spark, data_dir))
    )


def pooled_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repo entries into a flat table that lists them once per ticket."""
    return cleaning.pooled_entry_counts(inputs.tickets(spark, data_dir))


def clean_tickets_strict(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TIMESHEET_COLUMNS
) -> DataFrame:
    """Return cleaned `columns`, dropping records with no engineer or negative or missing hours."""
    return cleaning.clean_tickets_strict(inputs.read_raw(spark, data_dir), columns)


def conform_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the clean table to its exact declared schema, with 32-bit nested numeric fields."""
    return cleaning.conform_to_declared_schema(clean_tickets(spark, data_dir))


def deduplicate_records(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write deduplicated records with their occurrence counts, ignoring formatting differences."""
    deduplicated_df = consolidation.drop_duplicate_records(
        inputs.records(spark, data_dir)
    )
    stored_df = store_table(
        deduplicated_df, output_dir or new_shared_path(spark, "unique-records")
    )
    return stored_df.select("record_id", "jira_ticket_id", "engineer", "copies")


def merge_ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all engineers' records into one row per ticket."""
    return consolidation.merge_by_ticket(inputs.tickets(spark, data_dir))


def flatten_kpis(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Write the nested revenue arrays as a flat child table for reporting tools."""
    kpis_df = revenue.explode_kpis(inputs.tickets(spark, data_dir))
    return store_table(kpis_df, output_dir or new_shared_path(spark, "kpis"))


def publish_clean_by_month(
    spark: SparkSession, data_dir: str, output_dir: str = "", republish: str = "2023-06"
) -> DataFrame:
    """Write the clean table by month, rewrite month `republish` and summarize the partitions."""
    records = inputs.records(spark, data_dir)
    table = MonthlyTicketTable(spark, output_dir or new_shared_path(spark, "by-month"))
    table.publish(records)
    if republish:
        table.publish(records, republish)
    return table.inventory()
