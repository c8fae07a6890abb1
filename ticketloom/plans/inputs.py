"""Helpers that read and prepare the input tables for jobs."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.json_lines import write_export
from ticketloom.sources.tables import read_table
from ticketloom.tickets.cleaning import clean_records, clean_scalars
from ticketloom.workspace import new_scratch_path


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported records without cleaning them."""
    return read_table(spark, data_dir, "raw_tickets")


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported records and clean their scalar columns for analysis."""
    return clean_scalars(read_raw(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported records with their IDs and clean all nine fields for storage."""
    return clean_records(read_raw(spark, data_dir))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed and clean all nine fields."""
    return clean_records(read_table(spark, data_dir, "ticket_updates"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON export lines from the landing table."""
    return read_table(spark, data_dir, "ticket_json", spread=True)


def stage_export_files(spark: SparkSession, data_dir: str) -> str:
    """Write the raw lines to a scratch directory as JSON Lines files and return its path."""
    staging_dir = new_scratch_path(spark, "export")
    write_export(lines(spark, data_dir), staging_dir)
    return staging_dir
