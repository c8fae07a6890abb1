"""Individual steps of the larger jobs, for tracing an unexpected result to its source records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.functions.scalars import to_float
from ticketloom.operators import filters, nested
from ticketloom.plans import inputs
from ticketloom.schema import SCALAR_FIELDS
from ticketloom.tickets import answers, cleaning
from ticketloom.tickets.answers import REPORT_END, REPORT_REPO, REPORT_START


def clean_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean completion flag for each record."""
    return _compare_raw_and_clean(inputs.read_raw(spark, data_dir), "completed")


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean date for each record."""
    return _compare_raw_and_clean(inputs.read_raw(spark, data_dir), "date")


def clean_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean engineer name for each record."""
    return _compare_raw_and_clean(inputs.read_raw(spark, data_dir), "engineer")


def clean_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean ticket id for each record."""
    return _compare_raw_and_clean(inputs.read_raw(spark, data_dir), "jira_ticket_id")


def clean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean message count for each record."""
    return _compare_raw_and_clean(
        inputs.read_raw(spark, data_dir), "num_slack_messages"
    )


def clean_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and clean hours for each record."""
    return _compare_raw_and_clean(inputs.read_raw(spark, data_dir), "num_hours")


def conform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's KPIs with the revenue downcast to its declared type."""
    return inputs.read_raw(spark, data_dir).select(
        "record_id", cleaning.downcast_array("kpis").alias("kpis")
    )


def sparse_structs_to_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's sparse repo structs to single-entry maps."""
    return cleaning.clean_tickets(
        inputs.read_raw(spark, data_dir), ["record_id", "lines_per_repo"]
    )


def merge_entries_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's entries after merging entries by ticket id."""
    merged_df = cleaning.pool_entries(inputs.tickets(spark, data_dir))
    return merged_df.select("record_id", "jira_ticket_id", "lines_per_repo")


def order_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("record_id", *SCALAR_FIELDS),
) -> DataFrame:
    """Select clean columns in the given order; defaults to the scalars, which suit a flat file."""
    return cleaning.clean_tickets(inputs.read_raw(spark, data_dir), columns)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a non-null engineer, as used by the per-engineer answers."""
    tickets_df = inputs.tickets(spark, data_dir)
    return filters.not_null(tickets_df, "engineer").select("record_id", "engineer")


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records dated within the report period."""
    dates_df = inputs.tickets(spark, data_dir).select("record_id", "date")
    return filters.in_date_range(dates_df, "date", REPORT_START, REPORT_END)


def filter_date_range_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose date is within the report period or null."""
    dates_df = inputs.tickets(spark, data_dir).select("record_id", "date")
    return filters.in_date_range(
        dates_df, "date", REPORT_START, REPORT_END, keep_null=True
    )


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed records."""
    tickets_df = inputs.tickets(spark, data_dir)
    return filters.filter_true(tickets_df, "completed").select(
        "record_id", "jira_ticket_id"
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose raw hours parse to a non-negative number."""
    parsed_df = inputs.read_raw(spark, data_dir).withColumn(
        "num_hours", to_float(col("num_hours"))
    )
    return filters.not_negative(parsed_df, "num_hours").select("record_id", "num_hours")


def filter_array_size(spark: SparkSession, data_dir: str, length: int = 1) -> DataFrame:
    """Return records with exactly `length` KPIs."""
    kpis_df = inputs.read_raw(spark, data_dir).select("record_id", "kpis")
    return filters.filter_array_length(kpis_df, "kpis", length)


def explode_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode `lines_per_repo` into one (record_id, repo, lines) row per entry."""
    entries_df = nested.explode_maps(
        inputs.records(spark, data_dir), "lines_per_repo", "record_id"
    )
    return entries_df.toDF("record_id", "repo", "lines")


def lookup_map_key(
    spark: SparkSession, data_dir: str, repo: str = REPORT_REPO
) -> DataFrame:
    """Look up the line count for `repo` in every entry; null if the entry is for another repo."""
    records_df = inputs.records(spark, data_dir)
    values_df = nested.lookup_in_maps(records_df, "lines_per_repo", repo, "record_id")
    return values_df.withColumnRenamed("value", "lines")


def sum_by_map_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the lines per repo. These totals determine the top repo."""
    return answers.lines_by_repo(inputs.read_raw(spark, data_dir))


def sum_by_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue per engineer and initiative as flat rows, including null engineers."""
    return answers.revenue_totals(inputs.tickets(spark, data_dir))


def _compare_raw_and_clean(raw_df: DataFrame, field: str) -> DataFrame:
    clean_col = cleaning.clean_value(raw_df, field).alias(field)
    return raw_df.select("record_id", col(field).alias("raw_value"), clean_col)
