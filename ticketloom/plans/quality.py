"""Jobs that profile data quality and measure the impact of the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketloom.operators.digests import fingerprint
from ticketloom.operators.ranking import sample_per_group
from ticketloom.operators.sketches import find_frequent_values
from ticketloom.plans import inputs
from ticketloom.schema import SCALAR_FIELDS
from ticketloom.tickets import audits, profiling
from ticketloom.tickets.cleaning import clean_scalars


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct raw value of each dirty column, with its frequency."""
    return profiling.distinct_values(inputs.read_raw(spark, data_dir))


def raw_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw formats of ids, dates and numbers."""
    return profiling.profile_value_patterns(inputs.read_raw(spark, data_dir))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find frequent raw values, such as placeholders and hot keys, without listing every value."""
    return find_frequent_values(inputs.read_raw(spark, data_dir), SCALAR_FIELDS, one_in)


def cleaning_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw value that a cleaning rule changed or set to null, with its frequency."""
    return profiling.rewritten_values(inputs.read_raw(spark, data_dir))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and conversion failures per scalar column."""
    return profiling.conversion_counts(inputs.read_raw(spark, data_dir))


def sparse_slot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each repo element holds one count, and measure the lines lost to violations."""
    return profiling.slot_usage(inputs.read_raw(spark, data_dir))


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the clean table independently of row order, to compare two runs or copies cheaply."""
    return fingerprint(inputs.tickets(spark, data_dir).select(*profiling.EXACT_FIELDS))


def preview_rows(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Preview the most recent clean records."""
    return profiling.preview(inputs.read_raw(spark, data_dir), limit)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample per engineer for manual review of the cleaning."""
    names_df = inputs.read_raw(spark, data_dir).select(
        "record_id", "engineer", col("engineer").alias("raw_engineer")
    )
    return sample_per_group(
        clean_scalars(names_df), ["engineer"], "record_id", size, seed
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every clean measure, including nested ones."""
    return profiling.measure_profile(inputs.tickets(spark, data_dir))


def approx_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickets and active engineers per month and overall."""
    return profiling.monthly_distinct_estimates(inputs.tickets(spark, data_dir))


def approx_effort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hours and messages per month."""
    return profiling.monthly_effort_quantiles(inputs.tickets(spark, data_dir))


def repeated_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ticket id uniqueness: list duplicate ids and their conflicting fields."""
    return audits.find_duplicate_tickets(inputs.read_raw(spark, data_dir))


def pooling_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how line totals are inflated when each record gets all of its ticket's entries."""
    return audits.pooling_inflation(inputs.tickets(spark, data_dir))


def mean_hours_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hours under each policy for handling null dates and null engineers."""
    return audits.mean_hours_null_policies(inputs.tickets(spark, data_dir))


def mean_hours_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean hours across negative-hours policies and grains (ticket or record)."""
    return audits.mean_hours_sensitivity(inputs.read_raw(spark, data_dir))


def completed_lines_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed lines across rules for parsing the flag and selecting line counts."""
    return audits.completed_lines_sensitivity(inputs.read_raw(spark, data_dir))


def recover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates in alternative formats that the standard rule cannot parse."""
    return audits.recover_dates(inputs.read_raw(spark, data_dir))
