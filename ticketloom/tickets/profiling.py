"""Data profiling for raw values and the effects of cleaning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc_nulls_last,
    inline,
    length,
    lit,
    struct,
)

from ticketloom.functions import scalars
from ticketloom.functions.lists import RepoCounts
from ticketloom.operators import sketches
from ticketloom.operators.nested import (
    flatten_structs,
    explode_repo_elements,
    explode_repo_entries,
)
from ticketloom.operators.ranking import top_n_rows
from ticketloom.operators.statistics import summarize
from ticketloom.schema import CLEAN_SCHEMA, FIELDS, PARSED_FIELDS, SCALAR_FIELDS
from ticketloom.tickets.cleaning import RULES, clean_scalars, clean_tickets, clean_value

UNKNOWN_MONTH = "unknown"

# Fields whose cleaned value has one exact string representation, which excludes floats.
EXACT_FIELDS = ("jira_ticket_id", "date", "completed", "num_slack_messages", "engineer")


def distinct_values(raw: DataFrame, columns: Sequence[str] = tuple(RULES)) -> DataFrame:
    """Count `records` for each distinct `raw_value` in each column, including null."""
    string_values = raw.select([col(name).cast("string") for name in columns])
    unpivoted = string_values.unpivot([], None, "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("records")
    )


def profile_value_patterns(
    raw: DataFrame, columns: Sequence[str] = PARSED_FIELDS
) -> DataFrame:
    """Return each column's format patterns with record and distinct value counts and an example."""
    return (
        distinct_values(raw, columns)
        .filter(col("raw_value").isNotNull())
        .groupBy(
            "column_name", scalars.format_signature(col("raw_value")).alias("shape")
        )
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("spellings"),
            F.min("raw_value").alias("example"),
        )
    )


def rewritten_values(
    raw: DataFrame, columns: Sequence[str] = EXACT_FIELDS
) -> DataFrame:
    """Count `records` for each raw value that cleaning changes or sets to null."""
    conversions = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("raw_value"),
            clean_value(raw, name).cast("string").alias("clean_value"),
        )
        for name in columns
    ]
    return (
        raw.select(inline(array(*conversions)))
        .filter("raw_value IS DISTINCT FROM clean_value")
        .groupBy("column_name", "raw_value", "clean_value")
        .agg(count("*").alias("records"))
    )


def conversion_counts(raw: DataFrame) -> DataFrame:
    """Count null inputs, failed conversions and successful conversions per scalar field."""

    def build_field_counts(name: str):
        non_null_count = count(name)
        converted_count = count(clean_value(raw, name))
        return struct(
            lit(name).alias("column_name"),
            lit(CLEAN_SCHEMA[name].dataType.simpleString()).alias("target_type"),
            (count("*") - non_null_count).alias("null_inputs"),
            (non_null_count - converted_count).alias("failed"),
            converted_count.alias("converted"),
        )

    return raw.agg(
        array(*map(build_field_counts, SCALAR_FIELDS)).alias("fields")
    ).select(inline("fields"))


def slot_usage(raw: DataFrame) -> DataFrame:
    """Count repo elements by number of positive fields, with the lines lost by keeping only one."""
    counts = RepoCounts.of(raw)
    return (
        explode_repo_elements(raw)
        .selectExpr(
            f"{counts.positive_counts} AS positive_fields",
            f"{counts.positive_lines} - coalesce({counts.entry_lines}, 0L) AS lost",
        )
        .groupBy("positive_fields")
        .agg(count("*").alias("elements"), F.sum("lost").alias("lost_lines"))
    )


def preview(raw: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `limit` most recent cleaned records.

    Selection uses only the date and record ID, so only the selected records are fully cleaned.
    """
    sort_order = [desc_nulls_last("date"), "record_id"]
    latest_keys = (
        clean_scalars(raw.select("record_id", "date")).orderBy(*sort_order).limit(limit)
    )
    latest_records = raw.join(broadcast(latest_keys), "record_id", "left_semi")
    return top_n_rows(
        clean_tickets(latest_records, ["record_id", *FIELDS]), sort_order, limit
    )


def measure_profile(tickets: DataFrame) -> DataFrame:
    """Compute summary statistics over the finite values of each measure, including nested ones."""
    sources = [
        tickets.select(
            "num_slack_messages",
            "num_hours",
            length("ticket_description").alias("description_length"),
        ),
        flatten_structs(tickets, "kpis").select("new_revenue"),
        explode_repo_entries(tickets).select("lines"),
    ]
    unpivoted_dfs = (
        source.select([col(name).cast("double") for name in source.columns]).unpivot(
            [], None, "measure", "value"
        )
        for source in sources
    )
    finite_values = reduce(DataFrame.union, unpivoted_dfs).filter(
        scalars.is_finite("value")
    )
    measure_names = [name for source in sources for name in source.columns]
    measures = tickets.sparkSession.tvf.explode(lit(measure_names)).toDF("measure")
    profile = measures.join(
        summarize(finite_values, ["measure"], "value"), "measure", "left"
    )
    return profile.fillna(0, ["n", "negatives"])


def monthly_distinct_estimates(tickets: DataFrame) -> DataFrame:
    """Count records and estimate distinct tickets and engineers by month, with an `all` rollup."""
    monthly_sketches = tickets.groupBy(
        scalars.format_month(col("date"), UNKNOWN_MONTH).alias("month")
    ).agg(
        count("*").alias("records"),
        sketches.distinct_sketch("jira_ticket_id").alias("tickets"),
        sketches.distinct_sketch("engineer").alias("engineers"),
    )
    return (
        monthly_sketches.rollup("month")
        .agg(
            F.sum("records").alias("records"),
            sketches.distinct_estimate("tickets").alias("tickets"),
            sketches.distinct_estimate("engineers").alias("engineers"),
        )
        .fillna("all", ["month"])
    )


def monthly_effort_quantiles(
    tickets: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of finite hours and message counts by month."""
    finite_values = (
        tickets.select(
            scalars.format_month(col("date"), UNKNOWN_MONTH).alias("month"),
            col("num_hours").cast("double"),
            col("num_slack_messages").cast("double"),
        )
        .unpivot("month", None, "measure", "value")
        .filter(scalars.is_finite("value"))
    )
    return sketches.approximate_quantiles(
        finite_values, ["month", "measure"], "value", percentiles
    )
