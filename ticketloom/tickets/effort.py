"""Hours and message metrics by period, engineer and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lag,
    length,
    lit,
    nullifzero,
    sequence,
    unix_date,
    when,
    year,
)

from ticketloom.functions.lists import RepoCounts, sum_array
from ticketloom.functions.scalars import finite_or_null, is_finite
from ticketloom.operators import filters, statistics
from ticketloom.operators.joins import join_group_columns


def filter_valid_hours(tickets: DataFrame) -> DataFrame:
    """Return records with a non-null engineer and finite hours."""
    return filters.not_null(tickets, "engineer").filter(is_finite("num_hours"))


def mean_hours_by_period(tickets: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each period's exact distinct count of `tickets` and `mean_hours` per ticket.

    A ticket is counted on its first active day in the period, i.e. the day whose previous active
    day is null or before the period start. This allows pre-aggregating by (day, previous day)
    before joining to the periods. The aggregate's size is bounded by the date range, and
    overlapping periods never fan out individual records.
    """
    key = "jira_ticket_id"
    daily_totals = (
        filters.not_null(filter_valid_hours(tickets), "date")
        .groupBy(key, "date")
        .agg(F.sum("num_hours").alias("hours"))
        .withColumn(
            "preceding", lag("date").over(Window.partitionBy(key).orderBy("date"))
        )
        .groupBy("date", "preceding")
        .agg(count("*").alias("tickets"), F.sum("hours").alias("hours"))
        .withColumn("year", year("date"))
    )
    years = sequence(year("start_date"), year("end_date"))
    period_years = periods.withColumn(
        "period_year", explode_outer(when(col("start_date") <= col("end_date"), years))
    )
    join_condition = expr("period_year = year AND date BETWEEN start_date AND end_date")
    is_first_in_period = col("preceding").isNull() | (
        col("preceding") < col("start_date")
    )
    ticket_count = F.sum(when(is_first_in_period, col("tickets")))
    return (
        period_years.join(daily_totals, join_condition, "left")
        .groupBy("period_id", "period_name")
        .agg(
            coalesce(ticket_count, lit(0)).alias("tickets"),
            (F.sum("hours") / ticket_count).alias("mean_hours"),
        )
    )


def build_scorecard(tickets: DataFrame) -> DataFrame:
    """Aggregate records, tickets, completion rate, hours, messages, lines and revenue by engineer.

    Both arrays are summed within each row, since exploding them together would inflate the totals.
    """
    record_totals = filters.not_null(tickets, "engineer").withColumns(
        {
            "lines": RepoCounts.of(tickets).total_lines(),
            "revenue": sum_array(col("kpis.new_revenue")),
        }
    )
    return record_totals.groupBy("engineer").agg(
        count("*").alias("records"),
        count_distinct("jira_ticket_id").alias("tickets"),
        avg(col("completed").cast("int")).alias("completion_rate"),
        F.sum(finite_or_null(col("num_hours"))).alias("hours"),
        F.sum("num_slack_messages").alias("messages"),
        nullifzero(F.sum("lines")).alias("lines"),
        F.sum("revenue").alias("revenue"),
    )


def find_max_message_records(tickets: DataFrame) -> DataFrame:
    """Return the records with the highest message count for each engineer, including ties."""
    messages_col = "num_slack_messages"
    records = filters.not_null(tickets, "engineer").select(
        "record_id", "engineer", "jira_ticket_id", "date", messages_col
    )
    max_counts = records.groupBy("engineer").agg(
        F.max(messages_col).alias(messages_col)
    )
    return join_group_columns(
        records,
        filters.not_null(max_counts, messages_col),
        ["engineer", messages_col],
        "left_semi",
    )


def rolling_hours(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Return daily hours per engineer, with total hours and active days over the trailing `days`.

    The window runs over daily totals, so even a heavily skewed engineer has only one row per day.
    """
    rolling_window = (
        Window.partitionBy("engineer")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        filters.not_null(filter_valid_hours(tickets), "date")
        .groupBy("engineer", "date")
        .agg(F.sum("num_hours").alias("day_hours"))
        .withColumns(
            {
                "week_hours": F.sum("day_hours").over(rolling_window),
                "active_days": count("*").over(rolling_window).cast("int"),
            }
        )
    )


def hours_outliers(tickets: DataFrame, factor: float = 8.0) -> DataFrame:
    """Return records whose hours exceed `factor` times the engineer's exact median."""
    records = filter_valid_hours(tickets).select("record_id", "engineer", "num_hours")
    medians = (
        statistics.cumulative_counts(records, ["engineer"], "num_hours")
        .groupBy("engineer")
        .agg(statistics.lower_median("num_hours").alias("median_hours"))
    )
    is_outlier = col("num_hours") > col("median_hours").cast("double") * factor
    return join_group_columns(records, medians, ["engineer"]).filter(is_outlier)


def effort_correlations(tickets: DataFrame) -> DataFrame:
    """Compute Spearman correlations between description length, hours, lines and messages."""
    return statistics.spearman_correlation(
        tickets.select(
            length("ticket_description").alias("description_length"),
            finite_or_null(col("num_hours")).alias("hours"),
            nullifzero(RepoCounts.of(tickets).total_lines()).alias("lines"),
            col("num_slack_messages").alias("messages"),
        )
    )
