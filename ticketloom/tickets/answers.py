"""The ticket count and the six standard report queries over clean tickets.

Column names are keyword parameters, so the queries also work on tables with other column names.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    length,
    posexplode_outer,
    struct,
    when,
)

from ticketloom.operators import filters
from ticketloom.operators.nested import (
    collect_sorted,
    explode_entries_for_repo,
    flatten_structs,
    explode_repo_entries,
)
from ticketloom.operators.ordered import number_rows
from ticketloom.operators.ranking import filter_max_score
from ticketloom.workspace import materialize

# Default date range and repo for the standard report queries.
REPORT_START = datetime.date(2023, 6, 1)
REPORT_END = datetime.date(2023, 6, 30)
REPORT_REPO = "A"


def count_distinct_tickets(
    tickets: DataFrame, *, key: str = "jira_ticket_id"
) -> DataFrame:
    """Count distinct ticket ids, treating null as one id."""
    return tickets.select(key).distinct().agg(count("*").alias("tickets"))


def longest_description(
    tickets: DataFrame,
    *,
    description: str = "ticket_description",
    output: str | None = None,
) -> DataFrame:
    """Return the longest description by code point count, including all tied rows."""
    longest_df = filter_max_score(tickets.select(description), length(description))
    return longest_df.toDF(output or description)


def lines_by_repo(
    tickets: DataFrame, *, repos: str = "lines_per_repo", output: str = "lines"
) -> DataFrame:
    """Sum the lines added to each repo."""
    return (
        explode_repo_entries(tickets, column=repos)
        .groupBy("repo")
        .agg(F.sum("lines").alias(output))
    )


def top_repos(tickets: DataFrame, *, repos: str = "lines_per_repo") -> DataFrame:
    """Return the `repo` with the most `lines`, including ties."""
    return filter_max_score(lines_by_repo(tickets, repos=repos), col("lines"))


def highest_messages(
    tickets: DataFrame,
    *,
    engineer: str = "engineer",
    messages: str = "num_slack_messages",
    output: str = "max_messages",
) -> DataFrame:
    """Return the maximum message count per engineer, including the null group."""
    return tickets.groupBy(engineer).agg(F.max(messages).alias(output))


def max_messages_per_engineer(
    tickets: DataFrame,
    *,
    keep_null_engineers: bool = False,
    ascending: bool = True,
    engineer: str = "engineer",
    **names: str,
) -> DataFrame:
    """Return each engineer's maximum message count, sorted by engineer.

    Column name overrides in `names` are passed to `highest_messages`.
    """
    if not keep_null_engineers:
        tickets = filters.not_null(tickets, engineer)
    max_messages_df = highest_messages(tickets, engineer=engineer, **names)
    return max_messages_df.orderBy(engineer, ascending=ascending)


def mean_hours_per_ticket(
    tickets: DataFrame,
    start: datetime.date = REPORT_START,
    end: datetime.date = REPORT_END,
    *,
    keep_null_dates: bool = False,
    keep_null_engineers: bool = True,
    key: str = "jira_ticket_id",
    date: str = "date",
    hours: str = "num_hours",
    engineer: str = "engineer",
    output: str = "mean_hours",
) -> DataFrame:
    """Sum the hours per ticket from `start` to `end` and return the mean of those totals."""
    filtered_df = filters.in_date_range(
        tickets, date, start, end, keep_null=keep_null_dates
    )
    if not keep_null_engineers:
        filtered_df = filters.not_null(filtered_df, engineer)
    return (
        filtered_df.groupBy(key)
        .agg(F.sum(hours).alias(hours))
        .agg(avg(hours).alias(output))
    )


def completed_lines_for_repo(
    tickets: DataFrame,
    repo: str = REPORT_REPO,
    *,
    completed: str = "completed",
    repos: str = "lines_per_repo",
    output: str = "total",
) -> DataFrame:
    """Sum the lines added to `repo` by completed records; the total is null if there are none."""
    entries_df = explode_entries_for_repo(
        filters.filter_true(tickets, completed), repo, column=repos
    )
    return entries_df.agg(F.sum("lines").alias(output))


def completed_lines_by_kpi_count(tickets: DataFrame, kpi_count: int = 1) -> DataFrame:
    """Return the `total` lines per repo for completed records with exactly `kpi_count` KPIs."""
    filtered_df = filters.filter_array_length(
        filters.filter_true(tickets, "completed"), "kpis", kpi_count
    )
    return lines_by_repo(filtered_df, output="total")


def revenue_totals(
    tickets: DataFrame,
    *,
    engineer: str = "engineer",
    kpis: str = "kpis",
    initiative: str = "initiative",
    revenue: str = "new_revenue",
    total: str = "total_revenue",
) -> DataFrame:
    """Sum revenue by engineer and initiative, including null groups."""
    kpis_df = flatten_structs(tickets, kpis, engineer)
    return kpis_df.groupBy(engineer, initiative).agg(F.sum(revenue).alias(total))


def revenue_by_engineer_initiative(
    tickets: DataFrame,
    *,
    keep_null_engineers: bool = False,
    engineers_ascending: bool = True,
    initiatives_ascending: bool = True,
    engineer: str = "engineer",
    output: str = "kpis",
    **names: str,
) -> DataFrame:
    """Return a sorted array of revenue totals by initiative for each engineer with KPIs.

    Column name overrides in `names` are passed to `revenue_totals`.
    """
    if not keep_null_engineers:
        tickets = filters.not_null(tickets, engineer)
    totals_df = revenue_totals(tickets, engineer=engineer, **names)
    sorted_kpis = collect_sorted(
        struct(*totals_df.columns[1:]), ascending=initiatives_ascending
    )
    per_engineer_df = totals_df.groupBy(engineer).agg(sorted_kpis.alias(output))
    return per_engineer_df.orderBy(engineer, ascending=engineers_ascending)


def aggregate_engineer_initiative_metrics(tickets: DataFrame) -> DataFrame:
    """Compute the metrics for both per-engineer queries in one streaming-compatible aggregation.

    Records without KPIs are grouped under the null initiative but are not counted in `elements`.
    """
    return (
        tickets.select(
            "engineer",
            "num_slack_messages",
            posexplode_outer("kpis").alias("position", "kpi"),
        )
        .groupBy("engineer", col("kpi.initiative").alias("initiative"))
        .agg(
            F.max("num_slack_messages").alias("max_messages"),
            count("position").alias("elements"),
            F.sum("kpi.new_revenue").alias("total_revenue"),
        )
    )


def build_engineer_answers(
    metrics_df: DataFrame, *, initiatives_ascending: bool = True
) -> DataFrame:
    """Roll up `aggregate_engineer_initiative_metrics` to `max_messages` and `kpis` per engineer."""
    kpi = when(col("elements") > 0, struct("initiative", "total_revenue"))
    sorted_kpis = collect_sorted(kpi, ascending=initiatives_ascending)
    return metrics_df.groupBy("engineer").agg(
        F.max("max_messages").alias("max_messages"),
        when(F.sum("elements") > 0, sorted_kpis).alias("kpis"),
    )


def numbered_engineer_answers(
    tickets: DataFrame,
    *,
    keep_null_engineers: bool = True,
    engineers_ascending: bool = False,
    initiatives_ascending: bool = False,
) -> DataFrame:
    """Return both per-engineer results, with a `position` row number ordered by engineer name."""
    if not keep_null_engineers:
        tickets = filters.not_null(tickets, "engineer")
    # Materialize so that sampling the range bounds does not read the largest shuffle twice.
    metrics_df = materialize(aggregate_engineer_initiative_metrics(tickets), "figures")
    # Range partitioning by engineer lets the rollup and the row numbering share one shuffle.
    sort_order = asc("engineer") if engineers_ascending else desc("engineer")
    partitioned_df = metrics_df.repartitionByRange(sort_order)
    answers_df = build_engineer_answers(
        partitioned_df, initiatives_ascending=initiatives_ascending
    )
    return number_rows(
        answers_df, ["engineer"], "position", ascending=engineers_ascending, sort=True
    )
