"""Lines-of-code metrics by repo: ownership, growth and co-change analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lag,
    max_by,
    nullifzero,
    rank,
    sort_array,
    trunc,
    when,
)

from ticketloom.functions.scalars import format_month
from ticketloom.operators import filters
from ticketloom.operators.nested import explode_repo_entries
from ticketloom.operators.ordered import apply_over_ordered_groups
from ticketloom.workspace import materialize

# Repos that always get a column in wide-format output.
CORE_REPOS = tuple("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def sum_completed_lines() -> Column:
    """Sum the lines of repo entries on completed records, returning 0 if none are completed."""
    return F.sum(when(col("completed"), col("lines")).otherwise(0))


def pivot_engineer_lines(
    tickets: DataFrame, repos: Sequence[str] = CORE_REPOS
) -> DataFrame:
    """Pivot to one row per engineer and one `lines_<repo>` column per repo, filling nulls with 0."""
    entries = explode_repo_entries(
        filters.not_null(tickets, "engineer"), "engineer", outer=True
    )
    pivoted = entries.groupBy("engineer").pivot("repo", list(repos)).sum("lines")
    return pivoted.toDF(
        "engineer", *(f"lines_{repo.lower()}" for repo in repos)
    ).fillna(0)


def monthly_growth(tickets: DataFrame) -> DataFrame:
    """Compute lines, running total, month-over-month change and rank by repo and month."""
    repo_window = Window.partitionBy("repo").orderBy("first_day")
    is_consecutive_month = lag("first_day").over(repo_window) == add_months(
        "first_day", -1
    )
    prev_month_lines = when(
        is_consecutive_month, lag("lines").over(repo_window)
    ).otherwise(0)
    rank_window = Window.partitionBy("first_day").orderBy(desc("lines"))
    dated_tickets = filters.not_null(tickets, "date").withColumn(
        "first_day", trunc("date", "month")
    )
    return (
        explode_repo_entries(dated_tickets, "first_day", "completed")
        .groupBy("repo", "first_day")
        .agg(
            F.sum("lines").alias("lines"),
            sum_completed_lines().alias("completed_lines"),
        )
        .select(
            "repo",
            format_month(col("first_day")).alias("month"),
            "lines",
            "completed_lines",
            F.sum("lines").over(repo_window).alias("running_lines"),
            (col("lines") - prev_month_lines).alias("change"),
            rank().over(rank_window).alias("month_rank"),
        )
    )


def compute_ownership(tickets: DataFrame) -> DataFrame:
    """Return each repo's total lines, top contributor and the fewest engineers covering over half.

    Engineers with equal line totals are grouped into one tier before sorting.
    """
    assigned_lines = when(col("engineer").isNotNull(), col("lines")).otherwise(0)
    tiers = (
        explode_repo_entries(tickets, "engineer")
        .groupBy("repo", "engineer")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("repo", assigned_lines.alias("each"))
        .agg(
            F.sum("lines").alias("lines"),
            count("engineer").alias("engineers"),
            F.min("engineer").alias("first_engineer"),
        )
    )
    cumulative_tiers = apply_over_ordered_groups(
        materialize(tiers, "tiers"),
        ["repo"],
        ["each"],
        lambda df, ordering: ordering.with_totals(df, col("each") * col("engineers")),
    )
    # Lines still needed to reach a majority after counting all higher tiers.
    lines_needed = expr("total DIV 2 + 1 - (total - before - each * engineers)")
    engineers_needed = when(
        expr("missing > 0 AND each > 0"),
        expr("least(engineers, (missing - 1) DIV each + 1)"),
    )
    return (
        cumulative_tiers.withColumn("missing", lines_needed)
        .groupBy("repo")
        .agg(
            F.sum("lines").alias("lines"),
            F.max("total").alias("assigned_lines"),
            F.sum("engineers").alias("engineers"),
            max_by("first_engineer", "each").alias("top_engineer"),
            nullifzero(F.max("each")).alias("top_lines"),
            F.sum(engineers_needed.otherwise(0)).alias("majority_engineers"),
        )
    )


def cochange_pairs(tickets: DataFrame) -> DataFrame:
    """Return the number of shared `tickets` and the Jaccard similarity (`overlap`) per repo pair.

    Tickets are first counted by repo set, so only the few distinct sets are exploded into pairs.
    The size of each set is bounded by the number of repos.
    """
    key = "jira_ticket_id"
    pairs = (
        explode_repo_entries(filters.not_null(tickets, key), key)
        .groupBy(key)
        .agg(sort_array(collect_set("repo")).alias("repos"))
        .groupBy("repos")
        .count()
        .withColumn("repo_a", explode("repos"))
        .withColumn("repo_b", explode("repos"))
        .filter("repo_a <= repo_b")
        .groupBy("repo_a", "repo_b")
        .agg(F.sum("count").alias("tickets"))
    )
    # A repo's self-pair counts all of its tickets, so the max over its pairs is its ticket total.
    total_a, total_b = (
        F.max("tickets").over(Window.partitionBy(repo_col))
        for repo_col in ("repo_a", "repo_b")
    )
    jaccard = col("tickets") / (total_a + total_b - col("tickets"))
    return pairs.withColumn("overlap", jaccard).filter("repo_a < repo_b")
