"""Deduplicate exported records and merge each ticket's records into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    map_from_entries,
    min_by,
    sort_array,
    struct,
)

from ticketloom.functions.lists import (
    entries_to_pairs,
    fill_null_kpis,
    pairs_to_entries,
)
from ticketloom.functions.scalars import finite_or_null
from ticketloom.operators import filters
from ticketloom.operators.nested import collect_sorted, explode_repo_entries
from ticketloom.schema import FIELDS


def normalize_for_comparison(clean_df: DataFrame) -> DataFrame:
    """Normalize the array columns of clean records so that equivalent values compare equal."""
    return clean_df.withColumns(
        {
            "kpis": fill_null_kpis(col("kpis")),
            "lines_per_repo": entries_to_pairs(col("lines_per_repo")),
        }
    )


def drop_duplicate_records(clean_df: DataFrame) -> DataFrame:
    """Deduplicate on the clean values, keeping the lowest `record_id` and a count of `copies`.

    Grouping directly by the values is exact, needs no join to recover them, and pre-aggregates
    heavily duplicated records before the shuffle.
    """
    restored_columns = {
        "kpis": col("own_kpis"),
        "lines_per_repo": pairs_to_entries(col("lines_per_repo")),
    }
    return (
        normalize_for_comparison(clean_df.withColumn("own_kpis", col("kpis")))
        .groupBy(*FIELDS)
        .agg(
            F.min("record_id").alias("record_id"),
            min_by("own_kpis", "record_id").alias("own_kpis"),
            count("*").alias("copies"),
        )
        .withColumns(restored_columns)
        .select("record_id", *FIELDS, "copies")
    )


def merge_by_ticket(tickets: DataFrame) -> DataFrame:
    """Return one row per ticket id with its engineers, dates, status, hours and lines by repo."""
    key = "jira_ticket_id"
    valid_df = filters.not_null(tickets, key)
    summary_df = valid_df.groupBy(key).agg(
        count("*").alias("records"),
        sort_array(collect_set("engineer")).alias("engineers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        bool_and("completed").alias("completed"),
        F.sum(finite_or_null(col("num_hours"))).alias("total_hours"),
    )
    repo_lines_df = (
        explode_repo_entries(valid_df, key)
        .groupBy(key, "repo")
        .agg(F.sum("lines").alias("lines"))
        .groupBy(key)
        .agg(collect_sorted(struct("repo", "lines")).alias("pairs"))
    )
    lines_by_repo = map_from_entries(coalesce("pairs", array()))
    merged_df = summary_df.join(repo_lines_df, key, "left")
    return merged_df.withColumn("lines_by_repo", lines_by_repo).drop("pairs")
