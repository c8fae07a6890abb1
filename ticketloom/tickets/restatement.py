"""Compute the report metrics as of each month end, without rebuilding monthly snapshots.

Months are indexed from zero, and each record version is valid from month `since` (inclusive) to
month `until` (exclusive). There are few distinct validity intervals, so metrics are pre-aggregated
per interval and only those aggregates are exploded into months.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from ticketloom.functions.scalars import format_month
from ticketloom.operators.nested import explode_repo_entries
from ticketloom.operators.ranking import get_latest_per_key, top_ranks_per_group
from ticketloom.tickets.answers import REPORT_END, REPORT_REPO, REPORT_START
from ticketloom.tickets.updates import VERSION_COLUMNS, RECORD_KEY
from ticketloom.workspace import materialize


def restate_answers(
    records: DataFrame,
    updates: DataFrame,
    start: datetime.date = REPORT_START,
    end: datetime.date = REPORT_END,
    repo: str = REPORT_REPO,
) -> DataFrame:
    """Return one row per `month` in which updates were received, with metrics as of that month end.

    Columns: `records`, distinct `tickets`, the `top_repos`, the `completed_lines` of `repo`, and
    the `mean_hours` per ticket from `start` to `end`. Later updates never change a month's row.
    """
    updates = updates.withColumn("month", format_month(col("received_at")))
    # Safe to collect to the driver: at most one entry per calendar month.
    (month_labels,) = updates.agg(sort_array(collect_set("month"))).first()
    months = lit(month_labels).cast("array<string>")
    num_months = len(month_labels)
    hours = when(col("date").between(start, end), col("num_hours")).alias("hours")
    fact_cols = ["jira_ticket_id", "completed", hours, "lines_per_repo"]
    versions = materialize(
        _get_month_end_versions(records, updates, months, num_months, fact_cols),
        "versions",
    )

    monthly_totals = _sum_by_month(versions, records=lit(1), hours=col("hours"))
    ticket_counts = _count_distinct_tickets_by_month(versions, num_months, "tickets")
    worked_ticket_counts = _count_distinct_tickets_by_month(
        versions.filter("hours IS NOT NULL"), num_months, "worked_on"
    )
    lines = col("lines")
    repo_entries = explode_repo_entries(versions, "since", "until", "completed")
    repo_totals = _sum_by_month(
        repo_entries, "repo", lines=lines, done=when(col("completed"), lines)
    )
    top_repos = top_ranks_per_group(
        repo_totals, ["number"], "lines", 1, "rank"
    ).groupBy("number")
    top_repos = top_repos.agg(sort_array(collect_list("repo")).alias("leaders"))

    metrics = records.sparkSession.tvf.posexplode(months).toDF("number", "month")
    for metric_df in (
        monthly_totals,
        ticket_counts,
        worked_ticket_counts,
        top_repos,
        repo_totals.filter(col("repo") == repo),
    ):
        metrics = metrics.join(metric_df, "number", "left")
    return metrics.fillna(0, ["records", "tickets"]).select(
        "month",
        "records",
        "tickets",
        coalesce("leaders", array()).alias("top_repos"),
        col("done").alias("completed_lines"),
        try_divide("hours", "worked_on").alias("mean_hours"),
    )


def _get_month_end_versions(
    records: DataFrame,
    updates: DataFrame,
    months: Column,
    num_months: int,
    fact_cols: list,
) -> DataFrame:
    """Return the validity interval and `fact_cols` of each version current at any month end."""
    since = (array_position(months, col("month")) - 1).alias("since")
    indexed_updates = updates.select(
        RECORD_KEY, *VERSION_COLUMNS, "is_deleted", since, *fact_cols
    )
    # Window partitions stay small: deduplication leaves one update per record and month.
    record_window = Window.partitionBy(RECORD_KEY).orderBy("since")
    version = struct(*VERSION_COLUMNS)
    effective_updates = (
        get_latest_per_key(indexed_updates, [RECORD_KEY, "since"], VERSION_COLUMNS)
        .withColumn("decides", version == F.max(version).over(record_window))
        .filter("decides")
        .withColumn("until", lead("since", 1, num_months).over(record_window))
    )
    effective_updates = materialize(effective_updates, "deciding-updates")
    first_update_months = effective_updates.groupBy(RECORD_KEY).agg(
        F.min("since").alias("until")
    )
    initial_versions = records.join(first_update_months, RECORD_KEY, "left").select(
        lit(0).alias("since"),
        coalesce("until", lit(num_months)).alias("until"),
        *fact_cols
    )
    updated_versions = effective_updates.filter(~col("is_deleted")).select(
        initial_versions.columns
    )
    return initial_versions.union(updated_versions).filter("since < until")


def _sum_by_month(rows: DataFrame, *group_cols: str, **measures: Column) -> DataFrame:
    """Sum `measures` over the rows valid in each month, by month `number` and `group_cols`."""
    return (
        rows.groupBy("since", "until", *group_cols)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("number", explode_outer(sequence("since", col("until") - 1)))
        .groupBy("number", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _count_distinct_tickets_by_month(
    versions: DataFrame, num_months: int, output_col: str
) -> DataFrame:
    """Count distinct tickets per month.

    A ticket contributes +1 when its running row count becomes positive and -1 when it returns to 0.
    """
    ticket_key = "jira_ticket_id"
    running_count = F.sum("change").over(
        Window.partitionBy(ticket_key).orderBy("since")
    )
    presence_delta = (running_count > 0).cast("int") - (
        running_count > col("change")
    ).cast("int")
    changes = (
        versions.selectExpr(
            ticket_key, "stack(2, since, 1, until, -1) AS (since, change)"
        )
        .filter(col("since") < num_months)
        .groupBy(ticket_key, "since")
        .agg(F.sum("change").alias("change"))
        .withColumns({"presence": presence_delta, "until": lit(num_months)})
    )
    return _sum_by_month(changes, **{output_col: col("presence")})
