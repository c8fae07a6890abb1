"""Audits of how sensitive results are to the cleaning rules and where those rules lose data."""

import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from ticketloom.functions import scalars
from ticketloom.operators import filters
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.nested import explode_repo_counts, explode_repo_entries
from ticketloom.tickets.answers import REPORT_END, REPORT_START
from ticketloom.tickets.cleaning import clean_scalars, clean_value
from ticketloom.tickets.repos import sum_completed_lines


def find_duplicate_tickets(raw: DataFrame) -> DataFrame:
    """Find ticket ids shared by multiple records and summarize how those records differ."""
    tickets = clean_scalars(raw.withColumn("raw_id", col("jira_ticket_id")))
    # Most ids are unique, so find the duplicates first. Hash descriptions to reduce shuffle size.
    counts_df = (
        filters.not_null(tickets, "jira_ticket_id").groupBy("jira_ticket_id").count()
    )
    hashed_df = tickets.withColumn(
        "ticket_description", unhex(sha2("ticket_description", 256))
    )
    return (
        join_group_columns(hashed_df, counts_df.filter("count > 1"), ["jira_ticket_id"])
        .groupBy("jira_ticket_id")
        .agg(
            F.count("*").alias("records"),
            count_distinct("raw_id").alias("id_spellings"),
            count_distinct("engineer").alias("engineers"),
            count_distinct("ticket_description").alias("descriptions"),
            expr("min(completed) IS DISTINCT FROM max(completed)").alias(
                "mixed_completion"
            ),
        )
    )


def pooling_inflation(tickets: DataFrame) -> DataFrame:
    """Compare each repo's line totals with and without `cleaning.pool_entries`.

    Pooled totals are each ticket's lines times its row count, which avoids building pooled arrays.
    """
    key = "jira_ticket_id"
    counts_df = (
        filters.not_null(tickets, key)
        .groupBy(key)
        .agg(F.count("*").alias("rows"), count_if("completed").alias("completed_rows"))
    )
    return (
        explode_repo_entries(tickets, key, "completed")
        .groupBy(key, "repo")
        .agg(
            F.sum("lines").alias("lines"),
            sum_completed_lines().alias("completed_lines"),
        )
        .join(counts_df, key, "left")
        .fillna({"rows": 1, "completed_rows": 0})
        .groupBy("repo")
        .agg(
            F.sum("lines").alias("own_lines"),
            F.sum("completed_lines").alias("own_completed_lines"),
            F.sum(col("lines") * col("rows")).alias("pooled_lines"),
            F.sum(col("lines") * col("completed_rows")).alias("pooled_completed_lines"),
        )
    )


def mean_hours_null_policies(
    tickets: DataFrame,
    start: datetime.date = REPORT_START,
    end: datetime.date = REPORT_END,
) -> DataFrame:
    """Compute mean hours per ticket for each keep/drop combination of null dates and engineers."""
    filtered_df = filters.in_date_range(tickets, "date", start, end, keep_null=True)
    agg_exprs, policy_results = [], []
    for keep_null_dates, keep_null_engineers in product((False, True), repeat=2):
        hours_column = f"hours_{keep_null_dates}_{keep_null_engineers}"
        is_included = (col("date").isNotNull() | keep_null_dates) & (
            col("engineer").isNotNull() | keep_null_engineers
        )
        agg_exprs.append(F.sum(when(is_included, col("num_hours"))).alias(hours_column))
        policy_results.append(
            _build_policy_result(
                keep_null_dates=keep_null_dates,
                keep_null_engineers=keep_null_engineers,
                tickets=F.count(hours_column),
                mean_hours=avg(hours_column),
            )
        )
    per_ticket_df = filtered_df.groupBy("jira_ticket_id").agg(*agg_exprs)
    return per_ticket_df.agg(array(*policy_results).alias("outcomes")).select(
        inline("outcomes")
    )


def mean_hours_sensitivity(
    raw: DataFrame, start: datetime.date = REPORT_START, end: datetime.date = REPORT_END
) -> DataFrame:
    """Compute mean hours per record and ticket with negatives made positive, dropped or kept."""
    signed_hours = scalars.finite_or_null(
        scalars.to_float(col("num_hours").cast("string"))
    )
    tickets = clean_scalars(raw.withColumn("signed", signed_hours))
    filtered_df = filters.in_date_range(tickets, "date", start, end)
    hours = col("signed")
    policies = {"flip": F.abs(hours), "drop": when(hours >= 0, hours), "keep": hours}

    agg_exprs, policy_results = [], []
    for policy, value in policies.items():
        agg_exprs += [
            F.sum(value).alias(f"{policy}_hours"),
            F.count(value).alias(f"{policy}_records"),
        ]
        counts_by_grain = {
            "record": coalesce(F.sum(f"{policy}_records"), lit(0)),
            "ticket": F.count(f"{policy}_hours"),
        }
        for grain, count in counts_by_grain.items():
            mean = try_divide(F.sum(f"{policy}_hours"), count)
            policy_results.append(
                _build_policy_result(
                    negative_policy=policy, grain=grain, units=count, mean_hours=mean
                )
            )
    per_ticket_df = filtered_df.groupBy("jira_ticket_id").agg(*agg_exprs)
    return per_ticket_df.agg(array(*policy_results).alias("outcomes")).select(
        inline("outcomes")
    )


def completed_lines_sensitivity(raw: DataFrame) -> DataFrame:
    """Sum completed lines per repo under two completion flag and four line count policies."""
    flag_policies = {
        "strict": clean_value(raw, "completed"),
        "wide": clean_value(raw, "completed")
        | scalars.to_flag(
            col("completed").cast("string"), scalars.EXTENDED_TRUE_WORDS, trim=True
        ),
    }
    lines = col("lines")
    count_policies = {
        "first_positive": when(col("is_entry"), lines),
        "all_positive": when(lines > 0, lines),
        "signed": lines,
        "absolute": F.abs(lines),
    }
    policy_results = [
        _build_policy_result(
            flag_policy=flag_policy,
            count_policy=count_policy,
            total=F.sum(when(is_completed, col(count_policy))),
        )
        for flag_policy, is_completed in flag_policies.items()
        for count_policy in count_policies
    ]
    # Pre-aggregate by raw flag value so the flag rules are evaluated on only a few rows.
    return (
        explode_repo_counts(raw, "completed")
        .groupBy("repo", "completed")
        .agg(*(F.sum(value).alias(name) for name, value in count_policies.items()))
        .groupBy("repo")
        .agg(array(*policy_results).alias("outcomes"))
        .select("repo", inline("outcomes"))
    )


def recover_dates(raw: DataFrame) -> DataFrame:
    """Return records with unparseable dates, plus `layout` and date if a fallback format matches."""
    raw_date = col("date")
    parsed_dates = {
        fmt: scalars.to_date_with_format(raw_date, fmt)
        for fmt in scalars.EXTRA_DATE_FORMATS
    }
    matched_format = coalesce(
        *(when(date.isNotNull(), fmt) for fmt, date in parsed_dates.items())
    )
    return raw.filter(raw_date.isNotNull() & scalars.to_date(raw_date).isNull()).select(
        "record_id",
        raw_date.alias("raw_date"),
        matched_format.alias("layout"),
        coalesce(*parsed_dates.values()).alias("recovered_date"),
    )


def _build_policy_result(**fields: Column | str | bool) -> Column:
    """Build a struct for one result row from policy literals and aggregate metrics."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
