"""Jobs that answer the standard report questions, individually or as a full report."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ticketloom.plans import inputs
from ticketloom.sources.commits import BatchLog
from ticketloom.tickets import answers
from ticketloom.tickets.answers import REPORT_END, REPORT_REPO, REPORT_START
from ticketloom.tickets.report import Report
from ticketloom.tickets.restatement import restate_answers
from ticketloom.workspace import new_shared_path


def count_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tickets."""
    return answers.count_distinct_tickets(inputs.tickets(spark, data_dir))


def longest_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest ticket description, including ties."""
    return answers.longest_description(inputs.read_raw(spark, data_dir))


def top_repo_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repo with the most lines added, including ties."""
    return answers.top_repos(inputs.read_raw(spark, data_dir)).select("repo")


def max_messages_per_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engineer's maximum Slack message count on a single record."""
    return answers.max_messages_per_engineer(inputs.tickets(spark, data_dir))


def mean_hours_per_ticket(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = REPORT_START,
    end: datetime.date = REPORT_END,
) -> DataFrame:
    """Return the mean hours per ticket in a date range, summing across engineers first."""
    return answers.mean_hours_per_ticket(inputs.tickets(spark, data_dir), start, end)


def completed_lines_for_repo(
    spark: SparkSession, data_dir: str, repo: str = REPORT_REPO
) -> DataFrame:
    """Sum the lines that completed records added to one repo."""
    return answers.completed_lines_for_repo(inputs.tickets(spark, data_dir), repo)


def completed_lines_single_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the completed lines per repo over records with exactly one KPI."""
    return answers.completed_lines_by_kpi_count(inputs.tickets(spark, data_dir), 1)


def revenue_by_engineer_initiative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the new revenue per engineer and initiative, as one sorted array per engineer."""
    return answers.revenue_by_engineer_initiative(inputs.tickets(spark, data_dir))


def engineer_answers_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the message and revenue answers in descending order, with null engineers last."""
    return answers.numbered_engineer_answers(
        inputs.tickets(spark, data_dir),
        keep_null_engineers=True,
        engineers_ascending=False,
        initiatives_ascending=False,
    )


def ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files, clean them once, count the tickets and answer all six questions."""
    return Report.from_export(spark, inputs.stage_export_files(spark, data_dir)).table()


def answer_digest_check(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Verify a run from the export files by comparing each answer's digest with a baseline.

    Baseline digests are stored in `output_dir`. If none exist, the run saves its own with `status`
    set to `recorded` and verifies nothing. Later runs report `verified` or `differs`.
    """
    baseline_log = BatchLog(spark, output_dir or new_shared_path(spark, "digests"))
    report = Report.from_export(spark, inputs.stage_export_files(spark, data_dir))
    if baseline_log.commits.last() < 0:
        baseline_log.write(report.digests(), 0)
        checks_df = baseline_log.latest()
        status = lit("recorded")
    else:
        checks_df = report.verify(baseline_log.latest())
        status = when(col("matches"), "verified").otherwise("differs")
    return checks_df.select(
        "question", "row_count", "fingerprint", status.alias("status")
    )


def answers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the headline answers as of the end of each month that has updates."""
    return restate_answers(
        inputs.records(spark, data_dir), inputs.read_updates(spark, data_dir)
    )
