"""Jobs that backfill each streaming job from a stored table and return its result.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes the files
added to its source table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.plans import inputs
from ticketloom.sources.tables import table_path
from ticketloom.streaming import exports, feed, records
from ticketloom.streaming.jobs import StreamJob
from ticketloom.streaming.replay import replay_table
from ticketloom.workspace import new_shared_path


def stream_clean_json(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Clean incoming JSON lines, appending each to the clean table exactly once."""
    job = exports.CleanLinesJob(spark, output_dir or new_shared_path(spark, "clean"))
    return _backfill(job, data_dir, "ticket_json")


def stream_repo_totals(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update total and completed lines per repo, and the top repo."""
    job = exports.RepoLinesJob(spark, output_dir or new_shared_path(spark, "repos"))
    return _backfill(job, data_dir, "ticket_json")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Monitor incoming export files and raise an alert for each with too many bad lines."""
    job = exports.QualityMonitorJob(
        spark, output_dir or new_shared_path(spark, "quality")
    )
    return _backfill(job, data_dir, "ticket_json")


def stream_engineer_answers(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update each engineer's maximum message count and revenue per initiative."""
    job = records.EngineerAnswersJob(
        spark, output_dir or new_shared_path(spark, "engineers")
    )
    return _backfill(job, data_dir, "raw_tickets")


def stream_mean_hours(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Incrementally update the monthly mean hours per ticket as records arrive."""
    job = records.MonthlyMeanHoursJob(
        spark, output_dir or new_shared_path(spark, "mean-hours")
    )
    return _backfill(job, data_dir, "raw_tickets")


def stream_daily_updates(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Count updates per day from a feed with duplicate and late-arriving messages."""
    job = feed.DailyUpdatesJob(
        spark, output_dir or new_shared_path(spark, "daily-updates")
    )
    return _backfill(job, data_dir, "ticket_updates")


def stream_open_work(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Track each engineer's open work as records are completed, reassigned or deleted."""
    job = feed.OpenWorkByEngineerJob(
        spark, output_dir or new_shared_path(spark, "open-work")
    )
    job.load(inputs.read_raw(spark, data_dir))
    return _backfill(job, data_dir, "ticket_updates")


def stream_reopened_records(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report records reopened after being completed, handling out-of-order updates."""
    job = feed.ReopeningsJob(spark, output_dir or new_shared_path(spark, "reopenings"))
    return _backfill(job, data_dir, "ticket_updates")


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    return job.catch_up(replay_table(job.spark, path, job.columns, f"{job.path}/input"))
