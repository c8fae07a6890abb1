"""Tests for streaming jobs under restarts, replayed batches and late-arriving data."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.helpers import assert_tables_equal, rows, run_sql
from tests.made_up import timestamp_at, update
from ticketloom.plans import inputs, sql, streams
from ticketloom.sources.commits import CommitLog
from ticketloom.sources.json_lines import stream_export_lines
from ticketloom.sources.keyed import KeyedTable
from ticketloom.streaming import exports, feed, records
from ticketloom.streaming.replay import replay_table
from ticketloom.tickets.cleaning import STRICT_RULES

JOBS = {
    "stream_clean_json": (exports.CleanLinesJob, "ticket_json"),
    "stream_repo_totals": (exports.RepoLinesJob, "ticket_json"),
    "stream_quality_monitor": (exports.QualityMonitorJob, "ticket_json"),
    "stream_engineer_answers": (records.EngineerAnswersJob, "raw_tickets"),
    "stream_mean_hours": (records.MonthlyMeanHoursJob, "raw_tickets"),
    "stream_daily_updates": (feed.DailyUpdatesJob, "ticket_updates"),
    "stream_open_work": (feed.OpenWorkByEngineerJob, "ticket_updates"),
    "stream_reopened_records": (feed.ReopeningsJob, "ticket_updates"),
}


class StreamingJobHarness:
    """Writes input files for a job and restarts the job from its checkpoint for each one."""

    def __init__(self, spark, folder, job_class, table_name):
        self.job = lambda: job_class(spark, str(folder / "job"))
        self._folder = folder
        self._schema = made_up.SCHEMAS[table_name]
        (folder / "in").mkdir()
        schema = made_up.make_dataframe(spark, table_name, []).schema
        self._stream = spark.readStream.schema(schema).parquet(str(folder / "in"))
        self._batches = 0

    def deliver(self, batch_rows):
        table = pa.Table.from_pylist(batch_rows, self._schema)
        pq.write_table(table, self._folder / "in" / f"{self._batches}.parquet")
        self._batches += 1
        return self.job().catch_up(self._stream)

    def forget_last_batch(self):
        """Simulate a failure between writing the last batch and committing it to the checkpoint."""
        for marker in (self._folder / "job/checkpoint/commits").glob(
            f"*{self._batches - 1}*"
        ):
            marker.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_restarts_replays_and_arrival_order(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 2)
    job_class, table_name = JOBS[name]
    harness = StreamingJobHarness(spark, tmp_path, job_class, table_name)
    if job_class is feed.OpenWorkByEngineerJob:
        harness.job().load(inputs.read_raw(spark, awkward_dir))
    input_rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
    random.Random(4).shuffle(input_rows)

    harness.deliver(input_rows[:50])
    harness.deliver(input_rows[50:120])
    harness.forget_last_batch()
    assert_tables_equal(
        harness.deliver(input_rows[120:]),
        run_sql(awkward_dir, sql.build_statement(name)),
    )


@pytest.mark.parametrize("first_files", [1, 2, 3])
@pytest.mark.parametrize("name", JOBS)
def test_second_backfill_ingests_new_files(
    spark, awkward_dir, tmp_path, name, first_files
):
    table = f"{JOBS[name][1]}.parquet"
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "tables", ignore=shutil.ignore_patterns(table)
    )
    (data_dir / table).mkdir()
    full_table = pq.read_table(f"{awkward_dir}/{table}")

    def write_files_and_run(*file_indices):
        for index in file_indices:
            part = full_table.take(list(range(index, len(full_table), first_files + 1)))
            pq.write_table(part, data_dir / table / f"{index}.parquet")
        return getattr(streams, name)(spark, str(data_dir), str(tmp_path / "job"))

    write_files_and_run(*range(first_files))
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) > 1
    assert_tables_equal(
        write_files_and_run(first_files),
        run_sql(awkward_dir, sql.build_statement(name)),
    )


def test_json_files_are_cleaned_incrementally_across_a_restart(spark, tmp_path):
    (tmp_path / "landing").mkdir()

    def write_file_and_run(name, text):
        (tmp_path / "landing" / name).write_text(text, encoding="utf-8")
        job = exports.CleanLinesJob(spark, str(tmp_path / "job"))
        job.catch_up(stream_export_lines(spark, str(tmp_path / "landing")))
        return job

    # The malformed lines are synthetic test data.
    write_file_and_run("a.jsonl", '{"engineer": "ann"}\n{"cut\n\n')
    job = write_file_and_run("b.jsonl", 'oops\n\ufeff{"engineer": "BOB"}\n')
    assert rows(job.with_file_names().select("file_name", "engineer")) == [
        ("a.jsonl", "Ann"),
        ("b.jsonl", "Bob"),
    ]
    assert rows(job.quarantine()) == [
        (None, "a.jsonl", '{"cut'),
        (None, "b.jsonl", "oops"),
    ]


def test_rules_that_drop_records_do_not_affect_quarantine(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # The malformed line is synthetic test data.
    (tmp_path / "landing/a.jsonl").write_text(
        '{"engineer": "ann", "num_hours": 2}\n{"engineer": "bob", "num_hours": -2}\n'
        '{"num_hours": 3}\n{"cut\n'
    )
    job = exports.CleanLinesJob(spark, str(tmp_path / "job"), STRICT_RULES)
    clean_df = job.catch_up(stream_export_lines(spark, str(tmp_path / "landing")))
    assert rows(clean_df.select("engineer", "num_hours")) == [("Ann", 2.0)]
    assert rows(job.quarantine()) == [(None, "a.jsonl", '{"cut')]


def test_reopenings_batch_reads_only_affected_partition(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.ReopeningsJob, "ticket_updates")
    other_id = KeyedTable.range_width
    harness.deliver(
        [update(1, 1, 1, completed="yes"), update(2, other_id, 1, completed="yes")]
    )
    # Deliberately corrupt the other ID range's history file to prove that it is never read.
    (other_file,) = tmp_path.glob("job/updates/*/part=1-*/*.parquet")
    other_file.write_bytes(b"spoiled")
    assert rows(
        harness.deliver([update(3, 1, 2, completed="no")]).select("update_id")
    ) == [(3,)]


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_on_second_batch(commit_log, name, mark=CommitLog.mark):
        if commit_log.last() == 0:
            raise InterruptedError
        mark(commit_log, name)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "mark", fail_on_second_batch)
        streams.stream_daily_updates(spark, awkward_dir, str(tmp_path))
    resumed_df = streams.stream_daily_updates(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        resumed_df, run_sql(awkward_dir, sql.build_statement("stream_daily_updates"))
    )


def test_state_partitions_are_independent_of_shuffle_partitions(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.shuffle.partitions": "500", "spark.ticketloom.statePartitions": "2"}
    )
    StreamingJobHarness(spark, tmp_path, exports.RepoLinesJob, "ticket_json").deliver(
        made_up.make_file_rows(["{}"])
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_updates_insert_update_and_retract_reopenings(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, feed.ReopeningsJob, "ticket_updates")

    def apply_update(hour, completed):
        result_df = harness.deliver([update(hour, 1, hour, completed=completed)])
        return rows(result_df.select("update_id", "previous_at"))

    assert apply_update(9, "no") == []
    assert apply_update(1, "yes") == [(9, timestamp_at(1))]
    assert apply_update(3, "yes") == [(9, timestamp_at(3))]
    assert apply_update(5, "no") == [(5, timestamp_at(3))]


def test_open_work_follows_reassignment_and_ignores_stale_updates(spark, raw, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, feed.OpenWorkByEngineerJob, "ticket_updates"
    )
    harness.job().load(raw({"engineer": "ann", "completed": "no", "num_hours": "2"}))

    def apply_update(hour, **fields):
        return rows(harness.deliver([update(hour, 0, hour, completed="no", **fields)]))

    assert apply_update(5, engineer="bob") == [("Bob", 1, None)]
    assert apply_update(4, engineer="cy", num_hours="1") == [("Bob", 1, None)]
    assert apply_update(7, is_deleted=True) == []
    assert apply_update(6, engineer="cy") == []


def test_new_repos_are_preserved_and_malformed_lines_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, exports.CleanLinesJob, "ticket_json")
    harness.deliver(made_up.make_file_rows(['{"lines_per_repo": [{"A": 1}]}', "{", ""]))
    clean_df = harness.deliver(
        made_up.make_file_rows(['{"lines_per_repo": [{"new.repo": 2}]}'], start=3)
    )
    actual = rows(clean_df.select("line_id", "lines_per_repo"))
    assert actual == [(0, [{"A": 1}]), (3, [{"new.repo": 2}])]
    assert rows(harness.job().quarantine()) == [(1, "a.jsonl", "{")]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(spark, tmp_path, files):
    path = str(tmp_path / "numbers")
    spark.range(0, 600, numPartitions=files).write.parquet(path)
    batches = []
    writer = replay_table(spark, path, ["id"], str(tmp_path / "copy")).writeStream
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(rows(batch_df)))
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for (row_id,) in batch) == list(
        range(600)
    )
