"""Tests for persisted tables under reruns, out-of-order data and interrupted writes."""

import os
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests import made_up
from tests.helpers import rows
from ticketloom import workspace
from ticketloom.plans import cleaning, inputs, sql
from ticketloom.schema import CLEAN_SCHEMA, verify_schema
from ticketloom.sources import files
from ticketloom.sources.commits import CommitLog
from ticketloom.sources.keyed import KeyedTable
from ticketloom.tickets import ingest
from ticketloom.tickets.cleaning import CleaningRules, clean_records
from ticketloom.tickets.publishing import MonthlyTicketTable
from ticketloom.tickets.totals import OpenWork
from ticketloom.tickets.updates import RecordStore


@contextmanager
def stopped_before_commit():
    """Interrupt the enclosed write after its data is written but before it commits."""
    with mock.patch.object(CommitLog, "mark", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@pytest.mark.parametrize("range_width", [2, 1000])
def test_keyed_table_upserts_across_snapshots(spark, tmp_path, range_width):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    states = []
    table.snapshot_every, table.range_width = 3, range_width
    for version in range(8):
        change = {None if version % 2 else 100: version, version % 5: -version}
        assert table.upsert(
            spark.createDataFrame(change.items(), "key int, n int"), version
        )
        expected |= change
        states.append(dict(expected))
    assert not table.upsert(spark.createDataFrame([(1, 1)], "key int, n int"), 7)
    assert [dict(table.read(version).collect()) for version in range(8)] == states
    assert table.read().count() == len(expected)
    assert rows(table.changed_between(4, 7)) == [
        (None, 7),
        (0, -5),
        (1, -6),
        (2, -7),
        (100, 6),
    ]
    with pytest.raises(ValueError, match="lacks"):
        table.upsert(table.read(), 10)


def test_merge_reads_and_writes_only_affected_partition(
    spark, raw, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "range_width", 10)
    store = RecordStore(spark, str(tmp_path))
    store.load(raw(*[{"engineer": "first"}] * 40).select("record_id", "engineer"))
    initial_partitions = set(tmp_path.glob("*/part=*"))
    feed = [
        made_up.update(hour, 25, hour, engineer=f"edit {hour}") for hour in range(21)
    ]
    updates_df = workspace.materialize(
        made_up.make_dataframe(spark, "ticket_updates", feed).coalesce(1), "feed"
    )

    with mock.patch.object(
        KeyedTable, "_scan", autospec=True, side_effect=KeyedTable._scan
    ) as scan:
        for hour in range(21):
            store.merge(updates_df.filter(col("update_id") == hour))
        changes = rows(store.changes(20, 21))
    scanned = {
        os.path.basename(path) for call in scan.call_args_list for path in call.args[1]
    }
    written = [
        path.name for path in set(tmp_path.glob("*/part=*")) - initial_partitions
    ]
    assert scanned == set(written) == {"part=2-snapshot", "part=2-changes"}
    assert (
        max(len(call.args[1]) for call in scan.call_args_list)
        < KeyedTable.snapshot_every
    )
    assert changes == [(25, "edit 19", -1), (25, "edit 20", 1)]
    assert rows(store.current().groupBy("engineer").count()) == [
        ("edit 20", 1),
        ("first", 39),
    ]


def test_retracting_large_hours_preserves_precision(spark, raw, tmp_path):
    ticket = {"engineer": "bob", "completed": "no"}
    store = RecordStore(spark, str(tmp_path / "records"))
    totals = OpenWork(spark, str(tmp_path / "totals"), store)
    store.load(
        clean_records(
            raw({**ticket, "num_hours": "1e30"}, {**ticket, "num_hours": "0.5"})
        )
    )
    totals.refresh()
    tombstone = made_up.update(1, record_id=0, hour=1, is_deleted=True)
    store.merge(
        clean_records(made_up.make_dataframe(spark, "ticket_updates", [tombstone]))
    )
    totals.refresh()
    assert rows(totals.per_engineer()) == [("Bob", 1, 0.5)]


def test_republishing_a_month_overwrites_only_its_partition(spark, raw, tmp_path):
    def make_records(engineer, *days):
        return clean_records(
            raw(*({"date": day, "engineer": engineer} for day in days))
        )

    def read_published():
        parquet_rows = rows(
            spark.read.parquet(str(tmp_path)).select("month", "engineer")
        )
        assert parquet_rows == rows(table.read().select("month", "engineer"))
        assert len(parquet_rows) == len(pq.read_table(tmp_path))
        return parquet_rows

    table = MonthlyTicketTable(spark, str(tmp_path))
    table.publish(
        make_records("old", "2023-05-31", "2023-06-01", "2023-06-02", "never")
    )
    before = read_published()
    with stopped_before_commit():
        table.publish(make_records("lost", "2023-06-03", "2023-08-01"))
    assert read_published() == before
    table.publish(make_records("new", "2023-05-01", "2023-06-03"), "2023-06")
    assert read_published() == [
        ("2023-05", "Old"),
        ("2023-06", "New"),
        ("unknown", "Old"),
    ]
    assert (tmp_path / "month=2023-06").is_dir()

    may_files = set(tmp_path.glob("month=2023-05/*"))
    with mock.patch.object(files, "move", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            table.publish(make_records("late", "never"))
    table.publish(make_records("unused", "2023-05-01"), "2023-06")
    assert read_published() == [("2023-05", "Old"), ("unknown", "Late")]
    assert set(tmp_path.glob("month=2023-05/*")) == may_files
    assert len(list(tmp_path.glob("_editions/*/replaced/month=2023-06"))) == 2


def test_deduplicated_records_are_written_with_clean_schema(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "unique")
    summary = cleaning.deduplicate_records(spark, awkward_dir, path)
    verify_schema(spark.read.parquet(path).drop("record_id", "copies"), CLEAN_SCHEMA)
    assert (
        summary.agg(F.sum("copies")).first()[0]
        == inputs.read_raw(spark, awkward_dir).count()
    )


def test_quarantine_replay_releases_each_repaired_line_once(spark, lines, tmp_path):
    def read_state():
        reloaded = ingest.Quarantine(spark, str(tmp_path))
        clean_df = reloaded.table().select(
            "line_id", "stored_in", "num_hours", "engineer"
        )
        return rows(clean_df), rows(reloaded.held().drop("payload"))

    # The invalid lines are synthetic test data.
    export_df = lines(
        "{}",
        '{"num_hours": "2h", "engineer": "ann"}',
        '{"num_hours": "3h", "jira_ticket_id": "T-1"}',
        "{",
    )
    quarantine = ingest.Quarantine(spark, str(tmp_path))
    quarantine.admit(export_df)
    with stopped_before_commit():
        quarantine.replay(CleaningRules(hour_units=["h"]))
    quarantine.admit(export_df)
    clean_rows = [(0, 0, None, None), (1, 1, 2.0, "Ann")]
    for _ in range(2):
        quarantine.replay(CleaningRules(hour_units=["h"]))
        assert read_state() == (clean_rows, [(2, "jira_ticket_id"), (3, "malformed")])
    quarantine.replay(CleaningRules(hour_units=["h"], id_prefixes=["T-"]))
    assert read_state() == ([*clean_rows, (2, 3, 3.0, None)], [(3, "malformed")])


def test_loader_resumes_after_failure_and_ingests_late_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_export(name, mtime, *ticket_ids):
        (landing / name).write_text(
            "".join(f'{{"jira_ticket_id": {n}}}\n' for n in ticket_ids)
        )
        os.utime(landing / name, (mtime, mtime))

    def make_loader():
        return ingest.IncrementalLoader(spark, str(landing), str(tmp_path / "loaded"))

    def fail_on_ticket_four(lines, rules, clean=ingest.clean_lines):
        return clean(lines, rules).filter(
            assert_true(col("jira_ticket_id") != 4).isNull()
        )

    write_export("a +1.jsonl", 1.7e9, 1, 1, 2)
    write_export("b.jsonl", 1.7e9 + 1, 3, 4)
    with mock.patch.object(ingest, "clean_lines", fail_on_ticket_four):
        with pytest.raises(StreamingQueryException):
            make_loader().run(files_per_batch=1)
    assert make_loader().table().count() == 3
    assert make_loader().run() == 1
    write_export("years late.jsonl", 1.6e9, 5)
    assert [make_loader().run(), make_loader().run()] == [2, 3]
    assert rows(make_loader().loaded_files()) == [
        ("a +1.jsonl", 1, 3, 0, 0),
        ("b.jsonl", 1, 2, 0, 0),
        ("years late.jsonl", 2, 1, 0, 0),
    ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_materialized_deletes_temp_table_on_exit(spark):
    with workspace.materialized(spark.range(3).coalesce(1), "numbers") as df:
        (path,) = df.inputFiles()
        assert files.list_names(spark, os.path.dirname(path))
    assert not files.list_names(spark, os.path.dirname(path))


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session)
