"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from tests.helpers import rows
from ticketloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed.keys() == cli.JOBS.keys()


def test_run_parses_and_validates_job_parameters(spark, small_dir, tmp_path):
    output = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "mean_hours_per_ticket",
            small_dir,
            "start=2024-01-01",
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output)) == [(None,)]
    with pytest.raises(SystemExit, match="takes start, end"):
        cli.main(["run", "mean_hours_per_ticket", small_dir, "begin=2024-01-01"])


def test_clean_applies_rules_and_keeps_extra_fields(spark, tmp_path):
    export = tmp_path / "export.jsonl"
    output = str(tmp_path / "out")
    export.write_text(
        '{"completed": "ja", "num_hours": 1, "team": 4}\n{"num_hours": -1}\n'
    )
    options = ["--true-words", "ja", "--negative-hours", "drop", "--all-members"]
    assert cli.main(["clean", str(export), *options, "--output", output]) == 0
    assert rows(spark.read.parquet(output).select("completed", "team")) == [(True, 4)]


def test_load_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.jsonl").write_text('{"engineer": "bob"}\n')
    for _ in range(2):
        assert cli.main(["load", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "out/table")).select("engineer")) == [
        ("Bob",)
    ]


def test_load_accepts_same_rules_as_clean(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.jsonl").write_text(
        '{"completed": "ja", "num_hours": 1}\n{"num_hours": -1}\n'
    )
    options = ["--true-words", "ja", "--negative-hours", "drop"]
    assert (
        cli.main(["load", str(tmp_path / "in"), str(tmp_path / "out"), *options]) == 0
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out/table")).select("completed")
    ) == [(True,)]


def test_report_verify_detects_mismatch_with_saved_report(spark, tmp_path, capsys):
    export = tmp_path / "export.jsonl"
    report_dir = str(tmp_path / "report")
    export.write_text('{"completed": "yes", "lines_per_repo": [{"B": 4}]}\n')
    assert cli.main(["report", str(export), "--repo", "B", "--output", report_dir]) == 0
    assert rows(spark.read.parquet(f"{report_dir}/completed_lines")) == [(4,)]
    assert cli.main(["report", str(export), "--verify", report_dir]) == 1
    assert "answers that differ: completed_lines\n" in capsys.readouterr().out
