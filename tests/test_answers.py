"""Test report query options, row ordering and digest verification."""

from datetime import date
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.helpers import rows, get_shuffle_row_counts
from ticketloom import workspace
from ticketloom.plans import inputs, questions
from ticketloom.tickets import answers
from ticketloom.tickets.cleaning import clean_tickets
from ticketloom.tickets.report import Report
from ticketloom.workspace import materialize

BOOLEAN_VALUES = (False, True)


@pytest.fixture
def tickets(raw):
    def make_record(
        ticket_id, day, hours, engineer, messages, kpis=None, **extra_fields
    ):
        kpi_structs = kpis and [
            {"initiative": name, "new_revenue": value} for name, value in kpis
        ]
        fields = {
            "jira_ticket_id": ticket_id,
            "date": day,
            "num_hours": hours,
            "engineer": engineer,
        }
        return {
            **fields,
            "num_slack_messages": messages,
            "kpis": kpi_structs,
            **extra_fields,
        }

    completed_fields = {
        "completed": "yes",
        "lines_per_repo": [{"A": 3}, {"B": 5}],
        "ticket_description": "ab",
    }
    open_fields = {
        "completed": "no",
        "lines_per_repo": [{"A": 2}],
        "ticket_description": "😀😀",
    }
    return clean_tickets(
        raw(
            make_record(
                "1",
                "2023-06-01",
                "2",
                "bob",
                "9",
                [("x", 1.0), (None, 2.0)],
                **completed_fields,
            ),
            make_record(
                "1",
                "2023-06-30",
                "-4",
                "BOB",
                "10",
                [("x", 3.0), ("Y", None)],
                **completed_fields,
            ),
            make_record(
                "2", "2023-06-15", "10", None, "1", [("x", 5.0)], **open_fields
            ),
            make_record("3", None, "20", "élodie", None, [("x", 7.0)]),
            make_record(None, "2023-07-01", "99", "zed", "-1"),
        )
    )


def test_returns_all_ties(tickets):
    assert rows(answers.longest_description(tickets)) == [("ab",), ("ab",), ("😀😀",)]
    assert rows(answers.top_repos(tickets)) == [("B", 10)]
    assert rows(answers.top_repos(tickets.filter("num_hours > 2"))) == [
        ("A", 5),
        ("B", 5),
    ]


@pytest.mark.parametrize(
    ("keep_null", "ascending"), list(product(BOOLEAN_VALUES, BOOLEAN_VALUES))
)
def test_max_messages_sorts_engineers_by_code_point(tickets, keep_null, ascending):
    expected = [(None, 1)] * keep_null + [("Bob", 10), ("Zed", -1), ("Élodie", None)]
    result_df = answers.max_messages_per_engineer(
        tickets, keep_null_engineers=keep_null, ascending=ascending
    )
    assert result_df.collect() == (expected if ascending else expected[::-1])


@pytest.mark.parametrize(
    ("undated", "unassigned", "mean"),
    [(False, False, 6), (False, True, 8), (True, False, 13), (True, True, 12)],
)
def test_mean_hours_averages_per_ticket_not_per_record(
    tickets, undated, unassigned, mean
):
    result_df = answers.mean_hours_per_ticket(
        tickets, keep_null_dates=undated, keep_null_engineers=unassigned
    )
    assert rows(result_df) == [(mean,)]


def test_period_and_repo_are_configurable(tickets):
    july_first = date(2023, 7, 1)
    assert rows(answers.mean_hours_per_ticket(tickets, july_first, july_first)) == [
        (99,)
    ]
    totals = [
        answers.completed_lines_for_repo(tickets, repo).first().total for repo in "ABa"
    ]
    assert totals == [6, 10, None]


@pytest.mark.parametrize(
    ("keep_null", "names_up", "kpis_up"),
    list(product(BOOLEAN_VALUES, BOOLEAN_VALUES, BOOLEAN_VALUES)),
)
def test_revenue_is_sorted_by_engineer_and_initiative(
    tickets, keep_null, names_up, kpis_up
):
    bob_kpis = [(None, 2.0), ("Y", None), ("x", 4.0)][:: 1 if kpis_up else -1]
    expected = [(None, [("x", 5.0)])] * keep_null + [
        ("Bob", bob_kpis),
        ("Élodie", [("x", 7.0)]),
    ]
    options = {
        "keep_null_engineers": keep_null,
        "engineers_ascending": names_up,
        "initiatives_ascending": kpis_up,
    }
    expected = expected if names_up else expected[::-1]
    assert (
        answers.revenue_by_engineer_initiative(tickets, **options).collect() == expected
    )

    numbered_rows = rows(answers.numbered_engineer_answers(tickets, **options))
    assert [position for position, *_ in numbered_rows] == list(range(1, 4 + keep_null))
    assert [
        (name, kpis) for _, name, _, kpis in numbered_rows if kpis is not None
    ] == expected


@pytest.mark.parametrize("ascending", BOOLEAN_VALUES)
def test_numbered_answers_are_ordered_across_partitions(raw, as_if_large, ascending):
    names = [None, "", *(f"E{i:02}" for i in range(40)), "Élodie"]
    kpis = [None, {"initiative": "x", "new_revenue": 1.5}]
    records = [
        {"engineer": name, "num_slack_messages": "3", "kpis": kpis} for name in names
    ]
    tickets_df = clean_tickets(
        raw(*records, {"engineer": "Ö", "kpis": []}, {"engineer": "Ü"})
    )
    expected = [(name, 3, [("x", 3.0), (None, None)]) for name in names]
    expected = [*expected, ("Ö", None, None), ("Ü", None, None)][
        :: 1 if ascending else -1
    ]

    get_numbered_answers = partial(
        answers.numbered_engineer_answers, engineers_ascending=ascending
    )
    assert get_numbered_answers(tickets_df.union(tickets_df)).collect() == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]
    assert get_numbered_answers(tickets_df.filter("false")).collect() == []


def test_numbered_answers_use_three_full_shuffles(raw, as_if_large, monkeypatch):
    shuffle_row_counts = []
    original_store_table = workspace.store_table

    def spy_on_store_table(df, path):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        return original_store_table(df, path)

    monkeypatch.setattr(workspace, "store_table", spy_on_store_table)
    tickets_df = clean_tickets(raw(*({"engineer": f"e{i}"} for i in range(40))))
    shuffle_row_counts.extend(
        get_shuffle_row_counts(answers.numbered_engineer_answers(tickets_df))
    )
    assert [count for count in shuffle_row_counts if count >= 40] == [40] * 3


def test_supports_custom_column_names(tickets):
    renamed_df = tickets.select(
        col("engineer").alias("who"),
        col("kpis").cast("array<struct<goal:string,gain:double>>").alias("goals"),
    )
    column_names = {
        "engineer": "who",
        "kpis": "goals",
        "initiative": "goal",
        "revenue": "gain",
    }
    result_df = answers.revenue_by_engineer_initiative(
        renamed_df, total="sum", output="o", **column_names
    )
    assert result_df.dtypes == [
        ("who", "string"),
        ("o", "array<struct<goal:string,sum:double>>"),
    ]
    assert answers.longest_description(tickets, output="text").columns == ["text"]


def test_digests_ignore_partitioning_and_identify_changed_answers(spark, small_dir):
    tickets_df = inputs.records(spark, small_dir)
    stored_digests_df = materialize(Report(tickets_df).digests(), "digests")
    modified_df = tickets_df.repartition(5).withColumn(
        "num_hours", col("num_hours") + 1
    )
    checks_df = Report(modified_df).verify(
        stored_digests_df.filter("question <> 'top_repo'")
    )
    assert rows(checks_df.filter("NOT matches").select("question")) == [
        ("mean_hours",),
        ("top_repo",),
    ]


def find_mismatched_questions(report, stored_digests_df):
    return [
        name
        for (name,) in rows(
            report.verify(stored_digests_df).filter("NOT matches").select("question")
        )
    ]


def test_one_cent_difference_in_large_total_fails_verification(raw):
    def build_report(revenue):
        kpis = [
            {"initiative": "x", "new_revenue": amount} for amount in (1e15, revenue)
        ]
        return Report(clean_tickets(raw({"engineer": "ann", "kpis": kpis})))

    assert find_mismatched_questions(
        build_report(0.02), materialize(build_report(0.01).digests(), "digests")
    ) == ["revenue"]


@pytest.mark.parametrize(
    ("answer", "flag", "question"),
    [
        ("max_messages_per_engineer", "ascending", "max_messages"),
        ("revenue_by_engineer_initiative", "engineers_ascending", "revenue"),
        ("revenue_by_engineer_initiative", "initiatives_ascending", "revenue"),
    ],
)
def test_reversed_sort_order_fails_verification(
    tickets, monkeypatch, answer, flag, question
):
    report = Report(materialize(tickets.coalesce(1), "tickets"))
    stored_digests_df = materialize(report.digests(), "digests")
    monkeypatch.setattr(
        answers, answer, partial(getattr(answers, answer), **{flag: False})
    )
    assert find_mismatched_questions(report, stored_digests_df) == [question]


def test_first_run_records_digests_and_second_run_verifies(spark, data_dir, tmp_path):
    for status in ("recorded", "verified"):
        checks = questions.answer_digest_check(spark, data_dir, str(tmp_path)).collect()
        assert [check.status for check in checks] == [status] * 7


def test_stored_digests_detect_changed_input(spark, small_dir, awkward_dir, tmp_path):
    questions.answer_digest_check(spark, small_dir, str(tmp_path))
    checks = questions.answer_digest_check(spark, awkward_dir, str(tmp_path)).collect()
    assert [check.status for check in checks] == ["differs"] * 7
