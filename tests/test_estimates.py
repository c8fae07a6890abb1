"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.helpers import query, rows
from ticketloom.operators.ranking import sample_per_group
from ticketloom.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    find_frequent_values,
)
from ticketloom.plans import inputs, quality
from ticketloom.schema import SCALAR_FIELDS

MONTH_SQL = "coalesce(strftime(date, '%Y-%m'), 'unknown')"


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        "SELECT coalesce(month, 'all'), count(*), count(DISTINCT jira_ticket_id),"
        f" count(DISTINCT engineer) FROM (SELECT *, {MONTH_SQL} AS month FROM tickets)"
        " GROUP BY ROLLUP (month) HAVING count(*) > 0",
    )
    actual = rows(quality.approx_distinct_tickets(spark, data_dir))
    for estimate, expected in zip(actual, sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_distinct_sketches_merge_and_ignore_nulls(spark):
    df = spark.range(600_000).selectExpr(
        "id % 7 AS part", "id % 200000 AS a", "int(NULL) AS b"
    )
    sketches = df.groupBy("part").agg(
        *(distinct_sketch(name).alias(name) for name in "ab")
    )
    assert sketches.agg(*map(distinct_estimate, "ab")).first() == (
        pytest.approx(200_000, rel=0.05),
        0,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = defaultdict(list)
    statement = f"SELECT {MONTH_SQL}, finite_hours, num_slack_messages FROM tickets"
    for month, *numbers in query(data_dir, statement):
        for measure, number in zip(("num_hours", "num_slack_messages"), numbers):
            if number is not None:
                values[month, measure].append(number)
    actual = rows(quality.approx_effort_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, p) for key in sorted(values) for p in (50, 90, 99)
    ]
    for month, measure, percentile, n, estimate in actual:
        ordered = sorted(values[month, measure])
        ranks = range(
            bisect_left(ordered, estimate) + 1, bisect_right(ordered, estimate) + 1
        )
        assert n == len(ordered)
        assert any(abs(rank - n * percentile / 100) <= 1 + n / 200 for rank in ranks)


def assert_frequent_values(actual, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    frequent = {value for value, count in counts.items() if count >= total / 500}
    assert frequent <= {row.raw_value for row in actual}
    for row in actual:
        assert row.column_values == total
        assert counts[row.raw_value] >= total / 1000
        assert abs(row.records - counts[row.raw_value]) <= total / 1000


def test_frequent_values_have_no_false_negatives_or_positives(spark, data_dir):
    actual = quality.approx_frequent_values(spark, data_dir).collect()
    for column in SCALAR_FIELDS:
        values = [
            value for (value,) in query(data_dir, f"SELECT {column} FROM raw_tickets")
        ]
        assert_frequent_values(
            [row for row in actual if row.column_name == column], values
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 2 = 1 THEN NULL WHEN id % 1000 = 0 THEN 'just enough'"
        " WHEN id % 2200 = 2 THEN 'too rare' WHEN id < 900 THEN '' ELSE string(id) END AS text"
    )
    actual = find_frequent_values(df, ["text"]).collect()
    assert_frequent_values(actual, df.toArrow()["text"].to_pylist())


def test_sample_takes_five_per_engineer_without_bias(spark, data_dir):
    statement = (
        "SELECT engineer, list(record_id ORDER BY record_id) FROM tickets GROUP BY 1"
    )
    groups = dict(query(data_dir, statement))
    sample = quality.review_sample(spark, data_dir).collect()
    assert len({row.record_id for row in sample}) == len(sample)
    assert Counter(row.engineer for row in sample) == {
        k: min(5, len(v)) for k, v in groups.items()
    }
    assert all(row.group_size == len(groups[row.engineer]) for row in sample)
    offsets = [
        (groups[row.engineer].index(row.record_id) + 0.5) / row.group_size - 0.5
        for row in sample
        if row.group_size > 5
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    tickets = inputs.tickets(spark, small_dir).select("record_id", "engineer")

    def sample(df, seed):
        return rows(sample_per_group(df, ["engineer"], "record_id", 5, seed))

    assert sample(tickets, 0) == sample(tickets.repartition(7), 0) != sample(tickets, 1)
