"""Unit tests for the generic DataFrame operators."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_tables_equal, rows
from ticketloom.operators.digests import fingerprint
from ticketloom.operators.ordered import WindowOps, apply_over_ordered_groups
from ticketloom.operators.ranking import top_ranks_per_group
from ticketloom.operators.statistics import spearman_correlation, summarize


def test_split_groups_match_standard_window_results(spark, as_if_large):
    rng = random.Random(5)
    keys = ["hot"] * 200 + [None] * 40 + [f"small{i % 20}" for i in range(50)]
    df = spark.createDataFrame(
        [
            (key, step, rng.choice([None, 1, 2]), rng.randrange(3))
            for step, key in enumerate(keys)
        ],
        "key string, step int, value int, weight int",
    )

    def add_window_columns(part_df, window_ops):
        part_df = window_ops.with_previous(part_df, col("value"), "previous")
        part_df = part_df.filter("step NOT BETWEEN 40 AND 150")
        part_df = window_ops.with_next(part_df, col("value"), "next")
        return window_ops.with_totals(part_df, col("weight"))

    assert_tables_equal(
        apply_over_ordered_groups(df, ["key"], ["step"], add_window_columns),
        add_window_columns(df, WindowOps(["key"], ["step"])),
    )


def test_ranks_skip_after_ties(spark):
    scores = {"a": [9, 9, 7, 7, 7, 1], None: [5, 5, 5, 5, 4]}
    df = spark.createDataFrame(
        [(k, n) for k in scores for n in scores[k]], "key string, n int"
    )
    expected = [(None, 5, 1)] * 4 + [("a", 7, 3)] * 3 + [("a", 9, 1)] * 2
    assert rows(top_ranks_per_group(df, ["key"], "n", 3, "rank")) == expected


def test_stddev_is_numerically_stable_with_large_offset(spark):
    values = [("far", 1e12 + n) for n in (1, 2, 2, 7)] + [("one", -1.0)]
    summary = summarize(spark.createDataFrame(values, ["key", "x"]), ["key"], "x")
    assert rows(summary.select("key", "negatives", "median", "stddev")) == [
        ("far", 0, 1e12 + 2, pytest.approx((22 / 3) ** 0.5)),
        ("one", 1, -1.0, None),
    ]


def test_spearman_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(1, 900, 5), (2, 8, 5), (3, 1, 5), (None, 0, 0)], list("abc")
    )
    assert rows(spearman_correlation(df)) == [
        ("a", "b", 3, -1),
        ("a", "c", 3, None),
        ("b", "c", 3, None),
    ]


def test_fingerprint_matches_known_digest(spark):
    df = spark.sql("SELECT 7 a, date(NULL) b, true c, -3 d, 'Abc' e FROM range(2)")
    digest = int(hashlib.md5(b"1:7~4:true2:-33:Abc").hexdigest()[:15], 16)
    assert rows(fingerprint(df)) == [(2, 2 * digest)]


def test_fingerprint_distinguishes_nested_values(spark):
    def compute_digest(value):
        df = spark.createDataFrame([(value,)], "v array<map<string,struct<n:int>>>")
        return fingerprint(df).first().fingerprint

    values = [
        None,
        [],
        [None],
        [{}],
        [{"a": None}],
        [{"a": (None,)}],
        [{"a": (1,)}, {"b": (2,)}],
    ]
    merged_digest = compute_digest([{"a": (1,), "b": (2,)}])
    assert len({merged_digest, *map(compute_digest, values)}) == len(values) + 1
    assert merged_digest == compute_digest([{"b": (2,), "a": (1,)}])
