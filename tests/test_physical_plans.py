"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql.functions import col, md5

from tests.helpers import get_executed_plan
from ticketloom.operators.joins import join_group_columns
from ticketloom.plans import inputs
from ticketloom.plans.catalog import JOBS
from ticketloom.streaming.records import MonthlyMeanHoursJob
from ticketloom.tickets import answers
from ticketloom.tickets.ingest import clean_lines
from ticketloom.tickets.publishing import MonthlyTicketTable

# The JVM interprets methods whose bytecode exceeds this size instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.mark.parametrize(
    "name",
    [
        "clean_tickets",
        "clean_tickets_strict",
        "conform_declared_schema",
        "load_and_clean",
    ],
)
def test_cleaning_has_no_shuffle_or_python_udf(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python", get_executed_plan(JOBS[name](spark, small_dir))
    )


def test_json_is_parsed_once_even_with_filters(spark, small_dir):
    filtered = clean_lines(inputs.lines(spark, small_dir)).filter(
        "completed AND num_hours > 1"
    )
    assert get_executed_plan(filtered).count("from_json") == 1


def test_nested_schema_is_pruned_to_requested_repo(spark, small_dir):
    plan = get_executed_plan(JOBS["completed_lines_for_repo"](spark, small_dir))
    assert (
        "ReadSchema: struct<completed:string,lines_per_repo:array<struct<A:bigint>>>"
        in plan
    )


def test_engineer_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(JOBS["max_messages_per_engineer"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(engineer)]" in plan
    assert "ReadSchema: struct<num_slack_messages:string,engineer:string>" in plan
    assert plan.count("initcap") == 1


def test_date_filter_is_pushed_down_to_published_table(spark, small_dir, tmp_path):
    table = MonthlyTicketTable(spark, str(tmp_path))
    table.publish(inputs.records(spark, small_dir))
    plan = get_executed_plan(answers.mean_hours_per_ticket(table.read()))
    assert "GreaterThanOrEqual(date,2023-06-01)" in plan


@pytest.mark.parametrize("name", ["review_sample", "top_engineers_per_initiative"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(JOBS[name](spark, small_dir))
    )


def test_ticket_hours_are_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(
        MonthlyMeanHoursJob.ticket_hours(inputs.read_raw(spark, small_dir))
    )
    assert re.search(
        r"Exchange hashpartitioning\(jira_ticket_id.*\n.*partial_sum", plan
    )
    assert plan.count("FileScan") == 1


def test_sketches_of_hashes_are_merged_in_two_stages(spark, small_dir):
    plan = get_executed_plan(JOBS["approx_frequent_values"](spark, small_dir))
    assert re.search(
        r"Exchange .*lane.*\n.*partial_approx_top_k_accumulate\(hash", plan
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_approx_top_k_combine", plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_key_when_joined_to_its_own_aggregate(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    df = df.withColumn("text", md5(col("id").cast("string")))
    key_counts = df.groupBy("key").count().filter("count > 1")
    assert "skew=true" in get_executed_plan(
        join_group_columns(df, key_counts, ["key"], how)
    )


@pytest.mark.parametrize(
    "name",
    [
        "completed_lines_sensitivity",
        "engineer_repo_matrix",
        "recover_dates",
        "repo_monthly_growth",
        "revenue_by_repo",
        "sparse_slot_audit",
        "sum_by_map_key",
    ],
)
def test_codegen_method_size_is_within_jit_limit(
    spark, small_dir, settings, capsys, name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    JOBS[name](spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
