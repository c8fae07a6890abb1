"""Tests that each job with a reference SQL query returns exactly the same result as that query."""

import pytest

from tests.helpers import assert_tables_equal, run_sql
from ticketloom.plans import sql
from ticketloom.plans.catalog import JOBS

# Jobs whose plan changes when groups are too large for one task and tables too large to broadcast.
SIZE_DEPENDENT_JOBS = [
    "busiest_ticket_per_engineer",
    "clean_tickets_pooled",
    "effort_correlations",
    "engineer_answers_descending",
    "hours_outliers",
    "mean_hours_by_period",
    "measure_profile",
    "record_history",
    "repo_ownership",
    "stream_reopened_records",
    "top_engineers_per_initiative",
]


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_tables_equal(
        JOBS[name](spark, data_dir), run_sql(data_dir, sql.build_statement(name))
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_tables_equal(
        JOBS[name](spark, awkward_dir), run_sql(awkward_dir, sql.build_statement(name))
    )
