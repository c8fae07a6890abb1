"""Tests for the revenue cube's subtotals and shuffle volume. All records are synthetic."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, inline, year

from tests.helpers import assert_tables_equal, get_shuffle_row_counts
from ticketloom.tickets.cleaning import clean_scalars
from ticketloom.tickets.revenue import revenue_cube


def make_kpi(initiative, revenue):
    return {"initiative": initiative, "new_revenue": revenue}


def records(engineers, dates, kpi_lists):
    fields = ("engineer", "date", "kpis")
    return [
        dict(zip(fields, values)) for values in product(engineers, dates, kpi_lists)
    ]


def test_subtotals_match_builtin_cube(raw):
    kpi_lists = [
        None,
        [],
        [None],
        [make_kpi("x", 1.5), make_kpi("x", -4.0), make_kpi(None, 2.0)],
        [make_kpi("X", None)],
    ]
    input_rows = records(
        ["ann", "ANN", "", None], ["2023-01-05", "2024", "never", None], kpi_lists
    )
    input_rows += records(
        ["bob"],
        ["2022"],
        [[make_kpi("y", float("nan"))], [make_kpi("z", float("inf"))]],
    )
    tickets = clean_scalars(raw(*input_rows))
    tickets = tickets.union(tickets.filter("record_id % 3 = 0"))

    dimensions = ("engineer", "initiative", "year")
    exploded_kpis = tickets.select(
        "engineer", year("date").alias("year"), inline("kpis")
    )
    expected = exploded_kpis.cube(*dimensions).agg(
        *((grouping(name) == 1).alias(f"all_{name}s") for name in dimensions),
        count("*").alias("elements"),
        F.sum("new_revenue").alias("total_revenue"),
    )
    assert_tables_equal(revenue_cube(tickets), expected)


def test_cube_has_no_grand_total_without_kpis(raw):
    assert revenue_cube(
        clean_scalars(raw(*records(["ann", None], ["2023"], [None, []])))
    ).isEmpty()


def test_shuffles_one_row_per_group_regardless_of_group_size(raw):
    engineers = [*"abcdefghij", None] + ["bot"] * 50
    input_rows = records(
        engineers, ["2023", "2024"], [[make_kpi(name, 1.0) for name in "xyz"]]
    )
    cube = revenue_cube(clean_scalars(raw(*input_rows)))
    assert max(get_shuffle_row_counts(cube)) == len(set(engineers)) * 2 * 3
