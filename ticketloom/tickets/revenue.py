"""New revenue metrics by initiative, engineer, year and repo, and per hour worked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    grouping,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from ticketloom.functions.scalars import is_finite
from ticketloom.operators import filters
from ticketloom.operators.nested import flatten_structs, explode_repo_entries
from ticketloom.operators.ranking import top_ranks_per_group
from ticketloom.workspace import materialize


def explode_kpis(tickets: DataFrame) -> DataFrame:
    """Explode KPI arrays into a child table, keeping positions so each array can be rebuilt."""
    parent_cols = ("jira_ticket_id", "date", "engineer")
    return flatten_structs(tickets, "kpis", "record_id", *parent_cols).select(
        "record_id", "position", *parent_cols, "initiative", "new_revenue"
    )


def top_engineers(tickets: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each initiative's top engineers by revenue rounded to cents, including ties."""
    kpis = flatten_structs(filters.not_null(tickets, "engineer"), "kpis", "engineer")
    totals = (
        filters.not_null(kpis, "initiative")
        .filter(is_finite("new_revenue"))
        .groupBy("initiative", "engineer")
        .agg(F.round(F.sum("new_revenue"), 2).alias("total_revenue"))
    )
    return top_ranks_per_group(
        totals, ["initiative"], "total_revenue", max_rank, "revenue_rank"
    )


def revenue_cube(tickets: DataFrame) -> DataFrame:
    """Aggregate revenue by engineer, initiative and year, with all subtotals.

    The `all_*` flags distinguish subtotals from null dimension values. Subtotals are computed from
    the finest-grain totals, where even a heavily skewed engineer has one row per initiative and
    year. Repartitioning by engineer lets a single task compute that engineer's subtotals; a cube
    would shuffle the rows once per grouping set.
    """
    dimensions = ("engineer", "initiative", "year")
    subtotal_flags = {name: f"all_{name}s" for name in ("initiative", "year")}
    agg_exprs = [F.sum(name).alias(name) for name in ("elements", "total_revenue")]
    base_totals = materialize(
        flatten_structs(
            tickets.withColumn("year", year("date")), "kpis", "engineer", "year"
        )
        .groupBy(*dimensions)
        .agg(count("*").alias("elements"), F.sum("new_revenue").alias("total_revenue")),
        "revenue-totals",
    )

    # An explicit count stops AQE from coalescing partitions by their size before the 4x explode.
    num_partitions = int(tickets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded = base_totals.repartition(num_partitions, "engineer").withColumn(
        "all_engineers", lit(False)
    )
    for name, flag in subtotal_flags.items():
        expanded = expanded.withColumn(flag, explode(lit([False, True])))
        expanded = expanded.withColumn(name, when(~col(flag), col(name)))
    engineer_totals = expanded.groupBy(
        *dimensions, "all_engineers", *subtotal_flags.values()
    ).agg(*agg_exprs)

    overall_totals = base_totals.cube("initiative", "year").agg(
        lit(True).alias("all_engineers"),
        *((grouping(name) == 1).alias(flag) for name, flag in subtotal_flags.items()),
        *agg_exprs,
    )
    return engineer_totals.unionByName(overall_totals, allowMissingColumns=True)


def revenue_by_repo(tickets: DataFrame) -> DataFrame:
    """Allocate each ticket's revenue to repos pro rata by lines, or to a null repo if it has none.

    Both sides are pre-aggregated by ticket before the join, so a ticket contributes at most one
    row per repo and initiative regardless of its record count.
    """
    # Treat each record with a null ticket ID as a separate ticket.
    ticket_keys = {
        "ticket": coalesce("jira_ticket_id", "record_id"),
        "alone": col("jira_ticket_id").isNull(),
    }
    keyed_records = tickets.withColumns(ticket_keys)
    repo_shares = (
        explode_repo_entries(keyed_records, *ticket_keys)
        .groupBy(*ticket_keys, "repo")
        .agg(F.sum("lines").alias("lines"))
        .withColumn(
            "share",
            col("lines") / F.sum("lines").over(Window.partitionBy(*ticket_keys)),
        )
    )
    return (
        flatten_structs(keyed_records, "kpis", *ticket_keys)
        .filter(is_finite("new_revenue"))
        .groupBy(*ticket_keys, "initiative")
        .agg(F.sum("new_revenue").alias("revenue"))
        .join(repo_shares, list(ticket_keys), "left")
        .groupBy("repo", "initiative")
        .agg(F.sum(col("revenue") * coalesce("share", lit(1.0))).alias("revenue"))
    )


def revenue_per_hour(tickets: DataFrame) -> DataFrame:
    """Compute each initiative's revenue per hour, splitting a record's hours evenly among them."""
    null_double = lit(None).cast("double")

    def build_allocation(
        initiative: Column, hours: Column = null_double, revenue: Column = null_double
    ) -> Column:
        fields = {"initiative": initiative, "hours": hours, "revenue": revenue}
        return struct(*(value.alias(name) for name, value in fields.items()))

    allocations = concat(
        transform(
            "named", lambda initiative: build_allocation(initiative, hours=col("share"))
        ),
        transform(
            "kpis",
            lambda kpi: build_allocation(kpi.initiative, revenue=kpi.new_revenue),
        ),
    )
    return (
        tickets.filter((array_size("kpis") > 0) & is_finite("num_hours"))
        .withColumn("named", array_distinct("kpis.initiative"))
        .withColumn("share", col("num_hours").cast("double") / array_size("named"))
        .select(inline(allocations))
        .groupBy("initiative")
        .agg(
            count("hours").alias("records"),
            F.sum("hours").alias("hours"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_hour", try_divide("revenue", "hours"))
    )
