"""Exact order statistics, computed from value counts to avoid extra work for duplicate values."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ordered import apply_over_ordered_groups
from ticketloom.workspace import materialize


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts with one row per group and distinct non-null value.

    `count` is the value's frequency, `before` is the number of rows with a smaller value, and
    `total` is the group's non-null count.
    """
    counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return apply_over_ordered_groups(
        materialize(counts, "value-counts"),
        group_cols,
        [value_col],
        lambda counts_df, window_ops: window_ops.with_totals(counts_df, col("count")),
    )


def lower_median(value_col: str) -> Column:
    """Aggregate `cumulative_counts` to the median, using the lower middle value for even counts."""
    return _value_at(value_col, expr("(total + 1) DIV 2"))


def upper_median(value_col: str) -> Column:
    """Aggregate `cumulative_counts` to the median, using the upper middle value for even counts."""
    return _value_at(value_col, expr("total DIV 2 + 1"))


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(when(col("before") < position, col(value_col)))


def summarize(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute count, negative count, min, max, mean, exact median and sample stddev per group."""
    counts = cumulative_counts(df, group_cols, value_col)
    value, count = col(value_col), col("count")
    means = counts.groupBy(*group_cols).agg(
        (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    sum_squared_deviations = F.sum(F.pow(value - col("mean"), 2) * count)
    return (
        join_group_columns(counts, means, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(count).alias("n"),
            F.sum(when(value < 0, count).otherwise(0)).alias("negatives"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.max("mean").alias("mean"),
            (lower_median(value_col) / 2 + upper_median(value_col) / 2).alias("median"),
            sqrt(try_divide(sum_squared_deviations, F.sum(count) - 1)).alias("stddev"),
        )
    )


def spearman_correlation(df: DataFrame) -> DataFrame:
    """Compute the exact Spearman correlation of each column pair, ignoring incomplete rows.

    Tied values get their average rank. The correlation is null if a column is constant.
    """
    measures = sorted(df.columns)
    numeric_df = df.select([col(name).cast("double") for name in measures])
    complete_df = materialize(numeric_df, "measures").dropna()

    # Centring the ranks on zero reduces each correlation to sums of products.
    centred_rank = col("before") + (col("count") - col("total")) / 2
    counts = cumulative_counts(
        complete_df.unpivot([], None, "measure", "value"), ["measure"], "value"
    )
    ranks = materialize(
        counts.select("measure", "value", centred_rank.alias("rank")), "ranks"
    )
    ranked_df = complete_df
    for name in measures:
        rank_lookup = ranks.filter(col("measure") == name).select(
            col("value").alias(name), "rank"
        )
        ranked_df = (
            join_group_columns(ranked_df, rank_lookup, [name])
            .drop(name)
            .withColumnRenamed("rank", name)
        )

    product_sums = ranked_df.agg(
        F.count("*").alias("records"),
        *(
            F.sum(col(a) * col(b)).alias(f"{a} by {b}")
            for a, b in combinations_with_replacement(measures, 2)
        ),
    )

    def build_correlation(a: str, b: str) -> Column:
        denominator = sqrt(col(f"{a} by {a}") * col(f"{b} by {b}"))
        return struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            "records",
            try_divide(col(f"{a} by {b}"), denominator).alias("correlation"),
        )

    return product_sums.select(
        inline(array(*(build_correlation(*pair) for pair in combinations(measures, 2))))
    )
