"""Approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With a million scan tasks, each of the two merge stages handles about 1,000 sketches per task.
_MERGE_BUCKETS = 1024


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: str) -> Column:
    """Merge sketches and estimate the number of distinct values in their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def approximate_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the quantile `estimate` and exact non-null count `n` per group and `percent`."""
    estimates = percentile_approx(
        value_col, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*group_cols)
        .agg(count(value_col).alias("n"), estimates.alias("estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select(*group_cols, "n", inline(arrays_zip("percent", "estimate")))
        .select(*group_cols, "percent", "n", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Find values making up at least 1 / `inverse_support` of each string column's non-null cells.

    The first pass sketches value hashes, so sketch size is independent of value length, and merges
    the sketches in two stages. This yields a bounded candidate set that includes every frequent
    value. The second pass counts only those candidates, so `records` is exact.
    """
    values_df = (
        df.select(*columns).unpivot([], None, "column_name", "raw_value").dropna()
    )
    values_df = values_df.withColumn("hash", xxhash64("raw_value"))
    # The sketch's count error is at most 3.5 / max_items_tracked of the total value count.
    max_items_tracked = 16 * inverse_support
    top_k = 2 * inverse_support
    candidates = (
        values_df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(hash, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("column_values"),
        )
        .withColumn(
            "hash", explode_outer(expr(f"approx_top_k_estimate(sketch, {top_k}).item"))
        )
        .drop("sketch")
    )
    return (
        values_df.join(broadcast(candidates), ["column_name", "hash"])
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("records"), F.max("column_values").alias("column_values"))
        .filter(col("records") * inverse_support >= col("column_values"))
    )
