"""Pairwise comparison within buckets of any size, and labelling of the connected components.

Each bucket is hash-partitioned into blocks, and a task holds one block pair at a time (possibly a
block with itself). Comparisons emit one row per member, so individual pairs are never shuffled.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ticketloom.llm.corpus import store
from ticketloom.operators.components import with_component
from ticketloom.operators.joins import join_group_columns


def with_blocks(df: DataFrame, id_col: str, rows_per_block: int) -> DataFrame:
    """Split each `bucket` into `blocks` of about `rows_per_block` rows and add the `block` index.

    `id_col` must be unique within a bucket. Oversized buckets are materialized first, so Spark
    knows that table's size and, if it is small, broadcasts it instead of shuffling `df`.
    """
    block_counts = df.groupBy("bucket").agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    oversized = store(block_counts.filter("blocks > 1"), "crowded")
    joined = join_group_columns(df, oversized, ["bucket"], "left").fillna(1, ["blocks"])
    return joined.withColumn("block", assign_block(id_col, col("blocks")))


def assign_block(id_col: str, num_blocks: Column) -> Column:
    """Hash `id_col` to a deterministic, uniformly distributed index below `num_blocks`."""
    return pmod(xxhash64(id_col), num_blocks)


def compare_block_pairs(
    df: DataFrame,
    num_partner_blocks: Column,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each `block` of a `bucket` with the bucket's first `num_partner_blocks` blocks.

    `compare` receives the rows of both blocks; for a self-comparison, the same object twice.
    """

    def compare_pair(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = key
        if low == high:
            return compare(table, table)
        return compare(
            *(table.filter(pc.equal(table["block"], block)) for block in (low, high))
        )

    pair_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        df.withColumn("partner", explode(sequence(lit(0), num_partner_blocks - 1)))
        .withColumns(pair_cols)
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_pair, schema)
    )


def with_component_minimum(
    df: DataFrame, node_col: str, edges: DataFrame, **value_cols: str
) -> DataFrame:
    """Add the minimum of each value column per connected component, named by its keyword."""
    components = store(with_component(df, node_col, edges), "components")
    min_exprs = (F.min(column).alias(name) for name, column in value_cols.items())
    minima = components.groupBy("component").agg(*min_exprs)
    # Most components are singletons, so neither side is small enough to broadcast.
    return join_group_columns(components, minima.hint("merge"), ["component"]).drop(
        "component"
    )
