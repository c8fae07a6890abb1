"""Connected components and edge generation without enumerating all pairs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    lower,
    sequence,
    sha2,
    size,
    when,
    xxhash64,
)

from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ordered import get_rows_per_task
from ticketloom.workspace import materialize

_MAX_UNHASHED_KEY_LENGTH = 64


def edges_by_shared_key(df: DataFrame, by: Sequence[str], node_col: str) -> DataFrame:
    """Return edges (`a`, `b`) that connect all nodes sharing a key.

    Each node is linked only to its key's smallest node, which takes O(n) edges instead of O(n^2).
    """
    hubs = (
        df.groupBy(*by)
        .agg(F.min(node_col).alias("b"), F.count("*").alias("_nodes"))
        .filter(col("_nodes") > 1)
    )
    return (
        join_group_columns(df, hubs, by)
        .select(col(node_col).alias("a"), "b")
        .filter("a <> b")
        .distinct()
    )


def edges_within_one_edit(names: DataFrame, column: str) -> DataFrame:
    """Return edges that connect all names within a case-insensitive edit distance of 1.

    Each name gets a key for every possible substitution or insertion: the position, and the text
    without the character at that position. Two names share a key if and only if they are equal or
    differ by one edit at that position, so no candidate verification is needed.
    """
    # The exploded keys are far larger than the names, so don't size partitions from the input.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positions = (
        names.repartition(num_partitions, column)
        .select(column, lower(column).alias("_text"))
        .withColumn("_step", explode(sequence(lit(0), 2 * length("_text"))))
    )
    # Even steps are the gaps between characters, odd steps the characters themselves.
    remainder = expr(
        "concat(left(_text, int(_step DIV 2)), substr(_text, int((_step + 3) DIV 2)))"
    )
    compact_key = when(
        length(remainder) < _MAX_UNHASHED_KEY_LENGTH, remainder
    ).otherwise(sha2(remainder, 256))
    keys = positions.select(
        column, expr("_step DIV 2 AS _place"), compact_key.alias("_rest")
    )
    # Names sharing a key differ in one character, so the alphabet size bounds the window size.
    hub = F.min(column).over(Window.partitionBy("_rest", "_place"))
    return keys.select(col(column).alias("a"), hub.alias("b")).filter("a <> b")


def with_component(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column holding the representative node of each connected component.

    Each iteration finds the components of bounded edge chunks within tasks and contracts each one
    to a random root. Nodes assigned multiple roots link those roots for the next iteration. The
    graph shrinks by a constant factor per iteration in expectation, regardless of its diameter.
    """
    mappings = []
    for seed in count():
        roots = _find_local_roots(edges, seed)
        mappings.append(roots.select("node", array_min("roots").alias("component")))
        edges = (
            roots.filter(size("roots") > 1)
            .select(array_min("roots").alias("a"), "roots")
            .select("a", explode("roots").alias("b"))
            .filter("a <> b")
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _remap_components(mappings.pop(), final_mapping)
    return _remap_components(nodes.withColumn("component", col(column)), final_mapping)


def _remap_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("node").alias("component"), col("component").alias("_moved")
    )
    return (
        join_group_columns(df, lookup, ["component"], "left")
        .withColumn("component", coalesce("_moved", "component"))
        .drop("_moved")
    )


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `roots` of each `node`, at most one per chunk containing any of its edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    # Rebalancing co-locates a node's edges but splits high-degree nodes across tasks.
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    # Sort so that a retried task builds the same chunks and is consistent with the first attempt.
    symmetric_edges = symmetric_edges.sortWithinPartitions("a", "b")
    # The node with the smallest hash becomes the root, so overlapping chunks tend to agree.
    hash_cols = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    local_roots = symmetric_edges.withColumns(hash_cols).mapInArrow(
        _make_chunk_solver(get_rows_per_task(edges.sparkSession)),
        f"node {node_type}, root {node_type}",
    )
    return materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots")), "roots"
    )


def _make_chunk_solver(chunk_rows: int) -> Callable:
    """Build the partition function as a closure so executors need not import this package."""

    def solve_chunk(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([edges["a_lot"], edges["b_lot"]])
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)

        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        return pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_rows:
                yield solve_chunk(pa.Table.from_batches(chunk))
                chunk, num_rows = [], 0
        if num_rows:
            yield solve_chunk(pa.Table.from_batches(chunk))

    return solve_partition
