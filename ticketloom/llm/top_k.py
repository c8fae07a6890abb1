"""Exact top-k search by integer inner product over a forest of M-trees.

Vectors are hash-partitioned into shards by id, so identical vectors cannot cause skew, and each
shard is indexed as one tree (see `mtree`). The index is a plain table with one row per entry. Each
query block is run against every tree, and the per-tree results are merged.

Shards are searched in batches, using each query's current k-th best score as a lower bound for the
next batch. Because shards are random samples, a batch that grows the searched data by a factor of
g yields about (g - 1) * k candidates per query regardless of its size, rather than k per tree.
"""

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    format_string,
    lit,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.llm.batches import to_list_array, to_padded_matrix, slice_by_size
from ticketloom.llm.buckets import assign_block
from ticketloom.llm.corpus import is_finite_vector, store
from ticketloom.llm.mtree import NO_SCORE, SCORE_LIMIT, MTree, TopKSearch
from ticketloom.operators.joins import join_group_columns

_COMPONENT_LIMIT = 2.0**63
# About 32 MB per cogroup side per task. Larger tiles would reduce replication of the other side.
_TILE_VALUES = 1 << 22
_MAX_QUEUED_PAGES = 1 << 21
_SHARD_BATCH_GROWTH = 8
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component to `floor(x * scale)`.

    Rows with a null id, a null vector or a non-finite component are dropped. A quantized component
    that overflows 64 bits raises an error that includes the vector id.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        in_range = (scaled >= -_COMPONENT_LIMIT) & (scaled < _COMPONENT_LIMIT)
        message = format_string(
            "a component of vector %s does not fit 64 bits", "vec_id"
        )
        return when(in_range, floor(scaled)).otherwise(raise_error(message))

    is_valid = is_finite_vector(col("embedding"))
    # Guard the transform: a downstream predicate on `vector` may be evaluated before the filter.
    vector = when(is_valid, transform("embedding", quantize_component))
    return vectors.where(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index: the materialized tree `entries` and the number of `shards`."""

    entries: DataFrame
    shards: int

    def search(
        self, queries: DataFrame, k: int, block_values: int = _TILE_VALUES
    ) -> DataFrame:
        """Return up to `k` top-scoring matches per query: `query_id`, `rank`, `vec_id`, `score`.

        `queries` has `vec_id` and `vector` and is split into blocks of about `block_values` values.
        Rows with the query's own id are excluded, and ties go to the smaller id. Shorter vectors
        are zero-padded. Queries with the same id share one ranking, and exact duplicates count
        once. A top-k score that overflows 64 bits (see `SCORE_LIMIT`) raises an error; scores
        outside the top k may have any magnitude.
        """
        queries = store(queries.select("vec_id", "vector").distinct(), "queries")
        num_blocks = math.ceil(_count_values(queries) / block_values)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        first_batch, *other_batches = _batch_shards(
            self.shards, math.ceil(parallelism / num_blocks)
        )
        unbounded = queries.withColumn("to_beat", lit(NO_SCORE))
        top_k = _select_top_k(self.candidates(unbounded, first_batch, num_blocks, k), k)
        for shard_batch in other_batches:
            top_k = store(top_k, "best")
            # Subtract 1 because a candidate tied with the k-th score can still win on id.
            bounds = top_k.where(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score - 1 AS to_beat"
            )
            threshold = coalesce("to_beat", lit(NO_SCORE))
            bounded = join_group_columns(
                queries, bounds, ["vec_id"], "left"
            ).withColumn("to_beat", threshold)
            candidates = self.candidates(bounded, shard_batch, num_blocks, k)
            top_k = _select_top_k(top_k.drop("rank").unionByName(candidates), k)
        in_range = F.abs("score") < SCORE_LIMIT
        message = format_string(
            "the score of %s and %s overflows 64 bits", "query_id", "vec_id"
        )
        score = when(in_range, col("score")).otherwise(raise_error(message))
        return top_k.withColumn("score", score)

    def candidates(
        self, queries: DataFrame, shards: range, num_blocks: int, k: int
    ) -> DataFrame:
        """Return each query's top `k` matches per shard with a score above its `to_beat`."""

        def search_tile(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(entries) or not len(query_block):
                return _RESULT_SCHEMA.empty_table()
            ids = query_block["vec_id"].to_numpy()
            thresholds = query_block["to_beat"].to_numpy()
            vectors = to_padded_matrix(
                query_block["vector"], _vector_dimension(entries)
            )
            tree = _read_tree(entries, vectors.shape[1])
            slices = slice_by_size(
                np.full(len(ids), tree.page[-1] + 1), _MAX_QUEUED_PAGES
            )
            return pa.concat_tables(
                pa.table(TopKSearch(tree, ids[s], vectors[s], k, thresholds[s]).run())
                for s in slices
            )

        trees = self.entries.where(col("shard").between(shards[0], shards[-1]))
        trees = trees.withColumn("block", _explode_range(range(num_blocks)))
        shard_queries = queries.withColumn("shard", _explode_range(shards))
        shard_queries = shard_queries.withColumn(
            "block", assign_block("vec_id", lit(num_blocks))
        )
        tiles = trees.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        return tiles.applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))


def build_index(
    vectors: DataFrame, shard_values: int = _TILE_VALUES, page_size: int = 128
) -> VectorIndex:
    """Build an index over the distinct rows of `vec_id` and integer `vector`.

    Each shard holds about `shard_values` values, or fewer if needed to use all cores. Every entry
    has a `shard`, `page` and `parent_distance`; routing entries also have a `child` page and a
    `radius`.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        tree = MTree.load(
            shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"]), page_size
        )
        count, dim = tree.vector.shape
        entries = vars(tree) | {
            "vector": to_list_array(tree.vector.ravel(), np.full(count, dim))
        }
        return pa.table({"shard": pa.repeat(shard["shard"][0], count), **entries})

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(_count_values(vectors) / shard_values))
    sharded = vectors.select(
        "vec_id", "vector", assign_block("vec_id", lit(num_shards)).alias("shard")
    )
    by_shard = sharded.distinct().groupBy("shard")
    entries = by_shard.applyInArrow(
        build_tree,
        "shard bigint, page bigint, child bigint, radius double, parent_distance double, "
        "vec_id bigint, vector array<bigint>",
    )
    return VectorIndex(store(entries, "trees"), num_shards)


def _batch_shards(num_shards: int, initial_size: int) -> list[range]:
    """Split shards into growing ranges, starting with the `initial_size` that uses all cores."""
    batches = [range(min(initial_size, num_shards))]
    while (start := batches[-1].stop) < num_shards:
        batches.append(range(start, min(start * _SHARD_BATCH_GROWTH, num_shards)))
    return batches


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )


def _read_tree(entries: pa.Table, dim: int) -> MTree:
    entries = entries.sort_by("page")
    scalar_cols = {
        f.name: entries[f.name].to_numpy() for f in fields(MTree) if f.name != "vector"
    }
    return MTree(**scalar_cols, vector=to_padded_matrix(entries["vector"], dim))


def _vector_dimension(entries: pa.Table) -> int:
    return len(entries["vector"][0])


def _count_values(vectors: DataFrame) -> int:
    """Return the total number of vector components and ids, with a minimum of 1."""
    return vectors.agg(F.sum(size("vector") + 1)).first()[0] or 1


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("bigint"), lit(values[-1])))
