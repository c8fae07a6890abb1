"""Detect near-duplicate vectors by counting collisions in sorted one-dimensional projections.

Similar unit vectors are close in most random projections, dissimilar ones in few. Each projection
is sorted, and a vector collides with all others in a window centred on it. Exact cosine similarity
is computed only for pairs that reach a collision threshold calibrated to the target recall. See
Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015).

A window covers a fixed fraction of the vectors, so searching a whole group would be quadratic.
Vectors are therefore first hashed into cells by the signs of additional projections, using several
hash tables so that similar pairs are likely to share a cell. Projections are then sorted per cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    exists,
    greatest,
    lit,
    log2,
    md5,
    posexplode_outer,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from ticketloom.llm.batches import (
    to_list_array,
    to_padded_matrix,
    ranges,
    spanning_edges,
)
from ticketloom.llm.buckets import (
    compare_block_pairs,
    with_blocks,
    with_component_minimum,
)
from ticketloom.llm.corpus import is_finite_vector, store
from ticketloom.operators.joins import join_group_columns

_PAIR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class RandomProjections:
    """Projections tuned so hashing and counting each have false negatives <= `miss` at `cosine`."""

    cosine: float
    miss: float
    lines: int
    seed: int

    @property
    def window(self) -> float:
        """The distance of a pair at `cosine`: its standard deviation in a Gaussian projection."""
        return max(math.sqrt(2 - 2 * self.cosine), 1e-6)

    @property
    def least_collisions(self) -> int:
        """The highest collision threshold with a false negative rate <= `miss` at `cosine`."""
        n, p = self.lines, math.erf(math.sqrt(0.5))
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss, "right"))

    def cells(self, unit_vectors: np.ndarray, sign_bits: int) -> np.ndarray:
        """Hash each vector to `sign_bits` bits in enough tables to meet the `miss` rate."""
        miss_prob = 1 - (1 - math.acos(self.cosine) / math.pi) ** sign_bits
        num_tables = (
            math.ceil(math.log(self.miss) / math.log(miss_prob)) if miss_prob else 1
        )
        signs = self._project(unit_vectors, 0, num_tables * sign_bits).T > 0
        return signs.reshape(len(unit_vectors), num_tables, sign_bits) @ (
            1 << np.arange(sign_bits)
        )

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count the projections in which each target falls within each query's window."""
        counts = np.zeros(len(queries) * len(targets), np.uint16)
        row_offsets = np.arange(len(queries)) * len(targets)
        for query_proj, target_proj in zip(
            *(self._project(v, 1, self.lines) for v in (queries, targets))
        ):
            order = np.argsort(target_proj)
            starts = np.searchsorted(
                target_proj[order], query_proj - self.window, "left"
            )
            lengths = (
                np.searchsorted(target_proj[order], query_proj + self.window, "right")
                - starts
            )
            counts[
                np.repeat(row_offsets, lengths) + order[ranges(starts, lengths)]
            ] += 1
        return counts.reshape(len(queries), len(targets))

    def _project(
        self, unit_vectors: np.ndarray, stream_id: int, count: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id])
        return rng.standard_normal((count, unit_vectors.shape[1])) @ unit_vectors.T


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    recall: float = 0.999,
    num_projections: int = 24,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` per (`vec_id`, `embedding`, `label`) row.

    Rows match if their labels are equal and their double-precision cosine similarity is at least
    `cosine`. Pairs at the threshold are found with probability `recall`, more similar pairs with
    higher probability, and exact duplicates always. `component_id` is the smallest id in the
    connected component, and `kept` flags that row. Rows with a null label or a null, empty, zero or
    non-finite vector never match, nor do vectors of different lengths. Duplicate rows match each
    other.
    """
    is_valid = is_finite_vector(col("embedding")) & exists(
        "embedding", lambda x: x != 0
    )
    content_hash = unhex(md5(to_json(struct("label", "embedding"))))
    node = when(is_valid & col("label").isNotNull(), content_hash).alias("node")
    keyed_vectors = store(
        vectors.select("vec_id", "label", "embedding", node), "vectors"
    )
    row_count = F.count("*").alias("copies")
    nodes = (
        keyed_vectors.filter("node IS NOT NULL")
        .groupBy("node", "label", "embedding")
        .agg(row_count)
    )
    nodes = store(nodes, "distinct-vectors")

    projections = RandomProjections(cosine, (1 - recall) / 2, num_projections, seed)
    blocks = with_blocks(
        _assign_lsh_buckets(nodes, projections, cell_rows), "node", cell_rows
    )
    matches = compare_block_pairs(
        blocks,
        col("blocks"),
        lambda left, right: _find_block_edges(left, right, projections),
        "a binary, b binary, partners bigint",
    )
    matches = store(matches, "links")

    duplicate_counts = nodes.selectExpr("node", "copies - 1 AS partners")
    match_counts = duplicate_counts.union(matches.select("a", "partners"))
    degrees = match_counts.groupBy("node").agg(F.sum("partners").alias("n_links"))
    valid_rows = keyed_vectors.filter("node IS NOT NULL").select("vec_id", "node")
    edges = matches.select("a", "b").filter("a <> b").distinct()
    components = with_component_minimum(
        valid_rows, "node", edges, component_id="vec_id"
    )
    return (
        join_group_columns(components, degrees, ["node"])
        .select("vec_id", "n_links", "component_id")
        .union(
            keyed_vectors.filter("node IS NULL").selectExpr("vec_id", "0L", "vec_id")
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _assign_lsh_buckets(
    nodes: DataFrame, projections: RandomProjections, cell_rows: int
) -> DataFrame:
    """Return one row per vector and hash table, with its `bucket` and its `cells` in all tables.

    Each label uses enough sign bits for about `cell_rows` per cell; small labels are not split.
    """

    @arrow_udf("array<bigint>")
    def compute_cells(embeddings: pa.Array, sign_bits: pa.Array) -> pa.Array:
        group_keys = np.column_stack([embeddings.value_lengths(), sign_bits])
        row_indices, chunks = [], []
        for key in np.unique(group_keys, axis=0):
            row_indices.append(np.flatnonzero((group_keys == key).all(axis=1)))
            cell_ids = projections.cells(
                _units(embeddings.take(row_indices[-1])), key[1]
            )
            chunks.append(to_list_array(cell_ids.ravel(), np.full(*cell_ids.shape)))
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(row_indices)))

    num_bits = greatest(ceil(log2(col("count") / cell_rows)), lit(0)).alias("sign_bits")
    labels = (
        nodes.groupBy("label").count().filter("count > 1").select("label", num_bits)
    )
    bucket = struct("label", size("embedding").alias("length"), "dealing", "cell")
    return (
        join_group_columns(nodes, store(labels, "labels"), ["label"])
        .withColumn("cells", compute_cells("embedding", "sign_bits"))
        .select("*", posexplode_outer("cells").alias("dealing", "cell"))
        .select(
            "node", "embedding", "copies", "cells", "dealing", bucket.alias("bucket")
        )
    )


def _find_block_edges(
    left: pa.Table, right: pa.Table, projections: RandomProjections
) -> pa.Table:
    """Return each matched node `a`, its component root `b` and its match count `partners`."""
    queries = _units(left["embedding"])
    targets = _units(right["embedding"])
    is_candidate = (
        projections.collisions(queries, targets) >= projections.least_collisions
    )
    if left is right:
        is_candidate = np.triu(is_candidate, 1)
    # Count each pair only in the first hash table where it shares a cell.
    prior_tables = slice(left["dealing"][0].as_py())
    for left_cells, right_cells in zip(
        to_padded_matrix(left["cells"]).T[prior_tables],
        to_padded_matrix(right["cells"]).T[prior_tables],
    ):
        is_candidate &= left_cells[:, None] != right_cells
    a, b = np.nonzero(is_candidate)
    is_match = (
        np.concatenate([np.zeros(0), *_cosine_similarities(queries, targets, a, b)])
        >= projections.cosine
    )

    combined = left if left is right else pa.concat_tables([left, right])
    a = a[is_match]
    b = b[is_match] + len(combined) - len(right)
    row_counts = combined["copies"].to_numpy()
    match_counts = np.zeros(len(combined), np.int64)
    np.add.at(match_counts, a, row_counts[b])
    np.add.at(match_counts, b, row_counts[a])
    forest = spanning_edges(a, b)
    edge_cols = {
        endpoint: combined["node"].take(indices) for endpoint, indices in forest.items()
    }
    return pa.table(edge_cols | {"partners": match_counts[forest["a"]]})


def _cosine_similarities(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> Iterator[np.ndarray]:
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        yield np.einsum(
            "ij,ij->i", left[left_indices[batch]], right[right_indices[batch]]
        )


def _units(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_padded_matrix(embeddings).astype(np.float64)
    # Scale first to avoid overflow and underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
