"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m
segments. Each distinct fingerprint therefore probes a segment index with the small Hamming ball
around each of its segments, then verifies the full distance to each candidate. There are no false
negatives. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012).
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    shiftrightunsigned,
    size,
)
from xxhash import xxh64_intdigest

from ticketloom.llm.batches import spanning_edges
from ticketloom.llm.buckets import with_blocks, with_component_minimum
from ticketloom.llm.corpus import document_key, fetch_rows, store
from ticketloom.operators.components import with_component

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, its 64-bit `fingerprint` and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the connected component formed by linking fingerprints
    within `max_distance` bits. Null and blank texts have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. A null id can connect documents but never labels a component.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    edges = find_hamming_edges(fingerprints, max_distance)
    clustered = with_component_minimum(
        fingerprints, "fingerprint", edges, component_id="doc.id"
    )
    return clustered.select(
        col("doc.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicates` component, preserving all columns.

    Keeps a single copy of the row with the smallest id, with nulls sorting first.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clustered = with_component(
        fingerprints, "fingerprint", find_hamming_edges(fingerprints, max_distance)
    )
    representatives = store(
        clustered.groupBy("component").agg(F.min("doc").alias("doc")), "kept"
    )
    return fetch_rows(representatives, docs, document_key(), fingerprints).select(
        "row.*"
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and a text shorter than a shingle is treated as one shingle.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(data, shingle_words) for data in texts.to_pylist()],
            pa.int64(),
        )

    return fingerprints(coalesce(text, lit("")).cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    page_rows: int = 256,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all `fingerprint` values within `max_distance` bits.

    Two 32-bit segments keep random collisions rare up to tens of billions of fingerprints. The
    index is split into pages of about `page_rows` rows to spread hot segment values across tasks,
    and each task reduces its matches to a spanning forest before they are shuffled.
    """
    if num_segments not in (2, 4, 8):
        raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
    width = 64 // num_segments
    segment_keys = [
        shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
        + (i << width)
        for i in range(num_segments)
    ]
    distinct = fingerprints.select("fingerprint").distinct()
    entries = distinct.select(
        "fingerprint", explode(array(*segment_keys)).alias("bucket")
    )
    pages = (
        with_blocks(entries, "fingerprint", page_rows)
        .groupBy("bucket", "block")
        .agg(collect_list("fingerprint").alias("page"))
        .select(col("bucket").alias("probe"), "page")
    )
    # Hamming distance is symmetric, so only the larger of two segments needs to probe the other.
    probes = (
        entries.withColumn(
            "flips",
            explode(lit(_hamming_ball_masks(width, max_distance // num_segments))),
        )
        .withColumn("probe", col("bucket").bitwiseXOR(col("flips")))
        .filter("probe <= bucket")
    )

    def is_neighbor(other: Column) -> Column:
        return bit_count(other.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    neighbors = F.filter("page", is_neighbor).alias("near")
    # Spark's size estimates ignore `explode`, so it would underestimate both sides and build a
    # broadcast table on the driver. A sort-merge join can spill and split skewed partitions.
    matches = probes.join(pages.hint("merge"), "probe").select("fingerprint", neighbors)
    edges = matches.filter(size("near") > 0).mapInArrow(
        _spanning_forest, "a bigint, b bigint"
    )
    # A retry may produce a different forest, so store each task's edges in full without a shuffle.
    return store(edges.filter("a <> b"), "links")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    return store(docs.select(document_key(), fingerprint_col), "fingerprints")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bit_sets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbors = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        yield pa.record_batch(spanning_edges(sources, neighbors.flatten().to_numpy()))
