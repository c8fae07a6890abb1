"""Remove exact and near-duplicate paragraphs using MinHash locality-sensitive hashing (LSH).

Paragraphs whose signatures match in a band share a bucket. Each bucket member is verified by exact
Jaccard similarity against the pivot, the bucket's most frequent paragraph. This resolves a group of
near-duplicates of any size in linear time. Members that do not match the pivot are then compared
with all other members block by block, so every candidate pair that could merge two clusters is
checked. The first occurrence in each connected component is kept.

Text pasted into the middle of a paragraph barely changes that paragraph's signature. Each text is
therefore also split into passages by content-defined chunking. Passages are matched exactly and
extended to the full duplicate span (see `passages`). A text too short for a passage is banded as a
whole instead, and every text is also matched with its exact duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from ticketloom.llm.batches import MEGABYTE, spanning_edges, rebatch_by_text_size
from ticketloom.llm.buckets import assign_block, compare_block_pairs
from ticketloom.llm.corpus import (
    to_keyed_rows,
    document_key,
    fetch_excerpts,
    merge_spans,
    place,
    replace_spans,
    store,
)
from ticketloom.llm.passages import (
    find_margins,
    find_duplicate_margins,
    find_duplicate_passages,
)
from ticketloom.llm.shingles import Banding, ShingleBatch
from ticketloom.operators.components import with_component
from ticketloom.operators.joins import join_group_columns

_SHINGLE_BATCH_SIZE = 4096


def find_duplicate_spans(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 26,
    recall: float = 0.99,
    max_hashes: int = 40,
    block_rows: int = 512,
    paragraph_words: int = 13,
) -> DataFrame:
    """Return duplicate spans: `doc`, UTF-8 byte offsets `start` and `end`, and the kept `original`.

    A paragraph is a line, or a run of shorter lines, with at least `paragraph_words` words. A text
    that lacks paragraphs or passages also counts as one, regardless of length. Shorter fragments
    within a text can repeat by chance, so they are removed only as part of a longer duplicate. A
    later copy of an entire text is always removed in full.

    A paragraph is a duplicate if it is transitively linked to an earlier one by pairs that meet the
    `similarity` threshold. Paragraphs are ordered by `doc_id` (nulls first), then position. Pairs
    at the threshold are found with probability `recall`, and more similar pairs almost always.

    A passage has `min_words` words. An exact duplicate of at least `2 * min_words - 1` words is
    always detected, at any position, and extended in both directions while it matches the original.
    Spans may overlap. Null and blank texts have no duplicates. Rows with the same ID and text count
    as one document. Shingles, paragraphs and passages are identified by 64-bit hashes.
    """
    if min(paragraph_words, min_words) < shingle_words:
        raise ValueError("a paragraph or passage must hold at least one shingle")
    banding = Banding.tuned(similarity, recall, max_hashes)
    units = store(
        _units(docs, shingle_words, paragraph_words, min_words, banding), "units"
    )
    paragraphs = units.filter("buckets IS NOT NULL").drop("lead", "trail")
    collisions = store(_find_bucket_collisions(paragraphs), "collisions")
    passage_dups = store(
        find_duplicate_passages(units.filter("buckets IS NULL").drop("buckets")),
        "pasted",
    )
    margins = store(find_margins(passage_dups), "margins")

    # Fetch the text for both exact checks in one scan. Margin excerpts have a null digest.
    excerpt_spans = _first_occurrences(paragraphs, collisions).unionByName(
        margins.selectExpr("stack(2, own, twin) AS place"), allowMissingColumns=True
    )
    excerpts = store(fetch_excerpts(excerpt_spans, docs), "excerpts")
    shingle_sets = store(
        _shingle_sets(excerpts.filter("digest IS NOT NULL"), shingle_words), "shingles"
    )
    edges = _find_verified_edges(collisions, shingle_sets, similarity, block_rows)
    return (
        _find_cluster_duplicates(paragraphs, edges)
        .union(
            passage_dups.select(
                "doc", "start", "end", col("original").dropFields("lead", "trail")
            )
        )
        .union(find_duplicate_margins(margins, excerpts.filter("digest IS NULL")))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from `text` and list them in `removed`, keeping all rows and columns.

    An existing `removed` column is replaced. Texts without spans, including nulls, are unchanged.
    """
    merged = store(merge_spans(spans), "removals")
    text = replace_spans(col("row.text"), col("spans"), "")
    row = (
        col("row")
        .withField("text", text)
        .withField("removed", coalesce("spans", array()))
    )
    joined = join_group_columns(
        to_keyed_rows(docs, document_key()), merged, ["doc"], "left"
    )
    return joined.select(row.alias("row")).select("row.*")


def _units(
    docs: DataFrame,
    shingle_words: int,
    paragraph_words: int,
    passage_words: int,
    banding: Banding,
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, MEGABYTE):
            shingles = ShingleBatch(batch["text"].to_pylist(), shingle_words)
            paragraphs = shingles.paragraphs(
                paragraph_words, banding, 2 * passage_words - 1
            )
            for units in (paragraphs, shingles.passages(passage_words)):
                yield pa.record_batch(
                    {"doc": batch["doc"].take(units.pop("row")), **units}
                )

    texts = docs.filter("text IS NOT NULL").select(
        document_key(), col("text").cast("binary")
    )
    return texts.mapInArrow(
        split_texts,
        "doc struct<id: bigint, content: bigint>, start int, end int, lead int, trail int, "
        "digest bigint, buckets array<bigint>",
    )


def _find_bucket_collisions(paragraphs: DataFrame) -> DataFrame:
    """Count the `copies` of each `digest` in every `bucket` with more than one distinct digest."""
    banded = paragraphs.select("digest", explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        (F.min("digest") < F.max("digest")).alias("mixed")
    )
    colliding = join_group_columns(
        banded, buckets.filter("mixed"), ["bucket"], "left_semi"
    )
    return colliding.groupBy("bucket", "digest").agg(count("*").alias("copies"))


def _first_occurrences(paragraphs: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the location (`place`) of the first occurrence of each colliding `digest`."""
    colliding = join_group_columns(
        paragraphs, collisions.select("digest").distinct(), ["digest"], "left_semi"
    )
    return colliding.groupBy("digest").agg(
        F.min(place("doc", "start", "end")).alias("place")
    )


def _shingle_sets(excerpts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct `shingles` in the `text` of each `digest`."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, MEGABYTE):
            shingle_sets = ShingleBatch(batch["text"].to_pylist(), shingle_words).sets()
            yield pa.record_batch({"digest": batch["digest"], "shingles": shingle_sets})

    return (
        excerpts.select("digest", "text")
        .mapInArrow(extract_shingles, "digest bigint, shingles array<bigint>")
        .withColumn("shingles", array_distinct("shingles"))
    )


def _find_cluster_duplicates(paragraphs: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster equal or linked paragraphs and return all but the first, which is the `original`."""
    # Cluster only paragraphs with an exact duplicate or an edge, a small fraction of the corpus.
    endpoints = edges.selectExpr("stack(2, a, b) AS digest")
    counts = paragraphs.select("digest").union(endpoints).groupBy("digest").count()
    matched = join_group_columns(
        paragraphs.drop("buckets"), counts.filter("count > 1"), ["digest"], "left_semi"
    )
    clustered = store(with_component(matched, "digest", edges), "clusters")
    # A whole text may be similar to one of its own lines; neither is a duplicate of the other.
    first_occurrence = min_by(
        place("doc", "start", "end"), struct("doc", "end", "start")
    )
    originals = clustered.groupBy("component").agg(first_occurrence.alias("original"))
    return (
        join_group_columns(clustered, originals, ["component"])
        .filter("doc <> original.doc OR start >= original.end")
        .select("doc", "start", "end", "original")
    )


def _find_verified_edges(
    collisions: DataFrame, shingle_sets: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar paragraphs sharing a bucket."""
    pivots = collisions.groupBy("bucket").agg(
        max_by("digest", struct("copies", "digest")).alias("pivot")
    )
    candidates = (
        join_group_columns(collisions, pivots, ["bucket"])
        .filter("digest <> pivot")
        .drop("copies")
    )
    candidates = store(candidates, "candidates")
    pairs = join_group_columns(
        candidates.select("digest", "pivot").distinct(), shingle_sets, ["digest"]
    )
    pairs = join_group_columns(
        pairs, shingle_sets.toDF("pivot", "pivot_shingles"), ["pivot"]
    )
    intersection = size(array_intersect("shingles", "pivot_shingles"))
    jaccard = intersection / (size("shingles") + size("pivot_shingles") - intersection)
    pivot_edges = store(
        pairs.filter(jaccard >= similarity).select("digest", "pivot"), "near-pivot"
    )

    resolved = pivot_edges.withColumn("settled", lit(True))
    candidates = join_group_columns(candidates, resolved, ["digest", "pivot"], "left")
    remaining_edges = _find_unresolved_edges(
        candidates, shingle_sets, similarity, block_rows
    )
    return store(pivot_edges.toDF("a", "b").union(remaining_edges).distinct(), "links")


def _find_unresolved_edges(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: float, block_rows: int
) -> DataFrame:
    """Compare candidates that did not match the pivot with all candidates in their bucket.

    Pairs of `settled` candidates are skipped because the pivot already connects them.
    """
    block_counts = (
        candidates.groupBy("bucket")
        .agg(count("*").alias("rows"), count("settled").alias("done"))
        .filter("rows > 1 AND done < rows")
        .select(
            "bucket",
            ceil((col("rows") - col("done")) / block_rows).alias("open_blocks"),
            ceil(col("done") / block_rows).alias("done_blocks"),
        )
    )
    is_resolved, open_blocks, done_blocks = map(
        col, ("settled", "open_blocks", "done_blocks")
    )
    block = when(is_resolved, open_blocks + assign_block("digest", done_blocks))
    blocked = join_group_columns(
        join_group_columns(candidates, block_counts, ["bucket"]),
        shingle_sets,
        ["digest"],
    ).withColumn("block", block.otherwise(assign_block("digest", open_blocks)))

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = np.nonzero(_jaccard(left["shingles"], right["shingles"]) >= similarity)
        return pa.table(
            spanning_edges(left["digest"].to_numpy()[a], right["digest"].to_numpy()[b])
        )

    num_partners = when(is_resolved, open_blocks).otherwise(open_blocks + done_blocks)
    return compare_block_pairs(
        blocked, num_partners, compare_blocks, "a bigint, b bigint"
    ).filter("a <> b")


def _jaccard(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities by multiplying 0/1 indicator matrices."""
    sizes = [pc.list_value_length(sets).to_numpy() for sets in (left, right)]
    values = [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    shared = np.intersect1d(*values)
    coords = []
    for counts, shingles in zip(sizes, values):
        is_shared = np.isin(shingles, shared)
        rows = np.repeat(np.arange(len(counts)), counts)[is_shared]
        coords.append(
            (
                rows,
                *np.divmod(
                    np.searchsorted(shared, shingles[is_shared]), _SHINGLE_BATCH_SIZE
                ),
            )
        )

    intersection = np.zeros((len(left), len(right)))
    for batch_id in range(-(-len(shared) // _SHINGLE_BATCH_SIZE)):
        width = min(len(shared), _SHINGLE_BATCH_SIZE)
        matrices = [np.zeros((len(counts), width), np.float32) for counts in sizes]
        for matrix, (rows, batch_ids, columns) in zip(matrices, coords):
            matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        intersection += matrices[0] @ matrices[1].T
    return intersection / (sizes[0][:, None] + sizes[1] - intersection)
