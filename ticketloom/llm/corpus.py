"""Shared Spark helpers for word counts, document keys, materialization and spans.

A corpus is a table with an integer `doc_id` and a `text`. Operators work on narrow tables keyed by
`document_key` and join the caller's rows back nested in a struct, so extra input columns never
collide with internal column names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    forall,
    inline_outer,
    length,
    lit,
    named_struct,
    regexp_count,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ticketloom.operators.joins import join_group_columns
from ticketloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def document_key(*extra_cols: str) -> Column:
    """Build a key of `id` and `content` hash that distinguishes duplicate or null document ids."""
    content_hash = xxhash64("text", *extra_cols).alias("content")
    return struct(col("doc_id").cast("bigint").alias("id"), content_hash).alias("doc")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string is `fold` modulo `num_folds`; false for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the shared directory with shuffle file cleanup enabled."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return each row as its key `doc` and a struct `row` of all its columns."""
    return docs.select(key, struct("*").alias("row"))


def fetch_rows(
    selected: DataFrame, docs: DataFrame, key: Column, all_keys: DataFrame
) -> DataFrame:
    """Join each row of `selected` to exactly one `row` struct from `docs` on the key `doc`.

    `all_keys` is a materialized table with the `doc` of every row in `docs`. It allows a cheap
    duplicate check, so the extra shuffle to deduplicate the texts only runs when needed.
    """
    keyed_rows = to_keyed_rows(docs, key)
    if not all_keys.groupBy("doc").count().filter("count > 1").isEmpty():
        keyed_rows = keyed_rows.dropDuplicates(["doc"])
    # Both sides grow with the corpus and are far larger in memory than as Parquet, so neither is
    # safe to broadcast. A shuffle hash join also avoids sorting the texts.
    return join_group_columns(selected.hint("shuffle_hash"), keyed_rows, ["doc"])


def place(doc: Column | str, start: Column | str, end: Column | str) -> Column:
    """Build a struct locating the UTF-8 byte range [`start`, `end`) in the text of a `doc`."""
    return named_struct(lit("doc"), doc, lit("start"), start, lit("end"), end)


def fetch_excerpts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the distinct rows of `requests`, adding the bytes in the `place` range as `text`.

    Requests are grouped by document first, so each text is joined only once.
    """

    def extract_excerpts(text_bytes: Column) -> Column:
        def extract_excerpt(request: Column) -> Column:
            start = request["place"]["start"]
            end = request["place"]["end"]
            return request.withField(
                "text", substring(text_bytes, start + 1, end - start)
            )

        return transform("requests", extract_excerpt)

    request_list = collect_list(struct(*requests.columns)).alias("requests")
    requests_by_doc = store(
        requests.distinct().groupBy("place.doc").agg(request_list), "wanted"
    )
    return (
        join_group_columns(
            docs.select(document_key(), "text"), requests_by_doc, ["doc"]
        )
        .select(inline_outer(bind(col("text").cast("binary"), extract_excerpts)))
        .dropDuplicates(requests.columns)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per `doc`.

    The input has `doc`, `start` and an exclusive `end`. No group is larger than one document.
    """
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace sorted, disjoint UTF-8 byte spans in `text`; without spans, return it unchanged."""

    def apply_replacements(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text_bytes))
        segments = zip_with(
            starts,
            ends,
            lambda a, b: substring(text_bytes, a + 1, b - a).cast("string"),
        )
        return array_join(segments, replacement)

    return when(spans.isNull(), text).otherwise(
        bind(text.cast("binary"), apply_replacements)
    )
