"""Verbatim repeats that ignore line breaks: matching passages, and widening them to their ends.

A passage (see `Shingled.passages`) has a `doc`, its `start` and `end` in bytes, a `digest`, and the
bytes `lead` and `trail` to which a repeat can reach without holding the next passage too. Matched
passages cover the middle of a repeat. What lies beyond the outermost ones is found by comparing
their margins, word by word, with those of their originals.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from ticketloom.llm.corpus import WORD_PATTERN, place, store
from ticketloom.operators.joins import join_group_columns

_WORD = re.compile(WORD_PATTERN.encode())


def find_duplicate_passages(passages: DataFrame) -> DataFrame:
    """The passages that copy an earlier one without overlapping it, which is their `original`."""
    repeated = passages.groupBy("digest").count().filter("count > 1")
    shared = store(
        join_group_columns(passages, repeated, ["digest"], "left_semi"),
        "shared-passages",
    )
    first = F.min(struct("doc", "start", "end", "lead", "trail")).alias("original")
    return (
        join_group_columns(shared, shared.groupBy("digest").agg(first), ["digest"])
        .filter("doc <> original.doc OR start >= original.end")
        .drop("digest")
    )


def find_margins(repeats: DataFrame) -> DataFrame:
    """At each end of a run of `repeats`: the `own` margin and its `twin` beside the `original`.

    A margin that precedes its passage is read `backwards`, and never reaches into the original.
    """
    doc, start, end, original = map(col, ("doc", "start", "end", "original"))
    lead = greatest("lead", when(doc == original["doc"], original["end"]))
    in_order = Window.partitionBy("doc").orderBy("start")
    outermost = {
        "opens": coalesce(start > lag("end").over(in_order), lit(True)),
        "closes": coalesce(end < F.lead("start").over(in_order), lit(True)),
    }

    def margin(own: Column, low: str, high: str, backwards: bool) -> Column:
        twin = place(original["doc"], original[low], original[high])
        return struct(
            own.alias("own"), twin.alias("twin"), lit(backwards).alias("backwards")
        )

    sides = array(
        when(col("opens"), margin(place(doc, lead, start), "lead", "start", True)),
        when(col("closes"), margin(place(doc, end, "trail"), "end", "trail", False)),
    )
    return (
        repeats.withColumns(outermost)
        .select(original.dropFields("lead", "trail").alias("original"), inline(sides))
        .filter("own.start < own.end AND twin.start < twin.end")
    )


def find_duplicate_margins(margins: DataFrame, excerpts: DataFrame) -> DataFrame:
    """The part of each margin that equals its twin, given the `text` of every `place`."""

    @arrow_udf("int")
    def shared_bytes(own: pa.Array, twin: pa.Array, backwards: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (own, twin, backwards))
        return pa.array(map(_matching_byte_length, *columns), pa.int32())

    for side in ("own", "twin"):
        texts = excerpts.select(
            col("place").alias(side), col("text").alias(f"{side}_text")
        )
        margins = join_group_columns(margins, texts, [side])
    # Declared so that the filter on the result does not compute it a second time.
    shared = shared_bytes.asNondeterministic()("own_text", "twin_text", "backwards")
    start = expr("if(backwards, own.end - shared, own.start)")
    return (
        margins.withColumn("shared", shared)
        .filter("shared > 0")
        .select(
            "own.doc",
            start.alias("start"),
            (start + col("shared")).alias("end"),
            "original",
        )
    )


def _matching_byte_length(own: bytes, twin: bytes, backwards: bool) -> int:
    """How far equal words lead into `own`; each takes the blank after it along, like a passage."""
    step = -1 if backwards else 1
    reach = 0
    for word, other in zip(
        _WORD.finditer(own[::step].lower()), twin[::step].lower().split()
    ):
        if word[0] != other:
            break
        reach = word.end() if backwards else min(word.end() + 1, len(own))
    return reach
