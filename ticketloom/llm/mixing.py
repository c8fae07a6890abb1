"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count up to and including that document, divided by the source's target.
Sorting by finish time keeps the sources in their target proportions throughout the stream, so it
can simply be truncated at the budget. Only built-in Spark functions are used, and running totals
are computed over sorted range partitions, so no task holds an entire source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from ticketloom.llm.corpus import document_key, fetch_rows, store, word_count
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ordered import number_rows, with_running_totals

# Adds a `weight` column to a DataFrame with `source` and `source_size` columns.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        numbered = number_rows(flagged, ["unnamed", "source"], "number")
        weight = lit([float(w) for w in cycle])[
            ((col("number") - 1) % len(cycle)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`.

    `sizes` has one row per document and `targets` one per source. `schedule` has one row per
    sampled occurrence, with its `epoch`, `finish` time and `position` (word offset in the stream).
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus as `position` and a `row` struct of all document columns."""
        sampled = self.schedule.select("doc", "position")
        return fetch_rows(sampled, self.docs, document_key("source"), self.sizes).drop(
            "doc"
        )

    def report(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        sample_counts = self.schedule.groupBy("row_id").agg(count("*").alias("times"))
        return (
            join_group_columns(self.sizes, self.targets, ["source"])
            .join(sample_counts, "row_id", "left")
            .fillna(0, ["times"])
            .withColumns({"doc_id": col("doc.id"), "taken": col("times") * col("size")})
            .select(
                "doc_id", "size", "source_size", "target", "taken", "times", "source"
            )
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by `source`, capped at `share` times the total word count of `docs`.

    Each document is sampled at most `max_epochs` times; a source's shortfall is redistributed to
    the others by weight. Null is treated as a regular source. Null and blank texts (size 0) and
    sources without a positive weight are never sampled. Duplicate rows count as separate documents.
    Finish time ties are broken by source, so the plan depends only on the rows and the `seed`.
    """
    sizes = docs.select(
        document_key("source"),
        "source",
        word_count(col("text")).alias("size"),
        monotonically_increasing_id().alias("row_id"),
    )
    sizes = store(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(weight_fn(sources), "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = store(_with_targets(sources, budget, max_epochs), "targets")

    n_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs))
    queues = (
        join_group_columns(
            sizes.filter("size > 0"), targets.filter("target > 0"), ["source"]
        )
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc"))
        .drop("weight", "source_size")
    )
    queued = with_running_totals(
        queues, ["source"], ["epoch", "lot", "row_id"], {"queued": "size"}
    )
    finish_time = ((col("queued") + col("size")) / col("target")).alias("finish")
    candidates = queued.select("doc", "row_id", "source", "size", "epoch", finish_time)
    stream = with_running_totals(
        store(candidates, "queues"), [], ["finish", "source"], {"position": "size"}
    )
    schedule = stream.filter(col("position") + col("size") <= budget)
    return MixPlan(docs, sizes, targets, store(schedule, "schedule"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: weight times a common level, capped at the source's capacity.

    Sources are sorted by the level at which they saturate. Each gives a candidate level by assuming
    that only the preceding sources are saturated. No candidate exceeds the true level and one
    equals it, so the maximum is used.
    """
    capacity = col("source_size") * max_epochs
    weighted = sources.filter("weight > 0")
    capacities = weighted.withColumns(
        {"supply": capacity, "dry_at": capacity / col("weight")}
    )
    sums = {"supplied": "supply", "weight_before": "weight"}
    remaining_weight = lit(weighted.agg(F.sum("weight")).first()[0]) - col(
        "weight_before"
    )
    levels = (budget - col("supplied")) / greatest(remaining_weight, "weight")
    level = (
        with_running_totals(capacities, [], ["dry_at", "source"], sums)
        .agg(F.max(levels))
        .first()[0]
    )
    target = least(capacity, greatest("weight", lit(0.0)) * (level or 0.0))
    return sources.withColumn("target", target.cast("double"))
