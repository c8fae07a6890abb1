"""Sequence packing using best-fit decreasing bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (remaining capacity) of the open
sequences by descending size. Assignment then reduces to bracket matching: a gap is an opening
bracket and a piece is a closing one, so each piece matches the smallest gap that fits it and is not
taken by a higher-ranked piece. Matching brackets have the same nesting depth, so each depth is
processed independently. The gaps are then updated, and the next round places the remaining pieces.
A gap that fits several of the largest pieces opens one bracket for each, which keeps the number of
rounds low even when the pieces are small.

Every round is materialized. Only a summary is collected to the driver, with one row per partition
plus two per possible size. Each depth and each sequence also has at most two rows per size.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ticketloom.llm.corpus import store
from ticketloom.operators.joins import join_group_columns

# `monotonically_increasing_id` puts the row number in the lower 33 bits and the partition ID above.
_PARTITION_ID_SHIFT = 33


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece with a `length` of 1 to `capacity`.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity`. New
    sequences are opened only when the pending pieces provably need them. All columns are shuffled
    in every round and act as tiebreakers, so drop large ones first. Existing `sequence_id` and
    `offset` columns are replaced. Duplicate rows are treated as separate pieces. A piece whose
    length is null or out of range stays unassigned, with both new columns null.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("bigint")
    # Each row is a gap (null `piece`), a pending piece, or a finalized piece (null `size`).
    state = pieces.select(
        when(length.between(1, capacity), length).alias("size"),
        struct("*").alias("piece"),
        *(lit(None).cast("bigint").alias(name) for name in ("sequence_id", "offset")),
    )
    finalized, next_id = [], 0
    while True:
        state = store(state, "round")
        finalized.append(state.where("size IS NULL"))
        if state.where("size IS NOT NULL AND piece IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, finalized).select(
                "piece.*", "sequence_id", "offset"
            )
        state = _range_sort_and_rank(state.where("size IS NOT NULL"))
        runs = _runs(state)
        max_size = int(runs.loc[runs["waits"], "size"].max())
        num_new = _min_new_sequences(runs, capacity)
        new_gaps = _new_sequence_brackets(
            state, range(next_id, next_id + num_new), capacity, max_size
        )
        brackets = _build_brackets(
            state, runs, max_size, depth=num_new * (capacity // max_size)
        )
        state = _fill_gaps(
            _match_pieces_to_gaps(
                brackets.unionByName(new_gaps, allowMissingColumns=True)
            ),
            capacity,
        )
        next_id += num_new


def assemble_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces of binary-encoded `ids` into rows of `sequence_id`, `ids`, `doc_ids`, `offsets`.

    Only a hash of the token IDs is shuffled during the packing rounds. The IDs themselves are
    joined back once the pieces are assigned.
    """
    hashed = pieces.select(
        "doc_id", "piece", "length", "ids", xxhash64("ids").alias("digest")
    )
    hashed = store(hashed, "pieces")
    join_keys = ["doc_id", "piece", "length", "digest"]
    packed = join_group_columns(
        pack_pieces(hashed.select(join_keys), capacity),
        hashed.dropDuplicates(join_keys),
        join_keys,
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def _range_sort_and_rank(state: DataFrame) -> DataFrame:
    """Sort by descending size, gaps first, and materialize with a `rank` column.

    Ranks are consecutive only within a partition.
    """
    sort_keys = [desc("size"), "waits", "sequence_id", "piece"]
    flagged = state.drop("offset").withColumn("waits", col("piece").isNotNull())
    ordered = flagged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return store(ordered.withColumn("rank", monotonically_increasing_id()), "line")


def _runs(state: DataFrame) -> pd.DataFrame:
    """Collect the runs of rows sharing a partition, size and type (gap or piece), in rank order."""
    runs = _with_partition_id(state).groupBy("slice", "size", "waits")
    summary = runs.agg(F.min("rank").alias("first_rank"), count("*").alias("rows"))
    return summary.toArrow().sort_by("first_rank").to_pandas()


def _with_partition_id(state: DataFrame) -> DataFrame:
    return state.withColumn("slice", shiftright("rank", _PARTITION_ID_SHIFT))


def _min_new_sequences(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the new sequences needed by pieces over half the largest piece size.

    Smaller pieces are deferred because they may still fit into existing gaps.
    """
    sizes = np.arange(capacity + 1)
    piece_counts, gap_counts = (
        runs[mask].groupby("size")["rows"].sum().reindex(sizes, fill_value=0).to_numpy()
        for mask in (runs["waits"], ~runs["waits"])
    )

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    max_size = np.flatnonzero(piece_counts)[-1]
    large_counts = np.where(2 * sizes > max_size, piece_counts, 0)
    demand = suffix_sum(large_counts)
    supply = suffix_sum(gap_counts)
    volume_bound = -(-suffix_sum((large_counts - gap_counts) * sizes).max() // capacity)
    count_bound = max(
        -((supply[size::size].sum() - demand[size]) // (capacity // size))
        for size in np.flatnonzero(large_counts)
    )
    return int(max(0, volume_bound, count_bound))


def _new_sequence_brackets(
    state: DataFrame, ids: range, capacity: int, max_size: int
) -> DataFrame:
    """Build the opening brackets for new sequences, which come first in the sort order."""
    slots = capacity // max_size
    return state.sparkSession.range(len(ids) * slots).selectExpr(
        "id + 1 AS depth",
        f"{ids.start} + id DIV {slots} AS sequence_id",
        f"{capacity}L AS size",
    )


def _build_brackets(
    state: DataFrame, runs: pd.DataFrame, max_size: int, depth: int
) -> DataFrame:
    """Return one row per bracket with its nesting depth, starting from the given `depth`."""
    step = np.where(runs["waits"], -1, np.maximum(1, runs["size"] // max_size))
    depth_delta = step * runs["rows"]
    run_starts = runs.assign(
        step=step, first_depth=depth + depth_delta.cumsum() - depth_delta
    )
    run_starts = broadcast(
        state.sparkSession.createDataFrame(pa.Table.from_pandas(run_starts))
    )
    prev_depth = col("first_depth") + (col("rank") - col("first_rank")) * col("step")
    gap_depths = sequence(prev_depth + 1, prev_depth + col("step"))
    depths = explode(when(col("waits"), array(prev_depth)).otherwise(gap_depths)).alias(
        "depth"
    )
    joined = _with_partition_id(state).join(run_starts, ["slice", "size", "waits"])
    return joined.select(depths, "sequence_id", "size", "piece")


def _match_pieces_to_gaps(brackets: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` and `gap` of the preceding bracket at the same depth.

    Opening and closing brackets alternate at each depth, so the preceding one, if any, is a gap.
    """
    is_pending = col("piece").isNotNull()
    depth_window = Window.partitionBy("depth").orderBy(desc("size"), is_pending)
    match_columns = {
        name: when(is_pending, lag(column).over(depth_window)).otherwise(col(column))
        for name, column in (("sequence_id", "sequence_id"), ("gap", "size"))
    }
    return brackets.withColumns(match_columns)


def _fill_gaps(matches: DataFrame, capacity: int) -> DataFrame:
    """Build the next round's state: assign offsets to matched pieces and shrink their gaps."""
    is_gap = col("piece").isNull()
    is_unmatched = col("sequence_id").isNull()
    # Unmatched pieces have distinct depths, which keeps them out of a single skewed partition.
    window = Window.partitionBy("sequence_id", when(is_unmatched, col("depth")))
    window = window.orderBy(is_gap, desc("depth"))
    remaining = col("gap") - F.sum(when(is_gap, 0).otherwise(col("size"))).over(window)
    is_last = lead("depth").over(window).isNull()
    return matches.select(
        when(is_unmatched, col("size")).when(is_gap & is_last, remaining).alias("size"),
        "piece",
        "sequence_id",
        when(~is_gap, capacity - remaining - col("size")).alias("offset"),
    ).where("piece IS NOT NULL OR size > 0")
