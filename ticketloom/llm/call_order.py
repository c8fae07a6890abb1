"""Topologically sort tool calls by their dependencies, using joins and pointer doubling.

A call's position (`place`) is the longest path to it from its last logged direct or transitive
dependency. Positions propagate along the edges until they converge. That alone would take one
iteration per edge of a chain, so they also propagate along shortcuts that double every iteration.

Paths are stored only as summaries: the latest log key (`after`), the number of calls (`depth`) and
the suffix minima of the call hashes (`marks`). A path of n calls has about ln n suffix minima, and
a path around a cycle repeats the cycle's minimum hash. See Nivasch, "Cycle Detection Using a
Stack" (2004).

Dependencies and shortcuts are both edges from an upstream call (`needs`) to a `call_id`. The path
`head` leads up to and includes the upstream call, and `tail` covers the remainder.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from ticketloom.llm.corpus import store
from ticketloom.operators.joins import join_group_columns

CALL_KEY = ["conv_id", "call_id"]

_DEPENDENCY_KEY = ["conv_id", "needs"]
# Simple swaps converge within this many iterations, avoiding the cost of building shortcuts.
_SINGLE_HOP_ROUNDS = 2


def compute_topological_positions(
    calls: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return the topological position (`place`) of each reordered, `dangling` or `cyclic` call.

    `calls` has one row per `conv_id` and `call_id`, with a unique key `logged` for the log order.
    `dependencies` has those columns plus the upstream id in `needs`. A position of depth 1 is the
    original one. Every cycle has a call flagged `cyclic`; only such calls may precede their
    dependencies. A valid, sorted log takes one iteration and returns no rows at any chain length.
    """
    upstream = calls.select(
        "conv_id", col("call_id").alias("needs"), _single_call_path().alias("head")
    )
    edges = store(
        join_group_columns(dependencies, upstream, _DEPENDENCY_KEY, "left"),
        "dependencies",
    )
    edges = edges.withColumn("tail", _single_call_path())

    candidates, shortcuts = edges, edges.limit(0)
    positions = edges.limit(0).selectExpr(
        *CALL_KEY, "head AS place", "false AS dangling", "false AS cyclic"
    )
    for iteration in count(1):
        positions = store(_update_positions(positions, candidates), "places")
        if positions.filter("moved").isEmpty():
            return positions.drop("moved")
        candidates = _join_dependency_positions(
            edges, positions.filter("moved"), "inner"
        )
        if iteration >= _SINGLE_HOP_ROUNDS:
            if shortcuts.isEmpty():
                shortcuts = store(_select_critical_edges(edges, positions), "deciding")
            shortcuts = store(_double_shortcuts(shortcuts), "shortcuts")
            candidates = candidates.unionByName(
                _join_dependency_positions(shortcuts, positions, "left").filter(
                    ~_has_cycle()
                )
            )


def _update_positions(positions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Advance each call to its latest candidate position, unless it is already flagged `cyclic`."""
    best_candidates = (
        candidates.filter("head IS NULL OR head.after >= tail.after")
        .groupBy(*CALL_KEY, "logged")
        .agg(
            F.max(when(~_has_cycle(), _concat_paths())).alias("offer"),
            bool_or(_has_cycle()).alias("loops"),
            bool_or(col("head").isNull()).alias("unknown"),
        )
    )
    candidate = col("offer")
    current = coalesce("place", _single_call_path())
    is_later = candidate.dropFields("marks") > current.dropFields("marks")
    should_update = is_later.eqNullSafe(True) & ~col("cyclic").eqNullSafe(True)
    return positions.join(best_candidates, CALL_KEY, "full").select(
        *CALL_KEY,
        when(should_update, candidate).otherwise(current).alias("place"),
        coalesce("dangling", "unknown").alias("dangling"),
        (col("cyclic") | col("loops")).eqNullSafe(True).alias("cyclic"),
        should_update.alias("moved"),
    )


def _join_dependency_positions(
    edges: DataFrame, positions: DataFrame, how: str
) -> DataFrame:
    """Set each edge's `head` to the position of its upstream call, where available."""
    upstream = positions.selectExpr("conv_id", "call_id AS needs", "place")
    joined = join_group_columns(edges, upstream, _DEPENDENCY_KEY, how)
    return joined.withColumn("head", coalesce("place", "head")).drop("place")


def _select_critical_edges(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Select each call's edge from its last-positioned dependency in unconverged conversations."""
    unconverged = positions.filter("moved").select("conv_id").distinct()
    edges = join_group_columns(
        edges.filter("head IS NOT NULL"), unconverged, ["conv_id"], "left_semi"
    )
    latest_edge = F.max(struct("head", "needs", "tail")).alias("route")
    critical_edges = (
        _join_dependency_positions(edges, positions, "left")
        .groupBy(*CALL_KEY, "logged")
        .agg(latest_edge)
    )
    return critical_edges.select(*CALL_KEY, "logged", "route.*")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut by its predecessor, dropping those that have none or form a cycle."""
    predecessors = shortcuts.selectExpr(
        "conv_id", "call_id AS needs", "tail AS head", "struct(needs, head) AS start"
    )
    extended = join_group_columns(
        shortcuts.drop("head"), predecessors, _DEPENDENCY_KEY
    ).filter(~_has_cycle())
    return extended.select(
        *CALL_KEY, "logged", "start.*", _concat_paths().alias("tail")
    )


def _single_call_path() -> Column:
    """Return the summary of a path containing only the current call."""
    return _path_summary(
        col("logged"), lit(1).cast("bigint"), array(xxhash64("call_id"))
    )


def _concat_paths() -> Column:
    """Return the summary of `head` concatenated with `tail`."""
    head_minima = F.filter(
        "head.marks", lambda call_hash: call_hash < col("tail.marks")[0]
    )
    depth = col("head.depth") + col("tail.depth")
    return _path_summary(
        greatest("head.after", "tail.after"), depth, concat(head_minima, "tail.marks")
    )


def _has_cycle() -> Column:
    """Return whether the path summaries show that `tail` revisits a call in `head`."""
    return expr("head.after = tail.after OR arrays_overlap(head.marks, tail.marks)")


def _path_summary(last_logged: Column, depth: Column, suffix_minima: Column) -> Column:
    return struct(
        last_logged.alias("after"), depth.alias("depth"), suffix_minima.alias("marks")
    )
