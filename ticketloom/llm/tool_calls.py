"""Link, order, validate and serialize tool calls in chat logs.

A log has one row per message: `conv_id`, `turn`, `role`, `text`, `tool_calls` (a list of `id`,
`name`, `arguments` as JSON text, and `depends_on`, the ids of prerequisite calls), and, for a tool
result, the corresponding `tool_call_id`. Results may be out of order or duplicated. All processing
uses built-in Spark functions on one row per event, so even a conversation that dominates the log
is never collected into a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from ticketloom.llm.call_order import CALL_KEY, compute_topological_positions
from ticketloom.llm.corpus import store
from ticketloom.llm.json_schema import find_violations
from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ordered import WindowOps, apply_over_ordered_groups

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"


def link_tool_calls(log: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per event: `conv_id`, `position`, `kind`, `call_id`, `json` and `problems`.

    An event is a message's text, a call or a result. Events stay in log order, except that a call
    is moved after its dependencies and is immediately followed by its result. `json` is canonical:
    sorted keys and no whitespace, including in the arguments. `tools` maps names to JSON Schemas.

    Invalid events are kept and flagged in `problems`: `duplicate_id` (only the first call or result
    with an id is linked), `unanswered`, `orphan`, `unknown_dependency`, `cycle` (on the call where
    the cycle is broken), `unknown_tool`, `malformed_arguments` (kept as a string) and schema
    violations.

    Null call ids never match. Rows with a null `conv_id` form one conversation, null turns sort
    first, and ties on turn are broken by a content hash. Null roles and texts are serialized as
    null, but a message containing only calls produces no message event. Duplicate rows are kept.
    """
    events = store(_extract_events(log), "events")
    links = store(_match_calls_to_results(events), "links")
    positioned = links.join(_compute_call_positions(events, links), CALL_KEY, "left")
    # The build side has one row per id, so the per-task hash table cannot be skewed. Events with a
    # null id bypass the join because they would share a single join key per conversation.
    has_id = col("call_id").isNotNull()
    linked = join_group_columns(
        events.filter(has_id), positioned.hint("shuffle_hash"), CALL_KEY
    )
    linked = linked.unionByName(events.filter(~has_id), allowMissingColumns=True)

    is_call = col("kind") == CALL
    log_order = col("logged")
    is_first = log_order == when(is_call, col("called")).otherwise(col("answered"))
    is_linked = is_first & col("called").isNotNull()
    base_order = when(is_linked, col("called")).otherwise(log_order)
    arguments = try_parse_json("arguments")
    link_problems = array(
        when(~is_first, "duplicate_id"),
        when(is_call & col("answered").isNull(), "unanswered"),
        when((col("kind") == RESULT) & col("called").isNull(), "orphan"),
        when(is_call & is_first & col("dangling"), "unknown_dependency"),
        when(is_call & is_first & col("cyclic"), "cycle"),
    )
    is_reordered = is_linked & (col("place.depth") > 1)
    call_problems = when(is_call, _validate_arguments(arguments, tools)).otherwise(
        array()
    )
    keyed_events = linked.select(
        *CALL_KEY,
        "kind",
        _canonical_json(arguments).alias("json"),
        concat(array_compact(link_problems), call_problems).alias("problems"),
        struct(
            when(is_reordered, col("place.after")).otherwise(base_order).alias("after"),
            when(is_reordered, struct("place.depth", "called")).alias("behind"),
        ).alias("order"),
    )

    def number_events(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        return window_ops.with_totals(df, lit(1))

    numbered = apply_over_ordered_groups(
        keyed_events, ["conv_id"], ["order", "kind"], number_events, counted=events
    )
    position = col("before").alias("position")
    return numbered.select("conv_id", position, "kind", "call_id", "json", "problems")


def build_transcripts(events: DataFrame, events_per_part: int = 1000) -> DataFrame:
    """Aggregate each conversation into a canonical JSON array (`json`), counts and `problems`.

    Conversations with more than `events_per_part` events are split into numbered parts.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", expr(f"position DIV {events_per_part:d}").alias("part")
    ).agg(
        count("*").alias("n_events"),
        count_if(col("kind") == CALL).alias("n_calls"),
        count_if((col("kind") == CALL) & (size("problems") == 0)).alias(
            "n_sound_calls"
        ),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _extract_events(log: DataFrame) -> DataFrame:
    """Explode the log into one row per event, with `logged` as a unique sort key in log order."""
    content_hash = xxhash64("role", "text", "tool_calls", "tool_call_id").alias(
        "content"
    )
    messages = log.select(
        *("conv_id", "turn", "role", "text", "tool_call_id", content_hash),
        coalesce(array_compact("tool_calls"), array()).alias("calls"),
        monotonically_increasing_id().alias("copy"),
    )
    # Slot 0 is the message itself; the remaining slots are its calls.
    slots = messages.select(
        "*", posexplode(array_prepend("calls", None)).alias("slot", "call")
    )
    is_call = col("slot") > 0
    is_result = col("tool_call_id").isNotNull() | col("role").eqNullSafe("tool")
    emits_message = col("text").isNotNull() | (size("calls") == 0)
    return slots.filter(is_call | is_result | emits_message).select(
        "conv_id",
        struct("turn", "content", "copy", "slot").alias("logged"),
        when(is_call, CALL).when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        when(is_call, col("call.id")).otherwise(col("tool_call_id")).alias("call_id"),
        "role",
        when(~is_call, col("text")).alias("text"),
        *("call.name", "call.arguments", "call.depends_on"),
    )


def _match_calls_to_results(events: DataFrame) -> DataFrame:
    """Return the first call (`called`), its `tool` and the first result (`answered`) per id."""
    with_id = events.filter(col("call_id").isNotNull())
    calls, results = (
        with_id.filter(col("kind") == k).groupBy(CALL_KEY) for k in (CALL, RESULT)
    )
    calls = calls.agg(
        F.min("logged").alias("called"), min_by("name", "logged").alias("tool")
    )
    results = results.agg(F.min("logged").alias("answered"))
    return calls.join(results.hint("shuffle_hash"), CALL_KEY, "full")


def _compute_call_positions(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute topological positions, using only the dependencies of the first call with each id."""
    deps = events.select(*CALL_KEY, "logged", explode("depends_on").alias("needs"))
    deps = (
        join_group_columns(deps, links, CALL_KEY)
        .filter("logged = called")
        .select(deps.columns)
    )
    calls = links.filter("called IS NOT NULL").selectExpr(*CALL_KEY, "called AS logged")
    return compute_topological_positions(calls, deps)


def _validate_arguments(arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    problems = when(arguments.isNull(), array(lit("malformed_arguments")))
    for name, schema in tools.items():
        problems = problems.when(
            col("name") == name, find_violations(arguments, schema)
        )
    return problems.otherwise(array(lit("unknown_tool")))


def _canonical_json(arguments: Column) -> Column:
    def serialize(**fields: Column) -> Column:
        fields = sorted((fields | {"type": col("kind")}).items())
        sorted_struct = struct(*(value.alias(name) for name, value in fields))
        return to_json(sorted_struct, {"ignoreNullFields": "false"})

    kind = col("kind")
    call_id = col("call_id")
    text = col("text")
    call_fields = {"id": call_id, "name": col("name")}
    return (
        when(kind == MESSAGE, serialize(content=text, role=col("role")))
        .when(kind == RESULT, serialize(content=text, id=call_id, name=col("tool")))
        .when(arguments.isNull(), serialize(arguments=col("arguments"), **call_fields))
        .otherwise(serialize(arguments=arguments, **call_fields))
    )
