"""Test tool-call linking on hand-written logs. All chat turns and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json, sort_array

from tests.llm.corpora import with_conflicting_columns
from ticketloom.llm.json_schema import find_violations
from ticketloom.llm.tool_calls import link_tool_calls, build_transcripts

LOG_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, tool_calls "
    "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>, "
    "tool_call_id string"
)
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, None]},
        "a.b": {
            "type": "array",
            "items": {"type": ["object", "null"], "required": ["x"]},
        },
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": {}}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_turn(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def answers(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def link_log_rows(spark, log_rows):
    return link_tool_calls(
        with_conflicting_columns(spark.createDataFrame(log_rows, LOG_SCHEMA)), TOOLS
    )


def collect_violations(spark, texts, schema):
    violations = sort_array(find_violations(parse_json("text"), schema))
    return dict(
        spark.createDataFrame(zip(texts), "text string")
        .select("text", violations)
        .collect()
    )


def test_serializes_conversation_as_canonical_json(spark):
    long_text = 'é "quoted"\n😀\\' * 100_000
    arguments = (
        ' { "days" : 2, "city" : "\\u004fslo", "a.b": [ {"z": 1.50, "x": null} ] } '
    )
    log_rows = [
        (1, 0, "user", long_text, None, None),
        answers(1, 1, "w", "rain"),
        make_assistant_turn(
            1, 2, make_tool_call("w", name="weather", arguments=arguments), text=""
        ),
        (1, 3, None, None, [None], None),
    ]
    expected = [
        {"type": "message", "role": "user", "content": long_text},
        {"type": "message", "role": "assistant", "content": ""},
        {
            "type": "tool_call",
            "id": "w",
            "name": "weather",
            "arguments": json.loads(arguments),
        },
        {"type": "tool_result", "id": "w", "name": "weather", "content": "rain"},
        {"type": "message", "role": None, "content": None},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert build_transcripts(link_log_rows(spark, log_rows)).collect() == [
        (1, 0, 5, 1, 1, [], canonical_json)
    ]


def test_reports_all_problems_without_dropping_events(spark):
    log_rows = [
        make_assistant_turn(
            1, 0, make_tool_call("a"), make_tool_call("a"), make_tool_call(None)
        ),
        *[answers(1, 1, "a")] * 2,
        answers(2, 0, "a"),
        answers(2, 1, None),
        make_assistant_turn(
            3,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "c"),
            make_tool_call("d", "gone", None),
        ),
        *(answers(3, 1, call_id) for call_id in "abcd"),
        make_assistant_turn(
            None,
            None,
            make_tool_call("a", name=None),
            make_tool_call("b", arguments='{"x":'),
            make_tool_call("c", name="weather"),
        ),
    ]
    events = link_log_rows(spark, log_rows).orderBy("conv_id", "position").collect()
    assert len(events) == 18
    assert [
        (row.conv_id, row.call_id, *row.problems) for row in events if row.problems
    ] == [
        (None, "a", "unanswered", "unknown_tool"),
        (None, "b", "unanswered", "malformed_arguments"),
        (None, "c", "unanswered", "$.city:required"),
        (1, "a", "duplicate_id"),
        (1, None, "unanswered"),
        (1, "a", "duplicate_id"),
        (2, "a", "orphan"),
        (2, None, "orphan"),
        (3, "b", "cycle"),
        (3, "c", "cycle"),
        (3, "d", "unknown_dependency"),
    ]
    assert json.loads(events[1].json)["arguments"] == '{"x":'


def test_sorts_unordered_hot_key_conversation_by_dependency(
    spark, many_tasks, settings
):
    settings({"spark.ticketloom.rowsPerTask": "20"})
    rng = random.Random(1)
    dependencies = {
        f"c{i}": [f"c{j}" for j in rng.sample(range(i // 15 * 15), min(2, i // 15))]
        for i in range(60)
    }
    log_rows = [
        make_assistant_turn(1, rng.randrange(9), make_tool_call(call_id, *depends_on))
        for call_id, depends_on in dependencies.items()
    ]
    log_rows += [answers(1, rng.randrange(9), call_id) for call_id in dependencies]
    parts = (
        build_transcripts(link_log_rows(spark, log_rows), events_per_part=50)
        .orderBy("part")
        .collect()
    )
    assert [(part.n_events, part.problems) for part in parts] == [
        (50, []),
        (50, []),
        (20, []),
    ]
    event_order = [
        (event["type"], event["id"])
        for part in parts
        for event in json.loads(part.json)
    ]
    for call_id, depends_on in dependencies.items():
        position = event_order.index(("tool_call", call_id))
        assert event_order[position + 1] == ("tool_result", call_id)
        assert all(
            event_order.index(("tool_result", dependency_id)) < position
            for dependency_id in depends_on
        )


def test_late_call_reorders_only_its_dependants(spark):
    log_rows = [
        make_assistant_turn(
            1,
            0,
            make_tool_call("b", "a", "gone"),
            make_tool_call("c", "b"),
            make_tool_call("x"),
            make_tool_call("y", "x"),
        ),
        (1, 1, "user", "go on", None, None),
        make_assistant_turn(1, 2, make_tool_call("a")),
        *(answers(1, 3, call_id) for call_id in "abcxy"),
        (1, 4, "user", "thanks", None, None),
    ]
    events = link_log_rows(spark, log_rows).orderBy("position").collect()
    assert "".join(row.call_id or "-" for row in events) == "xxyy-aabbcc-"
    assert [(row.call_id, *row.problems) for row in events if row.problems] == [
        ("b", "unknown_dependency")
    ]


def test_empty_log_produces_no_transcripts(spark):
    assert build_transcripts(link_log_rows(spark, [])).isEmpty()


def test_validates_arguments_against_schema_keywords(spark):
    expected = {
        '{"city": "Oslo", "days": 7.0, "unit": null}': [],
        '{"city": "Oslo", "a.b": [null, {"x": 1}], "tags": {"t": true}}': [],
        "[]": ["$:type"],
        '{"city": null, "days": "3", "unit": "1"}': [
            "$.city:type",
            "$.days:type",
            "$.unit:enum",
        ],
        '{"city": "o", "days": 0.5}': [
            "$.city:minLength",
            "$.city:pattern",
            "$.days:minimum",
            "$.days:type",
        ],
        '{"city": "Far too long", "days": 8}': ["$.city:maxLength", "$.days:maximum"],
        '{"City": "Oslo", "tags": {"t": 1}}': [
            "$.city:required",
            "$.tags.*:type",
            "$:additionalProperties",
        ],
        '{"city": "Oslo", "a.b": [{}, {}, 3]}': ["$.a.b[].x:required", "$.a.b[]:type"],
    }
    assert collect_violations(spark, expected, WEATHER_SCHEMA) == expected


def test_validates_refs_combinators_and_array_constraints(spark):
    schema = {
        "$defs": {
            "share": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 1}
        },
        "properties": {
            "share": {"$ref": "#/$defs/share", "description": "A part of the whole"},
            "small": {"$ref": "#/$defs/share", "maximum": 0.1},
            "maybe": {"anyOf": [{"$ref": "#/$defs/share"}, {"type": "null"}]},
            "either": {"oneOf": [{"type": "integer"}, {"minimum": 5}]},
            "kind": {"allOf": [{"type": "string"}, {"not": {"const": "none"}}]},
            "list": {"minItems": 1, "maxItems": 2, "uniqueItems": True, "items": True},
            "never": False,
        },
        "additionalProperties": True,
    }
    expected = {
        '{"share": 0.5, "small": 0.1, "maybe": null, "either": 1, "kind": "a", "more": 1}': [],
        '{"maybe": 0.5, "either": 5.5, "list": [1, "1"]}': [],
        '{"list": "no list, so no limits"}': [],
        '{"share": 0, "small": -1}': ["$.share:exclusiveMinimum", "$.small:allOf"],
        '{"share": 1, "small": 0.5}': ["$.share:exclusiveMaximum", "$.small:maximum"],
        '{"maybe": 2, "either": 7}': ["$.either:oneOf", "$.maybe:anyOf"],
        '{"either": 0.5, "kind": "none"}': ["$.either:oneOf", "$.kind:allOf"],
        '{"list": [], "never": null}': ["$.list:minItems", "$.never:not"],
        '{"list": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}, 3]}': [
            "$.list:maxItems",
            "$.list:uniqueItems",
        ],
    }
    assert collect_violations(spark, expected, schema) == expected


@pytest.mark.parametrize(
    ("schema", "named"),
    [
        ({"oneOf": []}, "oneOf"),
        ({"anyOf": [{"items": {"multipleOf": 2}}]}, "multipleOf"),
        ({"$ref": "other.json"}, "other.json"),
        (
            {
                "$ref": "#/$defs/tree",
                "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
            },
            "tree",
        ),
    ],
)
def test_rejects_unsupported_schema(spark, schema, named):
    with pytest.raises(ValueError, match=named):
        find_violations(col("text"), schema)
