"""Tests for linking and formatting tool calls. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from payslate.llm.json_values import (
    canonical,
    parse,
    check_schema_supported,
    iter_violations,
)
from payslate.llm.tool_calls import format_conversations, link_tool_calls
from payslate.operators.lookups import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "a": {"type": "integer", "minimum": 0},
        "b": {"type": "array", "items": {"enum": [1, "x"]}},
    },
    "required": ["a"],
    "additionalProperties": False,
}


def link(spark, rows):
    messages = create_small_dataframe(spark, rows, MESSAGE_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    return link_tool_calls(messages.repartition(3), {"add": ADD_TOOL_SCHEMA})


def test_results_follow_their_calls_in_dependency_order(spark):
    calls = [
        ("late", "add", '{"a": {"$ref": "early"}}'),
        ("early", "add", '{ "b": ["x"], "a": 2.0 }'),
    ]
    rows = [
        (1, 0, "tool", "2", None, "early"),
        (1, 1, "user", "Add «these»\n", None, None),
        (1, 2, "assistant", None, calls, None),
        (1, 3, "assistant", "Done.", [], None),
        (1, 4, "tool", "4", None, "late"),
    ]
    [conversation] = format_conversations(link(spark, rows + rows)).collect()
    assert conversation[:5] == (1, 0, 6, 2, [])
    assert conversation.json == (
        '[{"content":"Add «these»\\n","role":"user","type":"message"},'
        '{"arguments":{"a":2,"b":["x"]},"id":"early","name":"add","type":"tool_call"},'
        '{"content":"2","id":"early","name":"add","type":"tool_result"},'
        '{"arguments":{"a":{"$ref":"early"}},"id":"late","name":"add","type":"tool_call"},'
        '{"content":"4","id":"late","name":"add","type":"tool_result"},'
        '{"content":"Done.","role":"assistant","type":"message"}]'
    )


def test_invalid_events_are_retained_and_flagged(spark):
    first_calls = [
        ("a", "add", '{"a": -1}'),
        ("b", "nope", "{"),
        ("c", "add", '{"a": {"$ref": "f"}}'),
        None,
    ]
    second_calls = [
        ("d", "add", '{"a": {"$ref": "e"}}'),
        ("e", "add", '{"a": {"$ref": "d"}}'),
        ("a", "add", '{"a": 1}'),
    ]
    rows = [
        (None, 1, "assistant", "", first_calls, None),
        (None, 2, "tool", "first", None, "a"),
        (None, 3, "tool", "again", None, "a"),
        (None, 4, "assistant", None, second_calls, None),
        (
            None,
            5,
            "assistant",
            None,
            [("f", "add", '{"a": {"$ref": "a"}}'), (None, None, None)],
            None,
        ),
        (None, 6, "tool", None, None, None),
        (None, None, None, "y" * 2_000_000, None, None),
        (2, 1, "tool", "elsewhere", None, "b"),
    ]
    events = link(spark, rows).orderBy("conv_id", "position").collect()
    assert [
        (event.position, event.kind, event.call_id, event.problems) for event in events
    ] == [
        (1, "call", "a", ["$.a:minimum"]),
        (2, "call", "b", ["unknown_tool", "malformed_arguments", "unanswered"]),
        (3, "call", "c", ["unknown_reference", "unanswered"]),
        (4, "result", "a", []),
        (5, "result", "a", ["repeated_result"]),
        (6, "call", "a", ["repeated_id"]),
        (7, "call", "d", ["circular_reference", "unanswered"]),
        (8, "call", "e", ["circular_reference", "unanswered"]),
        (9, "call", "f", ["unanswered"]),
        (10, "call", None, ["unknown_tool", "unanswered"]),
        (11, "result", None, ["orphan"]),
        (12, "message", None, []),
        (1, "result", "b", ["orphan"]),
    ]
    assert json.loads(events[1].json)["arguments"] == "{"
    assert len(json.loads(events[11].json)["content"]) == 2_000_000


def test_splits_long_conversation_with_tied_turns_and_no_tool_columns(spark):
    messages = spark.sql(
        "SELECT 7L AS conv_id, id DIV 2 AS turn, 'user' AS role, string(id) AS text FROM range(2500)"
    )
    parts = sorted(format_conversations(link_tool_calls(messages, {})).collect())
    assert [part.n_events for part in parts] == [1_000, 1_000, 500]
    turns = [
        int(event["content"]) // 2 for part in parts for event in json.loads(part.json)
    ]
    assert turns == [i // 2 for i in range(2_500)]


def test_empty_log_returns_no_conversations(spark):
    assert format_conversations(link(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"a": 1e2, "b": [1, "x"]}', []),
        ('{"a": true, "c": 1}', ["$.a:type", "$.c:unexpected"]),
        ('{"b": [true, 1.0]}', ["$.a:required", "$.b[0]:enum"]),
        ("[]", ["$:type"]),
    ],
)
def test_schema_violations(arguments, expected):
    assert list(iter_violations(parse(arguments), ADD_TOOL_SCHEMA)) == expected


def test_canonicalizes_json_and_rejects_invalid_values_and_unsupported_schemas():
    assert (
        canonical(parse('{"b": 1.50, "a": [1e1, "\\u00e9"]}'))
        == '{"a":[10,"é"],"b":1.5}'
    )
    for invalid_json in ('{"a": 1, "a": 2}', "NaN", "1e999"):
        with pytest.raises(ValueError):
            parse(invalid_json)
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})
