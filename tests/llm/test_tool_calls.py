"""Tests for tool call linking. All conversations are synthetic, and some calls are deliberately invalid."""

import json

import pytest

from meterhouse.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse_json,
    find_violations,
)
from meterhouse.llm.tool_calls import link_tool_calls, write_conversations
from tests.llm import support

MESSAGE_SCHEMA = """
    conv_id BIGINT, turn BIGINT, role STRING, text STRING,
    tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING
"""
TOOLS = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}}}
LONG_CONVERSATION_TURNS = 1500
MALFORMED_JSON = ["NaN", '"\\ud800"', "[" * 10**5, '{"x":1,"x":2}']


def call(call_id, *dependencies, name="add", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments
        or json.dumps({"of": [{"$result": dep_id} for dep_id in dependencies]}),
    }


def make_tool_call_message(turn, *calls):
    return turn, "assistant", None, list(calls)


def result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


CONVERSATIONS = {
    1: [
        result(0, "b"),
        (1, "user", 'Add "é"\n'),
        make_tool_call_message(
            2,
            call("c", "a", "b"),
            call("b", "a"),
            call("a", arguments='{ "y": [1.50], "x" : 2.0 }'),
            call("d"),
        ),
        (3, "assistant", "Three."),
        *(result(4, call_id) for call_id in "dca"),
    ],
    2: [
        make_tool_call_message(
            0,
            call("p", "q"),
            call("q", "p"),
            call("r", "later"),
            call("s", name="other"),
        ),
        make_tool_call_message(
            1,
            call("t", arguments='{"x": "1"}'),
            call("u", arguments='{"x'),
            call("later", "s"),
            call("s"),
        ),
        *(result(2, call_id) for call_id in ["p", "q", "r", "s", "t", "later"]),
        result(3, "t", "again"),
        result(4, "a"),
    ],
    3: [
        row
        for n in range(LONG_CONVERSATION_TURNS)
        for row in (
            make_tool_call_message(n, call(str(n))),
            result(LONG_CONVERSATION_TURNS - n, str(n)),
        )
    ],
    4: [
        make_tool_call_message(n, call(None, arguments=payload))
        for n, payload in enumerate(MALFORMED_JSON)
    ],
    None: [
        (None, None, None),
        (0, "user", ""),
        (0, "user", ""),
        make_tool_call_message(1, None),
        result(2, None, "z" * 10**6),
    ],
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, *message)
        for conv_id, messages in CONVERSATIONS.items()
        for message in messages
    ]
    return link_tool_calls(
        support.with_conflicting_columns(
            support.make_df(spark, rows, MESSAGE_SCHEMA), "kind", "json"
        ),
        TOOLS,
    )


@pytest.fixture(scope="module")
def events(linked):
    rows = sorted(linked.collect(), key=lambda row: row.position)
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in CONVERSATIONS
    }


def test_positions_have_no_gaps(events):
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in events.values()
    )


def test_calls_are_in_dependency_order_and_followed_by_results(events):
    tool_events = [(kind, call_id) for call_id in "abcd" for kind in ("call", "result")]
    assert [(row.kind, row.call_id) for row in events[1]] == [
        ("message", None),
        *tool_events,
        ("message", None),
    ]
    assert not any(row.problems for row in events[1])
    assert [row.json for row in events[1][:3]] == [
        r'{"content":"Add \"é\"\n","role":"user","type":"message"}',
        '{"arguments":{"x":2,"y":[1.5]},"id":"a","name":"add","type":"call"}',
        '{"content":"done","id":"a","type":"result"}',
    ]


def test_reports_validation_errors_without_dropping_events(events):
    assert len(events[2]) == 16
    assert [(row.call_id, *row.problems) for row in events[2] if row.problems] == [
        ("r", "unresolved_reference"),
        ("s", "unknown_tool"),
        ("p", "dependency_cycle", "unresolved_reference"),
        ("q", "dependency_cycle"),
        ("t", "$.x: type"),
        ("u", "malformed_arguments", "missing_result"),
        ("s", "duplicate_call"),
        ("t", "duplicate_result"),
        ("a", "orphan_result"),
    ]
    assert [row.problems for row in events[4]] == [
        ["malformed_arguments", "missing_result"]
    ] * 4


def test_orders_events_in_long_conversation(events):
    assert [row.call_id for row in events[3]] == [
        str(n // 2) for n in range(2 * LONG_CONVERSATION_TURNS)
    ]


def test_preserves_nulls_and_duplicate_rows_in_order(events):
    assert [(row.kind, *row.problems) for row in events[None]] == [
        *[("message",)] * 2,
        ("call", "unknown_tool", "missing_result"),
        ("result", "orphan_result"),
        ("message",),
    ]
    assert events[None][-1].json == '{"content":null,"role":null,"type":"message"}'


def test_written_lines_are_canonical_and_in_order(linked, events, tmp_path):
    write_conversations(linked, str(tmp_path / "chats"))
    lines = [
        line
        for file in sorted(tmp_path.glob("chats/part-*"))
        for line in file.read_text().splitlines()
    ]
    assert lines == [
        to_canonical_json(
            {
                "conv_id": conv_id,
                "position": row.position,
                "event": parse_json(row.json),
            }
        )
        for conv_id in (None, 1, 2, 3, 4)
        for row in events[conv_id]
    ]


def test_empty_input_produces_no_events(spark):
    assert (
        link_tool_calls(support.make_df(spark, [], MESSAGE_SCHEMA), TOOLS).collect()
        == []
    )


@pytest.mark.parametrize(
    ("schema", "good", "bad", "complaint"),
    [
        ({"type": ["integer", "null"]}, "1.0", "true", "$: type"),
        ({"enum": [1.0, "a"]}, "1", "true", "$: enum"),
        ({"exclusiveMinimum": 0}, '"text"', "0", "$: exclusiveMinimum"),
        ({"maxLength": 1}, '"😀"', '"ab"', "$: maxLength"),
        ({"pattern": "^a"}, '"ab"', '"ba"', "$: pattern"),
        (
            {"anyOf": [{"const": 1}, {"minItems": 1, "type": "array"}]},
            "[0]",
            "[]",
            "$: anyOf",
        ),
        (
            {"items": {"required": ["a"]}},
            '[{"$result": "x"}]',
            "[1, {}]",
            "$[1].a: required",
        ),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            '{"a": 1}',
            '{"b": 1}',
            "$.b: not allowed",
        ),
    ],
)
def test_schema_keywords(schema, good, bad, complaint):
    check_schema(schema)
    assert list(find_violations(parse_json(good), schema)) == []
    assert list(find_violations(parse_json(bad), schema)) == [complaint]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
