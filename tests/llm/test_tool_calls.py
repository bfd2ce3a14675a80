"""Tests for linking, ordering, validating and serialising tool calls. All conversations are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import lit, parse_json

from martwright.llm.json_schema import find_schema_violations
from martwright.llm.tool_calls import format_conversations
from martwright.session import create_local_dataframe
from tests.llm.corpus import create_documents_df, get_executed_plan, prose

MESSAGES = "conv_id long, turn long, role string, text string"
TOOLS = "name string, parameters string"
ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {"a": {"type": "integer"}},
    "required": ["a"],
}
PART_BYTES = 20_000


def make_tool_call(call_id, name: str = "any", **arguments) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments}, indent=1)}</tool_call>"


def result(call_id, content="ok") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def use(call_id) -> dict:
    return {"$ref": call_id}


_rng = random.Random(0)
DEPENDENCIES = {
    node: _rng.sample(range(node), min(node, 2)) for node in _rng.sample(range(30), 30)
}
CONVERSATIONS = {
    1: [
        ("user", 'Say "é"\n'),
        result("b", {"z": 1.50, "y": [None]}),
        (
            "assistant",
            f"Let me see. {make_tool_call('b', 'add', z='é', a=use('a'))}\n{make_tool_call('a', 'add', a=1)}",
        ),
        ("assistant", "Done."),
        result("a", 2),
    ],
    2: [
        (
            "assistant",
            "".join(
                make_tool_call(node, needs=list(map(use, deps)))
                for node, deps in DEPENDENCIES.items()
            ),
        )
    ]
    + [result(node) for node in DEPENDENCIES],
    3: [
        ("assistant", make_tool_call("a")),
        *(("user", prose(1000, seed)) for seed in range(9)),
        result("a"),
    ],
    4: [
        ("user", prose(100_000, 1)),
        (None, "no role"),
        ("assistant", None),
        ("user", ""),
    ],
    5: [
        (
            "assistant",
            '<tool_call>{"id": "a", "name": "add", "arguments": "{\\"a\\": 1}"}</tool_call>',
        ),
        result("a"),
    ],
    6: [
        ("assistant", make_tool_call("a")),
        result("a"),
        ("assistant", make_tool_call("b", x=use("a"))),
        result("b"),
    ],
}
INVALID_CONVERSATIONS = {
    "malformed_call": [("assistant", '<tool_call>{"id": "a", ')],
    "duplicate_call": [
        ("assistant", make_tool_call("a")),
        ("assistant", make_tool_call("a")),
        result("a"),
    ],
    "unanswered_call": [("assistant", make_tool_call("a"))],
    "unknown_tool": [("assistant", make_tool_call("a", "subtract")), result("a")],
    "invalid_arguments $.a: type": [
        ("assistant", make_tool_call("a", "add", a="1")),
        result("a"),
    ],
    "circular_reference": [
        (
            "assistant",
            make_tool_call("a", x=use("b")) + make_tool_call("b", x=use("a")),
        ),
        result("a"),
        result("b"),
    ],
    "dangling_reference": [
        ("assistant", make_tool_call("a", x=use("b"))),
        ("assistant", make_tool_call("b")),
        result("a"),
        result("b"),
    ],
    "malformed_result": [("tool", "not JSON"), ("tool", None)],
    "orphan_result": [result("a")],
    "duplicate_result": [
        ("assistant", make_tool_call("a")),
        result("a", 1),
        result("a", 2),
    ],
}


@pytest.fixture(scope="module")
def formatted(spark) -> dict:
    conversations = CONVERSATIONS | dict(enumerate(INVALID_CONVERSATIONS.values(), 100))
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rows += rows[:5] + [
        (None, None, "assistant", make_tool_call("a")),
        (None, None, "user", "tie"),
        (None, 0, *result("a")),
    ]
    tools_df = create_documents_df(
        spark,
        [
            ("add", json.dumps(ADD_TOOL_SCHEMA)),
            ("add", json.dumps(ADD_TOOL_SCHEMA)),
            ("any", None),
            (None, "{}"),
        ],
        TOOLS,
    )
    parts_df = format_conversations(
        create_documents_df(spark, rows, MESSAGES), tools_df, PART_BYTES
    )
    assert "ShuffledHashJoin" in get_executed_plan(
        parts_df
    ) and "Python" not in get_executed_plan(parts_df)
    return {(row.conv_id, row.part): row for row in parts_df.collect()}


def parse_messages(row) -> list[dict]:
    return json.loads(row.transcript)["messages"]


def test_serialises_conversation_to_canonical_json(formatted):
    def make_call_message(call_id: str, **arguments) -> dict:
        calls = [{"id": call_id, "name": "add", "arguments": arguments}]
        return {"role": "assistant", "content": None, "tool_calls": calls}

    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": "Let me see."},
        make_call_message("a", a=1),
        {"role": "tool", "tool_call_id": "a", "content": 2},
        make_call_message("b", z="é", a=use("a")),
        {"role": "tool", "tool_call_id": "b", "content": {"z": 1.5, "y": [None]}},
        {"role": "assistant", "content": "Done."},
    ]
    transcript = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert formatted[1, 0] == (1, 0, transcript, 7, 2, [])


def test_sorts_calls_in_topological_order(formatted):
    sorter = TopologicalSorter(DEPENDENCIES)
    expected = []
    sorter.prepare()
    while ready := sorted(sorter.get_ready(), key=list(DEPENDENCIES).index):
        expected += [("assistant", node) for node in ready] + [
            ("tool", node) for node in ready
        ]
        sorter.done(*ready)
    actual = [
        (
            message["role"],
            (
                message["tool_call_id"]
                if message["role"] == "tool"
                else message["tool_calls"][0]["id"]
            ),
        )
        for message in parse_messages(formatted[2, 0])
    ]
    assert actual == expected and formatted[2, 0].faults == []


def test_call_can_reference_result_from_earlier_turn(formatted):
    assert formatted[6, 0][3:] == (4, 2, [])


@pytest.mark.parametrize("conv_id, fault", list(enumerate(INVALID_CONVERSATIONS, 100)))
def test_reports_validation_error_without_dropping_messages(formatted, conv_id, fault):
    row = formatted[conv_id, 0]
    assert row.faults == [fault] and len(parse_messages(row)) >= len(
        INVALID_CONVERSATIONS[fault]
    )


def test_splits_long_conversation_into_parts(formatted):
    parts = [parse_messages(formatted[3, part]) for part in range(3)]
    assert [message["role"] for message in parts[0][:2]] == ["assistant", "tool"] and (
        3,
        3,
    ) not in formatted
    assert [message["content"] for part in parts for message in part][2:] == [
        prose(1000, seed) for seed in range(9)
    ]


def test_preserves_edge_case_messages(formatted):
    parts = sorted(row for row in formatted.values() if row.conv_id == 4)
    assert [
        (message["role"], message["content"])
        for row in parts
        for message in parse_messages(row)
    ] == CONVERSATIONS[4]
    assert parse_messages(formatted[5, 0])[0]["tool_calls"][0]["arguments"] == {"a": 1}
    assert formatted[None, 0][3:] == (3, 1, [])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        create_documents_df(spark, [], MESSAGES), create_documents_df(spark, [], TOOLS)
    ).isEmpty()


def test_validates_nested_schemas(spark):
    stop_schema = {
        "properties": {"city": {"type": "string", "minLength": 2, "maxLength": 4}},
        "required": ["city"],
    }
    properties = {
        "stops": {"type": "array", "items": stop_schema, "minItems": 1, "maxItems": 2},
        "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "class": {"enum": ["first", 2, None]},
        "notes": {"additionalProperties": {"type": "boolean"}},
    }
    schema = {"type": "object", "properties": properties, "additionalProperties": False}
    cases = [
        (
            {
                "stops": [{"city": "Köln"}],
                "seats": 9.0,
                "class": 2,
                "notes": {"late": True},
            },
            [],
        ),
        ({"seats": None, "class": None}, []),
        ([], ["$: type"]),
        ({"other": 1, "stops": []}, ["$.stops: minItems", "$: additionalProperties"]),
        ({"stops": [{"city": "Rome"}] * 3}, ["$.stops: maxItems"]),
        (
            {"stops": [{"city": 5}, {}]},
            ["$.stops[0].city: type", "$.stops[1]: required"],
        ),
        (
            {"stops": [{"city": "x"}, {"city": "Paris"}]},
            ["$.stops[0].city: minLength", "$.stops[1].city: maxLength"],
        ),
        (
            {"seats": 0.5, "class": "2"},
            ["$.class: enum", "$.seats: minimum", "$.seats: type"],
        ),
        (
            {"seats": 10, "stops": None, "notes": {"x": 1}},
            ["$.notes.x: type", "$.seats: maximum", "$.stops: type"],
        ),
    ]
    values_df = create_local_dataframe(
        spark, [(json.dumps(value),) for value, _ in cases], "value string"
    )
    violations_df = values_df.select(
        find_schema_violations(parse_json("value"), parse_json(lit(json.dumps(schema))))
    )
    assert [row[0] for row in violations_df.collect()] == [
        expected for _, expected in cases
    ]


def test_validates_schema_refs_combinators_and_constraints(spark):
    node_schema = {
        "type": "object",
        "properties": {"n": {"type": "integer"}, "next": {"$ref": "#/$defs/link"}},
    }
    linked_list_schema = {
        "$defs": {"link": node_schema},
        "anyOf": [{"$ref": "#/$defs/link"}, {"type": "null"}],
    }
    nullable_array_schema = {
        "anyOf": [{"type": "array", "items": {"type": "string"}}, {"type": "null"}]
    }
    tuple_schema = {
        "prefixItems": [{"const": "x"}, {"const": None}],
        "items": {"type": "integer"},
        "uniqueItems": True,
    }
    price_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 20, "multipleOf": 0.01}
    nested_value = {"n": "last"}
    for _ in range(20):
        nested_value = {"n": 1, "next": nested_value}
    cases = [
        (linked_list_schema, None, []),
        (linked_list_schema, {"n": 1, "next": {"n": 2}}, []),
        (linked_list_schema, nested_value, [f"${'.next' * 20}.n: type"]),
        (
            {"type": "array", "items": {"$ref": "#"}},
            [[[]], [[[1]]]],
            ["$[1][0][0][0]: type"],
        ),
        ({"$ref": "#", "type": "string"}, 1, ["$: type"]),
        ({"$ref": "#/$defs/missing"}, 1, []),
        (nullable_array_schema, None, []),
        (nullable_array_schema, ["a", 1], ["$[1]: type"]),
        (nullable_array_schema, 5, ["$: anyOf"]),
        ({"oneOf": [{"required": ["a"]}, {"required": ["b"]}]}, {"c": 1}, ["$: anyOf"]),
        (
            {"allOf": [{"minProperties": 2}, {"maxProperties": 0}]},
            {"a": 1},
            ["$: maxProperties", "$: minProperties"],
        ),
        (tuple_schema, ["x", None, 1], []),
        (tuple_schema, ["y", 0, 0], ["$: uniqueItems", "$[0]: const", "$[1]: const"]),
        (price_schema, 19.99, []),
        (price_schema, 0, ["$: exclusiveMinimum"]),
        (price_schema, 20.005, ["$: exclusiveMaximum", "$: multipleOf"]),
        ({"minimum": 0, "exclusiveMinimum": True, "multipleOf": 0}, 0.5, []),
    ]
    rows = [(json.dumps(schema), json.dumps(value)) for schema, value, _ in cases]
    cases_df = create_local_dataframe(spark, rows, "schema string, value string")
    violations_df = cases_df.select(
        find_schema_violations(parse_json("value"), parse_json("schema"))
    )
    assert [row[0] for row in violations_df.collect()] == [
        expected for *_, expected in cases
    ]
