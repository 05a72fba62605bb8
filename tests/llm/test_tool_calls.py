"""Tests for tool call linking and conversation formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.compare import assert_same_rows
from tillgate.llm.json_schema import conforms
from tillgate.llm.tool_calls import format_conversations, link_tool_calls

SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "add", arguments: object = None
) -> tuple:
    fields = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"a": 1},
        "depends_on": depends_on,
    }
    return "tool_call", json.dumps(fields)


def result(call_id: str, content: object = "done") -> tuple:
    return "tool", json.dumps({"id": call_id, "content": content})


def make_conversation(conv_id: int | None, *messages: tuple) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_formats_out_of_order_messages_as_canonical_json(spark):
    rows = make_conversation(
        1,
        ("user", 'Add "é"\n'),
        make_tool_call(
            "b", "a", arguments='{"z": [1.50, {"y": null, "x": true}],  "a": 2}'
        ),
        result("a", {"sum": 1, "carry": 0}),
        make_tool_call("a"),
        ("assistant", "Done."),
        result("b"),
    )
    (actual,) = format_conversations(table(spark, SCHEMA, rows * 2), TOOLS).collect()
    assert actual[:-1] == (1, 0, 6, 2, [], True)
    assert actual.json == (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},'
        '{"arguments":{"a":1},"id":"a","name":"add","role":"tool_call"},'
        '{"content":{"carry":0,"sum":1},"id":"a","role":"tool"},'
        '{"arguments":{"a":2,"z":[1.5,{"x":true,"y":null}]},"depends_on":["a"],'
        '"id":"b","name":"add","role":"tool_call"},'
        '{"content":"done","id":"b","role":"tool"},'
        '{"content":"Done.","role":"assistant"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    cases = [
        [(make_tool_call("a", name="erase"), ["unknown_tool"]), (result("a"), [])],
        [
            (
                make_tool_call("a", arguments={"a": "1"}),
                ["invalid_arguments", "unanswered"],
            )
        ],
        [(make_tool_call("a", arguments="{cut"), ["invalid_arguments", "unanswered"])],
        [(("tool_call", '{"id": "a"'), ["malformed"]), (result("a"), ["orphan"])],
        [
            (("tool_call", '{"id": "a"}'), ["malformed"]),
            (("tool", None), ["malformed"]),
        ],
        [
            (make_tool_call("a"), []),
            (result("a"), []),
            (make_tool_call("a"), ["duplicate_id"]),
        ],
        [
            (make_tool_call("a"), []),
            (result("a"), []),
            (result("a", 2), ["duplicate_id"]),
        ],
        [(make_tool_call("a", "gone"), ["unanswered", "unknown_dependency"])],
        [(make_tool_call("a", "a"), ["unanswered", "circular"])],
        [
            (make_tool_call(a, b), ["unanswered", "circular"])
            for a, b in ("ab", "bc", "ca", "da")
        ],
    ]
    rows = [
        row
        for n, case in enumerate(cases)
        for row in make_conversation(n, *(m for m, _ in case))
    ]
    linked = link_tool_calls(table(spark, SCHEMA, rows), TOOLS)
    expected = [
        (n, k, problems)
        for n, c in enumerate(cases)
        for k, (_, problems) in enumerate(c)
    ]
    position = "row_number() OVER (PARTITION BY conv_id ORDER BY `order`) - 1"
    assert_same_rows(linked.selectExpr("conv_id", position, "problems"), expected)


def test_long_conversation_is_topologically_sorted_and_split_into_parts(spark):
    rng = random.Random(5)
    dependencies = {
        n: rng.sample(range(n // 30 * 30), min(n // 30, 2)) for n in range(120)
    }
    messages = [
        make_tool_call(str(n), *map(str, dep_ids))
        for n, dep_ids in dependencies.items()
    ]
    messages += [result(str(n)) for n in dependencies]
    rng.shuffle(messages)

    turns = table(spark, SCHEMA, make_conversation(None, *messages))
    parts = (
        format_conversations(turns, TOOLS, messages_per_part=100)
        .orderBy("part")
        .collect()
    )
    assert [part.n_messages for part in parts] == [100, 100, 40]
    assert all(part.valid for part in parts)
    order = [
        (m["role"], int(m["id"]))
        for part in parts
        for m in json.loads(part.json)["messages"]
    ]
    for n, dep_ids in dependencies.items():
        call_index = order.index(("tool_call", n))
        assert order[call_index + 1] == ("tool", n)
        assert all(order.index(("tool", dep_id)) < call_index for dep_id in dep_ids)


def test_preserves_edge_case_rows(spark):
    rows = [(1, 0, "user", text) for text in EDGE_CASE_TEXTS]
    rows += [(1, None, None, "last"), (1, -1, None, None)]
    turns = table(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS call_id", "2 AS position", "3 AS json"
    )
    first, *tied, last = json.loads(format_conversations(turns, {}).first().json)[
        "messages"
    ]
    assert (first, last) == ({}, {"content": "last"})
    assert {message.get("content") for message in tied} == set(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, SCHEMA, []), TOOLS).count() == 0


def test_validates_nested_json_schemas(spark):
    point_schema = {
        "properties": {"x": {"type": ["number", "null"]}},
        "additionalProperties": False,
    }
    schema = {
        "type": "object",
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 3},
            "name": {"type": "string", "minLength": 1, "maxLength": 2},
            "unit": {"enum": ["m", 1, None]},
            "path": {"type": "array", "items": point_schema},
        },
        "additionalProperties": {"type": "boolean"},
    }
    valid = [
        {},
        {"n": 3.0},
        {"name": "éé"},
        {"unit": None},
        {"unit": 1},
        {"flag": False},
    ]
    valid += [{"path": [{"x": None}, {"x": 1e30}, {}, 5]}]
    invalid = [
        [],
        "{}",
        None,
        {"n": 0},
        {"n": 1.5},
        {"n": "2"},
        {"n": True},
        {"n": None},
        {"name": ""},
    ]
    invalid += [
        {"unit": "1"},
        {"flag": 0},
        {"path": [{"y": 1}]},
        {"path": [{"x": "1"}]},
        {"path": {}},
    ]
    rows = [
        (json.dumps(v), ok)
        for values, ok in ((valid, True), (invalid, False))
        for v in values
    ]
    df = table(spark, "text string, ok boolean", rows)
    assert_same_rows(df.select("text", conforms(parse_json("text"), schema)), rows)

    with pytest.raises(ValueError, match="oneOf"):
        conforms(col("text"), {"oneOf": []})
