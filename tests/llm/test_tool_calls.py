"""Tests for linking, ordering, validating and serializing tool calls. All turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from cinegrove.llm.json_schema import conforms_to_schema
from cinegrove.llm.tables import SCHEMAS
from cinegrove.llm.tool_calls import format_conversations
from cinegrove.session import create_local_df
from tests.llm.corpus import with_conflicting_columns

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "unit": {"enum": ["m", 5, None]},
        "tags": {"type": ["array", "null"], "items": {"type": "string"}},
        "inner": {"required": ["x"], "additionalProperties": {"type": "boolean"}},
    },
    "required": ["n"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"add": ADD_TOOL_SCHEMA, "any": {}}


def call(call_id, *dependencies, name="any", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "depends_on": dependencies,
        "arguments": arguments or {},
    }


def result(call_id, content="done"):
    return "tool", {"content": content, "call_id": call_id}


def format_message_rows(spark, rows, **options):
    records = [
        {
            "conv_id": conv_id,
            "turn": turn,
            "role": role,
            "text": (
                json.dumps(text, indent=1) if isinstance(text, dict | list) else text
            ),
        }
        for conv_id, turn, role, text in rows
    ]
    messages_df = with_conflicting_columns(
        create_local_df(spark, records, SCHEMAS["conversations"]).repartition(3)
    )
    return format_conversations(messages_df, TOOL_SCHEMAS, **options)


def to_message_rows(conv_id, *messages):
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_calls_are_ordered_and_followed_by_their_results_in_canonical_json(spark):
    nested_arguments = {"z": [1.50, {"b": None, "a": 'é"\n'}], "a": True}
    rows = to_message_rows(
        1,
        ("user", "Hello"),
        (
            "tool_call",
            [
                call("b", "a", arguments=nested_arguments),
                call("a", arguments='{"y": 1, "x": 2}'),
            ],
        ),
        result("b", {"k": 1, "j": 2}),
        result("a"),
        ("tool_call", call("c", "b", name="add", arguments={"n": 3})),
        result("c"),
        ("assistant", "Bye"),
    )
    formatted_df = format_message_rows(spark, rows + rows)
    [record] = formatted_df.collect()
    parsed = json.loads(record.json)
    canonical_json = json.dumps(
        parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert record.json == canonical_json and record[:7] == (1, 0, 0, 8, 3, True, [])
    message_order = [
        message.get("id") or message.get("call_id", message["role"])
        for message in parsed["messages"]
    ]
    assert message_order == ["user", *"aabbcc", "assistant"]
    assert [parsed["messages"][n]["arguments"] for n in (1, 3)] == [
        {"x": 2, "y": 1},
        nested_arguments,
    ]
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan
    )


def test_reports_all_validation_errors_without_dropping_rows(spark):
    call_with_result = ("tool_call", call("a")), result("a")
    cases = [
        (["missing_field"] * 2, [(None, "who?"), ("user", None)]),
        (
            ["malformed"] * 3,
            [("tool_call", '{"id":"a"} x'), ("tool_call", []), ("tool", "[1")],
        ),
        (["missing_field", "malformed"], [("tool_call", None)]),
        (["unknown_tool"], [("tool_call", call("a", name="other")), result("a")]),
        (["invalid_arguments"], [("tool_call", call("a", name="add")), result("a")]),
        (
            ["invalid_arguments"],
            [("tool_call", call("a", arguments="{broken")), result("a")],
        ),
        (["cyclic_dependency"], [("tool_call", call("a", "a")), result("a")]),
        (
            ["unknown_dependency"],
            [("tool_call", call("b", "a")), result("b"), *call_with_result],
        ),
        (["repeated_id"], [*call_with_result, call_with_result[0]]),
        (["missing_result"], [call_with_result[0]]),
        (["orphan_result"], [call_with_result[1]]),
        (["repeated_result"], [*call_with_result, result("a", "again")]),
    ]
    rows = [
        row
        for n, (_, messages) in enumerate(cases)
        for row in to_message_rows(n or None, *messages)
    ]
    records = format_message_rows(spark, rows).orderBy("conv_id").collect()
    actual = [
        ([error.problem for error in row.problems], row.n_messages) for row in records
    ]
    assert actual == [(problems, len(messages)) for problems, messages in cases]
    assert all(
        len(json.loads(row.json)["messages"]) == row.n_messages for row in records
    )


def test_random_dags_are_topologically_sorted_by_depth(spark):
    rng, rows, expected = random.Random(2), [], []
    for conv_id in range(30):
        dependencies = {
            n: rng.sample(range(n), min(n, rng.randint(0, 3))) for n in range(12)
        }
        depths = {}
        for n, parents in dependencies.items():
            depths[n] = 1 + max((depths[parent] for parent in parents), default=0)
        input_order = rng.sample(range(12), 12)
        rows.append(
            (
                conv_id,
                0,
                "tool_call",
                [call(str(n), *map(str, dependencies[n])) for n in input_order],
            )
        )
        expected.append([str(n) for n in sorted(input_order, key=depths.get)])
    records = format_message_rows(spark, rows).orderBy("conv_id").collect()
    assert [
        [m["id"] for m in json.loads(row.json)["messages"]] for row in records
    ] == expected


def test_splits_long_conversations_and_skewed_turns_into_bounded_records(spark):
    rows = to_message_rows(
        1, *(("user", str(n)) for n in range(250)), ("user", "long " * 500_000)
    )
    rows += [(2, None, "user", str(n)) for n in range(1000)]
    records = (
        format_message_rows(spark, rows, turns_per_record=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.part, row.n_messages) for row in records[:3]] == [
        (0, 100),
        (1, 100),
        (2, 51),
    ]
    sizes = [row.n_messages for row in records[3:]]
    assert sum(sizes) == 1000 and max(sizes) < 150
    assert format_message_rows(spark, []).collect() == []


def test_validates_nested_arguments_against_schema(spark):
    valid = [
        {"n": 1},
        {"n": 9.0, "unit": None, "tags": None},
        {"n": 2, "unit": 5, "tags": ["a"]},
    ]
    valid += [{"n": 2, "inner": {"x": True}}, {"n": 2, "inner": "no object"}]
    invalid = [
        {},
        [],
        "n",
        {"n": 0},
        {"n": 10},
        {"n": 1.5},
        {"n": "1"},
        {"n": None},
        {"n": True},
    ]
    invalid_fields = [
        {"unit": "5"},
        {"tags": [1]},
        {"tags": [None]},
        {"tags": "a"},
        {"other": None},
    ]
    invalid += [
        {"n": 1} | field
        for field in [*invalid_fields, {"inner": {}}, {"inner": {"x": 1}}]
    ]
    arguments_df = create_local_df(
        spark, [{"text": json.dumps(x)} for x in valid + invalid], "text STRING"
    )
    actual = dict(
        arguments_df.select(
            "text", conforms_to_schema(F.parse_json("text"), ADD_TOOL_SCHEMA)
        ).collect()
    )
    expected = dict.fromkeys(map(json.dumps, valid), True)
    assert actual == expected | dict.fromkeys(map(json.dumps, invalid), False)
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(F.lit(None), {"oneOf": []})
