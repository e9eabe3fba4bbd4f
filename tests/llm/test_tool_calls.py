import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from issueclock.llm.json_schema import find_violations
from issueclock.llm.tool_calls import format_transcripts, link_tool_calls
from tests.llm.support import assert_no_python_udfs
from tests.support import collect_dicts, create_df, values

# All chat turns and tools in this file are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "maxLength": 5, "pattern": "^[a-z]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "by": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"properties": {"way": {"enum": ["up", 1]}}, "required": ["way"]},
        },
    },
}
ARGUMENT_CASES = [
    ({"q": "a", "n": 2.0, "by": [{"way": "up", "more": 1}, {"way": 1}]}, []),
    ({"q": "a", "n": None}, []),
    ({}, ["$.q: required"]),
    ([1], ["$: type"]),
    ({"q": None, "x": 1}, ["$.q: type", "$.x: not allowed"]),
    ({"q": "", "n": 0.5}, ["$.n: minimum", "$.n: type", "$.q: minLength"]),
    ({"q": "Abcdef", "n": "10"}, ["$.n: type", "$.q: maxLength", "$.q: pattern"]),
    ({"q": "a", "n": 10, "by": []}, ["$.by: minItems", "$.n: maximum"]),
    (
        {"q": "a", "by": [{"way": "1"}, {}, 3]},
        ["$.by: maxItems", "$.by[0].way: enum", "$.by[1].way: required"],
    ),
]


def call(call_id, *depends_on, name="search", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {"q": "a"},
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_shuffled_dependency_graph():
    rng = random.Random(5)
    dependencies = {
        f"c{idx}": [f"c{n}" for n in rng.sample(range(idx), min(idx, 1))]
        for idx in range(14)
    }
    return dict(rng.sample(sorted(dependencies.items()), len(dependencies)))


CONVERSATIONS = {
    1: [
        ("user", f"Quote: {call('no')}"),
        (
            "assistant",
            f"On it. {call('b', 'a')} {call('a', arguments={'q': 'a', 'n': 2.0})}",
        ),
        result("b", {"z": 1, "a": [None, "é"]}),
        result("a"),
        ("assistant", "Done."),
    ],
    2: [
        ("assistant", call("a") + call("a") + call("b", "gone")),
        result("a"),
        result("a", 2),
        result("c"),
    ],
    3: [
        ("assistant", call("a", "b") + call("b", "a", "z") + call("c", "a") + call("z"))
    ],
    4: [
        ("assistant", '<tool_call>{"id": '),
        ("tool", "plain"),
        ("tool", None),
        (None, None),
    ],
    5: [("assistant", call("a", name="other") + call("b", arguments="{broken"))],
    6: [("assistant", call("a", arguments='{"q": 5}')), result("a")],
    7: [
        ("assistant", call(call_id, *depends_on))
        for call_id, depends_on in make_shuffled_dependency_graph().items()
    ]
    + [result(call_id) for call_id in make_shuffled_dependency_graph()],
    8: [("user", "")] * 255
    + [("assistant", call("a")), result("a"), ("user", "x" * 500_000)],
}


@pytest.fixture(scope="module")
def tools(spark):
    return create_df(
        spark,
        "name string, parameters string",
        [("search", json.dumps(SEARCH_TOOL_SCHEMA))] * 2,
    )


@pytest.fixture(scope="module")
def transcripts(spark, tools):
    rows = [
        (conv_id, idx, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for idx, turn in enumerate(turns)
    ]
    rows += [*rows[:3], (None, 0, "assistant", call("a")), (9, None, "user", "When?")]
    turns = create_df(spark, TURNS_SCHEMA, rows).withColumns(
        {"kind": lit(1), "order": lit(2)}
    )
    formatted = format_transcripts(link_tool_calls(turns, tools))
    assert_no_python_udfs(formatted)
    return {(row["conv_id"], row["part"]): row for row in collect_dicts(formatted)}


def extract_roles_and_call_ids(row):
    messages = json.loads(row["transcript"])["messages"]
    return [
        (
            message["role"],
            message.get("tool_call_id") or message.get("tool_call", {}).get("id"),
        )
        for message in messages
    ]


def test_validates_nested_arguments_against_schema(spark):
    rows = [
        (idx, json.dumps(arguments))
        for idx, (arguments, _) in enumerate(ARGUMENT_CASES)
    ]
    violations = find_violations(
        parse_json("value"), parse_json(lit(json.dumps(SEARCH_TOOL_SCHEMA)))
    )
    validated = create_df(spark, "at int, value string", rows).withColumn(
        "faults", violations
    )
    assert [actual for _, actual in values(validated, "at", "faults")] == [
        row[1] for row in ARGUMENT_CASES
    ]


def test_valid_conversation_serializes_to_canonical_json(transcripts):
    def make_call_message(call_id, depends_on, arguments):
        body = {
            "id": call_id,
            "name": "search",
            "depends_on": depends_on,
            "arguments": arguments,
        }
        return {"role": "assistant", "tool_call": body}

    def make_result_message(call_id, content):
        return {
            "role": "tool",
            "name": "search",
            "tool_call_id": call_id,
            "content": content,
        }

    messages = [
        {"role": "user", "content": f"Quote: {call('no')}"},
        {"role": "assistant", "content": "On it."},
        make_call_message("a", [], {"q": "a", "n": 2}),
        make_result_message("a", "ok"),
        make_call_message("b", ["a"], {"q": "a"}),
        make_result_message("b", {"z": 1, "a": [None, "é"]}),
        {"role": "assistant", "content": "Done."},
    ]
    canonical = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    row = transcripts[1, 0]
    assert (row["transcript"], row["n_calls"], row["is_valid"]) == (canonical, 2, True)


def test_reports_validation_errors_without_dropping_messages(transcripts):
    actual = {
        conv_id: (
            transcripts[conv_id, 0]["n_messages"],
            transcripts[conv_id, 0]["problems"],
        )
        for conv_id in range(2, 7)
    }
    assert actual == {
        2: (
            6,
            [
                "duplicate_call",
                "duplicate_result",
                "missing_result",
                "orphan_result",
                "unknown_dependency",
            ],
        ),
        3: (4, ["circular_dependency", "missing_result"]),
        4: (4, ["malformed_call", "malformed_result"]),
        5: (2, ["malformed_arguments", "missing_result", "unknown_tool"]),
        6: (2, ["$.q: type"]),
    }
    assert (
        transcripts[None, None]["problems"]
        == transcripts[9, None]["problems"]
        == ["unplaced"]
    )


def test_calls_and_results_are_topologically_sorted(transcripts):
    order = extract_roles_and_call_ids(transcripts[7, 0])
    for call_id, depends_on in make_shuffled_dependency_graph().items():
        call_idx = order.index(("assistant", call_id))
        assert order[call_idx + 1] == ("tool", call_id)
        assert all(
            order.index(("tool", dependency)) < call_idx for dependency in depends_on
        )


def test_splitting_long_conversation_keeps_call_and_result_together(transcripts):
    assert extract_roles_and_call_ids(transcripts[8, 0])[-2:] == [
        ("assistant", "a"),
        ("tool", "a"),
    ]
    assert [transcripts[8, part]["n_messages"] for part in (0, 1)] == [257, 1]


def test_skewed_conversation_id_is_split_without_dropping_messages(spark, tools):
    rows = [(1, 0, "user", f"Hello {idx}") for idx in range(30)]
    rows += [
        (1, 1, "assistant", call("a")),
        (1, 2, *result("a")),
        *[(2, 0, "user", "Hi")] * 30,
    ]
    messages = link_tool_calls(create_df(spark, TURNS_SCHEMA, rows), tools)
    formatted = format_transcripts(messages, messages_per_part=20)
    assert values(formatted, "conv_id", "first_turn", "n_messages", "problems") == [
        *[(1, 0, 1, ["overcrowded"])] * 30,
        (1, 1, 2, ["overcrowded"]),
        (2, 0, 1, []),
    ]


def test_empty_input_returns_no_rows(spark, tools):
    assert (
        format_transcripts(
            link_tool_calls(create_df(spark, TURNS_SCHEMA, []), tools)
        ).collect()
        == []
    )
