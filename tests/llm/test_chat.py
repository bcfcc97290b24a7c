"""Tests for conversation formatting. All conversations, tool calls and results are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doclabel.llm import json_values
from doclabel.llm.chat import CALLS_TYPE, format_conversations
from doclabel.llm.tool_calls import ToolCall, sort_topologically
from doclabel.sources.tables import read_table
from tests.llm.corpora import documents, get_physical_plan

SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {CALLS_TYPE}, tool_call_id string"
)
TOOLS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2},
            "days": {"type": "integer", "minimum": 1, "maximum": 7},
            "units": {"type": "array", "items": {"enum": ["C", 1]}, "maxItems": 2},
        },
        "required": ["city"],
        "additionalProperties": False,
    }
}


def make_find_call(call_id, city='"Ulm"', name="find") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": f'{{ "days": 2.0, "city": {city} }}',
    }


def make_dependent_call(call_id: str, dependency_id: str) -> dict:
    return make_find_call(call_id, f'{{"$result": "{dependency_id}"}}')


def make_message_row(conv_id, turn, role, text) -> tuple:
    return conv_id, turn, role, text, None, None


def make_tool_call_row(conv_id, turn, *tool_calls, text=None) -> tuple:
    return conv_id, turn, "assistant", text, list(tool_calls), None


def make_tool_result_row(conv_id, turn, call_id, text="ok") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def summarize_messages(text: str) -> list:
    """Return each message's content, or ``?<id>`` for a tool call."""
    messages = json.loads(text)
    return [
        m["content"] if "content" in m else f"?{m['tool_call']['id']}" for m in messages
    ]


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        make_message_row(1, 0, "user", 'Wetter in "Köln"?\n'),
        make_tool_call_row(
            1, 1, make_dependent_call("b", "a"), make_find_call("a"), text="Looking."
        ),
        make_tool_result_row(1, 2, "b", "B"),
        make_message_row(1, 3, "assistant", "Sunny."),
        make_tool_result_row(1, 4, "a", "A"),
        *[
            make_tool_call_row(
                2,
                0,
                make_find_call("a", "7"),
                make_find_call("b", "oops"),
                make_find_call("c", name="lose"),
            )
        ]
        * 2,
        make_tool_call_row(
            2,
            1,
            make_dependent_call("d", "e"),
            make_dependent_call("e", "d"),
            make_dependent_call("f", "a"),
            make_dependent_call("g", "h"),
            None,
        ),
        make_tool_call_row(
            2, 2, make_find_call("a"), make_dependent_call("h", "nowhere")
        ),
        *(
            make_tool_result_row(2, 3, call_id, call_id.upper())
            for call_id in "aabcdefg"
        ),
        make_tool_result_row(2, 4, "a", "again"),
        make_tool_result_row(2, 5, "z", "stray"),
        make_tool_result_row(2, 6, None, "nameless"),
        make_message_row(None, None, "user", "last"),
        *[make_message_row(None, 1, None, None)] * 3,
        make_message_row(None, 2, "user", ""),
        make_tool_call_row(None, 3, make_find_call("a")),
        make_tool_result_row(None, 0, "a", "x" * 300_000),
        make_message_row(3, 0, "user", "one"),
        make_message_row(3, 0, "user", "two"),
    ]
    result = format_conversations(documents(spark, rows, SCHEMA), TOOLS)
    assert "ShuffledHashJoin" in get_physical_plan(result)
    return {row.conv_id: row for row in result.collect()}


def test_calls_follow_dependencies_and_results_follow_calls(formatted):
    assert formatted[1][1:5] == (0, 7, 2, [])
    assert formatted[1].json == (
        '[{"content":"Wetter in \\"Köln\\"?\\n","role":"user"},'
        '{"content":"Looking.","role":"assistant"},'
        '{"role":"assistant","tool_call":'
        '{"arguments":{"city":"Ulm","days":2},"id":"a","name":"find"}},'
        '{"content":"A","role":"tool","tool_call_id":"a"},'
        '{"role":"assistant","tool_call":'
        '{"arguments":{"city":{"$result":"a"},"days":2},"id":"b","name":"find"}},'
        '{"content":"B","role":"tool","tool_call_id":"b"},'
        '{"content":"Sunny.","role":"assistant"}]'
    )


def test_invalid_calls_and_results_are_kept_and_reported(formatted):
    expected = "?a A ?b B ?c C ?f F ?g G ?None ?d D ?e E ?a ?h again stray nameless"
    assert summarize_messages(formatted[2].json) == expected.split()
    assert list(map(tuple, formatted[2].problems)) == [
        ("a", "invalid_arguments: $.city breaks type"),
        ("b", "malformed_arguments"),
        ("c", "unknown_tool"),
        ("g", "unmet_dependency"),
        (None, "unknown_tool"),
        (None, "missing_result"),
        ("d", "dependency_cycle"),
        ("e", "dependency_cycle"),
        ("a", "duplicate_call_id"),
        ("h", "missing_result"),
        ("h", "unmet_dependency"),
        ("a", "duplicate_result"),
        ("z", "orphan_result"),
        (None, "orphan_result"),
    ]


def test_handles_nulls_ties_and_duplicate_rows(formatted):
    assert summarize_messages(formatted[None].json) == [
        None,
        "",
        "?a",
        "x" * 300_000,
        "last",
    ]
    assert sorted(summarize_messages(formatted[3].json)) == ["one", "two"]


def test_large_conversation_is_split_into_bounded_parts_without_data_loss(spark):
    rows = [make_tool_call_row(1, n, make_find_call(f"c{n}")) for n in range(300)] + [
        make_message_row(2, 0, "user", "short")
    ]
    rows += [make_tool_result_row(1, 1000 - n, f"c{n}", f"r{n}") for n in range(300)]
    result = format_conversations(
        documents(spark, rows, SCHEMA), TOOLS, part_bytes=4000
    )
    *parts, short_conversation = result.orderBy("conv_id", "part").collect()
    assert len(parts) > 8 and all(len(part.json) < 4300 for part in parts)
    expected = [message for n in range(300) for message in (f"?c{n}", f"r{n}")]
    assert [
        message for part in parts for message in summarize_messages(part.json)
    ] == expected
    assert summarize_messages(short_conversation.json) == ["short"]


def test_conversations_without_tool_columns(spark, data_dir):
    messages = read_table(spark, data_dir, "conversations")
    expected = {}
    for row in messages.orderBy("turn").collect():
        expected.setdefault(row.conv_id, []).append(
            {"role": row.role, "content": row.text}
        )
    result = format_conversations(messages, {}).collect()
    assert {row.conv_id: json.loads(row.json) for row in result} == expected


def test_accepts_empty_input_and_rejects_unsupported_schema(spark):
    assert format_conversations(documents(spark, [], SCHEMA), TOOLS).collect() == []
    with pytest.raises(ValueError, match="oneOf"):
        format_conversations(
            documents(spark, [], SCHEMA), {"t": {"items": {"oneOf": []}}}
        )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"city": "Ulm", "days": 7e0, "units": ["C", 1.0]}', []),
        ('{"days": true}', ["$.city is missing", "$.days breaks type"]),
        (
            '{"city": "U", "days": 0}',
            ["$.city breaks minLength", "$.days breaks minimum"],
        ),
        (
            '{"city": "Ulm", "days": 1.5, "x": 1}',
            ["$.days breaks type", "$.x is not allowed"],
        ),
        ('{"city": "Ulm", "units": [true]}', ["$.units[0] breaks enum"]),
        ('{"city": "Ulm", "units": [1, 1, 1]}', ["$.units breaks maxItems"]),
        ("[]", ["$ breaks type"]),
    ],
)
def test_schema_violations(arguments, expected):
    assert (
        list(json_values.find_violations(json_values.parse(arguments), TOOLS["find"]))
        == expected
    )


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '{"a":1,"a":2}', "{", "[" * 201 + "]" * 201]
)
def test_parse_rejects_non_strict_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@given(
    st.recursive(
        st.none()
        | st.booleans()
        | st.floats(allow_nan=False, allow_infinity=False)
        | st.text(),
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_preserves_value_and_ignores_formatting(value):
    text = json_values.canonical(json_values.parse(json.dumps(value, indent=2)))
    assert json.loads(text) == value
    assert json_values.canonical(json_values.parse(text)) == text


@given(
    st.permutations(range(9)), st.sets(st.tuples(st.integers(0, 8), st.integers(0, 8)))
)
def test_acyclic_calls_are_sorted_after_their_dependencies(call_order, edges):
    dependencies = {
        str(n): [str(a) for a, b in edges if a < b == n] for n in call_order
    }
    sorted_calls = sort_topologically(
        [
            ToolCall(call_id, "", list(dependencies[call_id]), [])
            for call_id in dependencies
        ]
    )
    positions = {call.id: index for index, call in enumerate(sorted_calls)}
    assert all(
        positions[dependency_id] < positions[call_id]
        for call_id in dependencies
        for dependency_id in dependencies[call_id]
    )
    assert len(sorted_calls) == 9 and not any(call.problems for call in sorted_calls)
