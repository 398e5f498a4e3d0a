"""Test linking, ordering, validating and serialising tool calls. All chat messages are synthetic."""

import json
from graphlib import TopologicalSorter

from pyspark.sql import functions as F

from blotterlake.llm.json_schema import find_schema_violations
from blotterlake.llm.tool_calls import (
    MESSAGE_SCHEMA,
    TOOL_SCHEMA,
    link_tool_calls,
    serialise_conversations,
)
from blotterlake.operators.frames import create_local_df
from tests.compare import group_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import documents, sort_rows

SEARCH_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string", "minLength": 2, "maxLength": 4},
        "limit": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
        "mode": {"const": {"a": 1, "b": [2]}},
        "filters": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "required": ["field"],
                "properties": {"field": {"enum": ["date", 7]}},
            },
        },
    },
}
TOOLS = [("search", json.dumps(SEARCH_SCHEMA)), ("free", None), (None, "{}")]


def make_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def make_call_message(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_schemaless_call(call_id, *depends_on):
    return call_id, "free", None, list(depends_on)


def build_events(spark, messages):
    return link_tool_calls(
        documents(spark, messages, MESSAGE_SCHEMA),
        create_local_df(spark, TOOLS, TOOL_SCHEMA),
    )


def test_finds_schema_violations_at_any_depth(spark):
    expected = {
        '{"query": "😀😀", "limit": 9.0, "mode": {"b": [2.0], "a": 1}, "filters": [{"field": 7}]}': [],
        '{"query": "abcd", "limit": null}': [],
        '{"limit": "3", "a.b": 1}': [
            "$.a.b: unexpected",
            "$.limit: type",
            "$.query: required",
        ],
        '{"query": "a", "limit": 0.5}': [
            "$.limit: minimum",
            "$.limit: type",
            "$.query: minLength",
        ],
        '{"query": "abcde", "limit": 10}': [
            "$.limit: exclusiveMaximum",
            "$.query: maxLength",
        ],
        '{"query": null, "mode": 1}': ["$.mode: const", "$.query: type"],
        '{"query": "ab", "filters": [{"field": "7"}, {}, 3]}': [
            "$.filters: maxItems",
            "$.filters[0].field: enum",
            "$.filters[1].field: required",
        ],
        "[]": ["$: type"],
        None: [],
    }
    violations = find_schema_violations(
        F.try_parse_json("json"), F.parse_json(F.lit(json.dumps(SEARCH_SCHEMA)))
    )
    json_df = create_local_df(spark, zip(expected), "json string").repartition(2)
    assert dict(json_df.select("json", violations).collect()) == expected


def test_serialises_conversation_in_causal_order_as_canonical_json(spark):
    search_call = ("s", "search", ' { "query" : "\\u00e9\\n", "limit": 2.0 } ', None)
    messages = [
        make_message(1, 0, "user", 'Say "é"'),
        make_result_message(1, 1, "f", "second"),
        make_call_message(
            1, 2, make_schemaless_call("f", "s"), search_call, text="Looking."
        ),
        make_message(1, 3, "assistant", "é"),
        make_result_message(1, 4, "s", "first"),
    ]
    events = [
        {"role": "user", "content": 'Say "é"'},
        {"role": "assistant", "content": "Looking."},
        {
            "role": "assistant",
            "call_id": "s",
            "name": "search",
            "arguments": {"query": "é\n", "limit": 2},
        },
        {"role": "tool", "call_id": "s", "content": "first"},
        {
            "role": "assistant",
            "call_id": "f",
            "name": "free",
            "arguments": {},
            "depends_on": ["s"],
        },
        {"role": "tool", "call_id": "f", "content": "second"},
        {"role": "assistant", "content": "é"},
    ]
    document = {"conv_id": 1, "part": 0, "events": events}
    canonical = json.dumps(
        document, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_sorted_tuples(
        serialise_conversations(build_events(spark, messages))
    ) == [(1, 0, 7, 2, "", True, canonical)]


def test_orders_calls_by_topological_layer(spark, random):
    messages, expected = [], {}
    for conv_id in range(20):
        graph = {
            f"c{n}": [f"c{m}" for m in range(n) if random.random() < 0.2]
            for n in range(15)
        }
        shuffled_ids = random.sample(list(graph), len(graph))
        messages.append(
            make_call_message(
                conv_id,
                5,
                *(
                    make_schemaless_call(call_id, *graph[call_id])
                    for call_id in shuffled_ids
                ),
            )
        )
        messages += [
            make_result_message(conv_id, random.randrange(10), call_id)
            for call_id in shuffled_ids
        ]
        sorter = TopologicalSorter(graph)
        sorter.prepare()
        while layer := sorted(sorter.get_ready(), key=shuffled_ids.index):
            expected.setdefault((conv_id,), []).extend(
                (kind, call_id) for kind in ("call", "result") for call_id in layer
            )
            sorter.done(*layer)

    actual = group_rows(
        collect_dicts(build_events(spark, messages).orderBy("place")), "conv_id"
    )
    assert {
        key: [(event["kind"], event["call_id"]) for event in events]
        for key, events in actual.items()
    } == expected


def test_reports_every_validation_error_without_dropping_events(spark, either_method):
    cases = [
        (
            [make_call_message(0, 0, make_schemaless_call(None), None)],
            ["no_id", "no_result"],
            1,
        ),
        (
            [
                make_call_message(1, 0, make_schemaless_call("a")),
                make_call_message(1, 1, make_schemaless_call("a")),
                make_result_message(1, 2, "a"),
            ],
            ["reused_id"],
            3,
        ),
        (
            [
                make_call_message(2, 0, ("a", None, "{}", None)),
                make_result_message(2, 1, "a"),
            ],
            ["unknown_tool"],
            2,
        ),
        (
            [
                make_call_message(3, 0, ("a", "search", '{"query', None)),
                make_result_message(3, 1, "a"),
            ],
            ["malformed_arguments"],
            2,
        ),
        (
            [
                make_call_message(4, 0, ("a", "search", "{}", None)),
                make_result_message(4, 1, "a"),
            ],
            ["$.query: required"],
            2,
        ),
        (
            [
                make_call_message(5, 0, make_schemaless_call("a", "z", None)),
                make_result_message(5, 1, "a"),
            ],
            ["unknown_dependency"],
            2,
        ),
        (
            [
                make_call_message(6, 0, make_schemaless_call("a", "b")),
                make_call_message(6, 1, make_schemaless_call("b")),
            ],
            ["later_dependency", "no_result"],
            2,
        ),
        (
            [
                make_call_message(
                    7,
                    0,
                    make_schemaless_call("a", "b"),
                    make_schemaless_call("b", "a"),
                    make_schemaless_call("c", "a"),
                )
            ],
            ["cyclic_dependency", "no_result"],
            3,
        ),
        (
            [make_result_message(8, 0, "a"), make_result_message(8, 1, None)],
            ["no_call"],
            2,
        ),
        (
            [
                make_call_message(9, 0, make_schemaless_call("a")),
                make_result_message(9, 1, "a"),
                make_result_message(9, 2, "a"),
            ],
            ["repeated_result"],
            3,
        ),
        ([make_message(10, None, None, None)], ["no_role"], 1),
        (
            [
                make_call_message(11, 0, make_schemaless_call("a")),
                make_result_message(11, 3, "a"),
                make_call_message(11, 2, make_schemaless_call("b", "a")),
                make_result_message(11, 1, "b"),
            ],
            [],
            4,
        ),
        (
            [
                make_call_message(12, 0, make_schemaless_call("a", "z")),
                make_result_message(12, 1, "a"),
                make_result_message(12, 2, "z"),
            ],
            ["no_call", "unknown_dependency"],
            3,
        ),
        (
            [
                make_call_message(13, 0, make_schemaless_call("a", "b")),
                make_call_message(13, 1, make_schemaless_call("b")),
                make_result_message(13, 2, "a"),
                make_result_message(13, 3, "b"),
            ],
            ["later_dependency"],
            4,
        ),
        (
            [
                make_call_message(None, None, make_schemaless_call("a")),
                make_result_message(None, None, "a"),
                make_result_message(None, None, "a"),
            ],
            [],
            2,
        ),
    ]
    events = build_events(
        spark, [message for messages, _, _ in cases for message in messages]
    )
    actual = collect_sorted_tuples(
        serialise_conversations(events), "conv_id", "problems", "valid", "n_events"
    )
    assert actual == sort_rows(
        (rows[0][0], "; ".join(errors), not errors, n_events)
        for rows, errors, n_events in cases
    )


def test_large_conversation_is_numbered_across_tasks_and_split_into_parts(
    spark, large_data_methods
):
    texts = [*(f"turn {n}" for n in range(997)), "x" * 2_000_000]
    messages = [
        *(make_message(1, n // 2, "user", text) for n, text in enumerate(texts)),
        make_message(1, None, "user", "last"),
    ]
    parts = collect_sorted_tuples(
        serialise_conversations(build_events(spark, messages), part_events=400),
        "part",
        "json",
    )
    assert parts == collect_sorted_tuples(
        serialise_conversations(build_events(spark, messages[::-1]), 400),
        "part",
        "json",
    )

    contents = [
        [event["content"] for event in json.loads(document)["events"]]
        for _, document in parts
    ]
    assert list(map(len, contents)) == [400, 400, 199] and contents[-1].pop() == "last"
    turn_by_text = {text: n // 2 for n, text in enumerate(texts)}
    assert [turn_by_text[text] for part in contents for text in part] == sorted(
        turn_by_text.values()
    )


def test_empty_input_without_tool_columns_returns_no_rows(spark):
    empty_df = create_local_df(
        spark, [], "conv_id int, turn int, role string, text string"
    )
    assert (
        serialise_conversations(
            link_tool_calls(empty_df, create_local_df(spark, [], TOOL_SCHEMA))
        ).collect()
        == []
    )
