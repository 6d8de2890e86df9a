"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from purlin.llm import json_values
from purlin.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from tests.llm.samples import create_corpus_df, with_conflicting_columns
from tests.support.compare import assert_same_rows

BASE_COLUMNS = "conv_id long, turn long, role string, text string"
COLUMNS = f"{BASE_COLUMNS}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "step": {},
    "weather": {
        "type": "object",
        "properties": {
            "city": {"type": "string"},
            "days": {"type": "integer", "maximum": 7},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def make_tool_call_row(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def step(call_id: str, *dependency_ids: str) -> tuple:
    return (
        call_id,
        "step",
        json.dumps(
            {"inputs": [{"$ref": dependency_id} for dependency_id in dependency_ids]}
        ),
    )


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_transcripts(spark, rows, **options) -> dict:
    messages_df = with_conflicting_columns(create_corpus_df(spark, rows, COLUMNS))
    transcripts = {}
    for row in (
        format_conversations(messages_df, TOOLS, **options).sort("part").collect()
    ):
        events = json.loads(row.json)["messages"]
        assert row.json == json_values.canonical({"messages": events})
        assert row.n_events == len(events) <= options.get("part_events", 1000)
        assert row.n_calls == sum("tool_call" in event for event in events)
        assert row.n_errors == sum(len(event.get("errors", ())) for event in events)
        transcripts.setdefault(row.conv_id, []).extend(events)
    return transcripts


def outline(events: list[dict]) -> list[tuple]:
    def get_label(event: dict) -> str | None:
        return (
            f"call {event['tool_call']['id']}"
            if "tool_call" in event
            else event["content"]
        )

    return [(get_label(event), *event.get("errors", ())) for event in events]


def test_transcript_is_canonical_json(spark):
    tool_calls = [("w", "weather", '{ "days": 2.0,\n"city": "K\\u00f6ln" }')]
    rows = [result(1, 3, "w", "rain"), (1, 2, "user", "Well?", None, None)]
    rows += [(1, 1, "assistant", "One moment.", tool_calls, None)]
    (row,) = format_conversations(
        create_corpus_df(spark, rows, COLUMNS), TOOLS
    ).collect()
    assert row.json == (
        '{"messages":[{"content":"One moment.","role":"assistant"},{"role":"assistant","tool_call":'
        '{"arguments":{"city":"Köln","days":2},"id":"w","name":"weather"}},'
        '{"content":"rain","role":"tool","tool_call_id":"w"},{"content":"Well?","role":"user"}]}'
    )


def test_each_call_follows_its_dependencies_and_precedes_its_result(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id, n_calls in enumerate([40] + [6] * 20):
        for call_id, turn in enumerate(rng.sample(range(n_calls), n_calls)):
            dependency_ids = dependencies[conv_id, call_id] = rng.sample(
                range(call_id // 3), min(call_id // 3, 2)
            )
            rows.append(
                make_tool_call_row(
                    conv_id, turn, step(str(call_id), *map(str, dependency_ids))
                )
            )
            rows.append(
                result(conv_id, rng.randrange(99), str(call_id), f"result {call_id}")
            )

    outlines = {
        n: outline(events)
        for n, events in collect_transcripts(spark, rows, part_events=7).items()
    }
    assert sum(map(len, outlines.values())) == len(rows)
    for (conv_id, call_id), dependency_ids in dependencies.items():
        position = outlines[conv_id].index((f"call {call_id}",))
        assert outlines[conv_id][position + 1] == (f"result {call_id}",)
        assert all(
            (f"result {dependency_id}",) in outlines[conv_id][:position]
            for dependency_id in dependency_ids
        )


def test_long_reversed_dependency_chain_is_topologically_sorted(spark):
    rows = [
        make_tool_call_row(1, -n, step(str(n), *[str(n - 1)][:n])) for n in range(32)
    ]
    assert [event[0] for event in outline(collect_transcripts(spark, rows)[1])] == [
        f"call {n}" for n in range(32)
    ]


def test_reports_errors_without_dropping_events(spark):
    invalid_calls = [
        ("a", "weather", '{"days": 9, "x": 1}'),
        ("b", "weather", "{"),
        ("c", "other", "{}"),
    ]
    rows = [
        make_tool_call_row(1, 0, *invalid_calls),
        *(result(1, 1, call_id) for call_id in "abc"),
    ]
    rows += [
        make_tool_call_row(2, 0, step("a", "zzz"), step("b")),
        make_tool_call_row(2, 1, step("a")),
    ]
    rows += [
        result(2, 2, "a", "first"),
        result(2, 3, "a", "second"),
        result(2, 4, "c", "stray"),
    ]
    rows += [make_tool_call_row(3, 0, step("a", "b"), step("b", "a"), step("c", "c"))]
    rows += [result(3, 1, call_id, call_id) for call_id in "abc"]
    outlines = {
        conv_id: outline(events)
        for conv_id, events in collect_transcripts(spark, rows).items()
    }

    violations = ["$.city required", "$.days maximum", "$.x unexpected"]
    assert outlines[1][::2] == [
        ("call a", *(f"invalid_argument {violation}" for violation in violations)),
        ("call b", "malformed_arguments"),
        ("call c", "unknown_tool"),
    ]
    assert outlines[2] == [
        *[
            ("call a", "unknown_reference zzz"),
            ("first",),
            ("call b", "missing_result"),
        ],
        *[
            ("call a", "duplicate_call"),
            ("second", "duplicate_result"),
            ("stray", "orphan_result"),
        ],
    ]
    assert outlines[3] == [
        *[("call b", "cyclic_reference a"), ("b",), ("call a",), ("a",)],
        *[("call c", "cyclic_reference c"), ("c",)],
    ]


def test_handles_nulls_ties_duplicates_and_very_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (None, None, None, "last", None, None),
        (None, 0, "user", None, [], None),
    ] * 2
    rows += [
        make_tool_call_row(None, 1, step("a")),
        result(None, 2, "a", long_text),
        result(None, 3, None, "no id"),
    ]
    rows += [
        make_tool_call_row(1, 0, None),
        (2, 0, "user", "tied", None, None),
        (2, 0, "user", "", None, None),
    ]
    transcripts = collect_transcripts(spark, rows)
    orphan = ("no id", "orphan_result")
    assert outline(transcripts[None]) == [
        (None,),
        ("call a",),
        (long_text,),
        orphan,
        ("last",),
    ]
    errors = ("missing_result", "unknown_tool", "malformed_arguments")
    assert outline(transcripts[1]) == [("call None", *errors)]
    assert len(transcripts[2]) == 2 and transcripts == collect_transcripts(
        spark, reversed(rows)
    )


def test_tool_columns_are_optional(spark, given_dir):
    turns_df = spark.read.parquet(f"{given_dir}/conversations.parquet")
    formatted_df = format_conversations(turns_df, {})
    assert_same_rows(
        formatted_df.select("conv_id", "n_events"), turns_df.groupBy("conv_id").count()
    )
    assert format_conversations(create_corpus_df(spark, [], BASE_COLUMNS), {}).isEmpty()


@pytest.mark.parametrize(
    ("text", "schema", "expected"),
    [
        ("true", {"type": "integer"}, ["$ type"]),
        (
            "3",
            {"type": ["number", "null"], "exclusiveMinimum": 3},
            ["$ exclusiveMinimum"],
        ),
        ("true", {"enum": [1, "true"]}, ["$ enum"]),
        ('["a", "Bc"]', {"items": {"pattern": "^[a-z]"}}, ["$[1] pattern"]),
        ("[]", {"minItems": 1}, ["$ minItems"]),
        ('"a"', {"anyOf": [{"type": "null"}, {"minLength": 2}]}, ["$ anyOf"]),
        ('{"a": {"$ref": "x"}}', {"additionalProperties": {"type": "string"}}, []),
    ],
)
def test_schema_keywords(text, schema, expected):
    json_values.check_schema(schema)
    assert (
        list(json_values.find_violations(json_values.parse_json(text), schema))
        == expected
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        json_values.check_schema({"properties": {"n": {"multipleOf": 2}}})


@pytest.mark.parametrize(
    "text", ["", "NaN", "1e999", '"\\ud800"', "[" * 99_999], ids=range(5)
)
def test_rejects_values_without_canonical_json_form(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)
