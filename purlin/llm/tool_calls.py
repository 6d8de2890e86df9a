"""Convert chat logs with tool calls into ordered, validated transcripts in canonical JSON.

Results are logged whenever their tools finish, and a call may depend on the result of a later
call through ``{"$ref": id}`` in its arguments. A model should see each call after all the results
it depends on, followed by its own result.

A message is split into *events*: its text and each of its calls. An event's ``place`` is its log
position, and its sort ``key`` is a list of positions. An event that must move after a dependency
takes that dependency's key with its own position appended. All steps are event-level joins,
aggregations and range sorts, so no conversation has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from purlin.llm import corpus, json_values
from purlin.operators.frames import union_all
from purlin.operators.keyed import with_group_aggregates
from purlin.operators.ordering import with_rank
from purlin.workspace import checkpoint, checkpoint_iteration

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
RENDERED_TYPE = pa.struct({"json": pa.string(), "n_errors": pa.int64()})
MAX_TURN = 2**63 - 1
DIGEST_BYTES = 16
CALL_KEYS = ["conv_id", "call_id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], part_events: int = 1000
) -> DataFrame:
    """Return a ``json`` transcript per ``conv_id``, with ``n_events``, ``n_calls`` and ``n_errors``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls``
    (of type ``TOOL_CALLS_TYPE``) and, for results, ``tool_call_id``. Other columns are ignored.
    ``tools`` maps each tool name to the JSON Schema of its arguments. A conversation with more than
    ``part_events`` events is split across multiple rows, numbered by ``part``.

    Invalid events are kept and list their ``errors``. A call may have a ``missing_result``,
    an ``unknown_tool``, ``malformed_arguments``, an ``invalid_argument``, or an
    ``unknown_reference``. A ``cyclic_reference`` closes a dependency cycle and is ignored for
    ordering. When events share an id, the first is used and the rest are flagged ``duplicate_call``
    or ``duplicate_result``. A result without a call is an ``orphan_result``; null ids never match.

    Identical rows are deduplicated. Null ``conv_id`` values form one conversation, and null turns
    sort last. Ties within a turn are broken by message digest. A null role or text stays null in
    the JSON. Empty and very long texts are preserved, and empty input returns no rows.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    events = _extract_events(messages)
    # Linking and ordering don't need the text, so keep it out of shuffles until the final join.
    references = _extract_references(
        F.when(F.col("kind") == "call", F.col("text"))
    ).alias("uses")
    metadata = checkpoint(
        events.select(*CALL_KEYS, "place", "kind", references).distinct()
    )
    calls = _order_by_dependencies(checkpoint(_first_event_per_call(metadata, "call")))
    linked = _link_calls_and_results(
        metadata, calls, _first_event_per_call(metadata, "result")
    )

    ranked = with_rank(linked, ["conv_id", "key"], "rank").drop("key")
    ranked = with_group_aggregates(
        ranked, ["conv_id"], F.min("rank").alias("first_rank")
    )
    part = F.floor((F.col("rank") - F.col("first_rank")) / part_events).alias("part")
    ranked_events = events.dropDuplicates(["place"]).join(
        ranked.drop("conv_id"), "place"
    )

    sorted_json = F.sort_array(F.collect_list(F.struct("rank", "event.json")))["json"]
    parts = ranked_events.withColumn("event", _render_events(tools)).groupBy(
        "conv_id", part
    )
    return parts.agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sum("event.n_errors").alias("n_errors"),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _extract_events(messages: DataFrame) -> DataFrame:
    """Explode messages into text, call and result events. Only duplicates share a ``place``."""
    optional_cols = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    missing_cols = optional_cols.keys() - messages.columns
    df = messages.withColumns(
        {name: F.lit(None).cast(optional_cols[name]) for name in missing_cols}
    )
    df = df.select("conv_id", "turn", "role", "text", *optional_cols)
    digest = F.substring(
        corpus.sha256(F.to_json(F.struct(*df.columns))), 1, DIGEST_BYTES
    )

    def build_event(
        kind: Column, call_id: Column, name: Column, text: Column
    ) -> Column:
        fields = {"kind": kind, "call_id": call_id, "name": name, "text": text}
        return F.struct(
            *(value.cast("string").alias(field) for field, value in fields.items())
        )

    is_result = F.isnotnull("tool_call_id") | F.col("role").eqNullSafe("tool")
    kind = F.when(is_result, "result").otherwise("text")
    message_event = build_event(kind, F.col("tool_call_id"), F.lit(None), F.col("text"))
    call_events = F.transform(
        F.coalesce("tool_calls", F.array()),
        lambda call: build_event(
            F.lit("call"), call["id"], call["name"], call["arguments"]
        ),
    )
    indexed_events = F.posexplode(F.array_prepend(call_events, message_event)).alias(
        "slot", "event"
    )
    exploded = df.withColumn("digest", digest).select("*", indexed_events)
    has_only_calls = (F.size("tool_calls") > 0) & (corpus.text_or_empty() == "")
    position = F.struct(
        F.coalesce("turn", F.lit(MAX_TURN)).alias("turn"), "digest", "slot"
    )
    return exploded.where(
        (F.col("event.kind") != "text") | ~has_only_calls.eqNullSafe(True)
    ).select("conv_id", position.alias("place"), "role", "event.*")


def _first_event_per_call(events: DataFrame, kind: str) -> DataFrame:
    """Return the ``place`` and ``uses`` of the first call or result for each call id."""
    filtered = events.where(F.col("kind") == kind).dropna(subset="call_id")
    first_events = filtered.groupBy(*CALL_KEYS).agg(
        F.min(F.struct("place", "uses")).alias("first")
    )
    return first_events.select(*CALL_KEYS, "first.*")


def _join_on_call(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left hash-join ``lookup``, which has one small row per call so no id skews the build side."""
    build_side = lookup.withColumnsRenamed(
        {name: f"their_{name}" for name in CALL_KEYS}
    )
    condition = F.expr("conv_id <=> their_conv_id AND call_id = their_call_id")
    joined = df.join(build_side.hint("shuffle_hash"), condition, "left")
    return joined.drop("their_conv_id", "their_call_id")


def _order_by_dependencies(calls: DataFrame) -> DataFrame:
    """Assign each call a topological sort ``key`` and record its reference errors in ``faults``.

    Each iteration moves the calls that sort before a dependency. A log that is already ordered
    takes one iteration; otherwise the count is the length of the longest chain of calls to move.
    """

    def collect_errors(error_name: str, condition: Column) -> Column:
        return F.collect_list(
            F.when(condition, F.concat(F.lit(f"{error_name} "), "call_id"))
        )

    empty_errors = F.array().cast("array<string>").alias("faults")
    calls = calls.select(
        *CALL_KEYS, "place", "uses", F.array("place").alias("key"), empty_errors
    )
    independent_calls = calls.where("size(uses) = 0")
    dependent_calls = calls.where("size(uses) > 0")
    for iteration in count():
        edges = dependent_calls.withColumnRenamed("call_id", "user").withColumn(
            "call_id", F.explode_outer("uses")
        )
        edges = _join_on_call(
            edges, calls.select(*CALL_KEYS, F.col("key").alias("needed"))
        )
        closes_cycle = F.array_contains("needed", F.col("place"))
        max_dep_key = F.max(F.when(~closes_cycle, F.col("needed")))
        new_key = F.when(
            max_dep_key > F.col("key"), F.array_append(max_dep_key, F.col("place"))
        )
        unknown_refs = collect_errors("unknown_reference", F.isnull("needed"))
        updated = edges.groupBy("conv_id", "user", "place", "key", "faults").agg(
            F.collect_list(F.when(~closes_cycle, F.col("call_id"))).alias("uses"),
            new_key.alias("later_key"),
            F.concat(
                "faults", unknown_refs, collect_errors("cyclic_reference", closes_cycle)
            ).alias("so_far"),
        )
        updated = checkpoint_iteration(updated, iteration)
        dependent_calls = updated.select(
            "conv_id", "user", "place", "uses", F.coalesce("later_key", "key"), "so_far"
        ).toDF(*calls.columns)
        calls = union_all([independent_calls, dependent_calls])
        if updated.dropna(subset="later_key").isEmpty():
            return calls


def _link_calls_and_results(
    events: DataFrame, calls: DataFrame, results: DataFrame
) -> DataFrame:
    """Match calls to their results and return each event's sort ``key`` and linking ``errors``."""
    calls = calls.selectExpr(
        *CALL_KEYS, "place AS call_place", "key AS call_key", "faults"
    )
    results = results.selectExpr(*CALL_KEYS, "place AS result_place")
    linked = _join_on_call(
        _join_on_call(events.dropna(subset="call_id"), calls), results
    )
    linked = linked.unionByName(
        events.where("call_id IS NULL"), allowMissingColumns=True
    )

    position = F.col("place")
    is_call, is_result = (F.col("kind") == kind for kind in ("call", "result"))
    is_first_call = position == F.col("call_place")
    is_first_result = position == F.col("result_place")
    checks = {
        "duplicate_call": is_call & ~is_first_call,
        "missing_result": is_call & F.isnull("result_place"),
        "duplicate_result": is_result & ~is_first_result,
        "orphan_result": is_result & F.isnull("call_place"),
    }
    link_errors = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    reference_errors = F.when(is_first_call, F.sort_array("faults")).otherwise(
        F.array()
    )
    # A null position sorts first, so a result comes before the calls that depend on it.
    result_key = F.concat("call_key", F.array(F.lit(None)))
    sort_key = F.when(is_first_call, F.col("call_key")).when(
        is_first_result, result_key
    )
    return linked.select(
        "conv_id",
        "place",
        F.coalesce(sort_key, F.array(position)).alias("key"),
        F.concat(link_errors, reference_errors).alias("errors"),
    )


def _extract_references(arguments: Column) -> Column:
    def parse_references(text: str | None) -> list[str]:
        try:
            return sorted(
                json_values.find_references(text and json_values.parse_json(text))
            )
        except ValueError:
            return []

    @F.arrow_udf("array<string>")
    def references_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(parse_references, texts.to_pylist()), pa.list_(pa.string()))

    return references_udf(arguments)


def _render_events(tools: Mapping[str, Mapping]) -> Column:
    @F.arrow_udf(from_arrow_type(RENDERED_TYPE))
    def render_udf(events: pa.Array) -> pa.Array:
        messages = (_format_message(event.as_py(), tools) for event in events)
        rendered = [
            (json_values.canonical(msg), len(msg.get("errors", ()))) for msg in messages
        ]
        return pa.array(rendered, RENDERED_TYPE)

    return render_udf(F.struct("kind", "role", "call_id", "name", "text", "errors"))


def _format_message(event: dict, tools: Mapping[str, Mapping]) -> dict:
    """Format an event as a transcript message. Malformed JSON arguments are kept as a string."""
    message = {"role": event["role"]}
    errors = event["errors"]
    if event["kind"] == "call":
        name, arguments = event["name"], event["text"]
        errors += [] if name in tools else ["unknown_tool"]
        try:
            arguments = json_values.parse_json(arguments or "")
        except ValueError:
            errors.append("malformed_arguments")
        else:
            violations = json_values.find_violations(arguments, tools.get(name, True))
            errors += [f"invalid_argument {violation}" for violation in violations]
        message["tool_call"] = {
            "id": event["call_id"],
            "name": name,
            "arguments": arguments,
        }
    else:
        message["content"] = event["text"]
    if event["kind"] == "result":
        message["tool_call_id"] = event["call_id"]
    return message | {"errors": errors} if errors else message
