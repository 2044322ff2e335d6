"""Format chat logs with tool use: link results to calls, order events, validate arguments and serialise to JSON.

A log has one row per message: ``conv_id, turn, role, text``, its ``tool_calls`` as an array of
``id, name, arguments``, and, for role ``tool``, the ``tool_call_id`` it responds to. The last two columns are optional.
Arguments are JSON strings, where ``{"$ref": id}`` references the result of a call in the same or an earlier message.

No step loads a whole conversation into memory, regardless of its length. Duplicate rows count as one message. A null
``conv_id`` is treated as a regular conversation, null turns sort last, and ties within a turn are broken by content
hash. Null call ids never match, null texts are treated as empty, texts are never truncated, and empty input produces
empty output.
"""

from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from payslate.llm.frames import materialise, spread_join
from payslate.llm.json_values import (
    canonical,
    parse,
    iter_references,
    check_schema_supported,
    iter_violations,
)
from payslate.operators.ordered import number_rows

_TOOL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_PLAN_SCHEMA = "array<struct<id string, name string, arguments string, wave int, needs array<string>, problems array<string>>>"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per event: ``conv_id, position, turn, kind, call_id, problems`` and its canonical ``json``.

    ``tool_schemas`` maps each tool to the JSON schema of its arguments, and ``kind`` is message, call or result.
    Positions start at 1 and follow topological order: a message, its calls with no dependencies, their results
    (wherever they were logged), the calls that depend on those, and so on. Invalid events are flagged, never dropped.
    A call's ``problems`` can include ``unknown_tool``, ``malformed_arguments``, ``path:keyword`` for a schema
    violation, ``circular_reference``, ``unknown_reference``, ``repeated_id`` and ``unanswered``. A result's can include
    ``orphan`` and ``repeated_result``.
    """
    for schema in tool_schemas.values():
        check_schema_supported(schema)
    events = materialise(
        _build_events(_deduplicate_messages(messages), tool_schemas), "chat-events"
    )
    grouped_calls = events.filter("kind = 'call' AND link IS NOT NULL").groupBy("link")
    first_results_df = (
        events.filter("kind = 'result'")
        .groupBy("link")
        .agg(F.min("place").alias("answer"))
    )
    links = grouped_calls.agg(
        F.min(F.struct("place", "index", "wave", "name")).alias("call")
    )
    links = materialise(
        links.join(first_results_df.hint("shuffle_hash"), "link", "left"), "chat-links"
    ).hint("shuffle_hash")

    linked_df = spread_join(
        events.filter("link IS NOT NULL"), links, "link", "place", "left"
    )
    linked_df = linked_df.unionByName(
        events.filter("link IS NULL"), allowMissingColumns=True
    )
    linked_df = linked_df.join(
        _find_unresolved_calls(events, links), ["place", "index"], "left"
    )

    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    call = F.col("call")
    checks = {
        "unknown_reference": F.col("unresolved"),
        "repeated_id": is_call
        & ((call["place"] != F.col("place")) | (call["index"] != F.col("index"))),
        "unanswered": is_call & F.isnull("answer"),
        "orphan": is_result & call.isNull(),
        "repeated_result": is_result & (F.col("answer") != F.col("place")),
    }
    problems = F.concat(
        "problems",
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        ),
    )
    source_event = F.when(is_result & call.isNotNull(), call).otherwise(
        F.struct("place", "index", "wave", "name")
    )
    sort_key = F.struct(
        source_event["place"],
        source_event["wave"],
        is_result,
        source_event["index"],
        F.col("place").alias("logged"),
    )
    payload = F.struct(
        "kind",
        "role",
        "text",
        "call_id",
        source_event["name"].alias("name"),
        "arguments",
    )
    keyed_df = linked_df.select(
        "conv_id",
        "turn",
        sort_key.alias("order"),
        problems.alias("problems"),
        payload.alias("event"),
    )

    json_col = F.arrow_udf(_serialise_events, "string")("event").alias("json")
    numbered_df = number_rows(
        materialise(keyed_df, "linked-events"), ["conv_id"], ["order"], "position"
    )
    return numbered_df.select(
        "conv_id",
        "position",
        "turn",
        "event.kind",
        "event.call_id",
        "problems",
        json_col,
    )


def format_conversations(events: DataFrame, events_per_part: int = 1_000) -> DataFrame:
    """Aggregate events into canonical JSON arrays, returning ``conv_id, part, n_events, n_calls, problems, json``.

    Conversations with more than ``events_per_part`` events are split into parts numbered from 0.
    """
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", F.floor((F.col("position") - 1) / events_per_part).alias("part")
    ).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``place``, a unique sort key whose null fields compare as equal."""
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _TOOL_COLUMNS.items()
        if name not in messages.columns
    }
    distinct_df = (
        messages.withColumns(missing_cols)
        .select("conv_id", "turn", "role", "text", *_TOOL_COLUMNS)
        .distinct()
    )
    tiebreaker = F.xxhash64(F.to_json(F.struct("role", "text", *_TOOL_COLUMNS)))
    message_key = F.struct(
        "conv_id", F.isnull("turn").alias("last"), "turn", tiebreaker.alias("tie")
    )
    return distinct_df.withColumns(
        {"place": message_key, "text": F.make_valid_utf8("text")}
    )


def _build_events(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode each message into its own row (``index`` -1) and one row per call.

    A message with calls but no text produces only its call rows, unless it is a tool result.
    """
    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    def plan_batch(calls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _plan_calls(list(filter(None, message_calls or ())), tool_schemas)
                for message_calls in calls.to_pylist()
            ],
            plan_type,
        )

    planned_df = messages.withColumn(
        "calls", F.arrow_udf(plan_batch, _PLAN_SCHEMA)("tool_calls")
    )
    exploded_df = planned_df.select(
        "*", F.posexplode(F.array_prepend("calls", F.lit(None))).alias("number", "call")
    )
    is_call = F.col("number") > 0
    is_result = F.col("role").eqNullSafe("tool")
    call_id = F.when(is_call, F.col("call.id")).when(is_result, F.col("tool_call_id"))
    return exploded_df.filter(
        is_call | is_result | (F.col("text") != "") | (F.size("calls") == 0)
    ).select(
        *(
            "conv_id",
            "turn",
            "place",
            "role",
            "call.name",
            "call.arguments",
            "call.needs",
        ),
        F.when(is_call, "call")
        .when(is_result, "result")
        .otherwise("message")
        .alias("kind"),
        F.when(~is_call, F.col("text")).alias("text"),
        (F.col("number") - 1).alias("index"),
        F.coalesce("call.wave", F.lit(-1)).alias("wave"),
        F.coalesce("call.problems", F.array()).alias("problems"),
        call_id.alias("call_id"),
        _call_join_key(call_id),
    )


def _call_join_key(call_id: Column) -> Column:
    """Build the join key for a call id, scoped to its conversation."""
    return F.when(
        call_id.isNotNull(), F.md5(F.to_json(F.struct("conv_id", call_id.alias("id"))))
    ).alias("link")


def _find_unresolved_calls(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the calls that reference a call not made in the same or an earlier message."""
    dependencies_df = events.select(
        "conv_id", "place", "index", F.explode("needs").alias("needed")
    )
    joined_df = spread_join(
        dependencies_df.select("*", _call_join_key(F.col("needed"))),
        links,
        "link",
        "place",
        "left",
    )
    unresolved_df = joined_df.filter("call IS NULL OR call.place > place").select(
        "place", "index"
    )
    return unresolved_df.distinct().withColumn("unresolved", F.lit(True))


def _plan_calls(calls: list[dict], tool_schemas: Mapping[str, Mapping]) -> list[dict]:
    """Validate one message's calls and assign each a ``wave``, a topological level that depends only on earlier ones."""
    planned_calls = [
        {**call, **_check_call(call, tool_schemas), "wave": len(calls)}
        for call in calls
    ]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    graph = TopologicalSorter()
    for index, call in enumerate(planned_calls):
        graph.add(
            index,
            *(
                index_by_id[dependency_id]
                for dependency_id in call["needs"]
                if dependency_id in index_by_id
            ),
        )
        call["needs"] = [
            dependency_id
            for dependency_id in call["needs"]
            if dependency_id not in index_by_id
        ]
    with suppress(CycleError):
        graph.prepare()
    for level, ready in enumerate(iter(graph.get_ready, ())):
        graph.done(*ready)
        for index in ready:
            planned_calls[index]["wave"] = level
    for call in planned_calls:
        if call["wave"] == len(calls):
            call["problems"].append("circular_reference")
    return planned_calls


def _check_call(call: dict, tool_schemas: Mapping[str, Mapping]) -> dict:
    """Validate a call and return its canonical ``arguments``, dependencies (``needs``) and ``problems``.

    Malformed arguments are preserved as a JSON string.
    """
    problems = [] if call["name"] in tool_schemas else ["unknown_tool"]
    try:
        arguments = parse(call["arguments"] or "{}")
        return {
            "arguments": canonical(arguments).encode(),
            "needs": sorted(set(iter_references(arguments))),
            "problems": [
                *problems,
                *iter_violations(arguments, tool_schemas.get(call["name"], True)),
            ],
        }
    except (ValueError, RecursionError):
        return {
            "arguments": canonical(call["arguments"]),
            "needs": [],
            "problems": [*problems, "malformed_arguments"],
        }


def _serialise_events(events: pa.Array) -> pa.Array:
    def build_payload(
        kind: str, role: str, text: str, call_id: str, name: str, arguments: str
    ) -> dict:
        if kind == "message":
            return {"type": "message", "role": role, "content": text or ""}
        content = (
            {"arguments": parse(arguments)}
            if kind == "call"
            else {"content": text or ""}
        )
        return {"type": f"tool_{kind}", "id": call_id, "name": name, **content}

    return pa.array(
        [canonical(build_payload(**event)) for event in events.to_pylist()], pa.string()
    )
