"""Chat formatting for conversations with tool calls.

Logs list parallel calls in arbitrary order and results in arrival order. This module joins calls to their results by
call ID and sorts them in dependency order. A conversation is never collected in one place: Python processes one
message at a time, and Spark handles the joins and the numbering.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.json_values import (
    Schema,
    to_canonical_json,
    check_schema,
    parse_json,
    references,
    find_violations,
)
from meterhouse.llm.tasks import make_arrow_udf
from meterhouse.operators.relational import join_lookup, union_by_name
from meterhouse.operators.running import add_running_totals
from meterhouse.storage import materialize

MESSAGE = "message"
CALL = "call"
RESULT = "result"
TOOL_ROLE = "tool"
EVENTS_SCHEMA = "array<struct<kind: string, call_id: string, needs: array<string>, problems: array<string>, json: string>>"
CALL_KEYS = ["conversation", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Join tool calls to their results and return one row per message, call and result.

    The output columns are ``conv_id``, ``position``, ``kind``, ``call_id``, ``problems`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``, ``name`` and JSON
    ``arguments``) and, for the ``tool`` role, the ``tool_call_id`` being answered. ``tools`` maps each tool name to
    the JSON Schema of its arguments. An argument ``{"$result": "<id>"}`` references another call's result.

    Positions are zero-based within each conversation. Messages are ordered by turn, with nulls last and ties broken
    by content hash. A message's calls follow it in dependency order, and otherwise in listed order. Each call is
    followed by its result, regardless of when it arrived. ``json`` is the event's canonical JSON line.

    No events are dropped; validation errors are reported in ``problems``. A call may be flagged with
    ``unknown_tool``, ``malformed_arguments`` (kept as a string), schema violations, ``dependency_cycle`` (ordered last
    in its message), ``unresolved_reference`` (the referenced call isn't answered before it), ``missing_result`` or
    ``duplicate_call`` (it reuses an earlier ID). An ``orphan_result`` or ``duplicate_result`` stays at its own turn.
    Null fields become JSON nulls, null call IDs never match, rows with a null ``conv_id`` form one conversation,
    duplicate rows each get a position, and other columns are ignored.
    """
    events = _explode_events(messages, tools)
    links = _call_result_positions(events)
    event_keys = events.select("event", "conversation", "call_id", "kind", "place")
    has_call_id = F.col("call_id").isNotNull()
    linked = union_by_name(
        [
            join_lookup(event_keys.where(has_call_id), links, CALL_KEYS),
            event_keys.where(~has_call_id),
        ]
    )
    is_matched_result = F.coalesce(
        F.col("call").isNotNull() & (F.col("result") == F.col("place")), F.lit(False)
    )
    with_sort_keys = linked.select(
        "event",
        "conversation",
        F.when(is_matched_result, F.col("call"))
        .otherwise(F.col("place"))
        .alias("place"),
        is_matched_result.alias("answers"),
        _link_problem().alias("link_problem"),
    )
    ranked = add_running_totals(
        with_sort_keys, ["conversation"], ["place", "answers"], so_far=F.lit(1)
    )
    annotations = ranked.select("event", "so_far", "link_problem").join(
        _unresolved_dependencies(events, links), "event", "left"
    )
    return events.join(annotations, "event").select(
        "conversation.conv_id",
        (F.col("so_far") - 1).alias("position"),
        "kind",
        "call_id",
        F.concat(
            "problems", F.array_compact(F.array("reference_problem", "link_problem"))
        ).alias("problems"),
        "json",
    )


def write_conversations(events: DataFrame, path: str) -> None:
    """Write :func:`link_tool_calls` output to a new directory as JSON Lines, globally sorted across files."""
    conv_json = F.to_json(F.struct("conv_id"), {"ignoreNullFields": "false"})
    json_line = F.format_string(
        '%s,"event":%s,"position":%d}',
        F.left(conv_json, F.length(conv_json) - 1),
        "json",
        "position",
    )
    events.orderBy("conv_id", "position").select(json_line).write.text(path)


def _explode_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Explode messages into one row per ``event``, with a ``place`` sort key that gives the log order."""
    for schema in tools.values():
        check_schema(schema)
    parse_udf = make_arrow_udf(
        messages.sparkSession,
        partial(_parse_message_batch, tools=dict(tools)),
        EVENTS_SCHEMA,
    )
    content_cols = ["text", "role", "tool_calls", "tool_call_id"]
    exploded = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("last"),
            "turn",
            F.xxhash64(*content_cols).alias("content"),
        ).alias("logged"),
        F.posexplode(parse_udf(*content_cols)).alias("step", "fields"),
    )
    events = materialize(
        exploded.select(
            "conversation",
            "logged",
            "step",
            "fields.*",
            F.monotonically_increasing_id().alias("event"),
        )
    )
    return events.withColumn("place", F.struct("logged", "step", "event"))


def _call_result_positions(events: DataFrame) -> DataFrame:
    """Return the sort keys of the first ``call`` and the first ``result`` for each conversation and call ID."""
    calls, results = (
        events.where((F.col("kind") == kind) & F.col("call_id").isNotNull())
        .groupBy(*CALL_KEYS)
        .agg(F.min("place").alias(kind))
        for kind in (CALL, RESULT)
    )
    return materialize(calls.join(results.hint("shuffle_hash"), CALL_KEYS, "full"))


def _link_problem() -> Column:
    sort_key = F.col("place")
    first_call = F.col(CALL)
    first_result = F.col(RESULT)
    call_problem = F.when(first_call != sort_key, "duplicate_call").when(
        first_result.isNull(), "missing_result"
    )
    result_problem = F.when(first_call.isNull(), "orphan_result").when(
        first_result != sort_key, "duplicate_result"
    )
    return F.when(F.col("kind") == CALL, call_problem).when(
        F.col("kind") == RESULT, result_problem
    )


def _unresolved_dependencies(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the events that depend on a call that either doesn't precede them or has no result."""
    dependencies = events.select(
        "event", "conversation", "place", F.explode("needs").alias("call_id")
    )
    is_resolved = F.coalesce(
        (F.col(CALL) < F.col("place")) & F.col(RESULT).isNotNull(), F.lit(False)
    )
    unresolved = join_lookup(dependencies, links, CALL_KEYS, "left").where(~is_resolved)
    return unresolved.select(
        "event", F.lit("unresolved_reference").alias("reference_problem")
    ).distinct()


def _parse_message_batch(
    *columns: pa.Array, tools: Mapping[str, Schema]
) -> list[list[dict]]:
    return [
        _message_events(*message, tools)
        for message in zip(*(column.to_pylist() for column in columns))
    ]


def _build_event(
    kind: str, call_id: str | None, record: dict, dependencies=(), problems=()
) -> dict:
    json_line = to_canonical_json({"type": kind, **record})
    return {
        "kind": kind,
        "call_id": call_id,
        "needs": sorted(dependencies),
        "problems": list(problems),
        "json": json_line,
    }


def _message_events(
    text: str | None,
    role: str | None,
    calls: list | None,
    tool_call_id: str | None,
    tools: Mapping[str, Schema],
) -> list[dict]:
    if role == TOOL_ROLE:
        content_events = [
            _build_event(RESULT, tool_call_id, {"id": tool_call_id, "content": text})
        ]
    else:
        content_events = (
            [_build_event(MESSAGE, None, {"role": role, "content": text})]
            if text or not calls
            else []
        )
    return content_events + _topological_sort(
        [_call_event(call or {}, tools) for call in calls or ()]
    )


def _call_event(call: dict, tools: Mapping[str, Schema]) -> dict:
    record = {name: call.get(name) for name in ("id", "name", "arguments")}
    problems = [] if record["name"] in tools else ["unknown_tool"]
    try:
        arguments = parse_json(record["arguments"] or "{}")
        all_problems = [
            *problems,
            *find_violations(arguments, tools.get(record["name"], True)),
        ]
        event = _build_event(
            CALL,
            record["id"],
            record | {"arguments": arguments},
            references(arguments),
            all_problems,
        )
        event[
            "json"
        ].encode()  # A lone surrogate parses as JSON but can't be encoded as UTF-8.
    except (ValueError, RecursionError):
        return _build_event(
            CALL, record["id"], record, problems=[*problems, "malformed_arguments"]
        )
    return event


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Topologically sort one message's calls using Kahn's algorithm, breaking ties by listed order."""
    first_index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {
            first_index_by_id[dep_id]
            for dep_id in call["needs"]
            if dep_id in first_index_by_id
        }
        for call in calls
    ]
    dependants = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep in deps:
            dependants[dep].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    sorted_calls = []
    while ready:
        sorted_calls.append(calls[current := heapq.heappop(ready)])
        for index in dependants[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    blocked_calls = [call for call, deps in zip(calls, pending_deps) if deps]
    return sorted_calls + [
        call | {"problems": [*call["problems"], "dependency_cycle"]}
        for call in blocked_calls
    ]
