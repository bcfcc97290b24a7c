"""Format logged conversations for training, linking tool calls to their results.

The input has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``, and optionally

- ``tool_calls``, an array of structs of ``id``, ``name`` and ``arguments`` (JSON text). Within the
  arguments, ``{"$result": "<id>"}`` references the result of another call.
- ``tool_call_id``, which identifies the call that a message with the role ``tool`` responds to.

Other columns are ignored. Identical rows are deduplicated. All rows with a null ``conv_id`` form
one conversation, null turns sort last, and ties within a turn are broken by content hash. A null
role or text is written as JSON null. Invalid calls and results are kept and flagged as follows:

| Problem | Meaning |
| --- | --- |
| ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments: ...`` | The call is not valid |
| ``duplicate_call_id`` | An earlier call in the conversation has the same id and gets the result |
| ``missing_result`` | The call has no matching result, or no id |
| ``dependency_cycle`` | Calls in the same message have a circular dependency |
| ``unmet_dependency`` | The call depends on a call that is missing or in a later message |
| ``orphan_result``, ``duplicate_result`` | The result matches no call, or one already answered |
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import integer_divide
from doclabel.llm import json_values
from doclabel.llm.documents import row_key, whole_row_hash
from doclabel.llm.prefix_sums import add_running_totals
from doclabel.llm.staging import stored
from doclabel.llm.tool_calls import validate_call, sort_topologically
from doclabel.llm.workers import extend_schema, map_batches
from doclabel.operators.joins import broadcast_if_small

CALL_FIELDS = ("id", "name", "arguments")
CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
# Approximate JSON overhead per message.
ENVELOPE_BYTES = 64
_CALL_JOIN_KEYS = ["conversation", "call_id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], part_bytes: int = 8 << 20
) -> DataFrame:
    """Serialise each conversation as a canonical JSON array of messages, in topological order.

    ``tools`` maps each tool to the JSON Schema of its arguments. Messages are ordered by turn. Each
    call becomes a separate message, placed after its dependencies and immediately followed by its
    result, regardless of where the result was logged.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` (each with its
    ``call_id``) and ``json``. A conversation larger than about ``part_bytes`` is split into several
    rows, numbered by ascending ``part``, so that no task has to hold all of it in memory.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    messages = _add_message_keys(messages)
    events = _assign_parts(_build_events(messages, dict(tools)), messages, part_bytes)

    def get_problems(event: Column) -> Column:
        call_id = event["call_id"].alias("call_id")
        return F.transform(
            event["problems"], lambda name: F.struct(call_id, name.alias("problem"))
        )

    event = F.struct("position", "json", "is_call", "call_id", "problems")
    return (
        events.groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
        .select(
            "conversation.conv_id",
            "part",
            F.size("events").alias("n_messages"),
            F.size(F.filter("events", lambda event: event["is_call"])).alias("n_calls"),
            F.flatten(F.transform("events", get_problems)).alias("problems"),
            F.concat(F.lit("["), F.array_join("events.json", ","), F.lit("]")).alias(
                "json"
            ),
        )
    )


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Normalise the supported columns and add the ``conversation`` and ``message`` keys."""

    def col_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in messages.columns else F.lit(None).cast(data_type)

    def to_utf8(value: Column, name: str) -> Column:
        return F.make_valid_utf8(value.cast("string")).alias(name)

    calls = F.transform(
        col_or_null("tool_calls", CALLS_TYPE),
        lambda call: F.struct(*(to_utf8(call[name], name) for name in CALL_FIELDS)),
    )
    normalised = messages.select(
        "conv_id",
        "turn",
        to_utf8(F.col("role"), "role"),
        to_utf8(F.col("text"), "text"),
        calls.alias("calls"),
        to_utf8(col_or_null("tool_call_id", "string"), "call_id"),
    )
    message_key = row_key(F.col("turn"), whole_row_hash(normalised))
    return normalised.withColumns(
        {"conversation": F.struct("conv_id"), "message": message_key}
    )


def _build_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Build the transcript events (plain messages, calls and results) with their sort positions."""
    is_result = F.col("role").eqNullSafe("tool")
    has_calls = F.array_size("calls") > 0
    results = messages.filter(is_result)
    calls = stored(_validate_calls(messages.filter(has_calls), tools), "tool-calls")
    # Aggregate to one row per join key, so that reused ids cannot cause join fan-out.
    first_occurrences = (
        calls.select(*_CALL_JOIN_KEYS, _position(F.col("step")).alias("call"))
        .unionByName(
            results.select(*_CALL_JOIN_KEYS, F.col("message").alias("answer")), True
        )
        .filter(F.col("call_id").isNotNull())
        .groupBy(*_CALL_JOIN_KEYS)
        .agg(F.min("call").alias("call"), F.min("answer").alias("answer"))
    )
    links = stored(first_occurrences, "tool-links").hint("shuffle_hash")

    has_only_calls = F.coalesce(has_calls, F.lit(False)) & (
        F.coalesce("text", F.lit("")) == ""
    )
    plain_messages = messages.filter(~is_result & ~has_only_calls).withColumns(
        {
            "position": _position(),
            "call_id": F.lit(None).cast("string"),
            "problems": _flags(),
        }
    )
    message_events = _written(plain_messages.unionByName(_link_results(results, links)))
    return message_events.unionByName(_link_calls(calls, links))


def _validate_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Validate calls, returning one row each. ``step`` is odd; the next step is for the result."""

    def validate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        validated = [
            (row_index, 2 * rank + 1, call)
            for row_index, raw_calls in enumerate(batch["calls"].to_pylist())
            for rank, call in enumerate(
                sort_topologically([validate_call(c, tools) for c in raw_calls])
            )
        ]
        row_indices, steps, calls = map(list, zip(*validated))
        return pa.record_batch(
            {
                "conversation": batch["conversation"].take(row_indices),
                "message": batch["message"].take(row_indices),
                "step": pa.array(steps, pa.int32()),
                "call_id": pa.array([call.id for call in calls], pa.string()),
                "json": [call.json for call in calls],
                "needs": pa.array(
                    [call.needs for call in calls], pa.list_(pa.string())
                ),
                "problems": pa.array(
                    [call.problems for call in calls], pa.list_(pa.string())
                ),
            }
        )

    new_fields = "step int, call_id string, json string, needs array<string>, problems array<string>"
    schema = extend_schema(messages, ["conversation", "message"], new_fields)
    return map_batches(
        messages.select("conversation", "message", "calls"), validate_batch, schema
    )


def _link_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    calls = calls.withColumn("position", _position(F.col("step")))
    unmet_dependencies = (
        calls.select("conversation", "position", F.explode("needs").alias("call_id"))
        .join(links, _CALL_JOIN_KEYS, "left")
        .filter(F.col("call").isNull() | (F.col("call") > F.col("position")))
        .select("conversation", "position", F.lit(True).alias("is_unmet"))
        .distinct()
    )
    flags = _flags(
        duplicate_call_id=F.col("call") != F.col("position"),
        missing_result=F.col("answer").isNull(),
        unmet_dependency=F.col("is_unmet"),
    )
    return (
        calls.join(links, _CALL_JOIN_KEYS, "left")
        .join(unmet_dependencies, ["conversation", "position"], "left")
        .withColumns({"problems": F.concat("problems", flags), "is_call": F.lit(True)})
        .select("conversation", "position", "call_id", "problems", "json", "is_call")
    )


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Place each call's first result right after it. Other results keep their logged position."""
    has_call = F.col("call").isNotNull()
    is_first = F.col("message") == F.col("answer")
    after_call = F.col("call").withField("step", F.col("call.step") + 1)
    return results.join(links, _CALL_JOIN_KEYS, "left").select(
        *results.columns,
        F.when(has_call & is_first, after_call)
        .otherwise(_position())
        .alias("position"),
        _flags(orphan_result=~has_call, duplicate_result=has_call & ~is_first).alias(
            "problems"
        ),
    )


def _written(messages: DataFrame) -> DataFrame:
    """Replace ``role`` and ``text`` with a canonical ``json`` column."""
    keep_cols = ["conversation", "position", "call_id", "problems"]

    def serialise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        payloads = map(
            _message_json, *(batch[c].to_pylist() for c in ("role", "text", "call_id"))
        )
        return batch.select(keep_cols).append_column("json", pa.array(payloads))

    schema = extend_schema(messages, keep_cols, "json string")
    serialised = map_batches(
        messages.select(*keep_cols, "role", "text"), serialise_batch, schema
    )
    return serialised.withColumn("is_call", F.lit(False))


def _message_json(role: str | None, text: str | None, call_id: str | None) -> str:
    tool_fields = {"tool_call_id": call_id} if role == "tool" else {}
    return json_values.canonical({"role": role, "content": text, **tool_fields})


def _assign_parts(events: DataFrame, messages: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each event a ``part``. Only events of oversized conversations need to be sorted."""
    content = F.concat_ws("", "role", "text", "call_id", F.col("calls").cast("string"))
    oversized_keys = stored(
        messages.groupBy("conversation")
        .agg(
            F.sum(F.octet_length(content).cast("long") + ENVELOPE_BYTES).alias("bytes")
        )
        .filter(F.col("bytes") > part_bytes)
        .select("conversation"),
        "long-conversations",
    )
    single_part = events.withColumn("part", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return single_part
    oversized_keys = broadcast_if_small(oversized_keys)
    oversized = events.join(oversized_keys, "conversation", "semi").distinct()
    oversized = oversized.withColumn("bytes", F.octet_length("json"))
    multi_part = add_running_totals(
        oversized, ["position"], "bytes", by=["conversation"]
    ).select(*events.columns, integer_divide("size_before", part_bytes).alias("part"))
    return single_part.join(oversized_keys, "conversation", "anti").unionByName(
        multi_part
    )


def _position(step: Column | int = 0) -> Column:
    return F.struct("message", F.lit(step).alias("step"))


def _flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))
