"""Serialize tool-use conversations to canonical JSON using only built-in Spark functions.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Two roles have a JSON payload:

- ``tool_call``: one call or a list of calls, each with ``id``, ``name``, ``arguments`` (an object
  or a JSON-encoded object) and an optional ``depends_on`` list of call IDs;
- ``tool``: a result, with ``call_id`` and ``content``.

Calls within a turn are sorted topologically, and each result is placed directly after its call.
Canonical JSON has sorted keys at every nesting level and no whitespace between tokens.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegrove.functions.json_text import is_single_json_value
from cinegrove.llm.json_schema import conforms_to_schema
from cinegrove.operators.lookup import Lookup
from cinegrove.session import checkpoint

CALL, RESULT = "tool_call", "tool"
TURNS_PER_RECORD = 512

_DEPENDENCY = "need"


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Link, order, validate and serialize conversations. ``tools`` maps names to JSON Schemas.

    Conversations are split into parts by turn number to bound the record size. If duplicate or
    null turns give a part more than ``turns_per_record`` rows, it is hash-partitioned into several
    records, indexed by ``overflow``.

    Only exact duplicate rows are dropped. Validation errors are reported in ``problems`` with their
    turn and call ID. Rows with the same turn are ordered by content hash, and null turns sort
    first. A null ``conv_id`` is treated as a regular key. Extra columns are ignored, and empty
    input produces empty output.

    The error codes are ``missing_field`` (null turn, role or text), ``malformed``,
    ``unknown_tool``, ``invalid_arguments``, ``cyclic_dependency``, ``unknown_dependency`` (no
    matching call in the same or an earlier turn), ``repeated_id``, ``missing_result``,
    ``orphan_result`` and ``repeated_result``.

    Returns:
        A DataFrame with columns ``conv_id``, ``part``, ``overflow``, ``n_messages``, ``n_calls``,
        ``is_valid``, ``problems`` and ``json``.
    """
    sort_key = F.struct(
        "turn", F.xxhash64("role", "text").alias("tie"), F.lit(0).alias("step")
    )
    df = messages.select("conv_id", sort_key.alias("place"), "role", "text")
    is_call = F.col("role").eqNullSafe(CALL)
    is_result = F.col("role").eqNullSafe(RESULT)
    tool_entries = checkpoint(
        _parse_tool_calls(df.where(is_call), tools).union(
            _parse_tool_results(df.where(is_result))
        )
    )
    plain_entries = _build_entries(
        df.where(~is_call & ~is_result),
        "talk",
        F.lit(None),
        _serialize_plain_message(),
        {},
    )
    return _build_records(
        plain_entries.union(_link_calls_and_results(tool_entries)).drop("needs"),
        df,
        turns_per_record,
    )


def _parse_json(text: Column | str) -> Column:
    return F.when(is_single_json_value(text), F.try_parse_json(text))


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize fields in alphabetical order. Spark already sorts the keys within a variant."""
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _serialize_plain_message() -> Column:
    return _to_canonical_json(role=F.col("role"), content=F.col("text"))


def _collect_errors(error_conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(condition, code) for code, condition in error_conditions.items())
        )
    )


def _build_entries(
    df: DataFrame,
    kind: str,
    call_id: Column,
    message: Column,
    error_conditions: Mapping[str, Column],
    dependencies: Column | None = None,
) -> DataFrame:
    has_missing_field = F.expr("place.turn is null or role is null or text is null")
    return df.select(
        "conv_id",
        "place",
        F.lit(kind).alias("kind"),
        call_id.cast("string").alias("call_id"),
        message.alias("message"),
        _collect_errors({"missing_field": has_missing_field, **error_conditions}).alias(
            "problems"
        ),
        F.lit(dependencies).cast("ARRAY<STRING>").alias("needs"),
    )


def _parse_tool_results(df: DataFrame) -> DataFrame:
    call_id = F.try_variant_get("body", "$.call_id", "string")
    content = F.try_variant_get("body", "$.content", "variant")
    result_json = _to_canonical_json(
        role=F.col("role"), call_id=call_id, content=content
    )
    message = F.when(call_id.isNull(), _serialize_plain_message()).otherwise(
        result_json
    )
    parsed = df.withColumn("body", _parse_json("text"))
    return _build_entries(
        parsed, RESULT, call_id, message, {"malformed": call_id.isNull()}
    )


def _parse_tool_calls(df: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    def extract_fields(call: Column, index: Column) -> Column:
        dependencies = F.array_compact(
            F.try_variant_get(call, "$.depends_on", "ARRAY<STRING>")
        )
        raw_arguments = F.try_variant_get(call, "$.arguments", "string")
        return F.struct(
            index.alias("number"),
            F.try_variant_get(call, "$.id", "string").alias("id"),
            F.try_variant_get(call, "$.name", "string").alias("name"),
            F.coalesce(raw_arguments, F.lit("{}")).alias("given"),
            F.sort_array(F.array_distinct(F.coalesce(dependencies, F.array()))).alias(
                "depends_on"
            ),
        )

    body = F.col("body")
    single_call = F.when(F.schema_of_variant(body).startswith("OBJECT"), F.array(body))
    calls = F.transform(
        F.coalesce(body.try_cast("ARRAY<VARIANT>"), single_call), extract_fields
    )
    parsed = df.withColumn("body", _parse_json("text")).withColumn("calls", calls)
    with_order = parsed.withColumn("ordered", _topological_order(F.col("calls")))
    sorted_calls = F.concat("ordered", F.array_except("calls", "ordered"))
    exploded = with_order.select(
        "*", F.posexplode_outer(sorted_calls).alias("rank", "call")
    ).withColumns(
        {
            "place": F.col("place").withField("step", 2 * F.coalesce("rank", F.lit(0))),
            "arguments": _parse_json("call.given"),
        }
    )

    call = F.col("call")
    arguments = F.col("arguments")
    matches_schema = F.lit(None)
    for name, schema in tools.items():
        is_valid = arguments.isNotNull() & conforms_to_schema(arguments, schema)
        matches_schema = F.when(call["name"] == name, is_valid).otherwise(
            matches_schema
        )
    call_json = _to_canonical_json(
        role=F.col("role"),
        id=call["id"],
        name=call["name"],
        arguments=F.coalesce(arguments, call["given"].cast("variant")),
        depends_on=call["depends_on"],
    )
    error_conditions = {
        "malformed": call["id"].isNull() | call["name"].isNull(),
        "unknown_tool": call["name"].isNotNull() & ~call["name"].isin(list(tools)),
        "invalid_arguments": ~matches_schema.cast("boolean"),
        "cyclic_dependency": F.col("rank") >= F.size("ordered"),
    }
    message = F.when(call.isNull(), _serialize_plain_message()).otherwise(call_json)
    external_deps = F.array_except("call.depends_on", "calls.id")
    return _build_entries(
        exploded, CALL, call["id"], message, error_conditions, external_deps
    )


def _topological_order(calls: Column) -> Column:
    """Sort calls by dependency using Kahn's algorithm, omitting calls blocked by a cycle."""

    def append_ready_calls(acc: Column, _: Column) -> Column:
        def is_ready(call: Column) -> Column:
            pending_deps = F.array_except(call["depends_on"], acc["id"])
            is_unvisited = ~F.array_contains(acc["number"], call["number"])
            return is_unvisited & (
                F.size(F.array_intersect(pending_deps, calls["id"])) == 0
            )

        is_done = F.size(acc) == F.size(calls)
        return F.when(is_done, acc).otherwise(F.concat(acc, F.filter(calls, is_ready)))

    return F.aggregate(calls, F.slice(calls, 1, 0), append_ready_calls)


def _link_calls_and_results(tool_entries: DataFrame) -> DataFrame:
    """Join calls, results and cross-turn dependencies to the first call and result for each ID.

    Aggregating to one row per ID first prevents join fan-out when IDs are duplicated.
    """

    def first_position(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("place")))

    with_id = tool_entries.where("call_id is not null")
    first_positions = with_id.groupBy(
        F.col("conv_id").alias("conv"), F.col("call_id").alias("id")
    ).agg(
        first_position(CALL).alias("first_call"),
        first_position(RESULT).alias("first_result"),
    )
    dependencies = tool_entries.withColumn("call_id", F.explode("needs")).withColumns(
        {"kind": F.lit(_DEPENDENCY), "message": F.lit(None), "problems": F.array()}
    )
    join_condition = F.expr("conv_id <=> conv and call_id = id")
    joined = tool_entries.union(dependencies).join(
        checkpoint(first_positions).hint("shuffle_hash"), join_condition, "left"
    )

    kind, position = F.col("kind"), F.col("place")
    first_call = F.col("first_call")
    first_result = F.col("first_result")
    error_conditions = {
        "unknown_dependency": (kind == _DEPENDENCY)
        & (first_call.isNull() | (first_call > position)),
        "repeated_id": (kind == CALL) & (position != first_call),
        "missing_result": (kind == CALL)
        & first_call.isNotNull()
        & first_result.isNull(),
        "orphan_result": (kind == RESULT)
        & first_result.isNotNull()
        & first_call.isNull(),
        "repeated_result": (kind == RESULT) & (position != first_result),
    }
    is_matched_result = (
        (kind == RESULT) & (position == first_result) & first_call.isNotNull()
    )
    position_after_call = first_call.withField("step", first_call["step"] + 1)
    return joined.withColumns(
        {
            "place": F.when(is_matched_result, position_after_call).otherwise(position),
            "problems": F.concat("problems", _collect_errors(error_conditions)),
        }
    ).select(*tool_entries.columns)


def _build_records(
    entries: DataFrame, input_df: DataFrame, turns_per_record: int
) -> DataFrame:
    part = F.floor(F.coalesce("place.turn", F.lit(0)) / turns_per_record)
    key = F.struct("conv_id", part.alias("part")).alias("key")
    num_records = F.ceil(F.count("*") / turns_per_record).alias("records")
    oversized_parts = Lookup.of(
        input_df.groupBy(key).agg(num_records).where("records > 1")
    )
    overflow = F.coalesce(F.pmod("place.tie", "records"), F.lit(0)).alias("overflow")
    entry = F.struct("place", "kind", "call_id", "message", "problems")
    grouped = oversized_parts.join(entries.select("*", key), "key", how="left").groupBy(
        "key", overflow
    )
    records = grouped.agg(F.sort_array(F.collect_set(entry)).alias("entries"))

    def build_error_structs(entry: Column) -> Column:
        location = entry["place"]["turn"].alias("turn"), entry["call_id"].alias(
            "call_id"
        )
        return F.transform(
            entry["problems"], lambda code: F.struct(*location, code.alias("problem"))
        )

    messages = F.array_compact("entries.message")
    errors = F.flatten(F.transform("entries", build_error_structs))
    return records.select(
        "key.*",
        "overflow",
        F.size(messages).alias("n_messages"),
        F.size(F.filter("entries.kind", lambda kind: kind == CALL)).alias("n_calls"),
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("problems"),
        F.concat(
            F.lit('{"messages":['), F.array_join(messages, ","), F.lit("]}")
        ).alias("json"),
    )
