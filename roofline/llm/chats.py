"""Format chats with tool calls for training: link results to calls, order, validate, serialise.

Results are joined to their calls by identifier, every result is placed behind its
call, the arguments are checked against the tool's schema, and each message becomes
one line of canonical JSON. All of it is DataFrame expressions, and no conversation is
ever gathered into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a parameter type of a schema accepts, as patterns of the type names that Spark gives to JSON values.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DECIMAL.*|DOUBLE",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's JSON arguments, sorted; parameters is array<struct<name, type, required>>.

    Faults are 'not an object', 'unknown tool' (parameters is NULL), 'missing NAME',
    'unknown NAME' and 'type NAME'. An argument that is null counts as missing.
    """
    given = F.from_json(arguments, "map<string, variant>")
    held = F.filter(F.map_entries(given), lambda e: ~F.is_variant_null(e["value"]))
    names = F.transform(held, lambda e: e["key"])
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"])
    )
    known = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.filter(names, lambda n: ~F.array_contains(known, n)), lambda n: F.concat(F.lit("unknown "), n))
    accepted = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wrong = F.filter(
        held,
        lambda e: F.exists(
            parameters,
            lambda p: (p["name"] == e["key"])
            & ~F.coalesce(F.regexp_like(F.schema_of_variant(e["value"]), F.concat(F.lit("^("), accepted[p["type"]], F.lit(")$"))), F.lit(True)),
        ),
    )
    mistyped = F.transform(wrong, lambda e: F.concat(F.lit("type "), e["key"]))
    return (
        F.when(given.isNull(), F.array(F.lit("not an object")))
        .when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .otherwise(F.array_sort(F.concat(missing, unknown, mistyped)))
    )


def formatted(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, ready to be written as training lines.

    ``messages`` has (conv_id, turn, role, text, call_id, tool, arguments): a call is an
    assistant message with a tool, a result a message of role 'tool'. ``tools`` has
    (tool, parameters) with parameters as array<struct<name, type, required>>.

    Returns (conv_id, place, turn, role, call_id, linked, faults, message). Sorting by
    (conv_id, place) gives a topological order: messages keep their turn, except that
    a result that came before its call moves right behind it. linked tells for a
    result whether its call is there and for a call whether it has a result, NULL for
    other messages; of calls that share an id in one conversation the first counts.
    faults lists what is wrong with a call's arguments, [] if nothing. message is
    canonical JSON: keys in order, no blanks, missing fields left out; arguments that
    are no JSON are kept as text.

    Messages without a conversation, turn, role or text are formatted all the same.
    Repeated rows are returned as often as they occur; of a tool listed twice the
    smallest schema counts. Extra columns are left out.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call = (F.col("role") == "assistant") & F.col("tool").isNotNull()
    is_result = F.col("role") == "tool"
    ends = rows.where((is_call | is_result) & F.col("call_id").isNotNull())
    links = ends.groupBy(F.col("conv_id").alias("of_conv"), F.col("call_id").alias("of_call")).agg(
        F.min(F.when(is_call, F.col("turn"))).alias("called"), F.max(is_result).alias("answered")
    )
    schemas = tools.groupBy(F.col("tool").alias("schema_of")).agg(F.min("parameters").alias("parameters"))
    linked = rows.join(links, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("call_id") == F.col("of_call")), "left").join(
        schemas, (F.col("tool") == F.col("schema_of")) & is_call, "left"
    )
    late = is_result & (F.col("called") > F.col("turn"))
    place = F.struct(
        F.when(late, F.col("called")).otherwise(F.col("turn")).alias("turn"), late.cast("int").alias("behind"), F.col("turn").alias("own")
    )
    parsed = F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant"))
    message = F.to_json(
        F.struct(
            F.when(is_call, parsed).alias("arguments"),
            F.col("text").alias("content"),
            F.when(is_call, F.col("tool")).alias("name"),
            "role",
            F.when(is_call | is_result, F.col("call_id")).alias("tool_call_id"),
        )
    )
    return linked.select(
        "conv_id",
        place.alias("place"),
        "turn",
        "role",
        "call_id",
        F.when(is_call, F.coalesce("answered", F.lit(False)) & (F.col("called") == F.col("turn")))
        .when(is_result, F.col("called").isNotNull())
        .alias("linked"),
        F.when(is_call, argument_faults(F.col("arguments"), F.col("parameters"))).otherwise(F.array().cast("array<string>")).alias("faults"),
        message.alias("message"),
    )
