"""Chat messages with linked tool calls, in built-in expressions only.

Calls and results are joined by conversation and call id.  A call that cites
another one (an argument value "$<call id>") needs its result, so calls are put
in topological order, each followed by its result wherever that was logged.
Arguments are checked against the tool's JSON schema (required and known
fields, and their types), and each message becomes one line of canonical JSON:
keys sorted, no spaces.

One row for each message, so a long conversation is never gathered in one
place.  ``status`` is "ok" for messages without calls; for calls the first of
"cyclic", "unknown_tool", "bad_json", "missing_field", "unknown_field",
"bad_type", "no_result" and "ok"; for results "ok", "no_call" or "repeated".
Of calls or results with one id, the first by turn counts.  Null texts become
empty, a null id never matches, and repeated rows stay repeated messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved

SCHEMA = "struct<properties: map<string, struct<type: string>>, required: array<string>>"
#: For each JSON schema type, how Spark names the types of such values.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
    "null": "VOID",
}


def _canonical(json: Column) -> Column:
    """JSON text with sorted keys and no spaces; null if it is not JSON."""
    return F.to_json(F.try_parse_json(json))


def _quoted(text: Column) -> Column:
    return F.regexp_extract(F.to_json(F.struct(F.coalesce(text, F.lit("")).alias("t"))), r'(?s)^\{"t":(.*)\}$', 1)


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, id and level: calls on one level need no result of the same or a later level.

    Calls on a cycle have no level.
    """
    cited = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1))))
    known = calls.select("conv_id", F.col("id").alias("needs")).distinct()
    edges = calls.select("conv_id", "id", cited.alias("needs")).join(known, ["conv_id", "needs"])
    edges = saved(edges.select("conv_id", "id", "needs").distinct(), "call-edges")
    done = calls.select("conv_id", "id").distinct().join(edges, ["conv_id", "id"], "left_anti")
    done, left, level = done.withColumn("level", F.lit(0)), edges.count(), 0
    levels = done
    while left:
        level += 1
        met = edges.join(levels.select("conv_id", F.col("id").alias("needs")), ["conv_id", "needs"], "left_semi")
        open_ = edges.exceptAll(met.select("conv_id", "id", "needs"))
        ready = edges.join(open_, ["conv_id", "id"], "left_anti").select("conv_id", "id").distinct()
        ready = saved(ready.withColumn("level", F.lit(level)), "call-level")
        levels = levels.union(ready)
        edges = saved(edges.join(ready, ["conv_id", "id"], "left_anti"), "call-edges")
        before, left = left, edges.count()
        if left == before:
            break
    return levels


def _argument_status(arguments: Column, schema: Column) -> Column:
    fields = F.from_json(arguments, "map<string, variant>")
    allowed = F.map_keys(schema.properties)

    def wrong(key: Column, value: Column) -> Column:
        wanted = F.try_element_at(schema.properties, key).type
        pattern = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in TYPES.items() for x in kv]), wanted), F.lit(".*"))
        return ~F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), pattern, F.lit(")$")))

    return (
        F.when(schema.isNull(), "unknown_tool")
        .when(F.try_parse_json(arguments).isNull() | fields.isNull(), "bad_json")
        .when(F.size(F.array_except(F.coalesce(schema.required, F.array()), F.map_keys(fields))) > 0, "missing_field")
        .when(F.size(F.array_except(F.map_keys(fields), allowed)) > 0, "unknown_field")
        .when(F.size(F.map_filter(fields, wrong)) > 0, "bad_type")
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """conv_id, turn, level, place, part, status and message, to be read in the order of the first five.

    messages: conv_id, turn, role, text, calls (array of id, name, arguments), call_id (of a result)
    tools: name, parameters (a JSON schema)
    """
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "c")).select(
        "conv_id", "turn", "place", "c.id", "c.name", "c.arguments"
    )
    results = messages.where(F.col("role") == "tool").select("conv_id", "turn", "call_id", "text")
    first_call = calls.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "place")).alias("at"))
    first_result = results.groupBy("conv_id", F.col("call_id").alias("id")).agg(F.min("turn").alias("result_turn"))
    linked = first_call.join(first_result, ["conv_id", "id"], "left").join(call_levels(calls), ["conv_id", "id"], "left")
    linked = saved(linked, "linked-calls")

    schemas = tools.select("name", F.from_json("parameters", SCHEMA).alias("schema")).dropDuplicates(["name"])
    checked = calls.join(linked, ["conv_id", "id"], "left").join(schemas, "name", "left")
    call_rows = checked.select(
        "conv_id", "turn", F.coalesce("level", F.lit(2**31 - 1)).alias("level"), "place", F.lit(1).alias("part"),
        F.when(F.col("level").isNull(), "cyclic")
        .otherwise(F.coalesce(_argument_status(F.col("arguments"), F.col("schema")), F.when(F.col("result_turn").isNull(), "no_result"), F.lit("ok")))
        .alias("status"),
        F.concat(
            F.lit('{"arguments":'), F.coalesce(_canonical(F.col("arguments")), _quoted(F.col("arguments"))),
            F.lit(',"id":'), _quoted(F.col("id")), F.lit(',"name":'), _quoted(F.col("name")), F.lit(',"role":"assistant"}'),
        ).alias("message"),
    )
    answered = results.withColumnRenamed("call_id", "id").join(linked, ["conv_id", "id"], "left")
    repeated = F.col("turn") > F.col("result_turn")
    result_rows = answered.select(
        "conv_id", F.coalesce("at.turn", "turn").alias("turn"),
        F.when(F.col("at").isNull(), 0).otherwise(F.coalesce("level", F.lit(2**31 - 1))).alias("level"),
        F.coalesce("at.place", F.lit(0)).alias("place"), F.lit(2).alias("part"),
        F.when(F.col("at").isNull(), "no_call").when(repeated, "repeated").otherwise("ok").alias("status"),
        F.concat(
            F.lit('{"content":'), F.coalesce(_canonical(F.col("text")), _quoted(F.col("text"))),
            F.lit(',"id":'), _quoted(F.col("id")), F.lit(',"role":"tool"}'),
        ).alias("message"),
    )
    plain = messages.where(~F.equal_null("role", F.lit("tool"))).select(
        "conv_id", "turn", F.lit(-1).alias("level"), F.lit(0).alias("place"), F.lit(0).alias("part"), F.lit("ok").alias("status"),
        F.concat(F.lit('{"content":'), _quoted(F.col("text")), F.lit(',"role":'), _quoted(F.col("role")), F.lit("}")).alias("message"),
    )
    return plain.union(call_rows).union(result_rows)
