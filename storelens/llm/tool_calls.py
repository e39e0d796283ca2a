"""Tool calls of chats: linked to their results, ordered, validated and written as canonical JSON.

Only DataFrame operations are used. A chat message may call tools; a later
message of role ``tool`` answers one call by its identifier. A call may name
other calls whose results it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import saved

#: JSON types of a value, by the name of its variant type.
JSON_TYPES = {"BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
CALL = ["conv_id", "call_id"]


def _json_type(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    return F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair)), name), F.lit("null"))


def linked_calls(messages: DataFrame) -> DataFrame:
    """Calls and results joined by chat and call identifier, whichever side is missing."""
    calls = messages.select("conv_id", "turn", F.inline("tool_calls")).where("id is not null")
    calls = calls.groupBy("conv_id", F.col("id").alias("call_id")).agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("call"))
    results = messages.where("role = 'tool' and call_id is not null").groupBy(*CALL).agg(F.min(F.struct("turn", "content")).alias("result"))
    return calls.join(results.hint("shuffle_hash"), CALL, "full").select(
        *CALL,
        F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"),
        F.col("call.after").alias("after"),
        F.col("call.turn").alias("call_turn"),
        F.col("result.turn").alias("result_turn"),
        F.col("result.content").alias("result"),
        F.when(F.col("call").isNull(), "no call").when(F.col("result").isNull(), "no result").otherwise("linked").alias("link"),
    )


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): calls in topological order, one round of joins per step.

    Step 0 uses no other call; every other call comes one step after the last
    call it uses. Names of unknown calls are ignored. Calls that use each
    other in a circle get no row.
    """
    known = calls.select("conv_id", F.col("call_id").alias("used")).distinct()
    uses = calls.select(*CALL, F.explode(F.array_distinct("after")).alias("used")).join(known, ["conv_id", "used"])
    waiting = saved(uses, "uses")
    done = saved(calls.select(*CALL).distinct().join(waiting, CALL, "left_anti").withColumn("step", F.lit(0)), "steps")
    found, step = [done], 0
    while not waiting.isEmpty():
        # A call is ready when none of the calls it uses is still waiting.
        later = waiting.select("conv_id", F.col("call_id").alias("used")).distinct()
        held = waiting.join(later, ["conv_id", "used"], "left_semi").select(*CALL).distinct()
        rest = saved(waiting.join(held, CALL, "left_semi"), "uses")
        step += 1
        ready = saved(waiting.join(held, CALL, "left_anti").select(*CALL).distinct().withColumn("step", F.lit(step)), "steps")
        if ready.isEmpty():
            break
        found.append(ready)
        waiting = rest
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments: missing, unknown or wrongly typed parameters, in order."""
    given = arguments.cast("map<string,variant>")
    names = F.transform(parameters, lambda p: p["parameter"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["parameter"])), lambda p: F.concat(F.lit("missing "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(given, p["parameter"]) & (_json_type(F.element_at(given, p["parameter"])) != p["type"]))
    return F.array_sort(F.concat(missing, unknown, F.transform(wrong, lambda p: F.concat(F.lit("not a "), p["type"], F.lit(": "), p["parameter"]))))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call or unanswered result, ready to be read in order of conv_id, step, call_turn, call_id.

    ``messages``: conv_id, turn, role, content, call_id (of the call that a
    ``tool`` message answers) and tool_calls, an array of (id, name, arguments
    as JSON text, after: identifiers of the calls it uses). ``schemas``: tool,
    parameter, type (a JSON type) and required.

    Returns conv_id, call_id, name, step, call_turn, result_turn, link
    (linked, no result or no call), faults (empty for valid arguments) and
    json: the call and its result with sorted keys and no white space. Of
    several calls or results with one identifier the earliest counts. Calls
    without identifier are left out; step is NULL in circles and without a
    call. Arguments that are no JSON object are a fault and are left out of
    ``json``. Other columns don't matter; no messages give no rows.
    """
    linked = saved(linked_calls(messages), "calls")
    steps = call_steps(linked.where("link != 'no call'"))
    tools = schemas.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    arguments = F.try_parse_json("arguments")
    is_object = F.coalesce(_json_type(arguments) == "object", F.lit(False))
    rows = linked.join(steps, CALL, "left").join(tools, F.col("name") == F.col("tool"), "left").withColumn("__arguments", F.when(is_object, arguments))
    faults = (
        F.when(F.col("link") == "no call", F.array(F.lit("no call")))
        .when(F.col("tool").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("__arguments").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(_faults(F.col("__arguments"), F.col("parameters")))
    )
    record = F.struct(F.col("__arguments").alias("arguments"), "call_id", "conv_id", "name", "result", "step")
    return rows.select(*CALL, "name", "step", "call_turn", "result_turn", "link", faults.alias("faults"), F.to_json(record).alias("json"))
