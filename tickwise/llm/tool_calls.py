"""Tool calls of conversations, linked with their results.

Calls and results meet in a hash join by identifier. Calls that use another
call's result come after it: each wave holds the calls whose references lie
in earlier waves. Arguments are checked against the tool's schema, and every
call becomes one line of canonical JSON: keys sorted, no spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tickwise.llm.storage import stored

#: How an argument names the result of another call of its conversation.
REFERENCE = r"\$\{([^}\"]+)\}"

_CALL = ["conv_id", "id"]


def _waves(calls: DataFrame) -> DataFrame:
    """``conv_id, id, wave`` of every call that can be ordered. References to
    calls that the conversation lacks do not count; calls on a circle of
    references, and those that build on one, have no wave."""
    known = calls.select(*_CALL)
    uses = calls.select(*_CALL, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE)))).alias("used"))
    uses = stored(uses.join(known.withColumnRenamed("id", "used"), ["conv_id", "used"], "left_semi"), "references")
    done = known.join(uses, _CALL, "left_anti").withColumn("wave", F.lit(0))
    waves, left = [stored(done, "wave")], uses
    while not left.isEmpty():
        placed = reduce(DataFrame.unionByName, waves).select("conv_id", F.col("id").alias("used"), "wave")
        ready = left.join(placed, ["conv_id", "used"], "left").groupBy(*_CALL)
        ready = ready.agg(F.count_if(F.col("wave").isNull()).alias("open")).where("open = 0")
        wave = stored(ready.select(*_CALL, F.lit(len(waves)).alias("wave")), "wave")
        if wave.isEmpty():
            break
        waves.append(wave)
        left = stored(left.join(wave, _CALL, "left_anti"), "references")
    return reduce(DataFrame.unionByName, waves)


def _type_fits(value: Column, kind: Column) -> Column:
    found = F.schema_of_variant(value)
    number = found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return (
        F.when(kind == "string", found == "STRING")
        .when(kind == "integer", found == "BIGINT")
        .when(kind == "number", number)
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .otherwise(F.lit(True))
    )


def _faults() -> Column:
    """What is wrong with ``given`` (name to value) under ``parameters``."""
    value = lambda p: F.try_element_at("given", p["name"])
    required = F.filter("parameters", lambda p: p["required"] & value(p).isNull())
    wrong = F.filter("parameters", lambda p: value(p).isNotNull() & ~_type_fits(value(p), p["type"]))
    names = F.transform("parameters", lambda p: p["name"])
    unknown = F.array_sort(F.array_except(F.map_keys("given"), names))
    listed = F.concat(
        F.transform(required, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(F.lit("type of "), p["name"])),
        F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n)),
    )
    return (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(listed)
    )


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call of ``messages``, with its result.

    ``messages`` has ``conv_id, turn, text``, ``calls`` (array of ``id, name,
    arguments``, the last JSON text) and ``call_id``, which a result names.
    ``tools`` has ``name`` and ``parameters`` (array of ``name, type,
    required``).

    Returns ``conv_id, id, wave, turn, place, faults, result_turn, json``.
    Ordered by ``wave, turn, place``, every call of a conversation follows the
    calls whose results it uses; ``wave`` is null on a circle. ``faults`` is
    empty for valid arguments. ``json`` holds arguments, id, name and result
    (null without one); arguments that are no JSON stay text. Of calls or
    results that repeat an id in a conversation the first counts, and of tools
    with one name the one with most parameters. Calls and results without id
    are left out, as are results without a call."""
    calls = messages.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    calls = calls.select("conv_id", "turn", "place", "call.id", "call.name", "call.arguments").where("id is not null")
    first = F.min(F.struct("turn", "place", "name", "arguments")).alias("call")
    calls = stored(calls.groupBy(*_CALL).agg(first).select(*_CALL, "call.*"), "calls")
    results = messages.where("call_id is not null").groupBy("conv_id", F.col("call_id").alias("id"))
    results = results.agg(F.min(F.struct("turn", "text")).alias("answer"))
    schemas = tools.groupBy("name").agg(F.max_by("parameters", F.size("parameters")).alias("parameters"))

    linked = calls.join(results, _CALL, "left").join(_waves(calls), _CALL, "left").join(schemas, "name", "left")
    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))
    linked = linked.withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    shown = F.coalesce("parsed", F.col("arguments").cast("variant"))
    call = F.struct(shown.alias("arguments"), "id", "name", F.col("answer.text").alias("result"))
    return linked.select(
        *_CALL,
        "wave",
        "turn",
        "place",
        _faults().alias("faults"),
        F.col("answer.turn").alias("result_turn"),
        F.to_json(call, {"ignoreNullFields": "false"}).alias("json"),
    )
