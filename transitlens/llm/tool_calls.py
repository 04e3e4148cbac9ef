"""Tool calls of chats: linked to their results, put in order, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.work_tables import WorkFolder

#: JSON Schema's types, as patterns of the types that Spark names for values.  An integer is also a whole number.
VALUE_TYPES = {
    "string": "STRING",
    "integer": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}
#: An argument {"$result": "<call id>"} stands for the result of an earlier call.
REFERENCE = r'\{"\$result":"([^"\\]+)"\}'


#: What a tool's parameters may state, with the defaults of what their rows leave out.
PARAMETER = {"name": "string", "type": "string", "required": "boolean", "items": "string", "values": "array<string>"}


def whole_parameters(tools: DataFrame) -> DataFrame:
    """``tools`` (name, parameters) with every field of ``PARAMETER`` in each parameter, null where it is not given."""
    given = tools.schema["parameters"].dataType.elementType.names
    return tools.select("name", F.transform("parameters", lambda p: F.struct(*[
        (p[f] if f in given else F.lit(None)).cast(t).alias(f) for f, t in PARAMETER.items()])).alias("parameters"))


def _members(value: Column) -> Column:
    """An object's members; null for any other value."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value.cast("map<string,variant>"))


def _has_type(value: Column, kind: Column) -> Column:
    pattern = F.element_at(F.create_map(*[F.lit(x) for pair in VALUE_TYPES.items() for x in pair]), kind)
    fits = F.rlike(F.schema_of_variant(value), F.concat(F.lit("^("), pattern, F.lit(")$")))
    number = F.try_variant_get(value, "$", "double")
    return fits & ((kind != "integer") | (number % 1 == 0))


def problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's parsed ``arguments`` under its tool's ``parameters``.

    A parameter has a ``name`` (with dots for members of objects: ``filter.year``),
    a ``type``, and may have ``required``, the type of an array's ``items``, and
    the JSON texts of all ``values`` allowed.  Members of an object are checked
    where the object is given, and for unknown names if any of its members are stated.
    """
    def at(path: Column) -> Column:
        return F.aggregate(path, arguments, lambda value, key: F.try_element_at(_members(value), key))

    steps_to = lambda p: F.split(p["name"], r"\.")
    value_of = lambda p: at(steps_to(p))
    refers = lambda value: F.to_json(value).rlike(f"^{REFERENCE}$")

    def absent(p: Column) -> Column:
        path = steps_to(p)
        holder = _members(at(F.slice(path, 1, F.size(path) - 1)))
        return p["required"] & holder.isNotNull() & ~F.map_contains_key(holder, F.element_at(path, -1))

    def wrong_type(p: Column) -> Column:
        value = value_of(p)
        items = F.when(F.schema_of_variant(value).startswith("ARRAY") & p["items"].isNotNull(), value.cast("array<variant>"))
        misfit = ~_has_type(value, p["type"]) | F.coalesce(F.exists(items, lambda item: ~_has_type(item, p["items"])), F.lit(False))
        return value.isNotNull() & misfit & ~refers(value)

    def not_allowed(p: Column) -> Column:
        value = value_of(p)
        return value.isNotNull() & p["values"].isNotNull() & ~F.array_contains(p["values"], F.to_json(value)) & ~refers(value)

    def told(what: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.concat(F.lit(f"{what}: "), n))

    def where(fault) -> Column:
        return F.transform(F.filter(parameters, fault), lambda p: p["name"])

    known = F.transform(parameters, lambda p: p["name"])
    top = F.array_except(F.map_keys(_members(arguments)), F.transform(known, lambda n: F.substring_index(n, ".", 1)))
    inner = F.flatten(F.transform(
        F.filter(parameters, lambda p: F.exists(known, lambda n: F.startswith(n, F.concat(p["name"], F.lit("."))))),
        lambda p: F.filter(F.transform(F.coalesce(F.map_keys(_members(value_of(p))), F.array().cast("array<string>")),
                                       lambda key: F.concat(p["name"], F.lit("."), key)),
                           lambda n: ~F.exists(known, lambda k: (k == n) | F.startswith(k, F.concat(n, F.lit(".")))))))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are not JSON")))
        .when(_members(arguments).isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.concat(told("missing", where(absent)), told("unknown", F.concat(top, inner)),
                            told("wrong type", where(wrong_type)), told("not allowed", where(not_allowed))))
    )


def steps(calls: DataFrame, work: WorkFolder) -> DataFrame:
    """``conv_id, call_id, step`` of calls (with ``needs``, an array of ids): 0 without needs, else one more than the latest need's.

    Each round settles the calls whose needs are settled, so there are as many
    rounds as the longest chain has calls.  Calls in a circle, behind one, or in
    need of an unknown call are absent.
    """
    key = ["conv_id", "call_id"]
    links = work.save("needs", calls.select(*key, F.explode("needs").alias("need")).distinct())
    settled = work.save("settled-0", calls.groupBy(*key).agg(F.max(F.size("needs")).alias("n")).where("n = 0")
                        .select(*key, F.lit(0).alias("step")))
    waiting, number, all_settled = links, 0, settled
    while not waiting.isEmpty():
        number += 1
        known = all_settled.select("conv_id", F.col("call_id").alias("need"), "step")
        tried = waiting.join(known, ["conv_id", "need"], "left").groupBy(*key).agg(
            F.count_if(F.col("step").isNull()).alias("open"), (F.max("step") + 1).alias("step"))
        ready = work.save(f"settled-{number}", tried.where("open = 0").select(*key, "step"))
        if ready.isEmpty():
            break
        all_settled = all_settled.unionByName(ready)
        waiting = work.save(f"waiting-{number}", waiting.join(ready.select(*key), key, "left_anti"))
    return all_settled


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, turn, call_id, step, problems, message`` for each row of ``calls``, and for each result without a call.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` conv_id, turn, call_id and content; ``tools`` name and
    parameters.  ``message`` is canonical JSON: keys in order, no white space,
    with the result of the smallest turn if there are several.  Ordered by
    ``step`` and ``turn``, calls follow those whose results they use.  Calls
    without an id or a result, in a circle or with arguments that break the
    tool's schema keep their row and name their problems; ``step`` is null
    where no order exists.  A result whose id no call of its conversation has is
    a row with the problem "no call" and its content in the message.
    """
    work = WorkFolder(calls.sparkSession, "tool-calls")
    parsed = work.save("calls", calls.select(
        "conv_id", "turn", "call_id", "name", "arguments", F.try_parse_json("arguments").alias("parsed")).withColumn(
        "needs", F.coalesce(F.array_distinct(F.regexp_extract_all(F.to_json("parsed"), F.lit(REFERENCE), F.lit(1))), F.array())))
    order = work.save("steps", steps(parsed.where("call_id is not null and conv_id is not null"), work))
    answers = work.save("answers", results.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("answer")))
    known = work.save("tools", whole_parameters(tools).groupBy("name").agg(F.min("parameters").alias("parameters")))
    joined = (parsed.join(answers, ["conv_id", "call_id"], "left").join(order, ["conv_id", "call_id"], "left")
              .join(known, "name", "left"))
    found = F.concat(
        problems(F.col("parsed"), F.col("parameters")),
        F.when(F.col("call_id").isNull(), F.array(F.lit("no id"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("answer").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("step").isNull(), F.array(F.lit("no order"))).otherwise(F.array().cast("array<string>")))
    raw = F.when(F.col("parsed").isNull(), F.col("arguments"))
    message = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", raw.alias("raw_arguments"),
        F.col("answer.content").alias("result")))
    linked = joined.select("conv_id", "turn", "call_id", "step", found.alias("problems"), message.alias("message"))
    called = parsed.where("call_id is not null").select("conv_id", "call_id").distinct()
    alone = results.join(called, ["conv_id", "call_id"], "left_anti").select(
        "conv_id", "turn", "call_id", F.lit(None).cast("int").alias("step"), F.array(F.lit("no call")).alias("problems"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("message"))
    return linked.unionByName(alone)
