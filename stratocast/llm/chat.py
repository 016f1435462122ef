"""Chat formatting with linked tool calls.

Tool calls and their results come as separate rows. They are joined by identifier, the calls
of a conversation are put in an order in which every call follows those whose results it
uses, arguments are checked against the tools' schemas, and every message is written as
canonical JSON: sorted keys, no blanks, so that equal messages are equal text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratocast.plans.workspace import materialize

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}


def problems(value: object, schema: dict, at: str = "") -> list[str]:
    """What is wrong with ``value`` by a JSON schema's ``type`` (one or a list), ``enum``, ``required``,
    ``properties``, ``additionalProperties`` (false) and ``items``."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds):
        return [f"{at or 'arguments'}: not of type {' or '.join(kinds)}"]
    found = [f"{at or 'arguments'}: not an allowed value"] if value not in schema.get("enum", [value]) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}{name}: unknown" for name in sorted(set(value) - set(known))]
        for name in sorted(set(value) & set(known)):
            found += problems(value[name], known[name], f"{at}{name}.")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            found += problems(item, schema["items"], f"{at}{k}.")
    return found


def canonical(value: object) -> str:
    """Sorted keys, no blanks. Half a surrogate pair, which no text can hold, stays escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def parsed(arguments: str | None) -> object:
    """The value of a JSON text; a missing one is null. Raises ``ValueError`` for everything else:
    also for NaN and infinities, and for values nested too deeply to be read."""
    def unknown(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(arguments or "null", parse_constant=unknown)
        canonical(value)
    except RecursionError:
        raise ValueError("nested too deeply") from None
    return value


def order_calls(calls: DataFrame) -> DataFrame:
    """``step`` of each call (``conv_id``, ``call_id``): 0 for calls that use no other call's
    result, else one more than the last call they use. Calls in a cycle have no step.

    ``calls`` holds the identifiers a call uses in ``uses``; identifiers that the conversation
    does not have are ignored. Each round settles the calls whose inputs are all settled."""
    names = calls.select("conv_id", "call_id").distinct()
    edges = (calls.select("conv_id", "call_id", F.explode("uses").alias("input")).distinct()
             .join(names.withColumnRenamed("call_id", "input"), ["conv_id", "input"]))
    edges = materialize(edges, "uses")
    waiting = edges.select("conv_id", "call_id").distinct()
    settled = materialize(names.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0)), "steps")
    step = 0
    newest = settled
    while not edges.isEmpty() and not newest.isEmpty():
        step += 1
        known = settled.select("conv_id", F.col("call_id").alias("input"), F.lit(True).alias("known"))
        ready = (edges.join(known, ["conv_id", "input"], "left").groupBy("conv_id", "call_id")
                 .agg(F.every(F.coalesce("known", F.lit(False))).alias("ready")).where("ready").drop("ready"))
        newest = materialize(ready.join(settled, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(step)), "steps")
        settled = settled.unionByName(newest)
    return settled


def format_messages(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message, call and result as one row of canonical JSON: ``conv_id``, ``turn``,
    ``step``, ``part`` (0 message, 1 call, 2 result), ``call_id``, ``status`` and ``json``.
    Sorted by turn, step, call and part, a conversation's rows are its training text.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``calls`` has ``conv_id``,
    ``turn``, ``call_id``, ``name``, ``arguments`` (JSON) and ``uses``; ``results`` has
    ``conv_id``, ``call_id`` and ``content``. A call's status is ``ok``, ``invalid`` (its
    arguments are no JSON or do not fit the schema, or the tool is unknown), ``unanswered`` or ``cyclic``, in
    the order invalid, cyclic, unanswered. A result without its call is ``orphaned`` and has
    no turn. Missing texts are JSON nulls; repeated rows stay repeated. No conversation is
    gathered in one task, however long."""
    steps = order_calls(calls)

    @F.pandas_udf("boolean")
    def valid(names: pd.Series, arguments: pd.Series) -> pd.Series:
        return pd.Series([_fits(schemas.get(name), text) for name, text in zip(names, arguments)], dtype=bool)

    @F.pandas_udf("string")
    def written(rows: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in rows:
            yield pd.Series([_json(*row) for row in batch.itertuples(index=False)], dtype=object)

    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    linked = (calls.withColumn("valid", valid("name", "arguments")).join(steps, ["conv_id", "call_id"], "left")
              .join(answered, ["conv_id", "call_id"], "left"))
    status = (F.when(~F.col("valid"), "invalid").when(F.col("step").isNull(), "cyclic")
              .when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    places = linked.groupBy("conv_id", "call_id").agg(F.min("turn").alias("turn"), F.min("step").alias("step"))
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, part: int, step: Column, call: Column, status: Column, *said: Column) -> DataFrame:
        return df.select("conv_id", F.col("turn").cast("long").alias("turn"), step.cast("int").alias("step"),
                         F.lit(part).alias("part"), call.alias("call_id"), status.alias("status"),
                         F.struct(F.lit(part).alias("part"), *[c.cast("string").alias(n) for n, c in
                                                               zip(("role", "text", "call", "name"), said)]).alias("said"))

    answers = results.join(places, ["conv_id", "call_id"], "left").withColumn("known", F.col("turn").isNotNull())
    parts = [rows(messages, 0, F.lit(-1), none, F.lit("ok"), F.col("role"), F.col("text"), none, none),
             rows(linked, 1, F.col("step"), F.col("call_id"), status, F.lit("assistant"), F.col("arguments"), F.col("call_id"), F.col("name")),
             rows(answers, 2, F.col("step"), F.col("call_id"), F.when(F.col("known"), "ok").otherwise("orphaned"),
                  F.lit("tool"), F.col("content"), F.col("call_id"), none)]
    joined = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return joined.withColumn("json", written("said")).drop("said")


def _fits(schema: dict | None, arguments: str | None) -> bool:
    try:
        return schema is not None and not problems(parsed(arguments), schema)
    except ValueError:
        return False


def _json(part: int, role: str | None, text: str | None, call: str | None, name: str | None) -> str:
    if part == 0:
        return canonical({"role": role, "content": text})
    if part == 2:
        return canonical({"role": role, "tool_call_id": call, "content": text})
    try:
        arguments = parsed(text)
    except ValueError:
        arguments = text  # kept as it came
    return canonical({"role": role, "tool_call": {"id": call, "name": name, "arguments": arguments}})
