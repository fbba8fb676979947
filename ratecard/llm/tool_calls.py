"""Tool calls of conversations, linked to their results and written as training lines.

1. Calls and results, which are logged apart, are joined by identifier.
2. A call may build on the result of an earlier one, its parent.  The number of
   calls before it is its step; ordered by step, every call follows its parent.
   Each round doubles the distance to the ancestor that a call looks at, so even a
   chain of a million calls takes 20 rounds.
3. Arguments are checked against the schema of the tool.
4. Each call becomes one line of canonical JSON: keys in order, no blanks, no
   repeated keys, so that equal exchanges are equal texts.

One row stays one call throughout; a conversation is never gathered in one place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.session import materialize

TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def canonical(value: object) -> str:
    """JSON with sorted keys and without blanks; text is not escaped beyond need."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def parse(text: str | None) -> object:
    """The value of a JSON text; NaN and Infinity, which JSON does not have, are refused."""
    return json.loads(text or "", parse_constant=_refuse)


def problems(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """How a value departs from a schema; knows type, enum, minimum, maximum, properties, required, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number")) for kind in kinds):
        return [f"{at} is not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at} is not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value):
            found.append(f"{at} is below the minimum")
        if value > schema.get("maximum", value):
            found.append(f"{at} is above the maximum")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += problems(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{at}.{name} is unknown")
    if isinstance(value, list) and "items" in schema:
        for place, item in enumerate(value):
            found += problems(item, schema["items"], f"{at}[{place}]")
    return found


def _lines(schemas: dict[str, dict]):
    """From (.., call_id, name, arguments, parent_id, result) to the problems and the line of each call."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, lines = [], []
            for call_id, name, arguments, parent_id, result in zip(*(batch.column(i).to_pylist() for i in range(4, 9))):
                call = {"id": call_id, "name": name, "after": parent_id, "result": result}
                call = {k: v for k, v in call.items() if v is not None}
                try:
                    value = parse(arguments)
                    line = canonical(call if value is None else call | {"arguments": value})
                    line.encode()  # half a surrogate pair is no text
                    found = problems(value, schemas[name]) if name in schemas else ["the tool is unknown"]
                except (ValueError, RecursionError):
                    line = canonical(call if arguments is None else call | {"arguments": arguments})
                    found = ["arguments are not JSON"]
                errors.append(found)
                lines.append(line)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(errors, pa.list_(pa.string())), pa.array(lines, pa.string())],
                [*batch.schema.names[:5], "errors", "line"],
            )

    return run


def steps(calls: DataFrame) -> DataFrame:
    """Return (conv_id, call_id, step): how many calls each one builds on, directly or not.

    A parent that does not exist counts as none.  Calls that build on each other in a
    circle, or on such calls, have no step.
    """
    found = calls.select("conv_id", "call_id")
    parents = found.select("conv_id", F.col("call_id").alias("parent_id"), F.col("call_id").alias("up"))
    state = calls.select("conv_id", "call_id", "parent_id").join(parents, ["conv_id", "parent_id"], "left")
    state = materialize(state.select("conv_id", "call_id", "up", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("step")), "steps")
    n, open_calls = state.agg(F.count("*"), F.count("up")).first()
    for _ in range(n.bit_length()):
        if not open_calls:
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left")
        state = state.select("conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
        state = materialize(state, "steps")
        open_calls = state.agg(F.count("up")).first()[0]
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _earliest(rows: DataFrame, columns: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """The earliest row of each identifier in a conversation, by ``columns``, and all other rows."""
    rows = materialize(rows.select("conv_id", "call_id", *columns, F.monotonically_increasing_id().alias("row")), label)
    first = rows.groupBy("conv_id", "call_id").agg(F.min(F.struct(*columns, "row")).alias("first")).select("first.row")
    first = materialize(first, f"{label}-first")
    return rows.join(first, "row", "left_semi").drop("row"), rows.join(first, "row", "left_anti").drop("row")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Return (conv_id, step, turn, status, call_id, errors, line), one row for each call and each result that no call shows.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and
    ``parent_id``; ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``result``; other
    columns are ignored.  ``schemas`` holds the JSON schema of each tool's arguments.
    Ordered by conversation, step, turn and id, every call follows the one it builds on.

    ``status`` is ``ok``, ``invalid`` (see ``errors``), ``unanswered``, ``circular``, or ``stray`` for
    a result without a call, which has no step.  Of calls or results that share an
    identifier within a conversation, the earliest are linked (ties: the smallest text).
    Every other one is ``repeated``: such a call has a step but no result, such a result no step.
    Rows without a conversation or identifier cannot be linked: such a call is
    ``unidentified``, such a result ``stray``.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    linked, more_calls = _earliest(calls.where(known), ["turn", "name", "arguments", "parent_id"], "tool-calls")
    answers, more_answers = _earliest(results.where(known), ["turn", "result"], "tool-results")
    answers = answers.withColumnRenamed("turn", "answered")
    found_steps = materialize(steps(linked), "call-steps")
    key = ["conv_id", "call_id"]
    joined = linked.join(answers, key, "left").join(found_steps, key)
    status = F.when(F.col("step").isNull(), "circular").when(F.col("answered").isNull(), "unanswered").otherwise("ok")
    columns = ["conv_id", "step", "turn", "status", "call_id", "name", "arguments", "parent_id", "result"]
    no = lambda kind: F.lit(None).cast(kind)
    nameless = calls.where(~known).select(
        "conv_id", no("long").alias("step"), "turn", F.lit("unidentified").alias("status"), "call_id", "name", "arguments", "parent_id", no("string").alias("result")
    )
    parents = found_steps.select("conv_id", F.col("call_id").alias("parent_id"), F.col("step").alias("before"), F.lit(True).alias("has_parent"))
    repeated = more_calls.join(parents, ["conv_id", "parent_id"], "left").select(
        "conv_id", F.when(F.col("has_parent"), F.col("before") + 1).otherwise(0).alias("step"), "turn", F.lit("repeated").alias("status"),
        "call_id", "name", "arguments", "parent_id", no("string").alias("result"),
    )
    lined = joined.withColumn("status", status).select(columns).union(repeated).union(nameless).mapInArrow(
        _lines(schemas), "conv_id long, step long, turn long, status string, call_id string, errors array<string>, line string"
    )
    lined = lined.withColumn("status", F.expr("if(status = 'ok' and size(errors) > 0, 'invalid', status)"))
    others = [
        (answers.withColumnRenamed("answered", "turn").join(linked, key, "left_anti"), "stray"),
        (more_answers.join(linked, key, "left_anti"), "stray"),
        (more_answers.join(linked, key, "left_semi"), "repeated"),
        (results.where(~known), "stray"),
    ]
    line = F.to_json(F.struct(F.col("call_id").alias("id"), "result"))
    for rows, kind in others:
        lined = lined.union(rows.select("conv_id", no("long"), "turn", F.lit(kind), "call_id", F.array().cast("array<string>"), line))
    return lined
