"""Link the tool calls of conversations to their results and write them as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cuenca.llm.storage import staged

# How arguments name the result of another call: {"$result": "<call id>"}.
CITATION = r'"\$result"\s*:\s*"((?:[^"\\]|\\.)*)"'
TYPES: dict[str, tuple[type, ...]] = {
    "string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,),
    "array": (list,), "object": (dict,), "null": (type(None),)}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping[str, Any]],
                    longest_chain: int = 16) -> DataFrame:
    """One row per call id of each conversation, whether called, answered or both.

    ``messages`` has conv_id, turn, text, tool_calls (an array of id, name and
    arguments, a JSON text) and tool_call_id, which is set where text answers a
    call.  ``tools`` maps each tool's name to the JSON schema of its arguments.

    Columns: conv_id, call_id, status (linked, no result or no call), repeats
    (further calls and results with that id, of which the earliest count),
    order_turn, order_step, problem (why the arguments don't fit, or null) and
    record, canonical JSON with id, name, arguments and result.

    Sorting a conversation by order_turn and order_step puts every call behind
    those whose results its arguments cite, even if the log has them the other
    way round.  Both are null for calls that cite each other in a circle and for
    those behind one.  Backward chains of up to ``longest_chain`` calls are
    ordered in all conversations at once; a conversation with a longer one is
    ordered by one task, which holds its ids.  A call without id is known by its
    turn and place.  Null turns come first, an empty table gives an
    empty one, and other columns of ``messages`` are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = messages.select("conv_id", turn.alias("turn"), "text", "tool_calls", "tool_call_id")
    own_id = lambda given: F.coalesce(given, F.concat(F.lit("turn "), "turn", F.lit(" call "), "place"))
    calls = (said.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
             .groupBy("conv_id", own_id(F.col("call.id")).alias("call_id"))
             .agg(F.min(F.struct("turn", "place", "call.name", "call.arguments")).alias("call"), F.count("*").alias("n_calls")))
    results = (said.where("tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "text")).alias("result"), F.count("*").alias("n_results")))
    key = ["_conv", "call_id"]  # a null conversation is one of its own
    keyed = lambda df: df.withColumn("_conv", F.struct("conv_id")).drop("conv_id")
    linked = staged(keyed(calls).join(keyed(results), key, "full").select(
        *key, "call", "result", (F.coalesce("n_calls", F.lit(1)) + F.coalesce("n_results", F.lit(1)) - 2).alias("repeats")))

    order = call_order(linked.select(*key, F.coalesce("call.turn", "result.turn").alias("turn"), _cited("call.arguments").alias("cited")),
                       key, longest_chain)
    status = F.when(F.col("result").isNull(), "no result").when(F.col("call").isNull(), "no call").otherwise("linked")
    rows = linked.join(order, key).select(
        F.col("_conv.conv_id").alias("conv_id"), "call_id", status.alias("status"), "repeats", "order_turn", "order_step",
        F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"), F.col("result.text").alias("result"))
    schema = rows.drop("name", "arguments", "result").withColumns(
        {"problem": F.lit("").cast("string"), "record": F.lit("").cast("string")}).schema
    for field in schema:
        field.nullable = True
    return rows.mapInArrow(_recorder(dict(tools)), schema)


def _cited(arguments: str) -> Column:
    return F.array_distinct(F.coalesce(F.regexp_extract_all(F.col(arguments), F.lit(CITATION), F.lit(1)), F.array().cast("array<string>")))


def call_order(calls: DataFrame, key: list[str], longest_chain: int) -> DataFrame:
    """``key`` with order_turn and order_step, which respect what each call has ``cited``.

    A call stands at its own turn unless it cites one that stands later; then it
    follows that one by a step.  Logs in order are done after one look.
    Conversations that still move after ``longest_chain`` looks have a longer
    chain or a circle, and are ordered one by one.
    """
    scope, name = key
    places = staged(calls.select(*key, F.struct(F.col("turn"), F.lit(0).alias("step")).alias("place"), F.lit(False).alias("moved")))
    needs = staged(calls.select(*key, F.explode("cited").alias("needed")))
    for _ in range(longest_chain + 1):  # the last look finds that nothing moves
        ahead = places.select(scope, F.col(name).alias("needed"), F.struct(
            F.col("place.turn"), (F.col("place.step") + 1).alias("step")).alias("least"))
        least = needs.join(ahead, [scope, "needed"]).groupBy(*key).agg(F.max("least").alias("least"))
        places = staged(places.join(least, key, "left").select(
            *key, F.greatest("place", "least").alias("place"), F.coalesce(F.col("least") > F.col("place"), F.lit(False)).alias("moved")))
        if places.where("moved").isEmpty():
            return places.select(*key, F.col("place.turn").alias("order_turn"), F.col("place.step").alias("order_step"))
    moving = places.where("moved").select(scope).distinct()
    settled = places.join(moving, scope, "left_anti").select(
        *key, F.col("place.turn").alias("order_turn"), F.col("place.step").alias("order_step"))
    schema = StructType([*calls.select(*key).schema, StructField("order_turn", LongType()), StructField("order_step", IntegerType())])
    rest = calls.select(*key, "turn", "cited").join(moving, scope, "left_semi")
    return settled.unionByName(rest.groupBy(scope).applyInArrow(_conversation_order(name, schema.names), schema))


def ordered(turns: Mapping[str, int], cited: Mapping[str, Iterable[str]]) -> dict[str, tuple[int, int]]:
    """Turn and step of each call of one conversation, without those in or behind a circle."""
    waits = {call: {c for c in cited[call] if c in turns} for call in turns}
    citing: dict[str, list[str]] = {}
    for call, needs in waits.items():
        for need in needs:
            citing.setdefault(need, []).append(call)
    missing = {call: len(needs) for call, needs in waits.items()}
    places = {call: (turn, 0) for call, turn in turns.items()}
    ready = [call for call, n in missing.items() if not n]
    for call in ready:  # grows as calls have all they need
        turn, step = places[call]
        for later in citing.get(call, ()):
            places[later] = max(places[later], (turn, step + 1))
            missing[later] -= 1
            if not missing[later]:
                ready.append(later)
    return {call: places[call] for call in ready}


def _conversation_order(name: str, columns: list[str]):
    def order(calls: pa.Table) -> pa.Table:
        ids = calls[name].to_pylist()
        places = ordered(dict(zip(ids, calls["turn"].to_pylist())), dict(zip(ids, calls["cited"].to_pylist())))
        found = [places.get(i, (None, None)) for i in ids]
        return pa.table([calls[columns[0]], calls[name], pa.array([p[0] for p in found], pa.int64()),
                         pa.array([p[1] for p in found], pa.int32())], columns)

    return order


def misfit(value: Any, schema: Mapping[str, Any], at: str = "arguments") -> str | None:
    """The first way in which a JSON value breaks a schema's type, enum, required,
    properties, additionalProperties or items; a citation fits everywhere."""
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return None
    kind = schema.get("type")
    kinds = [kind] if isinstance(kind, str) else kind or []
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the values allowed"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if found := misfit(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next(filter(None, (misfit(x, schema.get("items", {}), f"{at}[{i}]") for i, x in enumerate(value))), None)
    return None


def read_json(text: str) -> Any:
    """JSON with whole numbers as integers, however they are written; NaN and infinities are errors."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def number(digits: str) -> int | float:
        value = float(digits)
        if abs(value) == float("inf"):
            refuse(digits)
        return int(value) if abs(value) < 2**53 and value == int(value) else value

    return json.loads(text, parse_float=number, parse_constant=refuse)


def canonical(value: Any) -> str:
    """Sorted keys, no spaces, all but ASCII escaped: equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"))


def call_record(call_id: str, name: str | None, arguments: str | None, result: str | None, called: bool,
                tools: Mapping[str, Mapping[str, Any]]) -> tuple[str | None, str]:
    """Why the arguments don't fit, or None, and the call with its result as canonical JSON."""
    value, problem = arguments, None
    if called:
        try:
            value = read_json(arguments or "{}")
            problem = misfit(value, tools[name]) if name in tools else "the tool is unknown"
        except (ValueError, RecursionError):
            value, problem = arguments, "arguments are not JSON"
    # Half a surrogate pair, which JSON can name, is no text; it is shown as it was escaped.
    problem = problem and problem.encode("utf-8", "backslashreplace").decode("utf-8")
    return problem, canonical({"id": call_id, "name": name, "arguments": value, "result": result})


def _recorder(tools: dict[str, Mapping[str, Any]]):
    def record(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "result", "status")]
            made = [call_record(i, n, a, r, s != "no call", tools) for i, n, a, r, s in zip(*columns)]
            kept = batch.drop_columns(["name", "arguments", "result"])
            yield pa.record_batch([*kept.columns, pa.array([m[0] for m in made], pa.string()),
                                   pa.array([m[1] for m in made], pa.string())], [*kept.schema.names, "problem", "record"])

    return record
