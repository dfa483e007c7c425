"""Link tool calls in chats to their results and write them as canonical JSON.

A call names a tool, has an identifier and JSON arguments; a later message carries the result under the
same identifier. Arguments may use the result of another call: ``{"$result": "<identifier>"}``. Calls and
results are joined by conversation and identifier, so that a very long conversation is spread over tasks
like any other. Each call gets the *step* in which it can run: 0 if it needs no other call, else one after
the last call it needs. Sorting by step, turn and number therefore puts calls in a runnable order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from fractions import Fraction
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stage

_KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}
_NUMBER_LIMITS = {"minimum": Fraction.__lt__, "maximum": Fraction.__gt__, "exclusiveMinimum": Fraction.__le__, "exclusiveMaximum": Fraction.__ge__,
                  "multipleOf": lambda value, step: value % step != 0}
_CHECKED = {"type", "enum", "const", "$ref", "allOf", "anyOf", "oneOf", "not", *_NUMBER_LIMITS, "minLength", "maxLength", "pattern", "minItems", "maxItems",
            "uniqueItems", "items", "minProperties", "maxProperties", "properties", "patternProperties", "required", "additionalProperties"}
_is_number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
_is_list_of = lambda kind: lambda v: isinstance(v, list) and all(isinstance(x, kind) for x in v)
#: What the values of keywords must be.
_VALUES = {
    **dict.fromkeys(["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"], _is_number), "multipleOf": lambda v: _is_number(v) and v > 0,
    **dict.fromkeys(["minLength", "maxLength", "minItems", "maxItems", "minProperties", "maxProperties"], lambda v: _is_number(v) and v >= 0 and v == int(v)),
    **dict.fromkeys(["allOf", "anyOf", "oneOf"], _is_list_of((dict, bool))), "enum": _is_list_of(object), "required": _is_list_of(str),
    **dict.fromkeys(["properties", "patternProperties", "$defs", "definitions"], lambda v: isinstance(v, dict)), "uniqueItems": lambda v: isinstance(v, bool),
    "pattern": lambda v: isinstance(v, str), "$ref": lambda v: isinstance(v, str)}
#: Keywords that restrict nothing.
_NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$comment", "$defs", "definitions"}


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space, so that equal values have equal texts; 1.0 is written as 1.

    A value that JSON or UTF-8 has no text for, such as half a surrogate pair, is a ValueError.
    """
    whole = lambda v: int(v) if isinstance(v, float) and v.is_integer() else [*map(whole, v)] if isinstance(v, list) else (
        {k: whole(x) for k, x in v.items()} if isinstance(v, dict) else v)
    text = json.dumps(whole(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _target(root: object, pointer: str) -> object:
    """The part of a schema that a reference such as ``#/$defs/name`` means."""
    if pointer != "#" and not pointer.startswith("#/"):
        raise LookupError(pointer)
    for name in pointer.split("/")[1:]:
        name = unquote(name).replace("~1", "/").replace("~0", "~")
        root = root[int(name)] if isinstance(root, list) else root[name]
    return root


def unsupported(schema: object, root: object = None) -> str | None:
    """The first keyword anywhere in a schema that ``schema_error`` can't check, or None."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return "a schema that is no object"
    for name, part in schema.items():
        if name not in _CHECKED | _NOTES:
            return name
        if name in _VALUES and not _VALUES[name](part):
            return f"{name} {part}"
        try:
            if name == "$ref":
                _target(root, part)
            for pattern in [part] if name == "pattern" else part if name == "patternProperties" else []:
                re.compile(pattern)
            if name == "type" and not {*([part] if isinstance(part, str) else part)} <= set(_KINDS):
                return f"type {part}"
        except (LookupError, ValueError, TypeError, AttributeError, re.error):
            return f"{name} {part}"
        inner = (part.values() if name in ("properties", "patternProperties", "$defs", "definitions") else part if name in ("anyOf", "oneOf", "allOf")
                 else [part] if name in ("items", "additionalProperties", "not") else [])
        for below in inner:
            if found := unsupported(below, root):
                return found
    return None


def schema_error(value: object, schema: dict | bool, at: str = "arguments", root: object = None) -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Knows the keywords in _CHECKED; ``unsupported`` finds others. A reference to another call's result
    fits anywhere, since its value isn't known yet.
    """
    root = schema if root is None else root
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    if isinstance(schema, bool):
        return None if schema else f"{at} is not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = lambda kind: isinstance(value, _KINDS[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))
    if kinds and not any(map(fits, kinds)):
        return f"{at} is not of type {' or '.join(kinds)}"
    known_whole = not references(value)
    if known_whole and "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{at} is not one of the allowed values"
    if known_whole and "const" in schema and canonical(value) != canonical(schema["const"]):
        return f"{at} is not the allowed value"
    if "$ref" in schema and (error := schema_error(value, _target(root, schema["$ref"]), at, root)):
        return error
    for part in schema.get("allOf", []):
        if error := schema_error(value, part, at, root):
            return error
    matches = lambda name: sum(schema_error(value, part, at, root) is None for part in schema[name])
    if "anyOf" in schema and not matches("anyOf"):
        return f"{at} fits none of the allowed forms"
    if "oneOf" in schema and ((n := matches("oneOf")) == 0 or n > 1 and known_whole):
        return f"{at} fits {n or 'none'} of the forms of which it must fit one"
    if "not" in schema and known_whole and schema_error(value, schema["not"], at, root) is None:
        return f"{at} has a form that is not allowed"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        exact = Fraction(str(value))
        for name, breaks in _NUMBER_LIMITS.items():
            if name in schema and breaks(exact, Fraction(str(schema[name]))):
                return f"{at} breaks {name} {schema[name]}"
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems"), (dict, "minProperties", "maxProperties")):
        if isinstance(value, kind):
            for name, breaks in ((least, int.__lt__), (most, int.__gt__)):
                if name in schema and breaks(len(value), int(schema[name])):
                    return f"{at} breaks {name} {schema[name]}"
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        return f"{at} doesn't match {schema['pattern']}"
    if isinstance(value, dict):
        known, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            parts = [known[name]] if name in known else []
            parts += [part for pattern, part in patterns.items() if re.search(pattern, name)]
            for part in parts or [schema.get("additionalProperties", True)]:
                if part is False:
                    return f"{at}.{name} is not allowed"
                if error := schema_error(value[name], part, f"{at}.{name}", root):
                    return error
    if isinstance(value, list):
        if schema.get("uniqueItems") and known_whole and len({*map(canonical, value)}) < len(value):
            return f"{at} has equal items"
        for k, item in enumerate(value):
            if error := schema_error(item, schema.get("items", True), f"{at}[{k}]", root):
                return error
    return None


def references(value: object) -> set[str]:
    """Identifiers of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return {str(value["$result"])}
        value = list(value.values())
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _checked(arguments: str | None, schema: str | None) -> tuple[str | None, str | None, list[str]]:
    """Canonical arguments, what is wrong with them, and the calls they need."""
    try:
        value = json.loads("{}" if arguments is None else arguments, parse_constant=_no_number)
        needs = sorted(references(value))
        rules = None if schema is None else json.loads(schema)
        unchecked = None if schema is None else unsupported(rules)
        error = ("unknown tool" if schema is None else f"the tool's schema has an unsupported part: {unchecked}" if unchecked
                 else schema_error(value, rules))
        return canonical(value), error, needs
    except (ValueError, RecursionError):
        return None, "arguments are not valid JSON", []


def _safely_checked(arguments: str | None, schema: str | None) -> tuple[str | None, str | None, list[str]]:
    """As _checked; a fault that it doesn't foresee is an error of this call and not the job's end."""
    try:
        found, error, needs = _checked(arguments, schema)
    except Exception as fault:
        return None, f"arguments can't be checked: {type(fault).__name__}", []
    return found, error and error.encode("utf-8", "replace").decode(), needs


def check_arguments(calls: DataFrame) -> DataFrame:
    """Replace arguments and schema (both JSON) by arguments in canonical form, error and needs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_safely_checked(*pair) for pair in zip(frame.pop("arguments"), frame.pop("schema"))]
            yield frame.assign(**{name: pd.Series([f[k] for f in found], dtype=object, index=frame.index) for k, name in enumerate(("arguments", "error", "needs"))})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in calls.schema if f.name not in ("arguments", "schema"))
    return calls.mapInPandas(run, f"{kept}, arguments string, error string, needs array<string>")


def run_steps(calls: DataFrame) -> DataFrame:
    """The step of each call that needs others: (conv_id, call_id, step).

    Takes as many rounds as the longest chain of calls that need one another. A call in a circle, or
    behind one, gets no row; a needed call that doesn't exist is passed over.
    """
    known = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    waiting = stage(needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "needs")
    chained = waiting.select("conv_id", "call_id").distinct()
    steps = waiting.select("conv_id", "call_id", F.lit(0).alias("step")).where(F.lit(False))
    # What each waiting call needs, with the step of each need as soon as it is known.
    later = waiting.join(chained.withColumnRenamed("call_id", "need").withColumn("chained", F.lit(True)), ["conv_id", "need"], "left")
    now = stage(later.select("conv_id", "call_id", "need", F.when(F.col("chained").isNull(), 0).alias("need_step")), "needs")
    while True:
        ready = stage(now.groupBy("conv_id", "call_id").agg((F.max("need_step") + 1).alias("step"), F.count_if(F.col("need_step").isNull()).alias("open"))
                      .where("open = 0").drop("open"), "steps")
        if ready.isEmpty():
            return steps
        steps = steps.union(ready)
        new = ready.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("new_step"))
        now = stage(now.join(ready, ["conv_id", "call_id"], "left_anti").join(new, ["conv_id", "need"], "left")
                    .select("conv_id", "call_id", "need", F.coalesce("need_step", "new_step").alias("need_step")), "needs")


def _with_answers(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``answer`` (turn, content) to each call: the first result under its identifier in a later turn."""
    # Messages under an identifier are gone through from the last turn back; a call sees the result that came last before it.
    rows = calls.withColumn("_message", F.struct(*calls.columns)).select("conv_id", "call_id", "turn", "_message", F.lit(None).alias("answer"))
    found = results.where(F.col("call_id").isNotNull()).select(
        "conv_id", "call_id", "turn", F.lit(None).alias("_message"), F.struct("turn", "content").alias("answer"))
    back = (Window.partitionBy("conv_id", "call_id").orderBy(F.col("turn").desc(), F.col("_message").isNull(), F.col("answer").desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    named = rows.where(F.col("call_id").isNotNull()).union(found).withColumn("answer", F.last("answer", ignorenulls=True).over(back))
    unnamed = rows.where(F.col("call_id").isNull())
    return named.where(F.col("_message").isNotNull()).union(unnamed).select("_message.*", "answer")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls to results, check arguments and give each call its step and canonical JSON.

    ``calls``: conv_id, turn, number (within the turn), call_id, name, arguments. ``results``: conv_id, turn,
    call_id, content. ``tools``: name, schema; both JSON texts. Other columns are dropped.

    Returns conv_id, turn, number, call_id, step, status, error and json, a row for each call and for each
    result without one. status: linked; unanswered (no later result); orphan (no such call before it, or no identifier); circular
    (the call needs itself over others, so it has no step). The first result counts if there are several, and the
    first schema. Calls that share an identifier in a conversation get the same result and step.
    """
    schemas = tools.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("schema").alias("schema"))
    checked = stage(check_arguments(
        calls.select("conv_id", "turn", "number", "call_id", "name", "arguments").join(schemas, "name", "left")), "calls")
    steps = run_steps(checked).groupBy("conv_id", "call_id").agg(F.max("step").alias("later"))
    known = checked.select("conv_id", "call_id").distinct()
    chained = checked.where(F.size("needs") > 0).select("conv_id", "call_id", F.explode("needs").alias("need"))
    chained = chained.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"]).select("conv_id", "call_id", F.lit(True).alias("chained")).distinct()
    by = ["conv_id", "call_id"]
    linked = _with_answers(checked, results).join(steps, by, "left").join(chained, by, "left")
    circular = F.col("chained").isNotNull() & F.col("later").isNull()
    linked = linked.select(
        "conv_id", "turn", "number", "call_id", F.when(~circular, F.coalesce("later", F.lit(0))).alias("step"),
        F.when(circular, "circular").when(F.col("answer").isNull(), "unanswered").otherwise("linked").alias("status"),
        "error", "name", "arguments", F.col("answer.content").alias("content"))
    first = checked.groupBy(*by).agg(F.min(F.struct("turn")).alias("_called"))  # a message without a turn comes first
    orphans = (results.select("conv_id", "turn", "call_id", "content").join(first, by, "left")
               .where(F.coalesce(F.struct("turn") <= F.col("_called"), F.lit(True)))).select(
        "conv_id", "turn", F.lit(None).cast("int").alias("number"), "call_id", F.lit(None).cast("int").alias("step"),
        F.lit("orphan").alias("status"), F.lit(None).cast("string").alias("error"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("arguments"), "content")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = zip(frame["call_id"], frame.pop("name"), frame.pop("arguments"), frame.pop("content"))
            texts = [canonical({"id": i, "name": n, "arguments": None if a is None else json.loads(a), "result": r}) for i, n, a, r in parts]
            yield frame.assign(json=texts)

    both = linked.union(orphans)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in both.schema if f.name not in ("name", "arguments", "content"))
    return both.mapInPandas(run, f"{kept}, json string")
