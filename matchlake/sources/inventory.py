"""Every field that archived matches carry, at any depth.

Spark's JSON functions need to know the fields beforehand, so lines are decoded in
Python here.  Each task adds up its own counts, and only those are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_SPACE = " \t\n\r\x0b\x0c"
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
#: Distinct fields a task holds before it passes their counts on.
HELD_FIELDS = 100_000


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Only the type of a number matters, and floats take integers of any length.
_decoder = json.JSONDecoder(parse_int=float, parse_constant=_not_json)


def line_fields(line: str | None) -> Counter:
    """How often each (path, JSON type) occurs in a line; nothing if it does not start with a valid object."""
    text = (line or "").lstrip(JSON_SPACE)
    found: Counter = Counter()
    if not text.startswith("{"):
        return found
    try:
        match = _decoder.raw_decode(text)[0]
    except (ValueError, RecursionError):
        return found
    nested = [("", match)]
    while nested:
        prefix, value = nested.pop()
        inner = ((prefix + name, v) for name, v in value.items()) if isinstance(value, dict) else ((prefix, v) for v in value)
        for path, v in inner:
            found[path, JSON_TYPES[type(v)]] += 1
            if isinstance(v, dict):
                nested.append((path + ".", v))
            elif isinstance(v, list):
                nested.append((path + "[]", v))
    return found


def field_inventory(lines: DataFrame) -> DataFrame:
    """path, json_type, lines and occurrences of every field in archive lines.

    A nested field's path adds "." and its name, an array element's "[]".
    """

    def count(batches):
        held, occurrences = Counter(), Counter()

        def passed_on():
            keys = list(held)
            paths = [path.encode("utf-8", "replace").decode() for path, _ in keys]
            columns = [paths, [kind for _, kind in keys], [held[k] for k in keys], [occurrences[k] for k in keys]]
            held.clear()
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))]
            occurrences.clear()
            return pa.RecordBatch.from_arrays(arrays, ["path", "json_type", "lines", "occurrences"])

        for batch in batches:
            for line in batch.column(0):
                found = line_fields(line.as_py())
                held.update(found.keys())
                occurrences.update(found)
                if len(held) > HELD_FIELDS:
                    yield passed_on()
        yield passed_on()

    counts = lines.select("line").mapInArrow(count, "path string, json_type string, lines long, occurrences long")
    return counts.groupBy("path", "json_type").agg(F.sum("lines").alias("lines"), F.sum("occurrences").alias("occurrences"))
