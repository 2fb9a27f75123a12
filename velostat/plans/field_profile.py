"""Which fields raw monthly files carry, and with which JSON types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.trip_json import LINE_PADDING

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
              int: "integer", float: "number"}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Only the kind of a number matters, so none is too long or too large.
_DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_no_constant)


def line_fields(value: str | None) -> set[tuple[str, str]] | None:
    """(field, JSON type) of everything a line's object holds; None if the line
    is not exactly one JSON object.

    Fields inside objects are named by their keys from the outside in, joined
    by dots; arrays are not entered. A repeated key keeps its last value. A line
    nested too deeply for Python's decoder (thousands of levels) counts as none.
    """
    try:
        record = _DECODER.decode((value or "").strip(LINE_PADDING))
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    found, inside = set(), [("", record)]
    while inside:
        prefix, fields = inside.pop()
        for key, held in fields.items():
            found.add((prefix + key, JSON_TYPES[type(held)]))
            if isinstance(held, dict):
                inside.append((f"{prefix}{key}.", held))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each batch by file, field and type; a row without a field
    counts all lines that are objects."""
    for batch in batches:
        counts: Counter = Counter()
        for source_file, value in zip(*(batch.column(c).to_pylist() for c in ("source_file", "value"))):
            fields = line_fields(value)
            if fields is not None:
                counts.update((source_file, *field) for field in fields)
                counts[source_file, None, None] += 1
        rows = [(source_file, field and field.encode("utf-8", "replace").decode(), json_type, n)
                for (source_file, field, json_type), n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64()))],
                ["source_file", "field", "json_type", "lines"])


def raw_field_profile(lines: DataFrame) -> DataFrame:
    """Per monthly file, field and JSON type: the lines that hold it and their
    share of the file's lines. Lines that are not exactly one JSON object are
    left out; repeated lines count each time.

    Fields and depth are not known beforehand, so the lines are decoded in
    Python. Each batch leaves as counts, so little is shuffled.
    """
    counts = (lines.select("source_file", "value")
              .mapInArrow(_count_fields, "source_file string, field string, json_type string, lines long")
              .groupBy("source_file", "field", "json_type").agg(F.sum("lines").alias("lines")))
    of_file = F.max(F.when(F.col("json_type").isNull(), F.col("lines"))).over(Window.partitionBy("source_file"))
    return (counts.withColumn("share", F.col("lines") / of_file)
            .where("json_type IS NOT NULL"))
