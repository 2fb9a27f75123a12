"""Decoding of the operator's raw JSON Lines trip records.

A line is a valid trip when, apart from surrounding space, tab or CR, it is
exactly one JSON object with double-quoted names and nothing after it. A
repeated key keeps its last value and other keys (``_id``, ``track``,
``zip_code`` ...) are ignored. ``idunplug_station``, ``idplug_station``,
``travel_time`` and ``ageRange`` must be JSON integers; ``user_day_code`` a
string or an integer (kept as its decimal text); ``unplug_hourTime`` an object
whose ``$date`` string passes :mod:`velostat.functions.departure_time`.

Everything runs inside the JVM with ``from_json``:

* the line must start with ``{`` and end with ``}``; it is wrapped as
  ``[[line,{"__end":hash}]]`` and parsed as an array of arrays of records.
  A second object, trailing text, a top-level array, a stray ``]`` or truncated
  JSON makes the parse fail or leaves the end marker in another place;
* the trip fields are read as VARIANT, which keeps each value's JSON type:
  the four numeric fields must be JSON integers within BIGINT range, and the
  rider code a string or an integer. A repeated key ends with its last value,
  whatever its type, but for one case: an object that itself repeats a key fits
  no VARIANT, and the value before it stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.functions.departure_time import calendar_fields, clock_time

# The six keys a trip needs, as the operator names them.
TRIP_RECORD_SCHEMA = T.StructType([
    T.StructField("idunplug_station", T.VariantType()),
    T.StructField("idplug_station", T.VariantType()),
    T.StructField("unplug_hourTime", T.VariantType()),
    T.StructField("travel_time", T.VariantType()),
    T.StructField("ageRange", T.VariantType()),
    T.StructField("user_day_code", T.VariantType()),
])
# Follows the record in the wrapped text, with the text's hash as its value, so
# that no line can hold its own marker.
END_MARKER = "__end"
# Route points of trips that carry them; read only where they are asked for.
TRACK = T.StructField("track", T.VariantType())
DEPARTURE_DATE = "unplug_hourTime struct<`$date`: variant>"

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                "mode": "PERMISSIVE"}

# Characters allowed around a line's JSON text.
LINE_PADDING = " \t\r"

_CODE_TYPES = r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$"


def parse_line(value: Column, *more: T.StructField) -> Column:
    """The line's text (without padding) parsed as ``[[record, ...]]``, with
    ``more`` fields than a trip needs if given."""
    record = T.StructType([*TRIP_RECORD_SCHEMA, *more, T.StructField(END_MARKER, T.LongType())])
    text = F.btrim(value, F.lit(LINE_PADDING))
    return F.from_json(F.concat(F.lit("[["), text, F.lit(f',{{"{END_MARKER}":'), F.xxhash64(text).cast("string"),
                                 F.lit("}]]")),
                       T.ArrayType(T.ArrayType(record)), JSON_OPTIONS)


def json_integer(v: Column) -> Column:
    """A VARIANT holding a JSON integer within BIGINT range, as BIGINT; null
    for any other value."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def json_string(v: Column) -> Column:
    """A VARIANT holding a JSON string, as STRING; null otherwise."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def departure_date(value: Column, parsed: Column) -> Column:
    """The ``$date`` of a parsed line's ``unplug_hourTime`` as a VARIANT. One
    that names ``$date`` twice fits no VARIANT and is null then, as it is
    without the key; the text of those few lines is read again."""
    departure = F.get(F.get(parsed, 0), 0)["unplug_hourTime"]
    repeated = F.from_json(F.btrim(value, F.lit(LINE_PADDING)), DEPARTURE_DATE, JSON_OPTIONS)
    return (F.when(departure.isNull(), repeated["unplug_hourTime"]["$date"])
            .otherwise(F.variant_get(departure, "$['$date']", "variant")))


def record_fields(value: Column, parsed: Column, date: Column, *more: str) -> Column:
    """Struct of the fields of a parsed line with its :func:`departure_date`,
    those named in ``more`` as they are. ``parsed`` and ``date`` must be column
    references, so that nothing is read again for every field."""
    text = F.btrim(value, F.lit(LINE_PADDING))
    inner = F.get(parsed, 0)
    rec = F.get(inner, 0)
    date_text = json_string(date)
    one_object = (text.startswith("{") & text.endswith("}") & parsed.isNotNull()
                  & (F.size(parsed) == 1) & (F.size(inner) == 2)
                  & F.get(inner, 1)[END_MARKER].eqNullSafe(F.xxhash64(text)))
    return F.struct(
        (text == "").alias("blank"),
        one_object.alias("one_object"),
        json_integer(rec["idunplug_station"]).alias("origin"),
        json_integer(rec["idplug_station"]).alias("destination"),
        json_integer(rec["travel_time"]).alias("travel_time"),
        json_integer(rec["ageRange"]).alias("age_range"),
        F.schema_of_variant(rec["user_day_code"]).alias("code_type"),
        F.variant_get(rec["user_day_code"], "$", "string").alias("user_day_code"),
        date_text.alias("date_text"),
        clock_time(date_text).alias("clock"),
        *(rec[name].alias(name) for name in more),
    )


def invalid_reason() -> Column:
    """Why a line (columns of :func:`record_fields`) is not a valid trip;
    null when it is."""
    c = F.col
    return (
        F.when(c("blank"), F.lit("blank line"))
        .when(~c("one_object"), F.lit("not exactly one JSON object"))
        .when(c("origin").isNull(), F.lit("idunplug_station missing or not an integer"))
        .when(c("destination").isNull(), F.lit("idplug_station missing or not an integer"))
        .when(c("travel_time").isNull(), F.lit("travel_time missing or not an integer"))
        .when(c("age_range").isNull(), F.lit("ageRange missing or not an integer"))
        .when(c("code_type").isNull() | ~c("code_type").rlike(_CODE_TYPES),
              F.lit("user_day_code missing or not a string or integer"))
        .when(c("date_text").isNull(), F.lit("unplug_hourTime.$date missing or not a string"))
        .when(c("clock").isNull(), F.lit("unplug_hourTime.$date not a valid time")))


TRIP_LINE_COLUMNS = ["origin", "destination", "trip_date", "year", "month", "weekday",
                     "hour", "age_range", "travel_time", "user_day_code"]


def trip_columns(decoded_prefix: str = "") -> list[Column]:
    """Trip columns from an inlined decode result (columns ``clock`` etc.)."""
    p = decoded_prefix
    cal = calendar_fields(F.col(f"{p}clock"))
    return [F.col(f"{p}origin").alias("origin"), F.col(f"{p}destination").alias("destination"),
            cal["trip_date"].alias("trip_date"), cal["year"].alias("year"),
            cal["month"].alias("month"), cal["weekday"].alias("weekday"),
            cal["hour"].alias("hour"), F.col(f"{p}age_range").alias("age_range"),
            F.col(f"{p}travel_time").alias("travel_time"),
            F.col(f"{p}user_day_code").alias("user_day_code")]
