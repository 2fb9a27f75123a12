"""Raw monthly JSON Lines input.

Lines come either from text files in a folder (``{year}{month:02}_movements.json``,
one per month) or from a table of lines with columns ``source_file``,
``line_no`` and ``value``. Both give a DataFrame with those three columns;
for text files ``line_no`` is null because a text scan has no line numbers.

:func:`decode_lines` decodes each line exactly once (see
:mod:`velostat.functions.trip_json`) and keeps a ``reason`` for invalid ones,
from which the valid trips, the quarantine and the quality counts derive.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from velostat.functions.trip_json import (LINE_PADDING, TRIP_LINE_COLUMNS, departure_date,
                                          invalid_reason, parse_line, record_fields, trip_columns)
from velostat.operators.joins import join_small
from velostat.period import StudyPeriod
from velostat.session import materialize
from velostat.sources.movements import select_files

LINE_COLUMNS = ["source_file", "line_no", "value"]

# The monthly file name inside a path, whether the file or a folder of parts.
MONTHLY_NAME = r"(\d{6}_movements\.json)(/[^/]*)?$"


class MissingMonthlyFile(FileNotFoundError):
    """A requested monthly file is absent."""


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def monthly_paths(spark: SparkSession, datadir: str, period: StudyPeriod,
                  on_missing: str = "skip") -> list[str]:
    """The period's monthly inputs in ``datadir``: each a file or folder of
    parts ``{year}{month:02}_movements.json``, or the folder
    ``source_file={that name}`` of a table written by month. With
    ``on_missing="error"`` an absent month raises :class:`MissingMonthlyFile`
    naming it; with ``"skip"`` it is left out."""
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    present = []
    for name in period.distinct_loaded_files():
        paths = [os.path.join(datadir, name), os.path.join(datadir, f"source_file={name}")]
        found = next((path for path in paths if _path_exists(spark, path)), None)
        if found:
            present.append(found)
        elif on_missing == "error":
            raise MissingMonthlyFile(f"monthly file not found: {name}")
    return present


def source_file_of(path: Column) -> Column:
    return F.regexp_extract(path, MONTHLY_NAME, 1)


def read_monthly_files(spark: SparkSession, datadir: str, period: StudyPeriod,
                       on_missing: str = "skip") -> DataFrame:
    """Scan the period's monthly text files in ``datadir`` (see
    :func:`monthly_paths`). A month listed twice is read twice. Existence is
    checked on the driver per requested month (a metadata call each); the
    lines are read by one distributed scan.
    """
    present = monthly_paths(spark, datadir, period, on_missing)
    if not present:
        return spark.createDataFrame([], "source_file string, line_no bigint, value string")
    scan = (spark.read.text(present)
            .select(source_file_of(F.col("_metadata.file_path")).alias("source_file"),
                    F.lit(None).cast("bigint").alias("line_no"), F.col("value")))
    return select_files(scan, period)


def read_trips_strict(spark: SparkSession, datadir: str, period: StudyPeriod) -> DataFrame:
    """Typed trips of the period's monthly files, all or none: an absent month
    or any line that is no valid trip, blank ones included, aborts the read,
    whatever is then done with the trips. An empty file gives no rows.

    Lines are numbered from 1 within their file. The scan is written down
    with each line's place in its block of a part file; the blocks are few, so
    their offsets are found apart and joined back.
    """
    present = monthly_paths(spark, datadir, period, on_missing="error")
    scan = spark.read.text(present).select(
        source_file_of(F.col("_metadata.file_path")).alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"), "value",
        F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("scan_id"))
    trips = materialize(trips_from_lines_strict(scan, "part", "block", "scan_id"))
    blocks = trips.groupBy("source_file", "part", "block").agg(
        F.min("scan_id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = (Window.partitionBy("source_file").orderBy("part", "block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("part", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0))
                                              - F.col("first") + 1).alias("offset"))
    numbered = join_small(trips, offsets, ["part", "block"]).withColumn(
        "line_no", F.col("scan_id") + F.col("offset"))
    return select_files(numbered, period).select("source_file", "line_no", *TRIP_LINE_COLUMNS)


def select_period_lines(lines: DataFrame, period: StudyPeriod) -> DataFrame:
    """Lines of the period's loaded files, from a table of lines."""
    return select_files(lines.select(*LINE_COLUMNS), period)


def line_fields(lines: DataFrame, *keep: str, more: tuple[StructField, ...] = ()) -> DataFrame:
    """Parse each line once and expose its fields as columns, with ``more``
    fields than a trip needs if given.

    Generators in a row: the first evaluates ``from_json`` once per line, the
    others read the departure and then all fields from its result. A generator
    is never inlined into later projections or filters, so the parse is not
    repeated.
    """
    parsed = lines.select(*keep, "value",
                          F.inline(F.array(F.struct(parse_line(F.col("value"), *more).alias("parsed")))))
    dated = parsed.select(*keep, "value", "parsed", F.inline(F.array(F.struct(
        departure_date(F.col("value"), F.col("parsed")).alias("date")))))
    return dated.select(*keep, "value", F.inline(F.array(record_fields(
        F.col("value"), F.col("parsed"), F.col("date"), *(field.name for field in more)))))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Every line with its decode: ``source_file, line_no, value, reason``
    (null for valid lines), ``date_text``, ``clock`` and the trip columns
    (meaningful only where ``reason`` is null)."""
    return (line_fields(lines, "source_file", "line_no")
            .select("source_file", "line_no", "value", invalid_reason().alias("reason"),
                    "date_text", "clock", *trip_columns()))


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as typed trip rows: source_file, line_no and the trip
    columns; invalid lines are dropped."""
    return (decode_lines(lines).where(F.col("reason").isNull())
            .select("source_file", "line_no", *TRIP_LINE_COLUMNS))


def trips_from_lines_strict(lines: DataFrame, *keep: str) -> DataFrame:
    """Typed trip rows with the ``keep`` columns of their lines; the first invalid line aborts the job with an error
    naming its file and line.

    The check is the element of a third generator, so it runs for every
    line even under a bare ``count()`` or when later filters drop the row.
    """
    fields = line_fields(lines, "source_file", "line_no", *keep)
    trip = F.struct(*[F.col(c) for c in ("origin", "destination", "travel_time", "age_range",
                                         "user_day_code", "clock")])
    failure = F.raise_error(F.concat(
        F.lit("invalid trip line in "), F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(" at line "), F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        F.lit(": "), invalid_reason()))
    checked = F.when(invalid_reason().isNull(), trip).otherwise(failure)
    return (fields.select("source_file", "line_no", *keep, F.inline(F.array(checked)))
            .select("source_file", "line_no", *trip_columns(), *keep))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, value untouched, with a short reason."""
    return (decode_lines(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "value", "reason"))


def blank_line() -> Column:
    """True for an empty line or one holding only space, tab or CR."""
    return F.btrim(F.col("value"), F.lit(LINE_PADDING)) == ""


def line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, valid, blank and otherwise broken lines."""
    d = decode_lines(lines)
    valid = F.col("reason").isNull()
    blank = blank_line()
    return d.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid & blank).alias("blank_lines"),
        F.count_if(~valid & ~blank).alias("bad_lines"))
