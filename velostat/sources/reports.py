"""Reading published flat reports back as numeric (x, y) series.

Each line is split on runs of white space (space, tab, CR, LF); a line
without tokens is skipped. ``x`` is the token at zero-based position
``pos`` and ``y`` the last token. A token that is not a decimal number
fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = r"[^ \t\r\n]+"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def tokens(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(TOKEN), 0)


def number(token: Column) -> Column:
    """A token as a double, null unless it is a decimal number."""
    return F.when(token.rlike(DECIMAL_NUMBER), token.cast("double"))


def checked_numbers(lines: DataFrame, *keep: str, **tokens_of: Column) -> DataFrame:
    """``lines`` with each of ``tokens_of`` as a number. A token that is none
    fails the job, whatever is done with the rows: the check decides how many
    rows there are, so no later step can leave it out."""
    values = F.struct(*(number(token).alias(name) for name, token in tokens_of.items()))
    valid = [number(token).isNotNull() for token in tokens_of.values()]
    failure = F.raise_error(F.concat(F.lit("report token is not a number: "), F.concat_ws(
        ", ", *(F.coalesce(token, F.lit("<missing>")) for token in tokens_of.values()))))
    return lines.select(*keep, F.inline(F.array(
        F.when(F.forall(F.array(*valid), lambda ok: ok), values).otherwise(failure.cast(
            "struct<" + ",".join(f"{name}:double" for name in tokens_of) + ">")))))


def report_series(lines: DataFrame, pos: int = 1, report_col: str = "report") -> DataFrame:
    """``report, x, y`` for every non-blank line of ``lines`` (columns
    ``report`` and ``value``), ascending x within each report."""
    t = lines.select(F.col(report_col).alias("report"), tokens(F.col("value")).alias("t"))
    return (checked_numbers(t.where(F.size("t") > 0), "report", x=F.get("t", pos),
                            y=F.element_at("t", -1)).orderBy("report", "x"))


def read_report_files(spark: SparkSession, paths: list[str], pos: int = 1) -> DataFrame:
    """Series of text report files; ``report`` is the file name."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("report"), "value")
    return report_series(lines, pos)
