"""Stratified random sampling with a controlled sample size per stratum.

Plain Bernoulli sampling at 1% leaves a stratum of 10,000 rows outside
0.8%-1.2% about 4% of the time. This sampler draws an (almost) exact number
of rows per stratum with the scalable method of Meng (ICML 2013), also used
by Spark's ``sampleByKeyExact``: every row gets a uniform key ``u``; rows
with ``u`` under a low threshold are taken outright, rows under a high
threshold wait, and only the waiting rows (about the square root of the
sample size per stratum) are sorted to fill the sample. No stratum's rows
are ever gathered in one task.

The target size of a stratum of ``n`` rows is ``floor(n * rate)`` plus one
with probability equal to the fractional part, so every row is included
with probability ``rate``. With probability about ``2 * delta`` per stratum
the size may differ from the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.operators.joins import join_small
from velostat.session import materialize

DELTA = 1e-4


def _thresholds(n: Column, k: Column, delta: float) -> tuple[Column, Column]:
    p = k / n
    g1 = -F.log(F.lit(delta)) / n
    high = F.least(F.lit(1.0), p + g1 + F.sqrt(g1 * g1 + 2 * g1 * p))
    g2 = -2 * F.log(F.lit(delta)) / (3 * n)
    low = F.greatest(F.lit(0.0), p + g2 - F.sqrt(g2 * g2 + 3 * g2 * p))
    return low, high


def stratified_sample(df: DataFrame, stratum: str, rate: float, seed: int,
                      delta: float = DELTA, row_id: str | None = None) -> DataFrame:
    """About ``rate`` of the rows of every ``stratum`` value, each row at most
    once. With ``row_id``, a column that tells rows apart and stays the same
    however the input is split, the same ``seed`` draws the same rows again;
    without it, only if the input is split the same way."""
    uniform = (F.rand(seed) if row_id is None else
               F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(row_id)), 11) / float(1 << 53))
    keyed = df.withColumn("_u", uniform)
    frac_key = F.abs(F.xxhash64(F.col(stratum), F.lit(seed))) % 1_000_003 / 1_000_003.0
    sizes = (df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.floor(F.col("_n") * rate)
                         + F.when(frac_key < F.col("_n") * rate - F.floor(F.col("_n") * rate), 1)
                         .otherwise(0)))
    low, high = _thresholds(F.col("_n"), F.col("_k"), delta)
    sizes = materialize(sizes.withColumn("_low", low).withColumn("_high", high))
    # One row per stratum: broadcast after a size check, so the hot stratum
    # is never shuffled to one task.
    marked = join_small(keyed, sizes.select(stratum, "_k", "_low", "_high"), stratum)
    # The candidates (about rate plus the wait list) are computed in one pass
    # and kept, so the trips are scanned twice in all: sizes, then marking.
    candidates = materialize(marked.where(F.col("_u") < F.col("_high")))
    accepted = candidates.where(F.col("_u") < F.col("_low"))
    taken = accepted.groupBy(stratum).agg(F.count(F.lit(1)).alias("_a"))
    waiting = (candidates.where(F.col("_u") >= F.col("_low"))
               .transform(lambda d: join_small(d, taken, stratum, "left"))
               .withColumn("_a", F.coalesce("_a", F.lit(0))))
    w = Window.partitionBy(stratum).orderBy("_u")
    filled = (waiting.withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") <= F.col("_k") - F.col("_a")))
    cols = df.columns
    return accepted.select(*cols).unionByName(filled.select(*cols))
