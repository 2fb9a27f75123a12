"""How age changes the duration of a ride, apart from the choice of route."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.plans.quality import DAY_SECONDS
from velostat.session import materialize

# Age groups are a handful of categories; the equations have one for each.
MAX_AGE_GROUPS = 1000


def solve_effects(trips: np.ndarray, weight: np.ndarray, gap: np.ndarray) -> np.ndarray | None:
    """The effect of each group, 0 on average over all ``trips``; None if the
    groups fall into parts without a common route.

    ``weight[i, j]`` says how much the routes that both groups ride tell about
    their difference, and ``gap[i, j]`` is the weighted sum of i's mean
    duration less j's.
    """
    linked = np.arange(len(trips)) == 0
    while (more := linked | (weight[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    if not linked.all():
        return None
    # Only differences are determined: the first group is 0 until the end.
    equations = np.diag(weight.sum(axis=1)) - weight
    effects = np.zeros(len(trips))
    effects[1:] = np.linalg.solve(equations[1:, 1:], gap.sum(axis=1)[1:])
    return effects - np.average(effects, weights=trips)


def age_effect_on_duration(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and effect of every known age group: the seconds it
    rides longer than the average rider on the same route.

    Durations are fitted by a number for the age group plus one for the
    directed route, by least squares. For given ages the best number of a route
    is a mean, which leaves one equation per age group whatever the number of
    routes; Spark sums their terms route by route. Effects are null if the age
    groups cannot be compared with each other through common routes. Trips of
    less than no time or more than a day are left out.
    """
    kept = trips.where((F.col("age_range") > 0) & F.col("travel_time").between(0, DAY_SECONDS))
    routes = materialize(kept.groupBy("origin", "destination", "age_range").agg(
        F.count(F.lit(1)).alias("n"), F.sum("travel_time").alias("seconds")))
    groups = (routes.groupBy("age_range").agg(F.sum("n").alias("trips"), F.sum("seconds").alias("seconds"))
              .orderBy("age_range").limit(MAX_AGE_GROUPS + 1).collect())
    if len(groups) > MAX_AGE_GROUPS:
        raise ValueError(f"more than {MAX_AGE_GROUPS} age groups: is age_range an age group?")

    member = F.struct("age_range", "n", (F.col("seconds") / F.col("n")).alias("mean"))
    pairs = (routes.groupBy("origin", "destination").agg(F.sum("n").alias("all"), F.collect_list(member).alias("ages"))
             .where(F.size("ages") > 1)
             .select("all", "ages", F.explode("ages").alias("i")).select("all", "i", F.explode("ages").alias("j"))
             .where("i.age_range < j.age_range")
             .withColumn("weight", F.col("i.n").cast("double") * F.col("j.n") / F.col("all"))
             .groupBy(F.col("i.age_range").alias("i"), F.col("j.age_range").alias("j"))
             .agg(F.sum("weight").alias("weight"),
                  F.sum(F.col("weight") * (F.col("i.mean") - F.col("j.mean"))).alias("gap")))
    place = {row["age_range"]: at for at, row in enumerate(groups)}
    weight, gap = np.zeros((2, len(groups), len(groups)))
    for row in pairs.collect():
        i, j = place[row["i"]], place[row["j"]]
        weight[i, j] = weight[j, i] = row["weight"]
        gap[i, j], gap[j, i] = row["gap"], -row["gap"]
    effects = solve_effects(np.array([row["trips"] for row in groups], float), weight, gap) if groups else None
    return trips.sparkSession.createDataFrame(
        [(row["age_range"], row["trips"], row["seconds"] / row["trips"],
          None if effects is None else float(effects[at])) for at, row in enumerate(groups)],
        "age_range long, trips long, avg_travel_time double, effect double")
