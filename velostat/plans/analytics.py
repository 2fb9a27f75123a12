"""Station, rider and calendar analyses over canonical trips.

Each function aggregates trips first (partial aggregation on the map side),
then ranks, windows or joins the aggregated rows, which are bounded by the
number of stations, routes, days or months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.operators.aggregates import count_by_key, mean_of, per_period
from velostat.operators.endpoints import endpoint_counts
from velostat.operators.ranking import rank_within_group, top_k_within_group


def station_daily_counts(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station and departure date (an arrival
    counts on its trip's departure day)."""
    return (endpoint_counts(trips, "trip_date")
            .select("station", "trip_date", "departures", "arrivals")
            .orderBy("station", "trip_date"))


def hourly_departures_by_station(trips: DataFrame, n_weeks: int) -> DataFrame:
    """Departures per station, weekday and clock hour, with the weekly rate."""
    counts = count_by_key(trips, [F.col("origin").alias("station"), "weekday", "hour"], "trips")
    return (counts.withColumn("avg_per_week", per_period(F.col("trips"), n_weeks))
            .orderBy("station", "weekday", "hour"))


def trips_by_year_month(trips: DataFrame) -> DataFrame:
    """Trips, distinct rider codes and mean duration per departure year and
    month."""
    return (trips.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("user_day_code").alias("riders"),
                 mean_of("travel_time").alias("avg_travel_time"))
            .orderBy("year", "month"))


def daily_riders(trips: DataFrame) -> DataFrame:
    """Trips and distinct rider codes per departure date."""
    return (trips.groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("user_day_code").alias("riders"))
            .orderBy("trip_date"))


def trips_per_rider_day(trips: DataFrame) -> DataFrame:
    """How many rider-days (code and date) have exactly n trips, per n."""
    per_day = count_by_key(trips, ["user_day_code", "trip_date"], "n")
    return (count_by_key(per_day, [F.col("n").alias("trips_per_day")], "rider_days")
            .orderBy("trips_per_day"))


def round_trip_share_by_station(trips: DataFrame) -> DataFrame:
    """Per departure station: departures, round trips and their share."""
    return (trips.groupBy(F.col("origin").alias("station"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("origin") == F.col("destination")).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("departures"))
            .orderBy("station"))


def age_mix_by_station(trips: DataFrame) -> DataFrame:
    """Trips per departure station and age group (0 included), with the
    group's share of the station's departures."""
    counts = count_by_key(trips, [F.col("origin").alias("station"), "age_range"], "trips")
    total = F.sum("trips").over(Window.partitionBy("station"))
    return (counts.withColumn("share", F.col("trips") / total)
            .orderBy("station", "age_range"))


def weekday_month_age_cube(trips: DataFrame) -> DataFrame:
    """Trips and mean duration for all eight groupings of weekday, month
    and age group; a null key means 'all'."""
    return (trips.cube("weekday", "month", "age_range")
            .agg(F.count(F.lit(1)).alias("trips"), mean_of("travel_time").alias("avg_travel_time"))
            .orderBy("weekday", "month", "age_range"))


def duration_median_by_age(trips: DataFrame) -> DataFrame:
    """Exact median duration per age group (0 included); the mean of the two
    middle values for an even count.

    Spark's exact percentile keeps one counter per distinct duration, merged
    across tasks, so its state is bounded by the number of distinct
    durations rather than by the number of trips.
    """
    return (trips.groupBy("age_range")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.median("travel_time").cast("double").alias("median_travel_time"))
            .orderBy("age_range"))


def route_trip_counts(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, distinct riders, mean duration."""
    return (trips.groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("user_day_code").alias("riders"),
                 mean_of("travel_time").alias("avg_travel_time"))
            .orderBy("origin", "destination"))


def top_routes_by_weekday(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes per weekday (ties by origin, then
    destination)."""
    counts = count_by_key(trips, ["weekday", "origin", "destination"], "trips")
    top = top_k_within_group(counts, ["weekday"],
                             [F.desc("trips"), F.asc("origin"), F.asc("destination")], k,
                             "route_rank")
    return top.orderBy("weekday", "route_rank")


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and their difference per station and weekday."""
    return (endpoint_counts(trips, "weekday")
            .withColumn("net", F.col("departures") - F.col("arrivals"))
            .select("station", "weekday", "departures", "arrivals", "net")
            .orderBy("station", "weekday"))


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per origin station and departure date."""
    return count_by_key(trips, [F.col("origin").alias("station"), "trip_date"], "departures")


def station_rolling_28d_departures(trips: DataFrame) -> DataFrame:
    """Per station and day with departures: that day's departures and those
    of the 28 calendar days ending on it."""
    daily = station_daily_departures(trips).withColumn("_day", F.unix_date("trip_date"))
    w = Window.partitionBy("station").orderBy("_day").rangeBetween(-27, 0)
    return (daily.withColumn("departures_28d", F.sum("departures").over(w))
            .select("station", "trip_date", "departures", "departures_28d")
            .orderBy("station", "trip_date"))


def station_monthly_rank_change(trips: DataFrame) -> DataFrame:
    """Monthly departure ranking of stations with each station's rank in
    the previous calendar month (null if it had no departure then)."""
    monthly = count_by_key(trips, [F.col("origin").alias("station"), "year", "month"],
                           "departures")
    ranked = rank_within_group(monthly, ["year", "month"],
                               [F.desc("departures"), F.asc("station")], "station_rank")
    idx = F.col("year") * 12 + F.col("month")
    prev = Window.partitionBy("station").orderBy(idx).rangeBetween(-1, -1)
    return (ranked.withColumn("prev_rank", F.first("station_rank").over(prev))
            .select("station", "year", "month", "departures", "station_rank", "prev_rank")
            .orderBy("year", "month", "station_rank"))


def year_over_year_growth(trips: DataFrame, base_year: int = 2017, next_year: int = 2018) -> DataFrame:
    """Trips per month of year in two years and the growth between them,
    for months present in both."""
    counts = (trips.where(F.col("year").isin(base_year, next_year)).groupBy("month")
              .agg(F.count_if(F.col("year") == base_year).alias(f"trips_{base_year}"),
                   F.count_if(F.col("year") == next_year).alias(f"trips_{next_year}")))
    a, b = F.col(f"trips_{base_year}"), F.col(f"trips_{next_year}")
    return (counts.where((a > 0) & (b > 0)).withColumn("growth", b / a - 1)
            .orderBy("month"))


def busiest_hour_by_station(trips: DataFrame) -> DataFrame:
    """Per departure station, the clock hour with most departures (ties to
    the earlier hour), its departures and their share of the station's."""
    counts = count_by_key(trips, [F.col("origin").alias("station"), "hour"], "trips")
    total = F.sum("trips").over(Window.partitionBy("station"))
    ranked = rank_within_group(counts.withColumn("_total", total), ["station"],
                               [F.desc("trips"), F.asc("hour")], "_r")
    return (ranked.where(F.col("_r") == 1)
            .select("station", "hour", "trips", (F.col("trips") / F.col("_total")).alias("share"))
            .orderBy("station"))


def station_day_anomalies(trips: DataFrame, threshold: int = 3) -> DataFrame:
    """Station-days whose departures differ from the station's mean for that
    weekday by more than ``threshold`` population standard deviations.

    With n days of sum s and sum of squares q, |x - s/n| > t * sd is compared
    as (n x - s)^2 > t^2 (n q - s^2), in whole numbers: many days lie exactly
    on the limit, where rounding would decide."""
    daily = station_daily_departures(trips).withColumn("_wd", F.weekday("trip_date"))
    w = Window.partitionBy("station", "_wd")
    stats = (daily.withColumn("mean", F.avg("departures").over(w))
             .withColumn("sd", F.stddev_pop("departures").over(w))
             .withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("_s", F.sum("departures").over(w))
             .withColumn("_q", F.sum(F.col("departures") * F.col("departures")).over(w)))
    return (stats.where("_n * CAST(_q AS DECIMAL(19, 0)) > _s * CAST(_s AS DECIMAL(19, 0))")
            .where(f"(_n * departures - _s) * CAST(_n * departures - _s AS DECIMAL(19, 0)) > "
                   f"{int(threshold) ** 2} * (_n * CAST(_q AS DECIMAL(19, 0)) - _s * CAST(_s AS DECIMAL(19, 0)))")
            .select("station", "trip_date", "departures", "mean", "sd",
                    ((F.col("departures") - F.col("mean")) / F.col("sd")).alias("z"))
            .orderBy("station", "trip_date"))


def weekday_day_counts(start: dt.date, end: dt.date) -> dict[int, int]:
    """Number of calendar dates per weekday (Monday 0) in [start, end]."""
    counts = {d: 0 for d in range(7)}
    days = (end - start).days + 1
    for offset in range(min(days, 7)):
        wd = (start + dt.timedelta(days=offset)).weekday()
        counts[wd] = len(range(offset, days, 7))
    return counts


def unique_riders_calendar_divisor(spark: SparkSession, trips: DataFrame, start: dt.date,
                                   end: dt.date) -> DataFrame:
    """Distinct rider codes per weekday of trips dated in [start, end],
    divided by the true number of such weekdays in the range."""
    days = weekday_day_counts(start, end)
    divisor = spark.createDataFrame([(d, n) for d, n in days.items() if n > 0],
                                    "weekday int, days int")
    counts = (trips.where(F.col("trip_date").between(F.lit(start), F.lit(end)))
              .groupBy("weekday").agg(F.count_distinct("user_day_code").alias("riders")))
    return (counts.join(F.broadcast(divisor), "weekday")
            .select("weekday", "days", (F.col("riders") / F.col("days")).alias("avg_riders"))
            .orderBy("weekday"))
