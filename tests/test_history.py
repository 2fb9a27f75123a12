"""Trip history: versions of made-up deliveries, and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

from velostat.plans.history import as_known_at, trip_versions, update_trip_history

SCHEMA = ("trip_id long, idunplug_station long, idplug_station long, unplug_hourTime struct<`$date`: string>, "
          "travel_time long, ageRange long, user_day_code string, source_file string, ingested_at timestamp")


def delivery(trip, minute, travel_time, source_file="201705_movements.json", code="a"):
    return (trip, 1, 2, None, travel_time, 3, code, source_file, dt.datetime(2017, 5, 1, 12, minute))


DELIVERIES = [
    delivery(1, 0, 100), delivery(1, 5, 200), delivery(1, 9, 100),  # back to the first content
    delivery(1, 7, 200), delivery(1, 5, 200),                       # no change, repeated
    delivery(2, 3, None), delivery(2, 3, 50), delivery(2, 4, 50),   # at one instant the number comes first
    delivery(3, 1, None), delivery(3, 2, None), delivery(3, 3, None, code=None),
]


def at(minute):
    return minute if minute is None else dt.datetime(2017, 5, 1, 12, minute)


def test_versions(spark):
    found = trip_versions(spark.createDataFrame(DELIVERIES, SCHEMA).repartition(3))
    rows = [(r.trip_id, r.version, r.travel_time, r.user_day_code, r.valid_from, r.valid_to)
            for r in found.orderBy("trip_id", "version").collect()]
    assert rows == [(1, 1, 100, "a", at(0), at(5)), (1, 2, 200, "a", at(5), at(9)), (1, 3, 100, "a", at(9), None),
                    (2, 1, 50, "a", at(3), None), (3, 1, None, "a", at(1), at(3)), (3, 2, None, None, at(3), None)]
    known = as_known_at(found, F.lit(at(6))).orderBy("trip_id").collect()
    assert [(r.trip_id, r.travel_time) for r in known] == [(1, 200), (2, 50), (3, None)]


def test_rerun_changes_nothing(spark, scratch):
    files = lambda: sorted((folder, name, os.path.getmtime(os.path.join(folder, name)))
                           for folder, _, names in os.walk(scratch) for name in names)
    table = os.path.join(scratch, "history")
    rows = spark.createDataFrame(DELIVERIES, SCHEMA)
    update_trip_history(spark, rows, table)
    before = files()
    assert before
    again = update_trip_history(spark, rows.orderBy(F.desc("travel_time")), table)
    assert files() == before and again.count() == 6
    later = rows.unionAll(spark.createDataFrame([delivery(2, 30, 60, "201706_movements.json")], SCHEMA))
    assert update_trip_history(spark, later, table).count() == 7
