"""Incremental loads and correction merges over sequences of runs."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from velostat.period import full_years
from velostat.plans.ingest import load_trips
from velostat.plans.maintenance import incremental_month_load, merge_trip_corrections
from velostat.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_load_over_arrivals_and_restarts(spark, sf001, scratch):
    lines = read_table(spark, sf001, "movement_lines")
    period = full_years()
    table = os.path.join(scratch, "inc")
    early = lines.where(F.col("source_file") < "201709")
    incremental_month_load(spark, early, period, table)
    incremental_month_load(spark, early, period, table)            # rerun: nothing new
    incremental_month_load(spark, lines, period, table, reload=("201704_movements.json",))
    final = incremental_month_load(spark, lines, period, table)    # restart after all arrived
    assert rows(final) == rows(load_trips(lines, period, os.path.join(scratch, "once")))


def make_movements(spark, records):
    # made-up deliveries: trip id, arrival station, file, delivery time
    schema = ("trip_id long, idunplug_station long, idplug_station long, "
              "unplug_hourTime struct<`$date`: string>, travel_time long, ageRange long, "
              "user_day_code string, source_file string, ingested_at timestamp")
    data = [(t, 1, dst, {"$date": "2017-05-01T08:00:00.000+0200"}, tt, 2, "c", f, at)
            for t, dst, tt, f, at in records]
    return spark.createDataFrame(data, schema)


def test_corrections_latest_delivery_wins(spark, scratch):
    table = os.path.join(scratch, "cur")
    may = make_movements(spark, [
        (1, 10, 300, "201705_movements.json", datetime(2017, 5, 2)),
        (2, 20, 400, "201705_movements.json", datetime(2017, 5, 2)),
        (2, 20, 400, "201705_movements.json", datetime(2017, 5, 2))])
    # June re-delivers trip 1 corrected, and trip 2 with an older delivery time
    june = make_movements(spark, [
        (1, 11, 350, "201706_movements.json", datetime(2017, 6, 3)),
        (2, 99, 999, "201706_movements.json", datetime(2017, 5, 1))])
    merge_trip_corrections(spark, june, table)
    merge_trip_corrections(spark, may.unionByName(june), table)
    final = merge_trip_corrections(spark, may.unionByName(june), table)   # rerun: unchanged
    got = {r.trip_id: (r.idplug_station, r.travel_time, r.versions) for r in final.collect()}
    assert got == {1: (11, 350, 2), 2: (20, 400, 3)}


def test_reload_of_a_file_without_valid_lines_drops_its_rows(spark, scratch):
    # made-up lines: one valid April line, then April re-delivered broken
    good = ('{"idunplug_station": 1, "idplug_station": 2, "unplug_hourTime": '
            '{"$date": "2017-04-03T08:00:00.000+0200"}, "travel_time": 60, "ageRange": 1, '
            '"user_day_code": "x"}')
    schema = "source_file string, line_no bigint, value string"
    first = spark.createDataFrame([("201704_movements.json", 1, good)], schema)
    broken = spark.createDataFrame([("201704_movements.json", 1, good[:-3])], schema)
    table = os.path.join(scratch, "reload")
    assert incremental_month_load(spark, first, full_years(), table).count() == 1
    after = incremental_month_load(spark, broken, full_years(), table,
                                   reload=("201704_movements.json",))
    assert after.count() == 0
