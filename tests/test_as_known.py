"""Monthly figures after each file, on made-up deliveries."""

import datetime as dt

from velostat.plans.as_known import monthly_figures_as_known

SCHEMA = ("trip_id long, trip_date date, user_day_code string, travel_time long, source_file string, "
          "ingested_at timestamp")


def delivery(trip, file, month, code, travel_time, minute):
    return (trip, dt.date(2017, month, 3), code, travel_time, f"2017{file:02}_movements.json",
            dt.datetime(2017, 9, 1, 12, minute))


def figures(spark, rows):
    found = monthly_figures_as_known(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted((int(row.known_after[4:6]), *row[2:]) for row in found.collect())


def test_late_and_corrected_records(spark):
    rows = [
        delivery(1, 4, 4, "a", 100, 1), delivery(2, 4, 4, "a", 300, 1),
        delivery(3, 5, 4, "b", 500, 2),                                   # late
        delivery(2, 6, 5, "c", 400, 3),                                   # moved to another month
        delivery(1, 7, 4, "z", 900, 0),                                   # older than what is known
        delivery(3, 8, 4, "b", 600, 4), delivery(3, 8, 4, "b", 700, 4),   # two at once: the smaller
    ]
    want = [(4, 4, 2, 1, 200.0, 1.0), (5, 4, 3, 2, 300.0, 1.5),
            (6, 4, 2, 2, 300.0, 1.0), (6, 5, 1, 1, 400.0, 1.0),
            (7, 4, 2, 2, 300.0, 1.0), (7, 5, 1, 1, 400.0, 1.0),
            (8, 4, 2, 2, 350.0, 1.0), (8, 5, 1, 1, 400.0, 1.0)]
    assert figures(spark, rows) == want
    assert figures(spark, rows[::-1] + rows) == want


def test_month_that_vanishes(spark):
    rows = [delivery(1, 4, 4, "a", 100, 1), delivery(2, 5, 5, "b", 100, 1), delivery(1, 6, 5, "a", 100, 2)]
    assert figures(spark, rows) == [(4, 4, 1, 1, 100.0, None), (5, 4, 1, 1, 100.0, None),
                                    (5, 5, 1, 1, 100.0, 0.5), (6, 5, 2, 2, 100.0, 1.0)]


def test_no_trips(spark):
    assert figures(spark, []) == []
