"""Validation of typed records, on made-up rows covering each odd case."""

from datetime import datetime

from velostat.plans.ingest import movements_quality_by_file
from velostat.sources.movements import canonical_trips

SCHEMA = ("trip_id long, idunplug_station long, idplug_station long, "
          "unplug_hourTime struct<`$date`: string>, travel_time long, ageRange long, "
          "user_day_code string, source_file string, ingested_at timestamp")
AT = datetime(2017, 6, 1)
F = "201705_movements.json"


def row(i, date="2017-05-01T00:00:00.000+0200", origin=1, code="abc", tt=60, struct=True):
    return (i, origin, 2, {"$date": date} if struct else None, tt, 1, code, F, AT)


ROWS = [
    row(1),                                            # valid, Monday 00:00
    row(2, "2017-05-01T00:00:00.000Z"),                # valid, Z offset
    row(3, "2017-5-1T0:0:0.5+02:00"),                  # valid, unpadded
    row(4, "2017-05-01T00:00:00+0200"),                # no fraction
    row(5, "2017-05-01T00:00:00.000"),                 # no offset
    row(6, "2017-02-30T00:00:00.000+0100"),            # impossible date
    row(7, struct=False),                              # null time struct
    row(8, None),                                      # null text
    row(9, origin=None),                               # null station
    row(10, code=" ABC "),                             # code kept as written
    row(11, tt=-5),                                    # negative duration kept
    row(1),                                            # exact repeat kept
]


def test_canonical_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.trip_id: r for r in canonical_trips(df).collect()}
    assert sorted(got) == [1, 2, 3, 10, 11]
    assert canonical_trips(df).count() == 6
    one = got[1]
    assert (one.weekday, one.month, one.hour, str(one.trip_date)) == (0, 5, 0, "2017-05-01")
    assert got[10].user_day_code == " ABC "
    assert got[11].travel_time == -5


def test_quality_counts(spark):
    q = movements_quality_by_file(spark.createDataFrame(ROWS, SCHEMA)).first()
    assert (q.rows, q.valid_rows, q.missing_field_rows, q.bad_time_rows) == (12, 6, 3, 3)
