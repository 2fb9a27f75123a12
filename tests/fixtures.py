"""Small hand-made inputs: ten trips whose study results were worked out by
hand, written as monthly JSON Lines files. The rider codes are made up."""

import json
import os

# file month, origin, destination, $date, travel_time, age group, rider code
GOLDEN_TRIPS = [
    ("201704", 1, 2, "2017-04-30T23:00:00.000+0200", 600, 3, "a"),
    ("201705", 1, 2, "2017-05-01T00:00:00.000+0200", 300, 3, "b"),
    ("201705", 2, 1, "2017-05-01T18:00:00.000+0200", 500, 3, "b"),
    ("201705", 1, 1, "2017-05-01T09:00:00.000+0200", 100, 0, "c"),
    ("201705", 1, 2, "2017-05-08T09:00:00.000+0200", 900, 5, "d"),
    ("201705", 3, 2008, "2017-05-02T10:00:00.000+0200", 1200, 4, "e"),
    ("201804", 2, 2, "2018-04-02T08:00:00.000+0200", 200, 1, "f"),
    ("201804", 2, 2, "2018-04-02T08:00:00.000+0200", 200, 1, "f"),
    ("201805", 1, 1, "2018-05-07T12:00:00.000+0200", 0, 6, "g"),
    ("201805", 2008, 2008, "2018-05-06T12:00:00.000+0200", 60, 2, "h"),
]

# Expected rows for years [2017, 2018] and months [4, 5]: n_weeks 16, n_years 2.
GOLDEN_EXPECTED = {
    "unique_riders_by_weekday": [(0, 0.3125), (1, 0.0625), (6, 0.125)],
    "unique_riders_by_month": [(4, 1.0), (5, 3.0)],
    "departure_ranking": [(0, 1, 0.25, 1), (0, 2, 0.1875, 2), (1, 3, 0.0625, 1), (6, 1, 0.0625, 1),
                          (6, 2008, 0.0625, 2)],
    "arrival_ranking": [(0, 2, 0.25, 1), (0, 1, 0.1875, 2), (1, 2008, 0.0625, 1), (6, 2, 0.0625, 1),
                        (6, 2008, 0.0625, 2)],
    "station_flow": [(1, 0, 0.25, 0.1875), (2, 0, 0.1875, 0.25), (2008, 6, 0.0625, 0.0625)],
    "mean_duration_by_route_age": [(1, 1, 6, 0.0), (1, 2, 3, 450.0), (1, 2, 5, 900.0),
                                   (2, 1, 3, 500.0), (2, 2, 1, 200.0), (3, 2008, 4, 1200.0),
                                   (2008, 2008, 2, 60.0)],
    "mean_duration_by_weekday": [(0, 314.2857142857143), (1, 1200.0), (6, 330.0)],
    "mean_duration_by_age": [(1, 200.0), (2, 60.0), (3, 466.6666666666667), (4, 1200.0),
                             (5, 900.0), (6, 0.0)],
    "round_trips_by_station": [(1, 2), (2, 2), (2008, 1)],
}


def record(origin, destination, date, travel_time, age, code, **extra):
    obj = {"idunplug_station": origin, "idplug_station": destination,
           "unplug_hourTime": {"$date": date}, "travel_time": travel_time, "ageRange": age,
           "user_day_code": code}
    obj.update(extra)
    return json.dumps(obj)


def write_golden_files(folder):
    by_file = {}
    for month, *fields in GOLDEN_TRIPS:
        by_file.setdefault(month, []).append(record(*fields))
    for month, lines in by_file.items():
        with open(os.path.join(folder, f"{month}_movements.json"), "w") as f:
            f.write("\n".join(lines) + "\n")
    return folder
