"""GPS studies against plain Python, on the shipped lines and on made-up
tracks."""

import json
import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.brute import decode
from tests.fixtures import record
from velostat.plans import tracks
from velostat.queries.common import DEFAULT_PERIOD
from velostat.queries.ingest import movement_lines
from velostat.sources.lines import select_period_lines

SCHEMA = "source_file string, line_no long, value string"


def kilometres(a, b):
    (lon1, lat1), (lon2, lat2) = [[math.radians(float(x)) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def points_of(value):
    """(lon, lat, seconds or None) of a valid line's points, numbers exact."""
    is_number = lambda x: isinstance(x, (int, Decimal)) and not isinstance(x, bool)
    track = json.loads(value, parse_float=Decimal).get("track")
    features = track.get("features") if isinstance(track, dict) else None
    for feature in features if isinstance(features, list) else []:
        feature = feature if isinstance(feature, dict) else {}
        geometry, properties = feature.get("geometry"), feature.get("properties")
        place = geometry.get("coordinates") if isinstance(geometry, dict) else None
        if (isinstance(place, list) and len(place) > 1 and all(map(is_number, place[:2]))
                and abs(place[0]) <= 180 and abs(place[1]) <= 90):
            seconds = properties.get("secondsfromstart") if isinstance(properties, dict) else None
            yield place[0], place[1], seconds if is_number(seconds) else None


def expected(rows):
    distances, trips, points = {}, Counter(), Counter()
    for source_file, line_no, value in rows:
        trip = decode(value)
        if trip is None:
            continue
        found = list(points_of(value))
        cells = [(math.floor(lon * 1000), math.floor(lat * 1000)) for lon, lat, _ in found]
        points.update(cells)
        trips.update(set(cells))
        timed = sorted((p for p in found if p[2] is not None), key=lambda p: p[2])
        if len(timed) > 1:
            km = sum(kilometres(a[:2], b[:2]) for a, b in zip(timed, timed[1:]))
            seconds = float(timed[-1][2] - timed[0][2])
            distances[source_file, line_no] = (trip[0], trip[1], len(timed), km, seconds,
                                               km / (seconds / 3600) if seconds else None)
    return distances, {cell: (trips[cell], n) for cell, n in points.items()}


def made_up_lines():
    feature = lambda place, **properties: {"geometry": {"coordinates": place}, "properties": properties}
    number = lambda text: f"@{text}@"
    tracks = [
        {"features": [feature([-3.7001, 40.421], secondsfromstart=30), feature([-3.7, 40.4], secondsfromstart=0),
                      feature([-3.7001, 40.421, 650.5], secondsfromstart=30.5)]},
        {"features": [feature([-3.7, 40.4], secondsfromstart=5), feature([-3.8, 40.5], secondsfromstart=5)]},
        {"features": [feature([200, 40], secondsfromstart=1), feature([-3.7, -91], secondsfromstart=1),
                      feature(["-3.7", 40], secondsfromstart=1), feature([-3.7], secondsfromstart=1), 7, None,
                      feature([-180, 90], secondsfromstart="1"), feature([180, -90], secondsfromstart=None),
                      {"geometry": 5}, {"geometry": {"coordinates": {"0": 1, "1": 2}}},
                      feature([True, False], secondsfromstart=1), feature([0, 0], secondsfromstart=1)]},
        {"features": [feature([number("4.0421e1"), number("-1E-4")]),
                      feature([number("0.00099999999999999999999999"), number("-0.0010000000000000000001")])]},
        {"features": []}, {"features": {"geometry": 1}}, {"features": 3}, {}, [], 5, None,
    ]
    values = [record(1, 2, "2017-05-01T00:00:00.000+0200", 600, 3, "a", track=track)
              .replace('"@', "").replace('@"', "") for track in tracks]
    values += [values[0], values[0][:-1], "", record(1, 2, "2017-05-01T00:00:00.000+0200", 600, 3, "a")]
    return [("201705_movements.json", n, value) for n, value in enumerate(values)]


@pytest.fixture(params=["made up", "shipped"])
def lines(request, spark, sf001):
    if request.param == "made up":
        return spark.createDataFrame(made_up_lines(), SCHEMA)
    return select_period_lines(movement_lines(spark, sf001), DEFAULT_PERIOD)


def test_equals_plain_python(lines):
    distances, cells = expected([tuple(row) for row in lines.collect()])
    found = {(row[0], row[1]): tuple(row[2:]) for row in tracks.gps_trip_distances(lines).collect()}
    assert found.keys() == distances.keys() and found
    for key, row in distances.items():
        assert found[key][:3] == row[:3]
        for got, want in zip(found[key][3:], row[3:]):
            assert got is want is None or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    heat = [tuple(row) for row in tracks.gps_heatmap(lines).collect()]
    assert len(heat) == len(cells)
    assert {row[:2]: row[2:] for row in heat} == cells
