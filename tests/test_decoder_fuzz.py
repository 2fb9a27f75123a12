"""Generated lines: the Spark decoder agrees with the plain-Python rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.brute import decode
from velostat.sources.lines import decode_lines

KEYS = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "user_day_code",
        "unplug_hourTime"]

scalar = st.one_of(st.integers(-2**70, 2**70), st.integers(0, 500), st.floats(allow_nan=False,
                   allow_infinity=False), st.text(max_size=6), st.none(), st.booleans())
dates = st.one_of(
    st.builds(lambda y, m, d, h, s, frac, off: f"{y:04d}-{m}-{d:02d}T{h}:00:{s:02d}{frac}{off}",
              st.integers(1, 2999), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
              st.integers(0, 60), st.sampled_from(["", ".0", ".123", ".1234567"]),
              st.sampled_from(["", "Z", "+0200", "-05:30", "+2", "+02:00"])),
    st.text(max_size=12))
time_value = st.one_of(st.builds(lambda d: {"$date": d}, dates), dates, scalar,
                       st.builds(lambda d: {"$date": d, "x": 1}, dates))


valid_date = st.builds(
    lambda y, m, d, h, mi, frac, off, pad: (f"{y}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:00{frac}{off}"
                                            if pad else f"{y}-{m}-{d}T{h}:{mi}:0{frac}{off}"),
    st.integers(2017, 2018), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
    st.integers(0, 59), st.sampled_from([".0", ".000", ".123456"]),
    st.sampled_from(["Z", "+0200", "+0100", "-05:30", "+02:00"]), st.booleans())


# A value of any type.
any_value = st.one_of(scalar, time_value, st.integers(0, 300), st.lists(scalar, max_size=2),
                      st.builds(lambda d: {"$date": d}, valid_date))


@st.composite
def lines(draw):
    """A valid record, then with even odds one random change to it."""
    obj = {"idunplug_station": draw(st.integers(0, 300)),
           "idplug_station": draw(st.integers(0, 300)),
           "unplug_hourTime": {"$date": draw(valid_date)},
           "travel_time": draw(st.integers(-100, 10**6)),
           "ageRange": draw(st.integers(0, 6)),
           "user_day_code": draw(st.one_of(st.text(min_size=1, max_size=8),
                                           st.integers(0, 10**6)))}
    change = draw(st.integers(0, 9))
    key = draw(st.sampled_from(KEYS))
    if change == 0:
        del obj[key]
    elif change == 1:
        obj[key] = draw(time_value if key == "unplug_hourTime" else scalar)
    if draw(st.booleans()):
        obj["track"] = {"p": [draw(scalar), draw(scalar)], "é": "ü"}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    if change == 2:
        for _ in range(draw(st.integers(1, 2))):  # the last value counts, whatever it is
            text = text[:-1] + f", {json.dumps(draw(st.sampled_from(KEYS)))}: {json.dumps(draw(any_value))}}}"
    if change == 4:  # a time that gives its date twice
        first = json.dumps(draw(st.one_of(scalar, valid_date)))
        text = text.replace('"unplug_hourTime": {', f'"unplug_hourTime": {{"$date": {first}, ', 1)
    tail = draw(st.sampled_from([" x", "}", " {}", "]", ","])) if change == 3 else ""
    pad = draw(st.sampled_from(["", " ", "\t", " \r", "\r"]))
    return draw(st.sampled_from(["", " "])) + text + tail + pad


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=1, max_size=30))
def test_decoder_matches_python_rules(spark, batch):
    df = spark.createDataFrame([("201705_movements.json", i, v) for i, v in enumerate(batch)],
                               "source_file string, line_no long, value string")
    got = {r.line_no: r for r in decode_lines(df).collect()}
    for i, value in enumerate(batch):
        want = decode(value)
        r = got[i]
        assert (r.reason is None) == (want is not None), (value, r.reason)
        if want is not None:
            assert (r.origin, r.destination, r.trip_date, r.year, r.month, r.weekday, r.hour,
                    r.age_range, r.travel_time, r.user_day_code) == want, value
