"""Plain-Python statements of the decoding rules, for brute-force checks."""

import datetime as dt
import json
import re

SHAPE = re.compile(r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}(Z|[+-]\d{2}:?\d{2})")
INTS = ["idunplug_station", "idplug_station", "travel_time", "ageRange"]


def clock(text):
    if not isinstance(text, str) or not SHAPE.fullmatch(text):
        return None
    y, mo, d, h, mi, s = [int(x) for x in re.split(r"[-T:]", text.split(".")[0])]
    try:
        return dt.datetime(y, mo, d, h, mi, s)  # year 0 raises as well
    except ValueError:
        return None


def _reject(_):
    raise ValueError("not JSON")


def decode(value):
    """Trip tuple (origin, destination, date, year, month, weekday, hour, age,
    travel_time, code) of a raw line, or None when the line is invalid."""
    t = value.strip(" \t\r")
    if not t:
        return None
    try:
        obj = json.loads(t, parse_constant=_reject)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for k in INTS:
        v = obj.get(k)
        if type(v) is not int or not -2**63 <= v < 2**63:
            return None
    code = obj.get("user_day_code")
    if type(code) is int:
        code = str(code)
    if not isinstance(code, str):
        return None
    u = obj.get("unplug_hourTime")
    if not isinstance(u, dict):
        return None
    c = clock(u.get("$date"))
    if c is None:
        return None
    return (obj["idunplug_station"], obj["idplug_station"], c.date(), c.year, c.month,
            c.weekday(), c.hour, obj["ageRange"], obj["travel_time"], code)
