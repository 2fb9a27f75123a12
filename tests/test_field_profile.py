"""Fields of raw lines: made-up lines with known fields, and the shipped ones."""

import json

from velostat.plans.field_profile import line_fields, raw_field_profile
from velostat.queries.ingest import movement_lines

SCHEMA = "source_file string, line_no long, value string"


def test_fields_of_a_line():
    assert line_fields(' \t{"a": {"$b": 1, "c": [{"d": 1}]}, "A": null}\r') == {
        ("a", "object"), ("a.$b", "integer"), ("a.c", "array"), ("A", "null")}
    assert line_fields('{"a": {"x": 1}, "a": 1.0, "b": 1e2, "c": -0, "": true, "d": "1"}') == {
        ("a", "number"), ("b", "number"), ("c", "integer"), ("", "boolean"), ("d", "string")}
    assert line_fields('{"a.b": 1, "a": {"b": 2}}') == {("a.b", "integer"), ("a", "object")}
    assert line_fields('{"n": ' + "9" * 5000 + "}") == {("n", "integer")}
    assert line_fields("{}") == set()
    for bad in (None, "", " ", "[]", "1", "{} {}", "{}x", "{'a': 1}", '{"a": NaN}', '{"a": -Infinity}', '{"a": 1',
                '{"a":' * 100_000, '[{"a": 1}]'):
        assert line_fields(bad) is None


def test_lines_and_shares(spark):
    values = ['{"a": 1}', '{"a": 1}', '{"a": "x", "\\ud800": 1}', "{}", "no json", None]
    rows = [("one", n, value) for n, value in enumerate(values)] + [("two", 0, "no json"), ("three", 0, '{"a": {}}')]
    found = raw_field_profile(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == [
        ("one", "?", "integer", 1, 0.25), ("one", "a", "integer", 2, 0.5), ("one", "a", "string", 1, 0.25),
        ("three", "a", "object", 1, 1.0)]
    assert raw_field_profile(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_fields_of_shipped_lines(spark, sf0001):
    lines, counted, known = movement_lines(spark, sf0001), {}, {}
    for row in lines.collect():
        try:
            record = json.loads(row.value)
        except ValueError:
            continue
        if isinstance(record, dict):
            counted[row.source_file] = counted.get(row.source_file, 0) + 1
            for key in record:
                known[row.source_file, key] = known.get((row.source_file, key), 0) + 1
    found = {}
    for row in raw_field_profile(lines).collect():
        assert row.share == row.lines / counted[row.source_file]
        if "." not in row.field:
            found[row.source_file, row.field] = found.get((row.source_file, row.field), 0) + row.lines
    assert found == known and found
