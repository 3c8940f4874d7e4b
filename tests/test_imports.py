"""Importing delivered files: every layout, quoting and damage that they come with.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from civiclens.operators.delimited import read_delimited
from civiclens.operators.json_records import read_json_records
from civiclens.plans import imports

FILES = "path string, city string, feed string, content string"


def _csv(spark, text, columns):
    files = spark.createDataFrame([("f", text)], "file string, content string")
    rows = read_delimited(files, "content", columns).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(len(rows)))
    return [tuple(r)[2:] for r in rows]


@pytest.mark.parametrize("text, expected", [
    ('a,b\n1,2\n', [("1", "2")]),
    ('b,a\r\n2,1\r\n\r\n4,3', [("1", "2"), ("3", "4")]),  # order, CRLF, empty line, no last break
    ('\ufeff"a",b\n1,2\n', [("1", "2")]),  # byte order mark, quoted header
    ('a,b\n"1,5","x\ny ""z"""\n', [("1,5", 'x\ny "z"')]),  # comma, line break, doubled quotes
    ('a,b\n"",""""\n', [(None, '"')]),  # quoted but empty; one quote
    ('a,b\n 1 ,back\\slash\n', [(" 1 ", "back\\slash")]),  # untrimmed, no escapes
    ('a,b\n1\n,2\n1,2,3\n', [("1", None), (None, "2"), ("1", "2")]),  # short and long records
    ('a,c\n1,2\n', [("1", None)]),  # absent column
    ('a,B2\n1,2\n', [("1", "2")]),  # second name of a column
    ('a,b\n5" pipe,x\n', [('5" pipe', "x")]),  # a quote inside plain text
    ('a,b\n1,"2\n3,4', [("1", "2\n3,4")]),  # a quote that never closes
    ('a,b\n', []), ('', []), (None, []),
])
def test_csv_records(spark, text, expected):
    assert _csv(spark, text, {"a": ["a"], "b": ["b", "B2"]}) == expected


def test_csv_fields_of_any_length(spark):
    long_text = 'x\n""' * 1_000_000
    (row, wide), = _csv(spark, f'a,b\n"{long_text}",' + ",".join("y" * 200_000), {"a": ["a"], "b": ["b"]})
    assert (len(row), wide) == (3_000_000, "y")


def _json(spark, text, fields=("id", "score")):
    files = spark.createDataFrame([("f", text)], "file string, content string")
    rows = read_json_records(files, "content", fields).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(len(rows)))
    return [tuple(r)[2:] for r in rows]


@pytest.mark.parametrize("text, expected", [
    ('{"id": "a", "score": 1e3}\r\n\n{"id": "b", "score": 7.0}', [("a", "1e3"), ("b", "7.0")]),
    ('{"id": "a"}\n{"id": "cu\nnot json\n{"id": "b"} x\n{"id": "c"}', [("a", None), ("c", None)]),
    ('\n [{"id": "a"}, 5, "{}", null, [1], {"id": 12345678901234567890123}]\n ',
     [("a", None), ("12345678901234567890123", None)]),
    ('{\n "id": "a",\n "score": null\n}', [("a", None)]),  # one pretty-printed object
    ('{"data": [{"id": "a"}, {"id": "b"}], "id": "outer"}', [("a", None), ("b", None)]),
    ('{"data": "[1]", "id": "a"}', [("a", None)]),  # text that looks like a list
    ('{"data": [{"id": "a"}]}\n{"id": "b"}', [("a", None), ("b", None)]),
    ('{"id": " \\"q\\" \\u00e9\\n", "score": -0.50}', [(' "q" é\n', "-0.50")]),
    ('{"id": "s1, 2", "score": "3"}', [("s1, 2", "3")]),  # numbers inside strings
    ('{"id": true, "score": [1]}', [("true", None)]),
    ('{"id": "a"}]', []), ('[{"id": "a"}, {"id": ', []), ("{'id': 'a'}", []), ('{"id": 01}', []),
    ('{"id": NaN}', []), ("plain", []), ("5", []), ("[]", []), ("", []), (None, []), ("{}", [(None, None)]),
])
def test_json_layouts(spark, text, expected):
    assert _json(spark, text) == expected


def test_dump_files_and_their_counts(spark):
    record = {"id": "r1", "title": "Stolen bike", "score": 3, "extra": {"a": 1}}
    raw = spark.createDataFrame([
        ("posts/a.json", "seattle", "posts", json.dumps([record, {**record, "id": "r2"}])),
        ("posts/cut.json", "seattle", "posts", json.dumps([record])[:-5]),
        ("other.csv", "seattle", "incidents", "Case Number\n1"),
    ], FILES)
    posts = imports.posts_from_files(raw)
    assert posts.columns == ["id", "source_file", "file_pos", "dump_city", "subreddit", "title", "selftext",
                             "body", "score", "num_comments", "created_utc", "author", "permalink",
                             "link_id", "parent_id"]
    found = posts.select("id", "source_file", "file_pos", "dump_city", "title", "score", "body").collect()
    assert sorted(map(tuple, found)) == [
        ("r1", "posts/a.json", 0, "seattle", "Stolen bike", "3", None),
        ("r2", "posts/a.json", 1, "seattle", "Stolen bike", "3", None)]
    counts = imports.post_file_counts_from(raw, posts).collect()
    assert sorted(map(tuple, counts)) == [("posts/a.json", "seattle", 2), ("posts/cut.json", "seattle", 0)]


def test_police_exports_of_both_cities(spark):
    raw = spark.createDataFrame([
        ("c.csv", "chicago", "incidents", 'Primary Type,Date,Case Number\nTHEFT,"01/02/2020",JA1\n'),
        ("s.csv", "seattle", "incidents", 'Report Number,Block Address,Precinct,Longitude\n9,"A, B",N,-122.5\n'),
    ], FILES)
    rows = {r.source_file: r.asDict() for r in imports.incidents_from_files(raw).collect()}
    given = lambda r: {k: v for k, v in r.items() if v is not None}
    assert given(rows["c.csv"]) == {"source_file": "c.csv", "record_no": 0, "city": "chicago",
                                    "label": "THEFT", "occurred_at": "01/02/2020", "case_number": "JA1"}
    assert given(rows["s.csv"]) == {"source_file": "s.csv", "record_no": 0, "city": "seattle",
                                    "case_number": "9", "block": "A, B", "precinct": "N", "longitude": "-122.5"}


def _square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def test_neighborhood_layers(spark):
    wkt = ('the_geom,PRI_NEIGH,SEC_NEIGH\n'
           '"Polygon((0 0, 4 0, 4 4, 0 0), (1 .5, 2 .5, 2 1, 1 .5))","North, Old",NORTH\n'
           'POLYGON ((broken,Lost,X\n'
           '" multipolygon (((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))",Twins,\n')
    outline = [[i / 1000, (i % 7) / 10] for i in range(5000)]
    features = [
        {"type": "Feature", "properties": {"S_HOOD": "Pier", "L_HOOD": "Bay"},
         "geometry": {"type": "Polygon", "coordinates": [outline + outline[:1], _square(0.1, 0.1, 0.05)]}},
        {"type": "Feature", "properties": {"S_HOOD": "Lost"}, "geometry": None},
        {"type": "Feature", "properties": {"S_HOOD": "Twins"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[_square(0, 0, 1)], [_square(5, 5, 1)]]}}]
    raw = spark.createDataFrame([
        ("areas/c.csv", "chicago", "areas", wkt),
        ("areas/s.geojson", "seattle", "areas", json.dumps({"type": "FeatureCollection", "features": features})),
    ], FILES)
    points = imports.areas_from_files(raw)
    rings = points.groupBy("source_file", "area_no", "part", "ring", "name", "secondary_name", "large_name").agg(
        F.array_sort(F.collect_list(F.struct("point", "longitude", "latitude"))).alias("at"))
    found = {tuple(r)[:7]: [tuple(p) for p in r["at"]] for r in rings.collect()}
    numbered = lambda ring: [(i, float(x), float(y)) for i, (x, y) in enumerate(ring)]
    assert found == {
        ("areas/c.csv", 0, 0, 0, "North, Old", "NORTH", None): numbered([(0, 0), (4, 0), (4, 4), (0, 0)]),
        ("areas/c.csv", 0, 0, 1, "North, Old", "NORTH", None): numbered([(1, .5), (2, .5), (2, 1), (1, .5)]),
        ("areas/c.csv", 2, 0, 0, "Twins", None, None): numbered([(0, 0), (1, 0), (1, 1), (0, 0)]),
        ("areas/c.csv", 2, 1, 0, "Twins", None, None): numbered([(5, 5), (6, 5), (6, 6), (5, 5)]),
        ("areas/s.geojson", 0, 0, 0, "Pier", None, "Bay"): numbered(outline + outline[:1]),
        ("areas/s.geojson", 0, 0, 1, "Pier", None, "Bay"): numbered(_square(0.1, 0.1, 0.05)),
        ("areas/s.geojson", 2, 0, 0, "Twins", None, None): numbered(_square(0, 0, 1)),
        ("areas/s.geojson", 2, 1, 0, "Twins", None, None): numbered(_square(5, 5, 1)),
    }
