"""Point-in-polygon matching checked against a brute-force ray cast in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civiclens.operators.geometry import cell_index, locate_points, match_points, parse_geometry, shape_layer

# Made-up shapes for the test: a square with a hole, an overlapping triangle in WKT,
# a GeoJSON multipolygon, and a geometry that does not parse.
SHAPES = [
    (1, "chicago", "Square", None, None, "wkt",
     "POLYGON ((-87.70 41.80, -87.60 41.80, -87.60 41.90, -87.70 41.90, -87.70 41.80),"
     " (-87.66 41.84, -87.64 41.84, -87.64 41.86, -87.66 41.86, -87.66 41.84))"),
    (2, "chicago", "Triangle", None, "North", "wkt",
     "POLYGON ((-87.65 41.85, -87.55 41.85, -87.60 41.95, -87.65 41.85))"),
    (3, "seattle", "Islands", None, None, "geojson",
     '{"type": "MultiPolygon", "coordinates": [[[[-122.40, 47.60], [-122.30, 47.60],'
     ' [-122.30, 47.70], [-122.40, 47.60]]], [[[-122.20, 47.50], [-122.10, 47.50],'
     ' [-122.10, 47.55], [-122.20, 47.55], [-122.20, 47.50]]]]}'),
    (4, "seattle", "Broken", None, None, "wkt", "POLYGON ((-122.3 47.6, -122.2 47.6))"),
]
SCHEMA = ("shape_id int, city string, name string, secondary_name string, large_name string,"
          " geom_format string, geometry string")

RINGS = {
    1: [[[(-87.70, 41.80), (-87.60, 41.80), (-87.60, 41.90), (-87.70, 41.90)],
         [(-87.66, 41.84), (-87.64, 41.84), (-87.64, 41.86), (-87.66, 41.86)]]],
    2: [[[(-87.65, 41.85), (-87.55, 41.85), (-87.60, 41.95)]]],
    3: [[[(-122.40, 47.60), (-122.30, 47.60), (-122.30, 47.70)]],
        [[(-122.20, 47.50), (-122.10, 47.50), (-122.10, 47.55), (-122.20, 47.55)]]],
}
CITY = {1: "chicago", 2: "chicago", 3: "seattle"}


def _in_ring(x, y, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _brute(city, x, y):
    hits = []
    for sid, parts in RINGS.items():
        if CITY[sid] != city:
            continue
        if any(_in_ring(x, y, poly[0]) and not any(_in_ring(x, y, h) for h in poly[1:])
               for poly in parts):
            hits.append(sid)
    return hits


def test_layer_flags_broken_geometry(spark):
    layer = shape_layer(spark.createDataFrame(SHAPES, SCHEMA))
    got = {r.shape_id: (r.valid, r.n_parts, r.n_holes) for r in layer.collect()}
    assert got == {1: (True, 1, 1), 2: (True, 1, 0), 3: (True, 2, 0), 4: (False, None, None)}


def test_matches_agree_with_ray_cast(spark):
    rng = random.Random(7)
    pts = []
    for i in range(400):
        if i % 2:
            pts.append((i, "chicago", round(rng.uniform(41.78, 41.97), 6), round(rng.uniform(-87.72, -87.53), 6)))
        else:
            pts.append((i, "seattle", round(rng.uniform(47.48, 47.72), 6), round(rng.uniform(-122.42, -122.08), 6)))
    pts.append((1000, "chicago", None, None))
    pts.append((1001, "portland", 41.85, -87.65))
    points = spark.createDataFrame(pts, "pid int, city string, latitude double, longitude double")
    layer = shape_layer(spark.createDataFrame(SHAPES, SCHEMA))
    got = {r.pid: [m.shape_id for m in r.matches] for r in match_points(points, layer).collect()}
    assert len(got) == len(pts)
    for pid, city, lat, lon in pts:
        expect = [] if lat is None or city not in ("chicago", "seattle") else _brute(city, lon, lat)
        assert got[pid] == expect, (pid, city, lat, lon)
    located = {r.pid: r.shape_id for r in locate_points(points, layer).collect()}
    assert all(located[p] == (got[p][0] if got[p] else None) for p in got)


def test_long_outlines_and_odd_numbers_parse(spark):
    import math

    ring = [(math.cos(a * math.tau / 20_000), math.sin(a * math.tau / 20_000)) for a in range(20_000)]
    long = "POLYGON ((" + ", ".join(f"{x:.9f} {y:.9f}" for x, y in [*ring, ring[0]]) + "))"
    rows = [(0, long, 20_001), (1, "\n polygon((.5 1., 2 0,\t3 +4,.5 1.)) ", 4),
            (2, "POLYGON ((0 0, 1 0, 1 1)) x", None), (3, "POLYGON ((0 0, 1 0, 1 1)", None),
            (4, "POLYGON ((0 0, 1 zero, 1 1))", None), (5, "POLYGON EMPTY", None), (6, "", None)]
    table = spark.createDataFrame(rows, "i int, g string, n int")
    parts = parse_geometry(F.lit("wkt"), F.col("g"))
    got = {r.i: r.m for r in table.select("i", F.size(parts[0][0]).alias("m"), parts.isNull().alias("z"))
           .select("i", F.when(~F.col("z"), F.col("m")).alias("m")).collect()}
    assert got == {i: n for i, _, n in rows}


def test_edges_corners_and_long_outlines(spark):
    """Points on a border match nothing; others only meet the edges of their own latitudes."""
    import math

    ring = [(round(-87.6 + .05 * math.cos(a * math.tau / 5000), 6), round(41.8 + .05 * math.sin(a * math.tau / 5000), 6))
            for a in range(5000)]
    circle = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) + "))"
    shapes = [*SHAPES[:1], (9, "seattle", "Circle", None, None, "wkt", circle)]
    layer = shape_layer(spark.createDataFrame(shapes, SCHEMA))
    border = [(41.80, -87.65), (41.85, -87.70), (41.90, -87.60), (41.84, -87.65), (41.86, -87.66), (41.85, -87.64)]
    inside = [(41.800001, -87.65), (41.839999, -87.65), (41.85, -87.639999), (41.84, -87.67), (41.86, -87.61)]
    pts = [("chicago", *p, []) for p in border] + [("chicago", *p, [1]) for p in inside]
    pts += [("seattle", y, x, []) for x, y in ring[::97]]
    pts += [("seattle", 41.8 + .0499 * math.sin(a), -87.6 + .0499 * math.cos(a), [9]) for a in range(50)]
    pts += [("seattle", 41.8 + .0501 * math.sin(a), -87.6 + .0501 * math.cos(a), []) for a in range(50)]
    points = spark.createDataFrame([(i, *p[:3]) for i, p in enumerate(pts)],
                                   "i int, city string, latitude double, longitude double")
    got = {r.i: [m.shape_id for m in r.matches] for r in match_points(points, layer).collect()}
    assert got == {i: p[3] for i, p in enumerate(pts)}
    most = cell_index(layer).select(F.explode("candidates").alias("c")).select(
        F.max(F.size(F.flatten(F.flatten("c.edge_parts"))))).first()[0]
    assert most < 1600  # of 5,000
