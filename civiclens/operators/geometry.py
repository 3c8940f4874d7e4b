"""Polygon layers and exact point-in-polygon matching, expressed as Spark SQL.

Shapes arrive as WKT or GeoJSON text. Both are turned into one nested array type
(parts -> rings -> points) with built-in JSON parsing, so no Python runs per shape.

Matching points to shapes never pairs every point with every shape. Each shape's
bounding box is cut into square grid cells; a cell row carries the (sorted) list of
shapes touching it, with only those edges that reach the cell's band of latitudes:
no others can meet a level ray from a point in it. A point looks up its own cell with
an equi-join that yields one row per point, so the point table is never multiplied or
shuffled by the match, and the exact ray-crossing test then runs over a few edges of
the few candidate shapes, however long their outlines are.

Coordinates are compared as integers in millionths of a degree: point coordinates
have six decimal places and vertices four, so every cross product is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.operators.relational import bounded_broadcast

SCALE = 1_000_000
# Side of one lookup cell in degrees; a neighborhood spans a handful of cells.
CELL_DEG = 0.01
# Largest cell table that is broadcast; a larger one is joined by shuffle, where
# adaptive skew handling splits cells that hold a large share of the points.
MAX_CELL_ROWS = 500_000

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT = rf"({_NUM})\s+({_NUM})(?:\s+{_NUM})?"

RING_T = "array<array<double>>"
POLY_T = f"array<{RING_T}>"
MULTI_T = f"array<{POLY_T}>"


def _wkt_parts(text: Column, kind: str, nested: str) -> Column:
    """Coordinates of WKT text of ``kind``, parsed as JSON: ``(x y, ...)`` is ``[["x","y"],...]``.

    Numbers stay text until they are cast, as WKT also has forms like ``.5`` and ``1.``. Null if
    anything but points, brackets and commas follows the keyword, or if these don't nest.
    """
    body = F.regexp_replace(text, rf"^\s*{kind}\s*(?=\()", "")
    outline = F.regexp_replace(body, _POINT, "")
    points = F.translate(F.regexp_replace(body, _POINT, '["$1","$2"]'), "()", "[]")
    parsed = F.from_json(points, nested.replace("double", "string")).try_cast(nested)
    whole = text.rlike(rf"^\s*{kind}\s*\(") & outline.rlike(r"^[\s(),]*$")
    level = F.length(F.regexp_replace(outline, r"[^(]", "")) == F.length(
        F.regexp_replace(outline, r"[^)]", ""))
    return F.when(whole & level, parsed)


def _all_points_ok(parts: Column) -> Column:
    """Every point has two non-null numbers and every ring 3 or more distinct points."""
    return F.forall(parts, lambda poly: (F.size(poly) > 0) & F.forall(
        poly, lambda ring: F.forall(ring, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull()
                                    & F.get(p, 1).isNotNull())
        & (F.size(F.array_distinct(F.transform(ring, lambda p: F.slice(p, 1, 2)))) >= 3)))


def parse_geometry(fmt: Column, geometry: Column) -> Column:
    """Parts of a shape as ``array<array<array<array<double>>>>`` or null if it does
    not parse; a polygon becomes a single part."""
    kind = F.lower(F.trim(fmt))
    wkt = F.upper(geometry)
    polygon = _wkt_parts(wkt, "POLYGON", POLY_T)
    wkt_parts = F.coalesce(_wkt_parts(wkt, "MULTIPOLYGON", MULTI_T),
                           F.when(polygon.isNotNull(), F.array(polygon)))
    gj = F.from_json(geometry, "type string, coordinates string")
    gj_type = F.lower(F.regexp_replace(gj["type"], r"\s+", ""))
    gj_parts = (F.when(gj_type == "multipolygon", F.from_json(gj["coordinates"], MULTI_T))
                .when(gj_type == "polygon",
                      F.array(F.from_json(gj["coordinates"], POLY_T))))
    parts = F.when(kind == "wkt", wkt_parts).when(kind == "geojson", gj_parts)
    return F.when(parts.isNotNull() & (F.size(parts) > 0) & _all_points_ok(parts), parts)


def _open_ring(ring: Column) -> Column:
    """Ring points without the closing repeat of the first point."""
    n = F.size(ring)
    first, last = F.get(ring, 0), F.get(ring, n - 1)
    closed = (n > 1) & (F.get(first, 0) == F.get(last, 0)) & (F.get(first, 1) == F.get(last, 1))
    return F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)


def shape_layer(shapes: DataFrame) -> DataFrame:
    """One row per shape: ring structure, vertex count, extent and validity.

    Adds ``parts`` (the parsed coordinates, null when invalid) to the shape columns.
    """
    parts = parse_geometry(F.col("geom_format"), F.col("geometry"))
    df = shapes.withColumn("parts", parts)
    rings = F.flatten(F.col("parts"))
    points = F.flatten(rings)
    lons = F.transform(points, lambda p: F.get(p, 0))
    lats = F.transform(points, lambda p: F.get(p, 1))
    valid = F.col("parts").isNotNull()

    def only_valid(c: Column) -> Column:
        return F.when(valid, c)

    return df.select(
        "shape_id", "city", "name", "large_name", "parts",
        only_valid(F.size("parts")).cast("int").alias("n_parts"),
        only_valid(F.aggregate(F.col("parts"), F.lit(0),
                               lambda acc, poly: acc + F.size(poly) - 1)).cast("int").alias("n_holes"),
        only_valid(F.aggregate(rings, F.lit(0),
                               lambda acc, r: acc + F.size(_open_ring(r)))).cast("int").alias("n_vertices"),
        only_valid(F.array_min(lats)).alias("min_lat"),
        only_valid(F.array_max(lats)).alias("max_lat"),
        only_valid(F.array_min(lons)).alias("min_lon"),
        only_valid(F.array_max(lons)).alias("max_lon"),
        valid.alias("valid"),
    )


def _scaled(v: Column) -> Column:
    return F.round(v * SCALE).cast("long")


def _edges(ring: Column) -> Column:
    """Closed ring as ``array<struct<x1,y1,x2,y2>>`` in scaled integer degrees."""
    pts = F.transform(_open_ring(ring), lambda p: F.struct(_scaled(F.get(p, 0)).alias("x"),
                                                           _scaled(F.get(p, 1)).alias("y")))
    nxt = F.concat(F.slice(pts, 2, F.size(pts)), F.slice(pts, 1, 1))
    return F.transform(F.arrays_zip(pts.alias("a"), nxt.alias("b")),
                       lambda e: F.struct(e["a"]["x"].alias("x1"), e["a"]["y"].alias("y1"),
                                          e["b"]["x"].alias("x2"), e["b"]["y"].alias("y2")))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def _on_ring(edges: Column, px: Column, py: Column) -> Column:
    return F.exists(edges, lambda e: (_cross(e, px, py) == 0)
                    & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                    & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))


def _crossings_odd(edges: Column, px: Column, py: Column) -> Column:
    """Ray to +x crosses the ring an odd number of times (exact integer test)."""
    hits = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(
        ((e["y1"] > py) != (e["y2"] > py))
        & ((_cross(e, px, py) > 0) == (e["y2"] > e["y1"])), 1).otherwise(0))
    return hits % 2 == 1


def _part_contains(part: Column, px: Column, py: Column) -> Column:
    """Strictly inside the outline, and neither inside nor on any hole."""
    outline = F.get(part, 0)
    holes = F.slice(part, 2, F.size(part))
    return (_crossings_odd(outline, px, py) & ~_on_ring(outline, px, py)
            & F.forall(holes, lambda h: ~_crossings_odd(h, px, py) & ~_on_ring(h, px, py)))


def contains(edge_parts: Column, px: Column, py: Column) -> Column:
    """Shape (parts of edge rings) contains scaled point (px, py) strictly."""
    return F.exists(edge_parts, lambda part: _part_contains(part, px, py))


def _cell(v: Column) -> Column:
    return F.floor(v / F.lit(int(CELL_DEG * SCALE))).cast("long")


def cell_index(layer: DataFrame) -> DataFrame:
    """(city, cx, cy) -> shapes whose bounding box touches the cell, by shape_id.

    Only valid shapes take part. Each candidate carries the integer edges of its rings that
    reach the cell's latitudes; a ring without any stays as an empty one.
    """
    valid = layer.where(F.col("valid"))
    shapes = valid.select(
        "city", "shape_id", "name", "large_name",
        F.transform("parts", lambda poly: F.transform(poly, _edges)).alias("edge_parts"),
        _cell(_scaled(F.col("min_lon"))).alias("cx0"), _cell(_scaled(F.col("max_lon"))).alias("cx1"),
        _cell(_scaled(F.col("min_lat"))).alias("cy0"), _cell(_scaled(F.col("max_lat"))).alias("cy1"))
    in_band = lambda e: F.col("cy").between(_cell(F.least(e["y1"], e["y2"])),
                                            _cell(F.greatest(e["y1"], e["y2"])))
    bands = (shapes.withColumn("cy", F.explode(F.sequence("cy0", "cy1")))
             .withColumn("edge_parts", F.transform("edge_parts", lambda part: F.transform(
                 part, lambda ring: F.filter(ring, in_band)))))
    cells = bands.withColumn("cx", F.explode(F.sequence("cx0", "cx1")))
    cand = F.struct("shape_id", "name", "large_name", "edge_parts")
    return (cells.groupBy("city", "cx", "cy")
            .agg(F.array_sort(F.collect_list(cand)).alias("candidates")))


def match_points(points: DataFrame, layer: DataFrame, city: str = "city",
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Adds ``matches``: every shape of the point's city that strictly contains it,
    as ``array<struct<shape_id, name, large_name>>`` ordered by shape_id (empty when
    none or when the point has no coordinates). One output row per input row.
    """
    index = bounded_broadcast(cell_index(layer), MAX_CELL_ROWS)
    px, py = _scaled(F.col(lon)), _scaled(F.col(lat))
    keyed = points.select("*", F.col(city).alias("_city"), px.alias("_px"), py.alias("_py"),
                          _cell(px).alias("_cx"), _cell(py).alias("_cy"))
    joined = keyed.join(
        index.select(F.col("city").alias("_icity"), F.col("cx").alias("_icx"),
                     F.col("cy").alias("_icy"), "candidates"),
        (F.col("_city") == F.col("_icity")) & (F.col("_cx") == F.col("_icx"))
        & (F.col("_cy") == F.col("_icy")), "left")
    hits = F.filter(F.coalesce(F.col("candidates"), F.array()),
                    lambda s: contains(s["edge_parts"], F.col("_px"), F.col("_py")))
    matches = F.transform(hits, lambda s: F.struct(s["shape_id"].alias("shape_id"),
                                                   s["name"].alias("name"),
                                                   s["large_name"].alias("large_name")))
    out = joined.withColumn("matches", matches)
    return out.drop("_city", "_px", "_py", "_cx", "_cy", "_icity", "_icx", "_icy", "candidates")


def locate_points(points: DataFrame, layer: DataFrame, city: str = "city",
                  lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Adds ``shape_id``, ``neighborhood`` and ``large_neighborhood`` of the lowest
    matching shape (nulls when none)."""
    m = match_points(points, layer, city, lat, lon)
    first = F.get(F.col("matches"), 0)
    return (m.withColumn("shape_id", first["shape_id"])
            .withColumn("neighborhood", first["name"])
            .withColumn("large_neighborhood", first["large_name"])
            .drop("matches"))

