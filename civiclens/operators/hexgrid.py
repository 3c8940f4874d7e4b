"""Hexagonal and square binning of points as column expressions.

Hex cells: points are projected onto a local plane about a city centre
(equirectangular, x east and y north in km) and binned into pointy-top hexagons of a
fixed area with axial coordinates (q, r); the cell at the origin is centred on the
city centre. Square cells: ``floor(coordinate / size)`` on latitude and longitude.

Everything here is a pure expression over one row, so binning adds no shuffle; the
jobs aggregate the binned rows with ordinary (partially aggregated) group-bys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.config import DENSITY_CELL_DEG, EARTH_RADIUS_KM, HEX_AREA_KM2_AT_RES8, HEX_RESOLUTION
from civiclens.session import materialize

SQRT3 = math.sqrt(3.0)


def hex_edge_km(area_km2: float = HEX_AREA_KM2_AT_RES8) -> float:
    """Edge length of a regular hexagon of the given area."""
    return math.sqrt(2.0 * area_km2 / (3.0 * SQRT3))


def _by_city(city: Column, centers: Mapping[str, tuple[float, float]], index: int) -> Column:
    expr = None
    for name, center in centers.items():
        expr = (F.when(city == name, F.lit(center[index])) if expr is None
                else expr.when(city == name, F.lit(center[index])))
    return expr


def project(lat: Column, lon: Column, lat0: Column, lon0: Column) -> tuple[Column, Column]:
    """Local plane coordinates in km about (lat0, lon0)."""
    x = F.lit(EARTH_RADIUS_KM) * F.cos(F.radians(lat0)) * F.radians(lon - lon0)
    y = F.lit(EARTH_RADIUS_KM) * F.radians(lat - lat0)
    return x, y


def unproject(x: Column, y: Column, lat0: Column, lon0: Column) -> tuple[Column, Column]:
    lat = lat0 + F.degrees(y / F.lit(EARTH_RADIUS_KM))
    lon = lon0 + F.degrees(x / (F.lit(EARTH_RADIUS_KM) * F.cos(F.radians(lat0))))
    return lat, lon


def axial_cell(df: DataFrame, x: str, y: str, edge: float) -> DataFrame:
    """Adds ``q`` and ``r``: axial coordinates of the hexagon whose centre is nearest
    to (x, y), by cube rounding.

    Each stage is its own projection; the optimizer keeps a projection apart when
    merging it would repeat a non-trivial expression, so the fractional and rounded
    coordinates are computed once per row instead of once per reference.
    """
    fractional = df.withColumns({
        "_qf": (F.col(x) / F.lit(SQRT3) - F.col(y) / F.lit(3.0)) / F.lit(edge),
        "_rf": F.lit(2.0) * F.col(y) / F.lit(3.0 * edge),
    }).withColumn("_sf", -F.col("_qf") - F.col("_rf"))
    rounded = fractional.withColumns({
        "_q": F.round("_qf"), "_r": F.round("_rf"), "_s": F.round("_sf")})
    errors = rounded.withColumns({
        "_dq": F.abs(F.col("_q") - F.col("_qf")),
        "_dr": F.abs(F.col("_r") - F.col("_rf")),
        "_ds": F.abs(F.col("_s") - F.col("_sf")),
    })
    q_wrong = (F.col("_dq") > F.col("_dr")) & (F.col("_dq") > F.col("_ds"))
    r_wrong = ~q_wrong & (F.col("_dr") > F.col("_ds"))
    return (errors.withColumns({
        "q": F.when(q_wrong, -F.col("_r") - F.col("_s")).otherwise(F.col("_q")).cast("int"),
        "r": F.when(r_wrong, -F.col("_q") - F.col("_s")).otherwise(F.col("_r")).cast("int"),
    }).drop("_qf", "_rf", "_sf", "_q", "_r", "_s", "_dq", "_dr", "_ds"))


def cell_center(q: Column, r: Column, edge: float) -> tuple[Column, Column]:
    """Plane coordinates of the centre of cell (q, r)."""
    x = F.lit(edge * SQRT3) * (q + r / F.lit(2.0))
    y = F.lit(edge * 1.5) * r
    return x, y


def hex_id(city: Column, q: Column, r: Column, resolution: int = HEX_RESOLUTION) -> Column:
    return F.concat_ws(":", city, F.lit(str(resolution)), q.cast("string"), r.cast("string"))


def with_hex_cell(df: DataFrame, centers: Mapping[str, tuple[float, float]],
                  city: str = "city", lat: str = "latitude", lon: str = "longitude",
                  edge: float | None = None) -> DataFrame:
    """Adds ``q``, ``r`` and ``hex_id``; null for rows without coordinates or for a
    city without a configured centre."""
    edge = edge or hex_edge_km()
    c = F.col(city)
    centred = df.withColumns({"_lat0": _by_city(c, centers, 0), "_lon0": _by_city(c, centers, 1)})
    x, y = project(F.col(lat), F.col(lon), F.col("_lat0"), F.col("_lon0"))
    planar = centred.withColumns({"_x": x, "_y": y}).drop("_lat0", "_lon0")
    binned = axial_cell(planar, "_x", "_y", edge).drop("_x", "_y")
    return binned.withColumn("hex_id", F.when(F.col("q").isNotNull() & F.col("r").isNotNull(),
                                              hex_id(c, F.col("q"), F.col("r"))))


def hex_center_latlng(city: Column, q: Column, r: Column,
                      centers: Mapping[str, tuple[float, float]],
                      edge: float | None = None) -> tuple[Column, Column]:
    edge = edge or hex_edge_km()
    lat0, lon0 = _by_city(city, centers, 0), _by_city(city, centers, 1)
    x, y = cell_center(q, r, edge)
    return unproject(x, y, lat0, lon0)


def hex_corners(df: DataFrame, centers: Mapping[str, tuple[float, float]],
                city: str = "city", edge: float | None = None) -> DataFrame:
    """Six rows per cell row: ``vertex`` 0-5 with ``lat``/``lng`` of the corner at
    angle 30 + 60 * vertex degrees from east, one edge length from the centre."""
    edge = edge or hex_edge_km()
    c = F.col(city)
    lat0, lon0 = _by_city(c, centers, 0), _by_city(c, centers, 1)
    cx, cy = cell_center(F.col("q"), F.col("r"), edge)
    v = F.col("vertex")
    angle = F.radians(F.lit(30.0) + F.lit(60.0) * v)
    lat, lng = unproject(cx + F.lit(edge) * F.cos(angle), cy + F.lit(edge) * F.sin(angle),
                         lat0, lon0)
    return (df.withColumn("vertex", F.explode(F.sequence(F.lit(0), F.lit(5))))
            .withColumn("lat", lat).withColumn("lng", lng))


def square_cell(lat: Column, lon: Column, size: float = DENSITY_CELL_DEG) -> tuple[Column, Column]:
    """(gy, gx) = (floor(lat / size), floor(lon / size))."""
    return F.floor(lat / F.lit(size)).cast("int"), F.floor(lon / F.lit(size)).cast("int")


# Weights of the 3x3 smoothing kernel: 1 centre, 0.5 sides, 0.25 corners.
KERNEL = tuple((dy, dx, 1.0 if dy == dx == 0 else (0.5 if dy == 0 or dx == 0 else 0.25))
               for dy in (-1, 0, 1) for dx in (-1, 0, 1))


def smoothed_density(points: DataFrame, city: str = "city", lat: str = "latitude",
                     lon: str = "longitude", size: float = DENSITY_CELL_DEG) -> DataFrame:
    """Per city and square cell: ``count`` of points and ``intensity``, the 3x3
    smoothed count scaled so that each city's maximum is 1.

    Points are first counted per cell (partial aggregation, so a hot cell never
    gathers its points in one task); only the per-cell counts are spread to the
    nine neighbouring cells and summed again.
    """
    gy, gx = square_cell(F.col(lat), F.col(lon), size)
    counts = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(city).isNotNull())
              .select(F.col(city).alias("city"), gy.alias("gy"), gx.alias("gx"))
              .groupBy("city", "gy", "gx").agg(F.count(F.lit(1)).alias("count")))
    # written, as the sums below are needed twice and finding the points can take long
    counts = materialize(counts, "cell-counts")
    kernel = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"), F.lit(w).alias("w"))
                       for dy, dx, w in KERNEL])
    spread = counts.select("city", "gy", "gx", "count", F.explode(kernel).alias("k")).select(
        "city", (F.col("gy") + F.col("k.dy")).alias("gy"), (F.col("gx") + F.col("k.dx")).alias("gx"),
        (F.col("count") * F.col("k.w")).alias("part"),
        F.when((F.col("k.dy") == 0) & (F.col("k.dx") == 0), F.col("count")).otherwise(0).alias("own"))
    smooth = (spread.groupBy("city", "gy", "gx")
              .agg(F.sum("own").cast("bigint").alias("count"), F.sum("part").alias("smooth"))
              .where(F.col("smooth") > 0))
    top = smooth.groupBy("city").agg(F.max("smooth").alias("_max"))
    # one row per city: a broadcast of a proven-tiny side
    return (smooth.join(F.broadcast(top), "city")
            .select("city", "gy", "gx", "count", (F.col("smooth") / F.col("_max")).alias("intensity")))
