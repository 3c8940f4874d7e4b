"""Grid, neighborhood and hotspot reports over planted rows with results worked out by hand."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from civiclens.config import CHICAGO
from civiclens.operators.hexgrid import hex_center_latlng, hex_edge_km, smoothed_density
from civiclens.operators.text import add_places
from civiclens.plans import grids as G
from civiclens.plans import hotspots as H
from civiclens.plans import neighborhoods as N
from civiclens.plans import posts as P

LAT0, LON0 = CHICAGO.center


def _set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def _plane(lat, lon):
    """Kilometres east and north of the city centre."""
    return (6371.0088 * math.cos(math.radians(LAT0)) * math.radians(lon - LON0), 6371.0088 * math.radians(lat - LAT0))


def test_points_lie_in_the_cell_with_the_nearest_center(spark):
    rng = random.Random(2)
    points = [("chicago", LAT0, LON0)] + [("chicago", LAT0 + rng.uniform(-.05, .05), LON0 + rng.uniform(-.05, .05)) for _ in range(300)]
    indexed = G.hex_indexed(spark.createDataFrame(points, "city string, latitude double, longitude double"))
    lat, lng = hex_center_latlng(F.col("city"), F.col("q"), F.col("r"), G.CENTERS)
    rows = indexed.select("*", lat.alias("lat"), lng.alias("lng")).collect()
    assert "chicago:8:0:0" in {r.hex_id for r in rows if (r.latitude, r.longitude) == (LAT0, LON0)}
    edge = hex_edge_km()
    assert 1.5 * math.sqrt(3) * edge ** 2 == pytest.approx(0.74)
    centers = [(edge * math.sqrt(3) * (q + r / 2), edge * 1.5 * r) for q in range(-20, 21) for r in range(-20, 21)]
    for r in rows:
        x, y = _plane(r.latitude, r.longitude)
        least = min(math.dist((x, y), c) for c in centers)
        assert math.dist((x, y), _plane(r.lat, r.lng)) == pytest.approx(least, abs=1e-6)
    corners = G.hex_cell_boundaries_from(indexed.limit(1)).collect()
    center = _plane(rows[0].lat, rows[0].lng)
    assert sorted(r.vertex for r in corners) == list(range(6))
    assert all(math.dist(center, _plane(c.lat, c.lng)) == pytest.approx(edge) for c in corners)


def test_busiest_cells_and_tiers(spark):
    """Tiers change above, not at, a quarter, half and three quarters of the busiest cell."""
    sizes = [8, 7, 6, 5, 4, 3, 2, 1]
    rows = [("chicago", f"c{i}", i, 0, "Theft" if k % 2 else "Arson") for i, n in enumerate(sizes) for k in range(n)]
    indexed = spark.createDataFrame(rows + [("chicago", "c0", 0, 0, None), ("chicago", None, None, None, "Theft")],
                                    "city string, hex_id string, q int, r int, crime_category string")
    cells = G.hex_cells_from(indexed)
    tiers = ["Very High", "Very High", "High", "High", "Medium", "Medium", "Low", "Low"]
    assert _set(G.hex_hotspots_from(cells, 7), "rank", "hex_id", "crime_count", "top_crime", "tier") == {
        (i + 1, f"c{i}", n, "Arson", tiers[i]) for i, n in enumerate(sizes[:7])}
    assert _set(G.hex_stats_from(cells), "occupied_cells", "max_count", "mean_count") == {(8, 8, 4.5)}


def test_density_surface(spark):
    """Two cells apart, so that the smoothed edges between them overlap."""
    rows = [("chicago", .0025, .0025)] * 4 + [("chicago", .0025, .0125), ("chicago", None, 1.0)]
    grid = smoothed_density(spark.createDataFrame(rows, "city string, latitude double, longitude double"))
    got = {(r.gy, r.gx): (r["count"], r.intensity * 4) for r in grid.collect()}
    side, corner = {-1: 2.0, 0: 4.0, 1: 2.5, 2: 1.0, 3: .5}, {-1: 1.0, 0: 2.0, 1: 1.25, 2: .5, 3: .25}
    assert got == {(y, x): ({0: 4, 2: 1}.get(x, 0) if y == 0 else 0, (corner if y else side)[x])
                   for y in (-1, 0, 1) for x in range(-1, 4)}
    other = grid.where("gx = 0 and gy = 0").withColumn("intensity", F.lit(.25))
    compared = {(r.gy, r.gx): r.gap for r in G.density_comparison_from(grid, other).collect()}
    assert len(compared) == 15 and compared[0, 0] == -.75 and compared[0, 2] == -.25


def test_incidents_and_mentions_of_a_cell(spark):
    far = LAT0 + .1
    unified = spark.createDataFrame([("chicago", LAT0, LON0)] * 3, "city string, latitude double, longitude double")
    mentions = spark.createDataFrame([("chicago", LAT0, LON0, 6.0), ("chicago", far, LON0, 2.0)],
                                     "city string, latitude double, longitude double, engagement_weight double")
    assert _set(G.hex_incident_discussion_from(unified, mentions), "incidents", "mentions", "weighted", "ratio") == {
        (3, 1, 6.0, 1.5), (0, 1, 2.0, 2.0)}


def test_neighborhood_reports(spark):
    located = spark.createDataFrame([("chicago", n, c) for n, c in [
        ("Loop", "Theft"), ("Loop", "Theft"), ("Loop", "Arson"), ("Ash", "Theft"), ("Bay", "Theft"), (None, "Theft")]],
        "city string, neighborhood string, crime_category string")
    assert _set(N.spatial_coverage_from(located), "total", "with_neighborhood", "without_neighborhood", "pct_with") == {(6, 5, 1, 83.33)}
    assert _set(N.top_neighborhoods_from(located, 2), "rank", "neighborhood", "incidents") == {(1, "Loop", 3), (2, "Ash", 1)}
    assert _set(N.neighborhood_category_counts_from(located), "neighborhood", "crime_category", "incidents", "share") == {
        ("Loop", "Theft", 2, .6667), ("Loop", "Arson", 1, .3333), ("Ash", "Theft", 1, 1.0), ("Bay", "Theft", 1, 1.0),
        (None, "Theft", 1, 1.0)}


def test_hotspot_reports(spark):
    rows = [("a", 0, "Theft"), ("b", 0, "Theft"), ("c", 0, "Arson"), ("d", 0, "Arson"), ("e", 0, "Fraud"), ("f", 0, "Wire"),
            ("g", 1, None), ("h", -1, "Theft")]
    labelled = spark.createDataFrame([("chicago", *r) for r in rows], "city string, case_id string, cluster int, crime_category string")
    centers = spark.createDataFrame([("chicago", i, float(i), 0.0) for i in range(3)], H.CENTER_SCHEMA)
    sized = H.hotspot_centers_from(centers, labelled)
    assert _set(H.cluster_profile_from(sized, labelled), "cluster", "size", "center_lat", "top_category") == {
        (0, 6, 0.0, "Arson"), (1, 1, 1.0, "Unknown"), (2, 0, 2.0, "Unknown")}
    assert _set(H.top_categories_per_cluster_from(labelled), "cluster", "rank", "crime_category", "incidents") == {
        (0, 1, "Arson", 2), (0, 2, "Theft", 2), (0, 3, "Fraud", 1)}


def test_density_finds_its_points_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    gazetteer = spark.createDataFrame([("chicago", f"Pier {i}", 41.8 + i / 100, -87.6) for i in range(20)],
                                      "city string, name string, latitude double, longitude double")
    said = gazetteer.select("city", F.lit("f").alias("source_file"), F.lit(1).alias("file_pos"),
                            F.udf(counted, "string").asNondeterministic()("name").alias("said"),
                            F.lit("Theft").alias("crime_category"), F.lit(0.0).alias("sentiment_compound"),
                            F.lit(1.0).alias("engagement_weight"))
    assert smoothed_density(P.geocode_from(add_places(said, "said", gazetteer), gazetteer)).count() > 20
    assert read.value == 20
