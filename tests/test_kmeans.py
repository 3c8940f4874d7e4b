"""Sampling and nearest-centre labelling checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclens.operators.kmeans import axis_stats, capped_sample, fit_kmeans, nearest_center


def test_capped_sample_sizes_and_uniqueness(spark):
    rows = [("big", f"b{i}", float(i)) for i in range(5000)] + \
           [("small", f"s{i}", float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, key string, v double")
    out = capped_sample(df, "g", "key", 300, seed=11).collect()
    per = {}
    for r in out:
        per.setdefault(r.g, []).append(r.key)
    assert len(per["big"]) == 300 and len(set(per["big"])) == 300
    assert sorted(per["small"]) == sorted(f"s{i}" for i in range(40))
    again = {r.key for r in capped_sample(df, "g", "key", 300, seed=11).collect()}
    assert again == {r.key for r in out}


def test_nearest_center_matches_numpy_style_loop(spark):
    rng = random.Random(3)
    centers = [(0.0, 0.0), (1.0, 1.0), (-2.0, 0.5)]
    pts = [(i, rng.uniform(-3, 2), rng.uniform(-1, 2)) for i in range(300)] + [(999, None, 0.0)]
    df = spark.createDataFrame(pts, "i int, x double, y double")
    got = {r.i: r.c for r in df.select("i", nearest_center([F.col("x"), F.col("y")], centers)
                                       .alias("c")).collect()}
    for i, x, y in pts:
        if x is None:
            assert got[i] == -1
            continue
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centers]
        assert got[i] == d.index(min(d))


def test_axis_stats_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, x double")
    got = {r.g: (r.x_mean, r.x_sd) for r in axis_stats(df, "g", ["x"]).collect()}
    assert got == {"a": (2.0, 1.0), "b": (5.0, 1.0)}


def test_fits_find_planted_clusters_of_every_group(spark):
    rng = np.random.default_rng(8)
    planted = {"a": [(0, 0), (9, 0), (0, 9), (9, 9), (5, 5)], "b": [(-3, 1), (4, 4)]}
    rows = [(g, float(x), float(y)) for g, centers in planted.items() for c in centers
            for x, y in rng.normal(c, 0.3, (400, 2))] + [("a", None, 1.0), ("other", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    fits = fit_kmeans(df, "g", ["x", "y"], {"a": 5, "b": 2, "absent": 3})
    assert set(fits) == {"a", "b"}
    for g, centers in planted.items():
        assert np.abs(np.array(sorted(map(tuple, fits[g][0].round()))) - sorted(centers)).max() == 0
        points = np.array([r[1:] for r in rows if r[0] == g and r[1] is not None])
        apart = np.square(points[:, None] - fits[g][0]).sum(axis=2).min(axis=1).sum()
        assert fits[g][1] == pytest.approx(apart)


def test_fewer_distinct_points_than_centers(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0)] * 9 + [("a", 2.0, 2.0)], "g string, x double, y double")
    centers, apart = fit_kmeans(df, "g", ["x", "y"], {"a": 4})["a"]
    assert sorted(map(tuple, centers)) == [(1.0, 1.0), (2.0, 2.0)] and apart == 0
