"""Sampling, standardizing and k-means labelling of points, per group.

* ``capped_sample``: exactly ``min(n, rows)`` rows per group without replacement. Rows
  are ranked by a seeded hash of their key, which is a uniform random permutation that
  the same seed reproduces. A Bernoulli pre-filter on the same hash keeps only about
  ``n`` candidates per group, so the final per-group window never sees more than a
  bounded number of rows however large the group is.
* ``axis_stats`` / ``standardize``: per-group mean and population deviation of each
  axis (one partially aggregated group-by), applied with a broadcast join of one row
  per group.
* ``fit_kmeans``: Lloyd's k-means, the best of several seeded starts; all starts of all groups advance in
  one aggregation a round.
* ``nearest_center``: labels rows with the nearest of a handful of centres as one
  column expression, so labelling the full table is a map-only pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.operators.relational import top_k

POINTS_PER_TASK = 25_000
START_POINTS = 2_000
TWO_POW_64 = float(2 ** 64)
TWO_POW_63 = float(2 ** 63)


def uniform_hash(seed: int, *cols: str) -> Column:
    """A value in [0, 1) derived from a seeded 64-bit hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).cast("double")
    return (h + F.lit(TWO_POW_63)) / F.lit(TWO_POW_64)


def capped_sample(df: DataFrame, group: str, key: str, n: int, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows of each ``group``; ``key`` must be unique within a group."""
    with_u = df.withColumn("_u", uniform_hash(seed, group, key))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    # keep probability with a margin of six standard deviations above n
    target = n + 6.0 * math.sqrt(n) + 64.0
    keep = sizes.withColumn("_p", F.least(F.lit(1.0), F.lit(target) / F.col("_rows")))
    # one row per group: a broadcast of a side bounded by the number of groups
    cand = with_u.join(F.broadcast(keep), group).where(F.col("_u") < F.col("_p"))
    # exactness: a group whose candidates fall short of min(n, rows) takes every row
    got = cand.groupBy(group).agg(F.count(F.lit(1)).alias("_got"))
    short = (keep.join(got, group, "left")
             .where(F.coalesce("_got", F.lit(0)) < F.least(F.lit(n), F.col("_rows")))
             .select(group))
    refill = with_u.join(F.broadcast(short), group, "left_semi")
    cand = cand.join(F.broadcast(short), group, "left_anti").drop("_rows", "_p") \
        .unionByName(refill)
    picked = top_k(cand, [group], [F.asc("_u"), F.asc(key)], n, rank_col="_rank")
    return picked.drop("_u", "_rank")


def axis_stats(df: DataFrame, group: str, axes: Sequence[str]) -> DataFrame:
    """Per group: ``<axis>_mean`` and ``<axis>_sd`` (population; 1 where it is 0)."""
    aggs = []
    for a in axes:
        aggs.append(F.avg(a).alias(f"{a}_mean"))
        aggs.append(F.stddev_pop(a).alias(f"{a}_sdraw"))
    stats = df.groupBy(group).agg(*aggs)
    for a in axes:
        sd = F.col(f"{a}_sdraw")
        stats = stats.withColumn(f"{a}_sd", F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd))
    return stats.drop(*[f"{a}_sdraw" for a in axes])


def standardize(df: DataFrame, stats: DataFrame, group: str, axes: Sequence[str],
                prefix: str = "z_") -> DataFrame:
    """Adds ``z_<axis>`` = (value - mean) / sd using ``stats`` of the row's group."""
    # the stats side has one row per group
    j = df.join(F.broadcast(stats), group, "left")
    for a in axes:
        j = j.withColumn(f"{prefix}{a}", (F.col(a) - F.col(f"{a}_mean")) / F.col(f"{a}_sd"))
    return j.drop(*[f"{a}_{s}" for a in axes for s in ("mean", "sd")])


def _first_centers(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each next centre is a point drawn by its squared distance to the nearest so far."""
    centers = points[[rng.integers(len(points))]]
    while len(centers) < k:
        apart = np.square(points[:, None] - centers).sum(axis=2).min(axis=1)
        if not apart.any():  # fewer distinct points than centres
            return centers
        centers = np.vstack([centers, points[rng.choice(len(points), p=apart / apart.sum())]])
    return centers


def _settle(points: np.ndarray, centers: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Let the centres settle on a few points, so that fewer rounds over all of them remain."""
    for _ in range(max_iter):
        nearest = np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)
        moved = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c
                          for i, c in enumerate(centers)])
        if np.array_equal(moved, centers):
            break
        centers = moved
    return centers


def _round(points: DataFrame, group: str, features: Sequence[str],
           centers: dict[tuple[str, int], np.ndarray]) -> dict[tuple[str, int], np.ndarray]:
    """Per fit a row for each centre: its points, their squared distances and the sum of each feature.

    Tasks add up their own points for every fit, so one small aggregation advances all fits.
    """
    width = 2 + len(features)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {fit: np.zeros((len(c), width)) for fit, c in centers.items()}
        for batch in batches:
            names = batch.column(group).to_numpy(zero_copy_only=False)
            rows = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            of_group = {name: rows[names == name] for name in {fit[0] for fit in centers}}
            for (name, start), at in centers.items():
                own = of_group[name]
                apart = np.square(own[:, None] - at).sum(axis=2)
                nearest = apart.argmin(axis=1)
                values = [np.ones(len(own)), apart.min(axis=1), *own.T]
                totals[name, start] += np.column_stack(
                    [np.bincount(nearest, v, minlength=len(at)) for v in values])
        for (name, start), total in totals.items():
            yield pa.RecordBatch.from_pydict({"fit": [f"{start} {name}"] * len(total), "center": range(len(total)),
                                              **{f"v{i}": v for i, v in enumerate(total.T)}})

    columns = [f"v{i}" for i in range(width)]
    sums = (points.mapInArrow(add_up, "fit string, center long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("fit", "center").agg(*[F.sum(c).alias(c) for c in columns]).collect())
    found: dict[tuple[str, int], list] = {}
    for row in sorted(sums, key=lambda r: r["center"]):
        start, name = row["fit"].split(" ", 1)
        found.setdefault((name, int(start)), []).append(row[2:])
    return {fit: np.array(rows) for fit, rows in found.items()}


def fit_kmeans(points: DataFrame, group: str, features: Sequence[str], k: Mapping[str, int], seed: int = 42,
               starts: int = 10, max_iter: int = 300, gain: float = 1e-4) -> dict[str, tuple[np.ndarray, float]]:
    """For each group in ``k``: the centres of the best of ``starts`` fits and their squared distances' sum.

    All fits of all groups advance together, one aggregation over ``points`` a round, until a round
    lowers a fit's sum by less than the share ``gain``. Starts settle on up to 2,000 points per
    group first. Rows with a null feature take no part; groups without points are left out. ``points`` should
    be materialized by the caller.
    """
    known = points.select(group, *features).where(F.col(group).isin(*k)).dropna()
    drawn = top_k(known.withColumn("_u", uniform_hash(seed, *features)), [group], [F.asc("_u")], START_POINTS).toPandas()
    centers = {}
    for name, rows in drawn.groupby(group):
        rows = rows.sort_values(["_u", *features])[list(features)].to_numpy()
        for start in range(starts):
            first = _first_centers(rows, k[name], np.random.default_rng([seed, start]))
            centers[name, start] = _settle(rows, first)
    known = known.repartition(max(1, -(-known.count() // POINTS_PER_TASK))).cache()
    best: dict[str, tuple[np.ndarray, float]] = {}
    reached = dict.fromkeys(centers, np.inf)
    for _ in range(max_iter):
        if not centers:
            break
        moving = {}
        for (name, start), sums in _round(known, group, features, centers).items():
            at, (size, apart), total = centers[name, start], sums[:, :2].T, sums[:, 2:]
            moved = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], at)
            if name not in best or apart.sum() < best[name][1]:
                best[name] = at, float(apart.sum())
            if apart.sum() < reached[name, start] * (1 - gain):
                moving[name, start], reached[name, start] = moved, apart.sum()
        centers = moving
    known.unpersist()
    return best


def nearest_center(coords: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean; ties to the lower index), or -1
    when a coordinate is null."""
    if not centers:
        return F.lit(-1)
    cands = []
    for i, c in enumerate(centers):
        d = None
        for x, cx in zip(coords, c):
            term = (x - F.lit(float(cx))) * (x - F.lit(float(cx)))
            d = term if d is None else d + term
        cands.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    any_null = None
    for x in coords:
        any_null = x.isNull() if any_null is None else (any_null | x.isNull())
    return F.when(any_null, F.lit(-1)).otherwise(F.array_min(F.array(*cands))["i"])
