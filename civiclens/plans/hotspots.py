"""Hotspot jobs: k-means clusters of incident locations per city.

The fit runs on a capped random sample per city (at most 200,000 points), scaled by
that sample's per-axis mean and deviation; the resulting handful of centres is then
applied to every clean incident as a column expression, so labelling the full table
is a single map-only pass. Clusters are numbered by centre latitude, then longitude,
which makes the numbering independent of the fit's internal order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.config import CITIES
from civiclens.operators.kmeans import axis_stats, capped_sample, fit_kmeans, nearest_center, standardize
from civiclens.operators.relational import mode_by_group, top_k
from civiclens.plans import incidents as I
from civiclens.session import discard, is_materialized, materialize, use_utc
from civiclens.sources.sinks import publish
from civiclens.sources.tables import Tables

FIT_CAP = 200_000
SEED = 42
STARTS = 10
MAX_ITER = 300
AXES = ("latitude", "longitude")

CENTER_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
])


def located(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def fit_sample_from(unified: DataFrame, n: int = FIT_CAP, seed: int = SEED) -> DataFrame:
    pts = located(unified).select("city", "case_id", "latitude", "longitude")
    return capped_sample(pts, "city", "case_id", n, seed)


def standardized_from(unified: DataFrame) -> DataFrame:
    """z-scores against the mean and deviation of all clean incidents of the city."""
    pts = unified.select("city", "case_id", "latitude", "longitude")
    stats = axis_stats(located(pts), "city", AXES)
    z = standardize(pts, stats, "city", AXES)
    return z.select("city", "case_id", F.col("z_latitude").alias("z_lat"),
                    F.col("z_longitude").alias("z_lon"))


class HotspotRun:
    """One clustering run: the sample, the per-city models and the labelled table."""

    def __init__(self, tables: Tables, seed: int = SEED, starts: int = STARTS, cap: int = FIT_CAP):
        use_utc(tables.spark)
        self.spark, self.tables = tables.spark, tables
        self.seed, self.starts, self.cap = seed, starts, cap
        self._unified: DataFrame | None = None
        self._sample: DataFrame | None = None
        self._models: dict | None = None
        self._clustered: DataFrame | None = None

    def unified(self) -> DataFrame:
        if self._unified is None:
            unified = I.unified_from(self.tables)
            self._unified = unified if is_materialized(unified) else materialize(unified, "hotspot_incidents")
        return self._unified

    def sample(self) -> DataFrame:
        if self._sample is None:
            self._sample = materialize(fit_sample_from(self.unified(), self.cap, self.seed),
                                       "fit_sample")
        return self._sample

    def models(self) -> dict:
        """city -> (stats row, centres as (z_lat, z_lon, lat, lon) ordered by place); the stats are the
        fit sample's."""
        if self._models is None:
            sample = self.sample()
            stats = {r["city"]: r for r in axis_stats(sample, "city", AXES).collect()}
            scaled = materialize(standardize(sample, axis_stats(sample, "city", AXES), "city", AXES), "fit_points")
            fits = fit_kmeans(scaled, "city", ["z_latitude", "z_longitude"],
                              {city: spec.hotspots for city, spec in CITIES.items()},
                              self.seed, self.starts, MAX_ITER)
            discard(scaled)
            self._models = {}
            for city, (centers, _) in fits.items():
                lat, lon = ([stats[city][f"{a}_{x}"] for x in ("sd", "mean")] for a in AXES)
                placed = [(float(x), float(y), float(x * lat[0] + lat[1]), float(y * lon[0] + lon[1]))
                          for x, y in centers]
                self._models[city] = stats[city], sorted(placed, key=lambda c: c[2:])
        return self._models

    def centers(self) -> DataFrame:
        rows = [(city, i, float(c[2]), float(c[3]))
                for city, (_, centres) in self.models().items() for i, c in enumerate(centres)]
        return self.spark.createDataFrame(rows, CENTER_SCHEMA)

    def clustered(self) -> DataFrame:
        if self._clustered is None:
            models = self.models()
            u = self.unified()
            label = F.lit(-1)
            expr = None
            for city, (st, centres) in models.items():
                zlat = (F.col("latitude") - F.lit(st["latitude_mean"])) / F.lit(st["latitude_sd"])
                zlon = (F.col("longitude") - F.lit(st["longitude_mean"])) / F.lit(st["longitude_sd"])
                lab = nearest_center([zlat, zlon], [(c[0], c[1]) for c in centres])
                expr = (F.when(F.col("city") == city, lab) if expr is None
                        else expr.when(F.col("city") == city, lab))
            label = label if expr is None else expr.otherwise(F.lit(-1))
            self._clustered = publish(self.tables, "cluster_hotspots", u.select(
                "city", "case_id", label.cast("int").alias("cluster")))
        return self._clustered

    def labelled(self) -> DataFrame:
        """Unified incidents with their cluster."""
        return self.unified().join(self.clustered(), ["city", "case_id"])


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    return (clustered.where(F.col("cluster") >= 0).groupBy("city", "cluster")
            .agg(F.count(F.lit(1)).alias("size")))


def hotspot_centers_from(centers: DataFrame, clustered: DataFrame) -> DataFrame:
    # the centre table holds k rows per city
    return (F.broadcast(centers).join(cluster_sizes(clustered), ["city", "cluster"], "left")
            .select("city", "cluster", "center_lat", "center_lon",
                    F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def cluster_profile_from(centers_with_size: DataFrame, labelled: DataFrame) -> DataFrame:
    top = mode_by_group(labelled.where(F.col("cluster") >= 0), ["city", "cluster"],
                        "crime_category", "top_category")
    return (centers_with_size.join(top, ["city", "cluster"], "left")
            .select("city", "cluster", "size", "center_lat", "center_lon",
                    F.coalesce("top_category", F.lit("Unknown")).alias("top_category")))


def top_categories_per_cluster_from(labelled: DataFrame, k: int = 3) -> DataFrame:
    counts = (labelled.where((F.col("cluster") >= 0) & F.col("crime_category").isNotNull())
              .groupBy("city", "cluster", "crime_category")
              .agg(F.count(F.lit(1)).alias("incidents")))
    ranked = top_k(counts, ["city", "cluster"], [F.desc("incidents"), F.asc("crime_category")], k)
    return ranked.select("city", "cluster", "rank", "crime_category", "incidents")


# --------------------------------------------------------------------------- jobs

def incident_fit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 200,000 clean incidents per city, reproducible with seed 42."""
    return HotspotRun(Tables(spark, base_dir)).sample()


def standardized_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return standardized_from(I.unified_from(Tables(spark, base_dir)))


def cluster_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean incident with its k-means hotspot (-1 without coordinates)."""
    return HotspotRun(Tables(spark, base_dir)).clustered()


def hotspot_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    run = HotspotRun(Tables(spark, base_dir))
    return hotspot_centers_from(run.centers(), run.clustered())


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    run = HotspotRun(Tables(spark, base_dir))
    return cluster_profile_from(hotspot_centers_from(run.centers(), run.clustered()), run.labelled())


def top_categories_per_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_categories_per_cluster_from(HotspotRun(Tables(spark, base_dir)).labelled())
