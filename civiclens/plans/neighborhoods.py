"""Neighborhood jobs: the polygon layer, locating incidents and mentions, and
per-neighborhood reports.

Locating is a broadcast lookup of a small cell index followed by an exact in-row
containment test (see ``civiclens.operators.geometry``), so it adds no shuffle to
the incident table. The located table is written once under the shared checkpoint
folder and the reports read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.functions.columns import round_half_even, share
from civiclens.operators.geometry import locate_points, match_points, shape_layer
from civiclens.operators.relational import top_k
from civiclens.plans import incidents as I
from civiclens.plans import posts as P
from civiclens.session import use_utc
from civiclens.sources.sinks import publish
from civiclens.sources.tables import Tables

LAYER_COLUMNS = ("shape_id", "city", "name", "large_name", "n_parts", "n_holes", "n_vertices",
                 "min_lat", "max_lat", "min_lon", "max_lon", "valid")


def layer_from(tables: Tables) -> DataFrame:
    return shape_layer(tables.neighborhood_shapes)


def located_from(tables: Tables) -> DataFrame:
    """Every unified incident with the shape it falls in (lowest shape_id wins)."""
    return locate_points(I.unified_from(tables), layer_from(tables))


def spatial_coverage_from(located: DataFrame) -> DataFrame:
    agg = located.groupBy("city").agg(
        F.count(F.lit(1)).alias("total"),
        F.count("neighborhood").alias("with_neighborhood"))
    return agg.select(
        "city", "total", "with_neighborhood",
        (F.col("total") - F.col("with_neighborhood")).alias("without_neighborhood"),
        round_half_even(F.try_divide(F.col("with_neighborhood") * 100.0, F.col("total")), 2)
        .alias("pct_with"))


def top_neighborhoods_from(located: DataFrame, k: int = 10) -> DataFrame:
    counts = (located.where(F.col("neighborhood").isNotNull())
              .groupBy("city", "neighborhood").agg(F.count(F.lit(1)).alias("incidents")))
    return top_k(counts, ["city"], [F.desc("incidents"), F.asc("neighborhood")], k).select(
        "city", "rank", "neighborhood", "incidents")


def neighborhood_category_counts_from(located: DataFrame) -> DataFrame:
    counts = located.groupBy("city", "neighborhood", "crime_category").agg(
        F.count(F.lit(1)).alias("incidents"))
    # ``counts`` holds one row per neighborhood and category, so the window is small;
    # the null neighborhood (outside every shape) forms its own partition.
    total = F.sum("incidents").over(Window.partitionBy("city", "neighborhood"))
    return counts.select("city", "neighborhood", "crime_category", "incidents",
                         share(F.col("incidents"), total).alias("share"))


def neighborhood_perception_from(located: DataFrame, mentions: DataFrame,
                                 layer: DataFrame) -> DataFrame:
    inc = (located.where(F.col("neighborhood").isNotNull())
           .groupBy("city", "neighborhood").agg(F.count(F.lit(1)).alias("incidents")))
    placed = locate_points(mentions, layer)
    men = (placed.where(F.col("neighborhood").isNotNull())
           .groupBy("city", "neighborhood")
           .agg(F.count(F.lit(1)).alias("mentions"),
                F.sum("engagement_weight").alias("weighted"),
                round_half_even(F.avg("sentiment_compound"), 4).alias("mean_sentiment")))
    joined = inc.join(men, ["city", "neighborhood"], "full_outer")
    incidents = F.coalesce("incidents", F.lit(0)).cast("bigint")
    weighted = F.coalesce("weighted", F.lit(0.0)).cast("double")
    return joined.select(
        "city", "neighborhood", incidents.alias("incidents"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        weighted.alias("weighted"), "mean_sentiment",
        round_half_even(weighted / (incidents + 1), 4).alias("perception_ratio"))


# --------------------------------------------------------------------------- jobs

class LocatedRun:
    """Writes the located incident table once and serves the reports over it."""

    def __init__(self, tables: Tables):
        use_utc(tables.spark)
        self.tables = tables
        self._located: DataFrame | None = None

    def located(self) -> DataFrame:
        if self._located is None:
            self._located = publish(self.tables, "located_incidents", located_from(self.tables))
        return self._located


def publish_located(tables: Tables) -> DataFrame:
    """Writes ``located_incidents`` with all clean columns and ``locate_incidents`` without most."""
    located = LocatedRun(tables).located()
    return publish(tables, "locate_incidents", located.select(
        "city", "case_id", "latitude", "longitude", "shape_id", "neighborhood", "large_neighborhood"))


def neighborhood_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per input shape with ring structure, extent and a validity flag."""
    return layer_from(Tables(spark, base_dir)).select(*LAYER_COLUMNS)


def locate_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every clean incident with its neighborhood; returns the key columns."""
    return publish_located(Tables(spark, base_dir))


def incident_polygon_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per incident and containing shape; one null row for no match."""
    t = Tables(spark, base_dir)
    use_utc(spark)
    m = match_points(I.unified_from(t).select("city", "case_id", "latitude", "longitude"),
                     layer_from(t))
    return m.select("city", "case_id", F.size("matches").cast("int").alias("match_count"),
                    F.explode_outer("matches").alias("m")).select(
        "city", "case_id", F.col("m.shape_id").alias("shape_id"), F.col("m.name").alias("name"),
        "match_count")


def spatial_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial_coverage_from(LocatedRun(Tables(spark, base_dir)).located())


def top_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_neighborhoods_from(LocatedRun(Tables(spark, base_dir)).located())


def neighborhood_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighborhood_category_counts_from(LocatedRun(Tables(spark, base_dir)).located())


def neighborhood_perception(spark: SparkSession, base_dir: str) -> DataFrame:
    run = LocatedRun(Tables(spark, base_dir))
    t = run.tables
    mentions = P.geocode_from(P.enriched_from(t), t.place_gazetteer)
    return neighborhood_perception_from(run.located(), mentions, layer_from(t))
