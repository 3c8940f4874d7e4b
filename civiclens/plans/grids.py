"""Grid jobs: hexagonal hotspot cells and smoothed square-grid heat maps.

Binning is a per-row expression; every report then aggregates per cell, so the
incident table is shuffled at most once, on the cell key, after map-side partial
aggregation. Cell tables are bounded by a city's extent, not by the number of
incidents, which keeps every later step (ranking, smoothing, joins) small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.config import CITIES
from civiclens.functions.columns import round_half_even
from civiclens.operators.hexgrid import hex_center_latlng, hex_corners, smoothed_density, with_hex_cell
from civiclens.operators.relational import mode_by_group, top_k
from civiclens.plans import incidents as I
from civiclens.plans import posts as P
from civiclens.session import materialize, use_utc
from civiclens.sources.sinks import publish
from civiclens.sources.tables import Tables

CENTERS = {name: spec.center for name, spec in CITIES.items()}
TOP_CELLS = 500


def hex_indexed(unified: DataFrame) -> DataFrame:
    """Unified incidents with their hex cell (``q``, ``r``, ``hex_id``)."""
    return with_hex_cell(unified, CENTERS)


def hex_cells_from(indexed: DataFrame) -> DataFrame:
    """Every occupied cell: incidents with a category, most frequent category, centre."""
    rows = indexed.where(F.col("hex_id").isNotNull() & F.col("crime_category").isNotNull())
    counts = rows.groupBy("city", "hex_id", "q", "r").agg(F.count(F.lit(1)).alias("crime_count"))
    top = mode_by_group(rows, ["city", "hex_id"], "crime_category", "top_crime")
    lat, lng = hex_center_latlng(F.col("city"), F.col("q"), F.col("r"), CENTERS)
    return (counts.join(top, ["city", "hex_id"], "left")
            .select("city", "hex_id", "q", "r", "crime_count", "top_crime",
                    lat.alias("hex_lat"), lng.alias("hex_lng")))


def hex_hotspots_from(cells: DataFrame, k: int = TOP_CELLS) -> DataFrame:
    ranked = top_k(cells, ["city"], [F.desc("crime_count"), F.asc("hex_id")], k)
    city_max = cells.groupBy("city").agg(F.max("crime_count").alias("_max"))
    frac = F.col("crime_count") / F.col("_max")
    tier = (F.when(frac > 0.75, "Very High").when(frac > 0.50, "High")
            .when(frac > 0.25, "Medium").otherwise("Low"))
    return (ranked.join(F.broadcast(city_max), "city")
            .select("city", "hex_id", "q", "r", "crime_count", "top_crime", "hex_lat", "hex_lng",
                    "rank", tier.alias("tier")))


def hex_stats_from(cells: DataFrame) -> DataFrame:
    return cells.groupBy("city").agg(
        F.count(F.lit(1)).alias("occupied_cells"),
        F.max("crime_count").alias("max_count"),
        round_half_even(F.avg("crime_count"), 4).alias("mean_count"))


def hex_cell_boundaries_from(hotspots: DataFrame) -> DataFrame:
    return hex_corners(hotspots.select("city", "hex_id", "q", "r"), CENTERS).select(
        "city", "hex_id", F.col("vertex").cast("int").alias("vertex"), "lat", "lng")


def hex_incident_discussion_from(unified: DataFrame, mentions: DataFrame) -> DataFrame:
    inc = (hex_indexed(unified).where(F.col("hex_id").isNotNull())
           .groupBy("city", "hex_id").agg(F.count(F.lit(1)).alias("incidents")))
    men = (with_hex_cell(mentions, CENTERS).where(F.col("hex_id").isNotNull())
           .groupBy("city", "hex_id")
           .agg(F.count(F.lit(1)).alias("mentions"), F.sum("engagement_weight").alias("weighted")))
    joined = inc.join(men, ["city", "hex_id"], "full_outer")
    incidents = F.coalesce("incidents", F.lit(0)).cast("bigint")
    weighted = F.coalesce("weighted", F.lit(0.0)).cast("double")
    return joined.select("city", "hex_id", incidents.alias("incidents"),
                         F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
                         weighted.alias("weighted"),
                         round_half_even(weighted / (incidents + 1), 4).alias("ratio"))


def density_comparison_from(incident_grid: DataFrame, discussion_grid: DataFrame) -> DataFrame:
    a = incident_grid.select("city", "gy", "gx", F.col("intensity").alias("incident_intensity"))
    b = discussion_grid.select("city", "gy", "gx", F.col("intensity").alias("discussion_intensity"))
    j = a.join(b, ["city", "gy", "gx"], "full_outer")
    inc = F.coalesce("incident_intensity", F.lit(0.0))
    dis = F.coalesce("discussion_intensity", F.lit(0.0))
    return j.select("city", "gy", "gx", inc.alias("incident_intensity"),
                    dis.alias("discussion_intensity"), (dis - inc).alias("gap"))


# --------------------------------------------------------------------------- jobs

class HexRun:
    """Writes the hex-indexed incidents and the table of all occupied cells once."""

    def __init__(self, tables: Tables):
        use_utc(tables.spark)
        self.tables = tables
        self._cells: DataFrame | None = None

    def cells(self) -> DataFrame:
        if self._cells is None:
            indexed = publish(self.tables, "hex_incidents", hex_indexed(I.unified_from(self.tables)))
            self._cells = materialize(hex_cells_from(indexed), "hex_cells")
        return self._cells

    def hotspots(self) -> DataFrame:
        return publish(self.tables, "hex_hotspots", hex_hotspots_from(self.cells()))


def hex_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 busiest hex cells per city with rank and density tier."""
    return HexRun(Tables(spark, base_dir)).hotspots()


def hex_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return hex_stats_from(HexRun(Tables(spark, base_dir)).cells())


def hex_cell_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return hex_cell_boundaries_from(HexRun(Tables(spark, base_dir)).hotspots())


def hex_incident_discussion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    use_utc(spark)
    mentions = P.geocode_from(P.enriched_from(t), t.place_gazetteer)
    return hex_incident_discussion_from(I.unified_from(t), mentions)


def incident_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed incident heat map on 0.005-degree cells, scaled to 1 per city."""
    return smoothed_density(I.unified_from(Tables(spark, base_dir)))


def discussion_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed heat map of place-located forum mentions on the same cells."""
    t = Tables(spark, base_dir)
    use_utc(spark)
    return smoothed_density(P.geocode_from(P.enriched_from(t), t.place_gazetteer))


def density_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return density_comparison_from(incident_density_grid(spark, base_dir),
                                   discussion_density_grid(spark, base_dir))
