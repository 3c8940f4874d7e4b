"""Raw tables from delivered files: police CSV exports, forum dumps in JSON, neighborhood layers.

The files lie in ``raw_files`` as whole texts. Each is taken apart by built-in functions in the task
that reads it, and its records are rows from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators.delimited import read_delimited
from civiclens.operators.geometry import parse_geometry
from civiclens.operators.json_records import read_json_records
from civiclens.sources.tables import read_table

# Header names of the two cities' exports.
INCIDENT_COLUMNS = {
    "case_number": ["Case Number", "Report Number"],
    "occurred_at": ["Date", "Offense Date"],
    "block": ["Block", "Block Address"],
    "label": ["Primary Type", "NIBRS Offense Code Description"],
    "description": ["Description"],
    "precinct": ["Precinct"],
    "latitude": ["Latitude"],
    "longitude": ["Longitude"],
}
AREA_COLUMNS = {"name": ["PRI_NEIGH"], "secondary_name": ["SEC_NEIGH"], "geometry": ["the_geom"]}
POST_FIELDS = ("id", "subreddit", "title", "selftext", "body", "score", "num_comments", "created_utc",
               "author", "permalink", "link_id", "parent_id")


def _files(raw_files: DataFrame, feed: str) -> DataFrame:
    return raw_files.where(F.col("feed") == feed).select(F.col("path").alias("source_file"), "city", "content")


def incidents_from_files(raw_files: DataFrame) -> DataFrame:
    """Every record of the police exports, as text in the columns of ``INCIDENT_COLUMNS``."""
    records = read_delimited(_files(raw_files, "incidents"), "content", INCIDENT_COLUMNS)
    return records.select("source_file", "record_no", "city", *INCIDENT_COLUMNS)


def posts_from_files(raw_files: DataFrame) -> DataFrame:
    """Every record of the forum dumps, shaped like the ``forum_records`` table.

    ``file_pos`` counts a file's records from 0; what doesn't parse as JSON is not counted.
    """
    files = _files(raw_files, "posts").withColumnRenamed("city", "dump_city")
    records = read_json_records(files, "content", POST_FIELDS)
    return records.select("id", "source_file", F.col("record_no").alias("file_pos"), "dump_city",
                          *POST_FIELDS[1:])


def post_file_counts_from(raw_files: DataFrame, posts: DataFrame) -> DataFrame:
    """How many records each dump file gave, 0 for files without any."""
    found = posts.groupBy("source_file").agg(F.count("*").alias("records"))
    return (_files(raw_files, "posts").select("source_file", "city").join(found, "source_file", "left")
            .na.fill(0, ["records"]))


def areas_from_files(raw_files: DataFrame) -> DataFrame:
    """Every outline point of the neighborhood layers; an area that doesn't parse has none.

    Files ending in ``.csv`` hold WKT, those ending in ``.geojson`` one feature collection. ``part``
    counts an area's polygons, ``ring`` a polygon's outline (0) and holes, all from 0.
    """
    files = _files(raw_files, "areas")
    wkt = read_delimited(files.where(F.col("source_file").endswith(".csv")), "content", AREA_COLUMNS)
    features = F.from_json("content", "features array<string>")["features"]
    geojson = (files.where(F.col("source_file").endswith(".geojson"))
               .select("source_file", "city", F.posexplode(features).alias("record_no", "_feature"))
               .withColumn("_area", F.from_json(
                   "_feature", "properties struct<S_HOOD: string, L_HOOD: string>, geometry string")))
    none = F.lit(None).cast("string")
    shape = ["source_file", F.col("record_no").cast("int").alias("area_no"), "city"]
    areas = (wkt.select(*shape, "name", "secondary_name", none.alias("large_name"),
                        F.lit("wkt").alias("format"), "geometry")
             .union(geojson.select(*shape, "_area.properties.S_HOOD", none, "_area.properties.L_HOOD",
                                   F.lit("geojson"), "_area.geometry")))
    names = ["city", "name", "secondary_name", "large_name"]
    parts = areas.select("source_file", "area_no", *names, F.posexplode(
        parse_geometry(F.col("format"), F.col("geometry"))).alias("part", "_rings"))
    rings = parts.select("source_file", "area_no", "part", *names, F.posexplode("_rings").alias("ring", "_points"))
    points = rings.select("source_file", "area_no", "part", "ring", *names,
                          F.posexplode("_points").alias("point", "_at"))
    return points.select("source_file", "area_no", "part", "ring", "point", *names,
                         F.get("_at", F.lit(0)).alias("longitude"), F.get("_at", F.lit(1)).alias("latitude"))


# --------------------------------------------------------------------------- jobs

def import_incident_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cities' police exports as one raw table."""
    return incidents_from_files(read_table(spark, base_dir, "raw_files"))


def import_post_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forum dump files as one record table."""
    return posts_from_files(read_table(spark, base_dir, "raw_files"))


def post_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records found in each forum dump file, to spot cut and foreign files."""
    files = read_table(spark, base_dir, "raw_files")
    return post_file_counts_from(files, posts_from_files(files))


def import_area_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neighborhood layers as one table of outline points."""
    return areas_from_files(read_table(spark, base_dir, "raw_files"))
