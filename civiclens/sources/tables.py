"""Declared schemas of the input tables and a loader for a folder of Parquet tables.

Every raw feed column is text, exactly as exported; parsing happens in the cleaning
jobs. Declaring the schema keeps reads stable and lets the scan prune columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "chicago_incidents": T.StructType(
        [T.StructField("row_id", T.LongType()), T.StructField("source_file", T.StringType())]
        + _text("case_number", "occurred_at", "block", "iucr", "primary_type", "description",
                "location_description", "arrest", "domestic", "beat", "district", "ward",
                "community_area", "fbi_code", "latitude", "longitude")
    ),
    "seattle_incidents": T.StructType(
        [T.StructField("row_id", T.LongType()), T.StructField("source_file", T.StringType())]
        + _text("report_number", "offense_date", "nibrs_group_ab", "nibrs_offense_code",
                "nibrs_offense_code_description", "block_address", "neighborhood", "beat",
                "precinct", "sector", "latitude", "longitude", "shooting_type_group")
    ),
    "forum_records": T.StructType(
        _text("id", "source_file")
        + [T.StructField("file_pos", T.LongType())]
        + _text("dump_city", "subreddit", "title", "selftext", "body", "score", "num_comments",
                "created_utc", "author", "permalink", "link_id", "parent_id")
    ),
    "forum_replies": T.StructType(
        _text("source_file") + [T.StructField("file_pos", T.LongType())] + _text("text")
    ),
    "raw_files": T.StructType(_text("path", "city", "feed", "content")),
    "neighborhood_shapes": T.StructType(
        [T.StructField("shape_id", T.LongType())]
        + _text("city", "name", "secondary_name", "large_name", "geom_format", "geometry")
    ),
    "place_gazetteer": T.StructType(
        _text("city", "name")
        + [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
    ),
    "offense_taxonomy": T.StructType(_text("label", "category")),
    "keyword_rules": T.StructType(
        [T.StructField("priority", T.IntegerType())] + _text("keyword", "category")
    ),
    "search_terms": T.StructType(
        [T.StructField("term_order", T.IntegerType()), T.StructField("term", T.StringType())]
    ),
    "forum_communities": T.StructType(
        _text("subreddit", "city")
        + [T.StructField("allowed", T.BooleanType()), T.StructField("searched", T.BooleanType())]
    ),
    "sentiment_lexicon": T.StructType(
        [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
    ),
    "sentiment_modifiers": T.StructType(
        _text("phrase", "kind") + [T.StructField("value", T.DoubleType())]
    ),
    "stop_terms": T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("custom", T.BooleanType())]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).chicago_incidents``.

    Results that several jobs build on can be kept here, so that a run computes each once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}
        self._kept: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def keep(self, name: str, result: DataFrame) -> DataFrame:
        """Serve ``result`` to every later ``derived`` of that name."""
        self._kept[name] = result
        return result

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result kept under ``name``, otherwise a new one."""
        return self._kept[name] if name in self._kept else build()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "base_dir"):
            raise AttributeError(name)
        return self.get(name)
