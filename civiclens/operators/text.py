"""Text tagging on Spark columns: keyword rules, lexicon sentiment and gazetteer places.

Rules, lexicon and gazetteer are small tables that don't grow with the data. They become part of the
plan, so tagging is one projection with no shuffle, and a word's lookup takes the same time however
many entries there are.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions import columns as C
from civiclens.operators.lookup import lookup, phrase_lookup

SENTIMENT_TOKEN = r"[\p{L}']+"
PLACE_TOKEN = r"[\p{L}\p{N}']+"
PLACE_WINDOW = 1000


# --------------------------------------------------------------------------- keywords

def load_rules(rules: DataFrame) -> Column:
    """The rule table, which has a fixed size, as one literal array ordered by priority."""
    rows = sorted((int(r.priority), r.keyword, r.category)
                  for r in rules.select("priority", "keyword", "category").collect())
    return F.from_json(F.lit(json.dumps([dict(zip(("priority", "keyword", "category"), r)) for r in rows])),
                       "array<struct<priority: int, keyword: string, category: string>>")


def matching_rules(text: Column, rules: Column, whole_word: bool = False) -> Column:
    """The rules whose keyword occurs in the lower-cased text, by priority.

    Keywords match inside words too, unless ``whole_word`` asks for no letter on either side.
    """
    def matches(low: Column) -> Column:
        found = F.filter(rules, lambda r: F.contains(low, r["keyword"]))
        if whole_word:
            bare = lambda r: F.concat(F.lit(r"(?<!\p{L})\Q"), r["keyword"], F.lit(r"\E(?!\p{L})"))
            found = F.filter(found, lambda r: F.rlike(low, bare(r)))
        return found

    # the text is lower-cased once, as the variable of a one-element array
    return F.transform(F.array(F.lower(text)), matches)[0]


def classify_keywords(text: Column, rules: Column, default: str = "Other") -> Column:
    """Category of the first rule (by priority) that matches the text."""
    return F.coalesce(F.get(matching_rules(text, rules), F.lit(0))["category"], F.lit(default))


# --------------------------------------------------------------------------- sentiment

def sentiment_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SENTIMENT_TOKEN), 0)


def compound(total: Column) -> Column:
    """Normalize a valence sum into -1..1 and round half-even to 4 places."""
    return C.with_value(total, lambda t: C.round_half_even(t / F.sqrt(t * t + F.lit(15.0)), 4))


def add_sentiment(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Adds ``hits``, ``sentiment_compound`` and ``sentiment_label`` from the words' valences alone."""
    valence = lookup(lexicon.select(F.col("token").alias("key"), F.col("valence").alias("value")))
    known = F.filter(F.transform(sentiment_tokens(F.col(text)), valence), lambda v: v.isNotNull())
    return (df.withColumn("_known", known)
            .withColumns({"hits": F.size("_known").cast("int"), "sentiment_compound": compound(
                F.aggregate("_known", F.lit(0.0), lambda total, v: total + v))})
            .withColumn("sentiment_label", C.sentiment_label("sentiment_compound")).drop("_known"))


# --------------------------------------------------------------------------- places

def place_tokens(text: Column, window: int | None = None) -> Column:
    text = F.coalesce(text, F.lit(""))
    head = text if window is None else F.substring(text, 1, window)
    return F.regexp_extract_all(F.lower(head), F.lit(PLACE_TOKEN), 0)


def add_places(df: DataFrame, text: str, gazetteer: DataFrame) -> DataFrame:
    """Adds ``places`` (sorted distinct gazetteer names of the row's ``city`` found as consecutive
    tokens in the first 1,000 characters, nested names too) and ``locations_mentioned``."""
    names = (gazetteer.select(F.col("city").alias("scope"), place_tokens(F.col("name")).alias("phrase"), "name")
             .groupBy("scope", "phrase").agg(F.collect_set("name").alias("value")))
    find = phrase_lookup(names)

    def named(tokens: Column) -> Column:
        # positions where no name starts give null, which flatten would pass on
        found = F.filter(F.transform(tokens, lambda _, at: F.flatten(find(F.col("city"), tokens, at)["value"])),
                         lambda names: names.isNotNull())
        return F.array_sort(F.array_distinct(F.flatten(found)))

    # The text is cut into words as part of the expression. As a column of its own, it would be cut again
    # for each word wherever Spark moves a condition on the places below that column.
    return (df.withColumn("places", C.with_value(place_tokens(F.col(text), PLACE_WINDOW), named))
            .withColumn("locations_mentioned", F.array_join("places", ", ")))
