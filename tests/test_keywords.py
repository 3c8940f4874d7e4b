"""Keyword rules of any number, against plain string search."""

from __future__ import annotations

from pyspark.sql import functions as F

from civiclens.operators.text import classify_keywords, load_rules, matching_rules


def test_many_rules_match_by_priority(spark):
    rules = [(i, f"kw{i}x", f"c{i}") for i in range(1, 21_000)] + [(21_000, "gun (toy)", "toys")]
    loaded = load_rules(spark.createDataFrame(rules, "priority int, keyword string, category string"))
    texts = ["a KW20999x and kw7x", "akw5x", "a gun (TOY).", "nothing", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        classify_keywords(F.col("t"), loaded).alias("category"),
        matching_rules(F.col("t"), loaded, whole_word=True)["priority"].alias("words")).collect()
    assert [r.category for r in rows] == ["c7", "c5", "toys", "Other", "Other"]
    assert [r.words for r in rows] == [[7, 20999], [], [21_000], [], []]
