"""Scalar column rules checked row by row against plain Python."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civiclens.functions import columns as C


def test_engagement_weight(spark):
    rows = [("10", "5"), ("-3", "2"), ("", ""), (None, "4"), ("abc", "1"), ("2.5", "0")]
    df = spark.createDataFrame(rows, "score string, comments string")
    got = [r[0] for r in df.select(C.engagement_weight("score", "comments")).collect()]

    def expect(s, c):
        def num(v):
            if v in (None, ""):
                return 0.0
            try:
                return max(float(v), 0.0)
            except ValueError:
                return None
        a, b = num(s), num(c)
        return 0.0 if a is None or b is None else math.log(a + b + 1)

    for (s, c), g in zip(rows, got):
        assert abs(g - expect(s, c)) < 1e-12


def test_perception_ratio_and_share(spark):
    df = spark.createDataFrame([(3.0, 0), (10.0, 4), (0.0, 9)], "m double, n long")
    got = df.select(C.perception_ratio("m", "n").alias("r"), C.share("n", F.lit(13)).alias("s")).collect()
    assert [r.r for r in got] == [3.0, 2.0, 0.0]
    assert [r.s for r in got] == [0.0, round(4 / 13, 4), round(9 / 13, 4)]


def test_sentiment_label_bounds(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (None,)], "c double")
    got = [r[0] for r in df.select(C.sentiment_label("c")).collect()]
    assert got == ["positive", "negative", "neutral", "neutral"]


def test_safe_string_drops_null_tokens(spark):
    rows = [("  NaN ",), ("n/a",), ("",), ("  Loop  ",), (None,), ("NULL",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(C.safe_string("v")).collect()]
    assert got == [None, None, None, "Loop", None, None]


def test_year_month_format(spark):
    df = spark.createDataFrame([(2024, 3), (1999, 12)], "y int, m int")
    assert [r[0] for r in df.select(C.year_month("y", "m")).collect()] == ["2024-03", "1999-12"]
