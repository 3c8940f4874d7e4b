"""Grouping operators checked against brute force over small built rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civiclens.operators.relational import keep_extreme, mode_by_group, top_k


def test_keep_extreme_first_and_last(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), ("b", 5, "w"), ("c", None, "v")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r.k: r.v for r in keep_extreme(df, ["k"], ["o"], latest=False).collect()}
    last = {r.k: r.v for r in keep_extreme(df, ["k"], ["o"], latest=True).collect()}
    assert first == {"a": "y", "b": "w", "c": "v"}
    assert last == {"a": "x", "b": "w", "c": "v"}


def test_top_k_matches_sorting(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("p", "q") for i in range(30)] + [("r", 0, 1)]
    df = spark.createDataFrame(rows, "g string, i int, score int")
    got = defaultdict(list)
    for r in top_k(df, ["g"], [F.desc("score"), F.asc("i")], 5).orderBy("g", "rank").collect():
        got[r.g].append(r.i)
    expect = {}
    for g in ("p", "q", "r"):
        members = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[2], x[1]))
        expect[g] = [x[1] for x in members[:5]]
    assert dict(got) == expect


def test_mode_by_group_ties_to_smallest_value(spark):
    rows = [("a", "Theft"), ("a", "Assault"), ("a", "Theft"), ("b", "Robbery"), ("b", "Arson"),
            ("c", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.top for r in mode_by_group(df, ["g"], "v", "top").collect()}
    expect = {}
    for g in ("a", "b"):
        c = Counter(v for k, v in rows if k == g and v is not None)
        expect[g] = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    assert {k: got[k] for k in expect} == expect
