"""Category predictions: right where time or place decides, never worse than the usual category."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civiclens.plans.category_model import accuracy_from, predict_incident_category, predict_latest_year

SCHEMA = ("city string, case_id string, crime_category string, datetime timestamp_ntz, latitude double,"
          " longitude double, beat string")
KINDS = ["Arson", "Fraud", "Theft", "Robbery"]
RULES = {
    "hour": lambda when, lat, lon, beat: KINDS[when.hour // 6],
    "beat": lambda when, lat, lon, beat: KINDS[int(beat or 0) % 4],
    "line": lambda when, lat, lon, beat: KINDS[(lat - 41.8) * 2 + (lon + 87.7) > 0],
    "chance": lambda when, lat, lon, beat: random.choice(KINDS + KINDS[:1] * 4),
}


def _incidents(city, rule, n=3000):
    random.seed(5)
    rows = []
    for i in range(n):
        when = dt.datetime(2020, 1, 1) + dt.timedelta(hours=random.randrange(24 * 365 * 4))
        place = round(random.uniform(41.7, 41.9), 6), round(random.uniform(-87.8, -87.6), 6)
        beat = random.choice([None, *map(str, range(1, 20))])
        rows.append((city, f"{city}{i}", RULES[rule](when, *place, beat), when, *place, beat))
    return rows


@pytest.mark.parametrize("rules", [("hour", "beat"), ("line", "chance")])
def test_finds_what_decides_the_category(spark, rules):
    rows = [r for rule in rules for r in _incidents(rule, rule)]
    rows.append(("single", "x", "Theft", dt.datetime(2020, 1, 1), 41.8, -87.7, None))
    rows.append((rules[0], "new", "Unseen", dt.datetime(2023, 6, 1), 41.8, -87.7, "new beat"))
    result = predict_latest_year(spark.createDataFrame(rows, SCHEMA))
    assert {(r.city, r.case_id, r.crime_category) for r in result.collect()} == {
        r[:3] for r in rows if r[3].year == 2023}
    assert {r.predicted_category for r in result.collect()} <= set(KINDS)
    for r in accuracy_from(result).collect():
        least = r.accuracy_of_most_frequent - 0.01 if r.city == "chance" else 0.9
        assert r.accuracy >= least, r


def test_reports_accuracy_beside_the_most_frequent_category(spark, tiny):
    result = predict_incident_category(spark, tiny)
    report = spark.table("incident_category_accuracy").collect()
    assert sum(r.incidents for r in report) == result.count() > 0
    assert all(r.accuracy >= r.accuracy_of_most_frequent - 0.01 for r in report)
    empty = spark.createDataFrame([], SCHEMA)
    assert predict_latest_year(empty).count() == 0
