"""Surging weeks against a direct computation over planted counts."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

import pytest

from civiclens.plans.perception import surge_comparison_from

MONDAY = dt.date(2022, 1, 3)


def test_equals_a_direct_computation(spark):
    rng = random.Random(4)
    crimes, talk = Counter(), Counter()
    for week in range(80):
        for kind in ("Theft", "Arson"):
            crimes[kind, week] = rng.randrange(4) + (20 if week in (60, 70) else 0)
            talk[kind, week + 2] = rng.randrange(3) + (15 if week in (58, 65) else 0)
    talk["Fraud", 75] = 4  # a category that only one side has
    day = lambda week: MONDAY + dt.timedelta(days=7 * week + rng.randrange(7))
    incidents = [("chicago", kind, dt.datetime.combine(day(w), dt.time(23, 59))) for (kind, w), n in crimes.items() for _ in range(n)]
    days = [(kind, day(w)) for (kind, w), n in talk.items() for _ in range(n)]
    records = [("chicago", kind, d.year, d.month, d.day) for kind, d in days] + [("chicago", "Theft", None, None, None)]
    incidents.append(("seattle", "Theft", dt.datetime(2022, 1, 3)))  # nobody talks about this city
    unified = spark.createDataFrame(incidents, "city string, crime_category string, datetime timestamp_ntz")
    enriched = spark.createDataFrame(records, "city string, crime_category string, year int, month int, day int")
    got = {(r.crime_category, r.week): tuple(r)[3:] for r in surge_comparison_from(unified, enriched).collect()}
    first = min(w for (_, w), n in talk.items() if n)
    last = max(w for (_, w), n in crimes.items() if n)
    expected = {}
    for kind in ("Theft", "Arson", "Fraud"):
        for week in range(first + 52, last + 1):
            row = []
            for side in (crimes, talk):
                past = [side[kind, w] for w in range(week - 52, week)]
                limit = statistics.mean(past) + 3 * max(statistics.pstdev(past), 1)
                row += [side[kind, week], pytest.approx(limit, abs=1e-4), side[kind, week] > limit]
            if row[2] or row[5]:
                expected[kind, MONDAY + dt.timedelta(days=7 * week)] = tuple(row)
    assert got == expected and len(got) >= 6
    assert surge_comparison_from(unified, enriched.limit(0)).count() == 0
