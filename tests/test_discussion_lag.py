"""Lagged correlation of incidents and mentions against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from civiclens.plans.perception import discussion_lag, discussion_lag_from

SCHEMA = ("city string, year int, month int, crime_category string, real_crime_count long, "
          "reddit_mention_count double")


def test_mentions_that_follow_two_months_later(spark):
    crimes = [3, 9, 4, 0, 7, 8, 1, 5]
    mentions = [1.0, 2.0, 6.0, 18.0, 8.0, 0.0, 14.0, 16.0]  # twice the incidents, two months on
    at = [(2020 + (10 + i) // 12, (10 + i) % 12 + 1) for i in range(8)]
    rows = [("a", *at[i], "THEFT", crimes[i], mentions[i]) for i in range(8) if i != 3]
    rows += [("a", *at[3], "THEFT", 0, 18.0), ("a", *at[2], "ARSON", 1, 0.0)]
    rows += [("b", 2020, 1, "THEFT", 4, 0.0), ("b", 2020, 2, "THEFT", 0, 3.0)]  # no common month
    result = {(r.city, r.crime_category, r.lag): (r.months, r.correlation)
              for r in discussion_lag_from(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(result) == {("a", c, lag) for c in ("THEFT", "ARSON") for lag in range(7)}
    for lag in range(7):
        x, y = crimes[:8 - lag], mentions[lag:]
        months, correlation = result["a", "THEFT", lag]
        assert months == 8 - lag
        assert correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-4)
        assert result["a", "ARSON", lag] == (8 - lag, None)
    assert result["a", "THEFT", 2][1] == 1.0


def test_small_tables(spark, tiny):
    result = discussion_lag(spark, tiny)
    assert result.columns == ["city", "crime_category", "lag", "months", "correlation"]
    assert result.count() % 7 == 0
