"""End-to-end invariants of the cleaning, merge and perception jobs on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civiclens.plans import incidents, perception, posts

DIRS = ["sf0.001", "odd"]


def _rows(base, name):
    return pq.read_metadata(os.path.join(base, f"{name}.parquet")).num_rows


@pytest.mark.parametrize("sub", DIRS)
def test_funnel_accounts_for_every_raw_row(spark, data_root, sub):
    base = os.path.join(data_root, sub)
    funnel = {(r.city, r.stage): r.rows for r in incidents.cleaning_funnel(spark, base).collect()}
    for city, table in (("chicago", "chicago_incidents"), ("seattle", "seattle_incidents")):
        raw = funnel[(city, "raw")]
        assert raw == _rows(base, table)
        removed = sum(v for (c, s), v in funnel.items() if c == city and s not in ("raw", "clean"))
        assert raw - removed == funnel[(city, "clean")]
    unified = incidents.unified_incidents(spark, base)
    per_city = {r.city: r.n for r in unified.groupBy("city").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_city.get("chicago", 0) == funnel[("chicago", "clean")]
    assert per_city.get("seattle", 0) == funnel[("seattle", "clean")]
    assert unified.select("city", "case_id").distinct().count() == unified.count()


@pytest.mark.parametrize("sub", DIRS)
def test_merge_keeps_one_copy_per_city_and_id(spark, data_root, sub):
    base = os.path.join(data_root, sub)
    merged = posts.merge_post_dumps(spark, base)
    with_id = merged.where(F.col("id") != "")
    assert with_id.select("city", "id").distinct().count() == with_id.count()
    audit = posts.ingest_audit(spark, base).collect()
    assert sum(r.added for r in audit) == merged.count()
    assert sum(r.raw for r in audit) == _rows(base, "forum_records")
    assert all(r.duplicate >= 0 and r.wrong_city >= 0 for r in audit)


@pytest.mark.parametrize("sub", DIRS)
def test_perception_totals_match_both_sides(spark, data_root, sub):
    base = os.path.join(data_root, sub)
    monthly = perception.perception_monthly(spark, base)
    inc = incidents.incident_monthly(spark, base)
    disc = posts.discussion_monthly(spark, base)
    total = monthly.agg(F.sum("real_crime_count"), F.sum("reddit_mention_count")).first()
    assert total[0] == (inc.agg(F.sum("real_crime_count")).first()[0] or 0)
    assert abs((total[1] or 0.0) - (disc.agg(F.sum("reddit_mention_count")).first()[0] or 0.0)) < 1e-6
    bad = monthly.where(F.abs(F.col("perception_ratio")
                              - F.round(F.col("reddit_mention_count") / (F.col("real_crime_count") + 1), 4))
                        > 1e-4)
    assert bad.count() == 0
