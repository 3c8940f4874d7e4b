"""Forum and perception reports over planted rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civiclens.functions import columns as C
from civiclens.plans import perception as R
from civiclens.plans import posts as P
from civiclens.sources.tables import SCHEMAS


def _records(spark, rows):
    fields = SCHEMAS["forum_records"].fieldNames()
    full = [dict(source_file="f", file_pos=i, dump_city="chicago", subreddit="Chicago") | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in full], SCHEMAS["forum_records"])


def _set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def communities(spark):
    return spark.createDataFrame([("chicago", "chicago", True, True), ("AskChicago", "chicago", False, True),
                                  ("Seattle", "seattle", True, True)],
                                 "subreddit string, city string, allowed boolean, searched boolean")


def test_enrichment(spark, communities):
    """Made-up posts and comments, tagged with category, places, mood, weight and UTC time."""
    records = _records(spark, [
        dict(id="a", title="Shooting near Pier 9", selftext="so sad", score="3", num_comments="2.0", created_utc="1709251199.7"),
        dict(id="b", body="a good screenshot", score="-4", num_comments=None, created_utc="soon"),
        dict(id="c", title="1234567", body="[removed]", selftext="ab"),  # ten characters are too few
        dict(id="d", title="1234567", body="[deleted]", selftext="abc"),
        dict(id="e", title="other city", subreddit="seattle", selftext="long enough"), dict(id="a", title="a later copy of it")])
    rules = spark.createDataFrame([(2, "shot", "Assault"), (1, "shooting", "Homicide")],
                                  "priority int, keyword string, category string")
    lexicon = spark.createDataFrame([("sad", -2.0), ("good", 2.0)], "token string, valence double")
    places = spark.createDataFrame([("chicago", "Pier 9"), ("seattle", "Pier")], "city string, name string")
    rows = {r.post_id: r for r in P.enrich(P.merge_records(records, communities), rules, lexicon, places).collect()}
    assert set(rows) == {"a", "b", "d"}
    a, b = rows["a"], rows["b"]
    assert (a.record_type, a.crime_category, a.places, a.sentiment_label) == ("post", "Homicide", ["Pier 9"], "negative")
    assert (a.year, a.month, a.day, a.hour, a.day_of_week) == (2024, 2, 29, 23, "Thursday")
    assert (a.engagement_weight, a.score, a.num_comments) == (pytest.approx(math.log(6)), 3, 2)
    assert (b.record_type, b.crime_category, b.places, b.sentiment_compound) == (
        "comment", "Assault", [], round(2 / math.sqrt(19), 4))
    assert (b.year, b.day_of_week, b.engagement_weight, b.score) == (None, None, 0.0, -4)
    assert rows["d"].full_text == "1234567 abc"


def test_harvest(spark, communities):
    """The best-scored posts of each term and community; deleted ones take a place but aren't kept."""
    text = dict(selftext="text", created_utc="0")
    records = _records(spark, [
        text | dict(id="p1", title="crime here", score="5"), text | dict(id="p2", title="CRIME", score="9", author="ann"),
        text | dict(id="p3", title="crime again", score="7", selftext="[removed]"),
        text | dict(id="p4", title="police and crime", score="1", num_comments="4"),
        text | dict(id="p5", title="crime", subreddit="askchicago", score="junk"),
        text | dict(id="p6", title="crime", subreddit="elsewhere"), text | dict(id="p7", title="nothing", selftext="at all"),
        dict(id="c1", link_id="t3_p2", parent_id="t3_p2", body="one", score="2"),
        dict(id="c2", link_id="t3_p2", parent_id="t1_c1", body="two", created_utc="60"),
        dict(id="c3", link_id="t3_p2", parent_id="t1_c2", body="too deep"),
        dict(id="c4", link_id="t3_p2", parent_id="t3_p2", body="[deleted]"),
        dict(id="c5", link_id="t3_p1", parent_id="t3_p1", body="of a post that isn't kept")])
    terms = spark.createDataFrame([(1, "crime"), (2, "police")], "term_order int, term string")
    posts = P.harvest_posts(records, communities, terms, per_term=2)
    assert _set(posts, "post_id", "keyword_matched", "score", "num_comments", "author") == {
        ("p2", "crime", 9, 0, "ann"), ("p4", "police", 1, 4, "[deleted]"), ("p5", "crime", 0, 0, "[deleted]")}
    comments = {r.comment_id: r for r in P.harvest_comments(records, posts, P.thread_depth(records)).collect()}
    assert {k: (r.depth, r.score, r.city, r.subreddit) for k, r in comments.items()} == {
        "c1": (0, 2, "chicago", "Chicago"), "c2": (1, None, "chicago", "Chicago")}
    assert comments["c2"].created_at == dt.datetime.fromtimestamp(60)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [("a", "chicago", "post", 2024, 1, "Theft", .5, 2.0, ["Pier"], "ann", "X", 3),
            ("b", "chicago", "comment", 2024, 1, "Theft", -.1, 1.0, ["Pier", "Hill"], "bob", "x", 3),
            ("", "chicago", "post", 2024, 1, "Theft", 0.0, 0.5, [], "[deleted]", "x", 4),
            ("d", "chicago", "post", 2024, 2, "Other", .2, 4.0, ["Hill"], "ann", "y", None),
            ("e", "chicago", "post", None, None, "Other", -.2, 8.0, [], "ann", "y", None),
            ("f", "elsewhere", "post", 2024, 1, "Theft", .1, 1.0, [], "ann", "z", 1)]
    return spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)],
                                 "source_file string, file_pos long, post_id string, city string, record_type string, year int,"
                                 " month int, crime_category string, sentiment_compound double, engagement_weight double,"
                                 " places array<string>, author string, subreddit string, hour int"
                                 ).withColumn("sentiment_label", C.sentiment_label("sentiment_compound"))


def test_forum_reports(spark, enriched):
    monthly = {(r.month, r.crime_category): (r.reddit_mention_count, round(r.avg_sentiment, 6), r.raw_post_count)
               for r in P.discussion_monthly_from(enriched).collect()}
    assert monthly == {(1, "Theft"): (3.5, .133333, 2), (2, "Other"): (4.0, .2, 1)}
    own = enriched.where("city = 'chicago'")
    assert _set(P.post_sentiment_means_from(own), "crime_category", "records", "mean_sentiment") == {
        ("Theft", 3, .1333), ("Other", 2, 0.0), (None, 5, .08)}
    assert _set(P.post_category_counts_from(own), "crime_category", "records", "posts", "comments", "share") == {
        ("Theft", 3, 2, 1, .6), ("Other", 2, 2, 0, .4)}
    assert _set(P.sentiment_label_counts_from(enriched), "city", "sentiment_label", "records", "share") == {
        ("chicago", "positive", 2, .4), ("chicago", "negative", 2, .4), ("chicago", "neutral", 1, .2),
        ("elsewhere", "positive", 1, 1.0), ("elsewhere", "negative", 0, 0.0), ("elsewhere", "neutral", 0, 0.0)}
    places = spark.createDataFrame([("chicago", "Pier", 1.0, 2.0), ("chicago", "Hill", 3.0, 4.0)],
                                   "city string, name string, latitude double, longitude double")
    mentions = P.geocode_from(enriched, places)
    assert _set(mentions, "file_pos", "place", "latitude", "longitude") == {
        (0, "Pier", 1.0, 2.0), (1, "Pier", 1.0, 2.0), (1, "Hill", 3.0, 4.0), (3, "Hill", 3.0, 4.0)}
    assert _set(P.place_mention_counts_from(mentions), "place", "records", "weighted", "mean_sentiment", "crime_records") == {
        ("Pier", 2, 3.0, .2, 2), ("Hill", 2, 5.0, .05, 1)}
    assert ("x", 1, 2, 1, 2, 3.5) in _set(P.subreddit_monthly_activity_from(own), "subreddit", "month", "posts", "comments",
                                          "authors", "weighted")
    assert _set(P.approx_distinct_posters_from(own), "month", "authors_approx") == {(1, 2), (2, 1)}


def test_perception_reports(spark):
    key = "city string, year int, month int, crime_category string"
    recorded = spark.createDataFrame([("chicago", 2024, 1, "Theft", 3), ("chicago", 2024, 2, "Theft", 1), ("chicago", 2024, 1, "Fraud", 9)],
                                     f"{key}, real_crime_count long")
    discussed = spark.createDataFrame([("chicago", 2024, 1, "Theft", 8.0, .5, 2), ("chicago", 2024, 3, "Theft", 3.0, -.2, 1),
                                       ("chicago", 2024, 1, "Arson", 1.0, -.4, 7)],
                                      f"{key}, reddit_mention_count double, avg_sentiment double, raw_post_count long")
    monthly = R.perception_monthly_from(recorded, discussed)
    assert _set(monthly, "crime_category", "year_month", "real_crime_count", "reddit_mention_count", "perception_ratio") == {
        ("Theft", "2024-01", 3, 8.0, 2.0), ("Theft", "2024-02", 1, 0.0, 0.0), ("Theft", "2024-03", 0, 3.0, 3.0),
        ("Fraud", "2024-01", 9, 0.0, 0.0), ("Arson", "2024-01", 0, 1.0, 1.0)}
    summary = R.perception_summary_from(monthly)
    assert _set(summary, "crime_category", "total_real_crimes", "total_reddit_mentions", "avg_perception_ratio", "avg_sentiment") == {
        ("Theft", 4, 11.0, 1.6667, .1), ("Fraud", 9, 0.0, 0.0, 0.0), ("Arson", 0, 1.0, 1.0, -.4)}
    assert _set(R.ratio_by_category_from(monthly, 2), "crime_category", "mean_ratio", "over_represented") == {
        ("Theft", 1.6667, True), ("Fraud", 0.0, False)}
    assert _set(R.sentiment_by_category_from(discussed, 1), "crime_category", "mean_sentiment", "band") == {("Arson", -.4, "negative")}
    assert _set(R.top_overrepresented_from(summary, 2), "rank", "crime_category") == {(1, "Theft"), (2, "Arson")}
    assert _set(R.trend_series_from(monthly), "crime_category", "month_index", "year_month") == {
        ("Theft", 0, "2024-01"), ("Theft", 1, "2024-02"), ("Theft", 2, "2024-03")}


def test_hourly_comparison_reads_both_sides_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    def side(*rows):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), "city string, hour int")

    incidents = side(("chicago", 3), ("chicago", 3), ("chicago", 23), ("seattle", None))
    records = side(("chicago", 3), ("elsewhere", 3), ("chicago", None))
    rows = {(r.city, r.hour): r[2:] for r in R.hourly_comparison_from(incidents, records).collect()}
    assert len(rows) == 48 and read.value == 7
    assert rows["chicago", 3] == (2, 1, 0.6667, 1.0) and rows["chicago", 23] == (1, 0, 0.3333, 0.0)
    assert rows["seattle", 0] == (0, 0, 0.0, 0.0)
