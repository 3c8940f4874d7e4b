"""Perception jobs: recorded incidents against weighted forum discussion.

Both sides are first reduced to one row per city, year, month and category (a few
thousand rows whatever the input size), so the full outer join and every report on
top of it are small. The monthly comparison is written once under the shared
checkpoint folder and every summary report reads that written table instead of
re-running the cleaning and enrichment jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.config import TREND_CATEGORIES
from civiclens.functions.columns import perception_ratio, round_half_even, share, year_month
from civiclens.operators.relational import hours_grid, top_k
from civiclens.plans import incidents as I
from civiclens.plans import posts as P
from civiclens.session import materialize, use_utc
from civiclens.sources.sinks import publish, write_csv
from civiclens.sources.tables import Tables

MONTH_KEY = ("city", "year", "month", "crime_category")


def perception_monthly_from(incident_monthly: DataFrame, discussion_monthly: DataFrame) -> DataFrame:
    """Full outer join of the two monthly sides; absent measures become 0."""
    joined = incident_monthly.join(discussion_monthly, list(MONTH_KEY), "full_outer")
    return joined.select(
        "city", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "crime_category",
        F.coalesce("real_crime_count", F.lit(0)).cast("bigint").alias("real_crime_count"),
        F.coalesce("reddit_mention_count", F.lit(0.0)).cast("double").alias("reddit_mention_count"),
        F.coalesce("avg_sentiment", F.lit(0.0)).cast("double").alias("avg_sentiment"),
        F.coalesce("raw_post_count", F.lit(0)).cast("bigint").alias("raw_post_count"),
    ).select("*",
             perception_ratio("reddit_mention_count", "real_crime_count").alias("perception_ratio"),
             year_month("year", "month").alias("year_month"))


def perception_summary_from(monthly: DataFrame) -> DataFrame:
    """Totals and mean monthly ratio and sentiment per city and category."""
    return (monthly.groupBy("city", "crime_category")
            .agg(F.sum("real_crime_count").cast("bigint").alias("total_real_crimes"),
                 round_half_even(F.sum("reddit_mention_count"), 1).alias("total_reddit_mentions"),
                 round_half_even(F.avg("perception_ratio"), 4).alias("avg_perception_ratio"),
                 round_half_even(F.avg("avg_sentiment"), 4).alias("avg_sentiment")))


def _top_categories(df: DataFrame, measure: str, k: int) -> DataFrame:
    """The ``k`` categories with the largest ``measure`` over both cities."""
    totals = df.groupBy("crime_category").agg(F.sum(measure).alias("_total"))
    w = Window.orderBy(F.col("_total").desc(), F.col("crime_category").asc())
    # ``totals`` holds one row per category (a fixed, small domain), so the global
    # window runs over a handful of rows.
    return (totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("crime_category"))


def ratio_by_category_from(monthly: DataFrame, k: int = 12) -> DataFrame:
    top = F.broadcast(_top_categories(monthly, "real_crime_count", k))
    return (monthly.join(top, "crime_category")
            .groupBy("city", "crime_category")
            .agg(round_half_even(F.avg("perception_ratio"), 4).alias("mean_ratio"))
            .withColumn("over_represented", F.col("mean_ratio") > 1))


def sentiment_by_category_from(discussion_monthly: DataFrame, k: int = 10) -> DataFrame:
    top = F.broadcast(_top_categories(discussion_monthly, "raw_post_count", k))
    mean = round_half_even(F.avg("avg_sentiment"), 4)
    return (discussion_monthly.join(top, "crime_category")
            .groupBy("city", "crime_category").agg(mean.alias("mean_sentiment"))
            .withColumn("band", F.when(F.col("mean_sentiment") > 0.05, "positive")
                        .when(F.col("mean_sentiment") < -0.05, "negative")
                        .otherwise("neutral")))


def top_overrepresented_from(summary: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(summary, ["city"],
                   [F.col("avg_perception_ratio").desc(), F.col("crime_category").asc()], k)
    return ranked.select("city", "rank", "crime_category", "avg_perception_ratio",
                         "total_real_crimes", "total_reddit_mentions")


def trend_series_from(monthly: DataFrame, categories: tuple[str, ...] = TREND_CATEGORIES) -> DataFrame:
    w = Window.partitionBy("city", "crime_category").orderBy("year", "month")
    return (monthly.where(F.col("crime_category").isin(*categories))
            .select("city", "crime_category",
                    (F.row_number().over(w) - 1).cast("int").alias("month_index"),
                    "year_month", "real_crime_count", "reddit_mention_count"))


def discussion_lag_from(monthly: DataFrame, max_lag: int = 6) -> DataFrame:
    """Correlation of a month's incidents with the mentions ``lag`` months later.

    A city's span runs over the months that both sides cover; a category without a row in one of
    them counts 0 there. Cities without common months give no rows. The correlation is null with
    fewer than two pairs or when one side never changes.
    """
    counts = monthly.select("city", "crime_category", "real_crime_count", "reddit_mention_count",
                            (F.col("year") * 12 + F.col("month")).alias("at"))
    recorded = F.when(F.col("real_crime_count") > 0, F.col("at"))
    discussed = F.when(F.col("reddit_mention_count") > 0, F.col("at"))
    spans = (counts.groupBy("city")
             .agg(F.min(recorded).alias("r0"), F.max(recorded).alias("r1"),
                  F.min(discussed).alias("d0"), F.max(discussed).alias("d1"))
             .where(F.col("r0").isNotNull() & F.col("d0").isNotNull())
             .select("city", F.greatest("r0", "d0").alias("start"), F.least("r1", "d1").alias("end"))
             .where(F.col("start") <= F.col("end")))
    grid = (counts.select("city", "crime_category").distinct().join(spans, "city")
            .withColumn("at", F.explode(F.sequence("start", "end")))
            .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
            .withColumn("later", F.col("at") + F.col("lag")))
    key = ["city", "crime_category"]
    pairs = (grid.join(counts.select(*key, "at", F.col("real_crime_count").alias("_x")),
                       [*key, "at"], "left")
             .join(counts.select(*key, F.col("at").alias("later"),
                                 F.col("reddit_mention_count").alias("_y")), [*key, "later"], "left"))
    inside = F.col("later") <= F.col("end")
    x, y = (F.when(inside, F.coalesce(c, F.lit(0)).cast("double")) for c in ("_x", "_y"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # corr() fails on a side that never changes
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    return (pairs.select(*key, "lag", x.alias("x"), y.alias("y")).groupBy(*key, "lag")
            .agg(F.count("x").alias("months"),
                 F.when(varied, round_half_even(bounded, 4)).alias("correlation")))


def hourly_comparison_from(unified: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per city and hour 0-23: incident and forum record counts and their shares."""
    # written, so that the cities too come from one pass over either side
    inc = materialize(unified.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("incidents")), "incident-hours")
    rec = materialize(enriched.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("records")), "record-hours")
    cities = inc.select("city").unionByName(rec.select("city"))
    grid = hours_grid(cities.where(F.col("city").isin("chicago", "seattle")), "city")
    df = (grid.join(inc, ["city", "hour"], "left").join(rec, ["city", "hour"], "left")
          .select("city", F.col("hour").cast("int").alias("hour"),
                  F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
                  F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
    w = Window.partitionBy("city")
    return df.select(
        "*",
        F.coalesce(share("incidents", F.sum("incidents").over(w)), F.lit(0.0)).alias("incident_share"),
        F.coalesce(share("records", F.sum("records").over(w)), F.lit(0.0)).alias("record_share"))


def surge_comparison_from(unified: DataFrame, enriched: DataFrame, weeks_before: int = 52) -> DataFrame:
    """Weeks (from Monday) in which incidents or forum records of a category surge in a city.

    A side surges when its count is above its limit: the mean of the ``weeks_before`` weeks before plus
    three times their standard deviation, taken as at least 1. A city's weeks are those that both sides
    span; weeks without rows count 0, and the first ``weeks_before`` have no limits yet. Both sides are
    counted by week first, so the windows run over a few thousand rows, whatever the input size.
    """
    key = ["city", "crime_category"]
    sides = {"incidents": unified.select(*key, F.to_date("datetime").alias("day")),
             "records": enriched.select(*key, F.make_date("year", "month", "day").alias("day"))}
    counts = [rows.where("day is not null").groupBy(*key, F.to_date(F.date_trunc("week", "day")).alias("week"))
              .agg(F.count("*").alias(side)) for side, rows in sides.items()]
    both = materialize(counts[0].join(counts[1], [*key, "week"], "full_outer"), "weekly-counts")
    of = lambda side: F.when(F.col(side).isNotNull(), F.col("week"))
    spans = both.groupBy("city").agg(
        F.greatest(*[F.min(of(s)) for s in sides]).alias("first"), F.least(*[F.max(of(s)) for s in sides]).alias("last"),
        *[F.count(s).alias(f"n_{s}") for s in sides]).where("n_incidents > 0 and n_records > 0 and first <= last")
    grid = both.select(*key).distinct().join(spans, "city").select(
        *key, "first", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    filled = grid.join(both, [*key, "week"], "left").fillna(0, list(sides))
    before = Window.partitionBy(*key).orderBy("week").rowsBetween(-weeks_before, -1)
    limit = lambda side: round_half_even(
        F.avg(side).over(before) + 3 * F.greatest(F.stddev_pop(side).over(before), F.lit(1.0)), 4)
    judged = (filled.withColumns({"incident_limit": limit("incidents"), "record_limit": limit("records")})
              .where(F.date_diff("week", "first") >= 7 * weeks_before)
              .withColumns({"incident_surge": F.col("incidents") > F.col("incident_limit"),
                            "record_surge": F.col("records") > F.col("record_limit")}))
    return judged.where("incident_surge or record_surge").select(
        *key, "week", "incidents", "incident_limit", "incident_surge", "records", "record_limit", "record_surge")


# --------------------------------------------------------------------------- jobs

class PerceptionRun:
    """One run of the perception jobs over a folder of tables.

    The cleaned incidents and the enriched records feed two monthly rollups; the
    monthly comparison is written once and shared by every report of the run.
    """

    def __init__(self, tables: Tables):
        use_utc(tables.spark)
        self.tables = tables
        self._monthly: DataFrame | None = None
        self._discussion: DataFrame | None = None

    def discussion(self) -> DataFrame:
        if self._discussion is None:
            self._discussion = P.discussion_monthly_from(P.enriched_from(self.tables))
        return self._discussion

    def incidents(self) -> DataFrame:
        return I.incident_monthly_from(I.unified_from(self.tables))

    def monthly(self) -> DataFrame:
        if self._monthly is None:
            self._monthly = self.tables.derived("perception_monthly", self._written)
        return self._monthly

    def _written(self) -> DataFrame:
        built = perception_monthly_from(self.incidents(), self.discussion())
        monthly = publish(self.tables, "perception_monthly", built)
        write_csv(monthly, "perception_monthly")
        return monthly

    def summary(self) -> DataFrame:
        built = publish(self.tables, "perception_summary", perception_summary_from(self.monthly()))
        write_csv(built, "perception_summary")
        return built


def perception_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly comparison table, written and read back."""
    return PerceptionRun(Tables(spark, base_dir)).monthly()


def perception_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and means of the monthly comparison; written as a table and as CSV."""
    return PerceptionRun(Tables(spark, base_dir)).summary()


def ratio_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratio_by_category_from(PerceptionRun(Tables(spark, base_dir)).monthly())


def sentiment_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment_by_category_from(PerceptionRun(Tables(spark, base_dir)).discussion())


def top_overrepresented(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_overrepresented_from(perception_summary_from(
        PerceptionRun(Tables(spark, base_dir)).monthly()))


def trend_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_series_from(PerceptionRun(Tables(spark, base_dir)).monthly())


def discussion_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether discussion follows recorded crime, by lag of zero to six months."""
    return discussion_lag_from(PerceptionRun(Tables(spark, base_dir)).monthly())


def surge_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which recorded crime or its discussion surges, and whether the other side does too."""
    t = Tables(spark, base_dir)
    use_utc(spark)
    return surge_comparison_from(I.unified_from(t), P.base_enrichment(P.merged_from(t), t.keyword_rules))


def hourly_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    use_utc(spark)
    return hourly_comparison_from(I.unified_from(t), P.enriched_from(t))
