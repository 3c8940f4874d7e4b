"""Police feed jobs: cleaning, quarantine, the unified table and incident profiles.

Cleaning runs the stages in a fixed order, and the order defines the result:

1. parse the offense time; unparseable or out-of-range years drop the row;
2. trim the case id; a missing id drops the row;
3. keep the latest row (greatest ``row_id``) of every case;
4. check the kept row's coordinates against the city box; failure drops the case.

So an amendment with a bad date never replaces a good row, but an amendment with bad
coordinates removes the whole case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.config import CHICAGO, CITIES, SEATTLE, SHOOTING_TYPES, CitySpec
from civiclens.functions import columns as C
from civiclens.operators.relational import bounded_broadcast, hours_grid, keep_extreme, top_k
from civiclens.session import materialize, use_utc
from civiclens.sources.sinks import publish
from civiclens.sources.tables import Tables

REJECT_STAGES = ("bad_date", "missing_id", "duplicate", "bad_coordinates")


# --------------------------------------------------------------------------- stages

def _raw_columns(spec: CitySpec) -> list[str]:
    cols = [spec.label_column, "latitude", "longitude"]
    for group in (spec.text_columns, spec.spaced_columns, spec.integer_columns,
                  spec.flag_columns, spec.padded_columns):
        cols.extend(group)
    if spec.shooting_column:
        cols.append(spec.shooting_column)
    return list(dict.fromkeys(cols))


def parse_stage(raw: DataFrame, spec: CitySpec) -> DataFrame:
    """Stages 1 and 2 as flags: ``offense_datetime``, ``case_id``, ``date_ok``."""
    ts = C.parse_local_datetime(spec.date_column, spec.date_formats)
    return raw.select(
        "row_id",
        C.safe_string(spec.id_column).alias("case_id"),
        ts.alias("offense_datetime"),
        *_raw_columns(spec),
    ).withColumn(
        "date_ok",
        F.coalesce(C.with_value(F.year("offense_datetime"), lambda y: y.between(spec.min_year, spec.max_year)),
                   F.lit(False)),
    )


def coordinates_ok(spec: CitySpec) -> F.Column:
    return coordinates_ok_of(F.col("latitude"), F.col("longitude"), spec)


def latest_rows(raw: DataFrame, spec: CitySpec) -> DataFrame:
    """Stages 1 to 3: the latest date-valid row of every case with an id."""
    parsed = parse_stage(raw, spec).where(F.col("date_ok") & F.col("case_id").isNotNull())
    return keep_extreme(parsed.drop("date_ok"), ["case_id"], ["row_id"], latest=True)


def tidy_columns(df: DataFrame, spec: CitySpec, taxonomy: DataFrame) -> DataFrame:
    """Clean column values of kept rows and attach the unified category."""
    exprs = {
        "latitude": C.parse_coordinate("latitude"),
        "longitude": C.parse_coordinate("longitude"),
        "crime_type_raw": C.normalize_label(spec.label_column),
    }
    for raw, out in spec.text_columns.items():
        exprs[out] = C.safe_string(raw)
    for raw, out in spec.spaced_columns.items():
        exprs[out] = C.normalize_whitespace(raw)
    for raw, out in spec.integer_columns.items():
        exprs[out] = C.whole_number(raw)
    for raw, out in spec.flag_columns.items():
        exprs[out] = C.tristate_flag(raw)
    for raw, out in spec.padded_columns.items():
        exprs[out] = C.zero_pad(raw, 4)
    if spec.shooting_column:
        exprs["shooting_type"] = C.recode(spec.shooting_column, SHOOTING_TYPES)
    exprs.update(C.calendar_parts("offense_datetime"))
    out = df.select("row_id", "case_id", "offense_datetime",
                    *[e.alias(n) for n, e in exprs.items()])
    lookup = bounded_broadcast(
        taxonomy.select(F.col("label").alias("crime_type_raw"), "category").distinct())
    return (out.join(lookup, "crime_type_raw", "left")
            .withColumn("crime_category", F.coalesce("category", F.lit("Other")))
            .drop("category"))


def clean_feed(raw: DataFrame, taxonomy: DataFrame, spec: CitySpec) -> DataFrame:
    """One clean row per case, in the city's output column order."""
    kept = latest_rows(raw, spec)
    tidy = tidy_columns(kept, spec, taxonomy)
    return tidy.where(coordinates_ok(spec)).select(*spec.output_columns)


def classify_rows(raw: DataFrame, spec: CitySpec) -> DataFrame:
    """Every raw row with the first cleaning stage that drops it, or ``clean``.

    Rows failing the date or id test bypass the per-case step, so a flood of rows
    without an id never lands in one shuffle partition. The others get their case's
    latest ``row_id`` from a window over ``case_id``: one exchange of narrow rows.
    """
    parsed = parse_stage(raw, spec).select(
        "row_id", "case_id", "date_ok", "latitude", "longitude")
    is_candidate = F.col("date_ok") & F.col("case_id").isNotNull()
    early = parsed.where(~is_candidate).select(
        "row_id", "case_id",
        F.when(~F.col("date_ok"), "bad_date").otherwise("missing_id").alias("reason"))
    latest = F.max("row_id").over(Window.partitionBy("case_id"))
    box = coordinates_ok_of(C.parse_coordinate("latitude"), C.parse_coordinate("longitude"), spec)
    later = parsed.where(is_candidate).select(
        "row_id", "case_id",
        F.when(F.col("row_id") != latest, "duplicate")
        .when(~F.coalesce(box, F.lit(False)), "bad_coordinates")
        .otherwise("clean").alias("reason"))
    return early.unionByName(later).select(F.lit(spec.name).alias("city"), "row_id", "case_id",
                                           "reason")


def coordinates_ok_of(lat: F.Column, lon: F.Column, spec: CitySpec) -> F.Column:
    return (C.with_value(lat, lambda v: v.between(*spec.lat_range))
            & C.with_value(lon, lambda v: v.between(*spec.lon_range)))


# --------------------------------------------------------------------------- tables

def clean_city(tables: Tables, spec: CitySpec) -> DataFrame:
    use_utc(tables.spark)
    return tables.derived(f"clean_{spec.name}_incidents", lambda: clean_feed(
        tables.get(spec.table), tables.offense_taxonomy, spec))


def unify(chicago: DataFrame, seattle: DataFrame) -> DataFrame:
    """Both clean feeds in one fourteen-column layout with Boolean flags."""
    def flag(c: str) -> F.Column:
        return F.when(F.col(c) == 1, True).when(F.col(c) == 0, False)

    shared = ["case_id", F.col("offense_datetime").alias("datetime"), "year", "month", "hour",
              "crime_type_raw", "crime_category", "block_address", "latitude", "longitude"]
    a = chicago.select(F.lit("chicago").alias("city"), *shared,
                       F.col("beat").cast("string").alias("beat"),
                       flag("arrest_made").alias("arrest_made"), flag("domestic").alias("domestic"))
    b = seattle.select(F.lit("seattle").alias("city"), *shared, F.col("beat"),
                       F.lit(None).cast("boolean").alias("arrest_made"),
                       F.lit(None).cast("boolean").alias("domestic"))
    return a.unionByName(b)


def unified_from(tables: Tables) -> DataFrame:
    return tables.derived("unified_incidents", lambda: unify(
        clean_city(tables, CHICAGO), clean_city(tables, SEATTLE)))


def classified_from(tables: Tables) -> DataFrame:
    use_utc(tables.spark)
    parts = [classify_rows(tables.get(s.table), s) for s in (CHICAGO, SEATTLE)]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------- reports

def cleaning_funnel_from(classified: DataFrame) -> DataFrame:
    stages = [("raw", 1)] + [(s, i + 2) for i, s in enumerate(REJECT_STAGES)] + [("clean", 6)]
    counts = classified.groupBy("city").agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count_if(F.col("reason") == s).alias(s) for s, _ in stages[1:]],
    )
    stack = ", ".join(f"'{s}', {o}, `{s}`" for s, o in stages)
    return counts.selectExpr(
        "city", f"stack({len(stages)}, {stack}) as (stage, stage_order, rows)"
    ).select("city", "stage", F.col("stage_order").cast("int"), F.col("rows").cast("bigint"))


def rejected_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason") != "clean").select("city", "row_id", "case_id", "reason")


def quarantined_from(tables: Tables, rejected: DataFrame) -> DataFrame:
    """The raw rows behind ``rejected``, both feeds' columns side by side, with city and reason."""
    feeds = [tables.get(spec.table).join(
        rejected.where(F.col("city") == spec.name).select("city", "row_id", "reason"), "row_id")
        for spec in (CHICAGO, SEATTLE)]
    return feeds[0].unionByName(feeds[1], allowMissingColumns=True)


def unmapped_labels_from(clean: DataFrame, taxonomy: DataFrame) -> DataFrame:
    labels = bounded_broadcast(taxonomy.select(F.col("label").alias("crime_type_raw")).distinct()
                               .withColumn("in_taxonomy", F.lit(True)))
    return (clean.where(F.col("crime_category") == "Other")
            .groupBy("city", "crime_type_raw").agg(F.count(F.lit(1)).alias("rows"))
            .join(labels, "crime_type_raw", "left")
            .select("city", "crime_type_raw", "rows",
                    F.coalesce("in_taxonomy", F.lit(False)).alias("in_taxonomy")))


def case_amendments_from(tables: Tables) -> DataFrame:
    """Cases with several date-valid rows; whether the kept (latest) row survived the
    coordinate test comes out of the same aggregate as the latest ``row_id``."""
    out = []
    for spec in (CHICAGO, SEATTLE):
        parsed = parse_stage(tables.get(spec.table), spec)
        ok = F.coalesce(coordinates_ok_of(C.parse_coordinate("latitude"),
                                          C.parse_coordinate("longitude"), spec), F.lit(False))
        cand = (parsed.where(F.col("date_ok") & F.col("case_id").isNotNull())
                .select("case_id", "row_id", ok.alias("_ok")))
        multi = (cand.groupBy("case_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_id").alias("first_row_id"),
                      F.max(F.struct("row_id", "_ok")).alias("_kept"))
                 .where(F.col("n_rows") >= 2))
        out.append(multi.select(F.lit(spec.name).alias("city"), "case_id", "n_rows",
                                "first_row_id", F.col("_kept.row_id").alias("kept_row_id"),
                                F.col("_kept._ok").alias("survived")))
    return out[0].unionByName(out[1])


def category_breakdown_from(unified: DataFrame) -> DataFrame:
    counts = unified.groupBy("city", "crime_category").agg(F.count(F.lit(1)).alias("incidents"))
    w_city = Window.partitionBy("city")
    w_rank = Window.partitionBy("city").orderBy(F.desc("incidents"), F.asc("crime_category"))
    return counts.select(
        "city", "crime_category", "incidents",
        C.share("incidents", F.sum("incidents").over(w_city)).alias("share"),
        F.row_number().over(w_rank).cast("int").alias("rank"))


def yearly_trend_from(unified: DataFrame) -> DataFrame:
    counts = unified.groupBy("city", "year").agg(F.count(F.lit(1)).alias("incidents"))
    prev = counts.select("city", (F.col("year") + 1).alias("year"),
                         F.col("incidents").alias("prev_incidents"))
    return (counts.join(prev, ["city", "year"], "left")
            .select("city", "year", "incidents", "prev_incidents",
                    C.round_half_even(F.lit(100.0) * (F.col("incidents") - F.col("prev_incidents"))
                                      / F.col("prev_incidents"), 2).alias("change_pct")))


def hourly_profile_from(unified: DataFrame) -> DataFrame:
    counts = unified.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("incidents"))
    grid = hours_grid(unified, "city")
    full = grid.join(counts, ["city", "hour"], "left").fillna(0, ["incidents"])
    w = Window.partitionBy("city")
    return full.select("city", F.col("hour").cast("int"), "incidents",
                       C.share("incidents", F.sum("incidents").over(w)).alias("share"))


def seasonal_profile_from(unified: DataFrame) -> DataFrame:
    tagged = unified.select("city", "month", "crime_category").unionByName(
        unified.select("city", "month", F.lit("ALL").alias("crime_category")))
    counts = tagged.groupBy("city", "crime_category", "month").agg(
        F.count(F.lit(1)).alias("incidents"))
    groups = counts.select("city", "crime_category").distinct().select(
        "city", "crime_category", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return (groups.join(counts, ["city", "crime_category", "month"], "left")
            .fillna(0, ["incidents"])
            .select("city", "crime_category", F.col("month").cast("int"), "incidents"))


def arrest_rate_from(clean_chicago: DataFrame) -> DataFrame:
    agg = clean_chicago.groupBy("crime_category").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest_made").isin(0, 1)).alias("known"),
        F.count_if(F.col("arrest_made") == 1).alias("arrests"))
    return agg.select("crime_category", "incidents", "known", "arrests",
                      C.round_half_even(F.try_divide(F.col("arrests").cast("double"), F.col("known")),
                                        4).alias("arrest_rate"))


def top_blocks_from(unified: DataFrame, k: int = 20) -> DataFrame:
    # written, so that the totals too come from one pass over the incidents
    counts = materialize(unified.groupBy("city", "block_address").agg(F.count(F.lit(1)).alias("incidents")),
                         "block-counts")
    totals = counts.groupBy("city").agg(F.sum("incidents").alias("_total"))
    top = top_k(counts.where(F.col("block_address").isNotNull()), ["city"], [F.desc("incidents"), F.asc("block_address")], k)
    return (top.join(totals, "city")
            .select("city", "rank", "block_address", "incidents",
                    C.share("incidents", "_total").alias("share")))


def incident_monthly_from(unified: DataFrame) -> DataFrame:
    return (unified.where(F.col("city").isNotNull() & F.col("year").isNotNull()
                          & F.col("month").isNotNull() & F.col("crime_category").isNotNull())
            .groupBy("city", "year", "month", "crime_category")
            .agg(F.count(F.lit(1)).alias("real_crime_count")))


# --------------------------------------------------------------------------- tables written

def publish_clean(tables: Tables, spec: CitySpec) -> DataFrame:
    return publish(tables, f"clean_{spec.name}_incidents", clean_city(tables, spec))


def publish_unified(tables: Tables) -> DataFrame:
    return publish(tables, "unified_incidents", unified_from(tables), ("city", "year"))


def publish_rejected(tables: Tables) -> DataFrame:
    """Writes the dropped rows by id and, as ``quarantined_incidents``, with all their raw fields."""
    rejected = publish(tables, "rejected_incidents", rejected_from(classified_from(tables)))
    publish(tables, "quarantined_incidents", quarantined_from(tables, rejected))
    return rejected


# --------------------------------------------------------------------------- jobs

def clean_chicago_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean city one's export and write the table: one row per case, 22 columns."""
    return publish_clean(Tables(spark, base_dir), CHICAGO)


def clean_seattle_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean city two's export and write the table: one row per report, 19 columns."""
    return publish_clean(Tables(spark, base_dir), SEATTLE)


def unified_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cities' incidents in one layout, written by city and year."""
    return publish_unified(Tables(spark, base_dir))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning_funnel_from(classified_from(Tables(spark, base_dir)))


def rejected_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row that the cleaning drops, with the first reason; written to quarantine."""
    return publish_rejected(Tables(spark, base_dir))


def unmapped_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    clean = (clean_city(t, CHICAGO).select(F.lit("chicago").alias("city"), "crime_type_raw",
                                           "crime_category")
             .unionByName(clean_city(t, SEATTLE).select(F.lit("seattle").alias("city"),
                                                        "crime_type_raw", "crime_category")))
    return unmapped_labels_from(clean, t.offense_taxonomy)


def case_amendments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    use_utc(spark)
    return case_amendments_from(t)


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_breakdown_from(unified_from(Tables(spark, base_dir)))


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_trend_from(unified_from(Tables(spark, base_dir)))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_profile_from(unified_from(Tables(spark, base_dir)))


def seasonal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_profile_from(unified_from(Tables(spark, base_dir)))


def arrest_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return arrest_rate_from(clean_city(Tables(spark, base_dir), CHICAGO))


def top_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_blocks_from(unified_from(Tables(spark, base_dir)))


def incident_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_monthly_from(unified_from(Tables(spark, base_dir)))
