"""Cleaning and incident reports over planted rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civiclens.functions import columns as C
from civiclens.plans import incidents as I
from civiclens.config import CHICAGO, SEATTLE
from civiclens.sources.tables import SCHEMAS

# Made-up export lines; what isn't named is null.
CHICAGO_ROW = dict(source_file="f", case_number="AA1", occurred_at="03/01/2020 12:30:00 AM", primary_type="theft",
                   latitude="41.8", longitude="-87.6")
SEATTLE_ROW = dict(source_file="f", report_number="2020-1", offense_date="2020-03-01 00:30:00",
                   nibrs_offense_code_description="Theft", latitude="47.6", longitude="-122.3")


def _table(spark, name, base, rows):
    fields = SCHEMAS[name].fieldNames()
    full = [{"row_id": i} | base | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in full], SCHEMAS[name])


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame([("THEFT", "Theft"), ("THEFT", "Theft"), ("ODD LABEL", "Other"), ("BATTERY", "Assault")],
                                 "label string, category string")


def test_clean_values_of_the_first_feed(spark, taxonomy):
    raw = _table(spark, "chicago_incidents", CHICAGO_ROW, [dict(
        case_number=" AA1 ", occurred_at="12/31/2021 12:05:09 PM", block="012XX  W   OAK ST ", iucr="820",
        primary_type=" Theft ", description="nan", location_description="", arrest="TRUE", domestic=" true",
        beat="25.0", district="2F", ward="25.5", community_area="NaN", fbi_code=" 06 ", latitude="41.88123449",
        longitude=" -87.6298765 ")])
    row = I.clean_feed(raw, taxonomy, CHICAGO).first().asDict()
    assert row == {
        "case_id": "AA1", "offense_datetime": dt.datetime(2021, 12, 31, 12, 5, 9), "year": 2021, "month": 12, "day": 31,
        "hour": 12, "day_of_week": "Friday", "crime_category": "Theft", "crime_type_raw": "THEFT",
        "crime_description": None, "block_address": "012XX W OAK ST", "location_description": None, "beat": 25,
        "district": None, "ward": None, "community_area": None, "latitude": 41.881234, "longitude": -87.629876,
        "iucr_code": "0820", "fbi_code": "06", "arrest_made": 1, "domestic": -1}


def test_clean_values_of_the_second_feed(spark, taxonomy):
    raw = _table(spark, "seattle_incidents", SEATTLE_ROW, [
        dict(report_number="a", offense_date="2021-07-04T23:59:59", shooting_type_group=" handgun ", beat="M1",
             neighborhood="CAPITOL   HILL"),
        dict(report_number="b", shooting_type_group="Shots Fired", nibrs_offense_code_description="unknown thing"),
        dict(report_number="c", offense_date="REDACTED"), dict(report_number="d", latitude="-1.0"),
        dict(report_number="e", offense_date="2007-12-31 23:59:59"), dict(report_number="g", offense_date="2008-01-01 00:00:00")])
    rows = {r.case_id: r for r in I.clean_feed(raw, taxonomy, SEATTLE).collect()}
    assert set(rows) == {"a", "b", "g"}
    assert (rows["a"].offense_datetime, rows["a"].shooting_type) == (dt.datetime(2021, 7, 4, 23, 59, 59), "Handgun")
    assert (rows["a"].beat, rows["a"].neighborhood, rows["a"].crime_category) == ("M1", "CAPITOL HILL", "Theft")
    assert (rows["b"].shooting_type, rows["b"].crime_category, rows["b"].crime_type_raw) == (None, "Other", "UNKNOWN THING")


def test_stages_of_cleaning_in_order(spark, taxonomy):
    """Years and city borders are inclusive; the latest row counts even if its place is bad."""
    lines = [
        ("clean", dict(case_number="years0", occurred_at="01/01/2001 12:00:00 AM")),
        ("clean", dict(case_number="years1", occurred_at="12/31/2025 11:59:59 PM")),
        ("bad_date", dict(case_number="years2", occurred_at="12/31/2000 11:59:59 PM")),
        ("bad_date", dict(case_number="years3", occurred_at="01/01/2026 12:00:00 AM")),
        ("bad_date", dict(case_number=None, occurred_at="junk")), ("missing_id", dict(case_number=" n/a ")),
        ("clean", dict(case_number="corner0", latitude="41.60", longitude="-87.95")),
        ("clean", dict(case_number="corner1", latitude="42.10", longitude="-87.50")),
        ("bad_coordinates", dict(case_number="out0", latitude="41.599999")),
        ("bad_coordinates", dict(case_number="out1", longitude="-87.499999")),
        ("bad_coordinates", dict(case_number="out2", latitude=None)),
        ("duplicate", dict(case_number="moved")), ("bad_coordinates", dict(case_number=" moved", latitude="0")),
        ("duplicate", dict(case_number="changed")), ("clean", dict(case_number="changed", primary_type="BATTERY")),
        ("bad_date", dict(case_number="changed", occurred_at=None))]
    raw = _table(spark, "chicago_incidents", CHICAGO_ROW, [r for _, r in lines])
    got = {r.row_id: r.reason for r in I.classify_rows(raw, CHICAGO).collect()}
    assert got == {i: reason for i, (reason, _) in enumerate(lines)}
    clean = {r.case_id: r.crime_category for r in I.clean_feed(raw, taxonomy, CHICAGO).collect()}
    assert len(clean) == 5 and clean["changed"] == "Assault"


def test_unified_layout(spark, taxonomy):
    flags = [dict(case_number="y", arrest="true", domestic="false", beat="7"), dict(case_number="n", arrest="1")]
    a = I.clean_feed(_table(spark, "chicago_incidents", CHICAGO_ROW, flags), taxonomy, CHICAGO)
    b = I.clean_feed(_table(spark, "seattle_incidents", SEATTLE_ROW, [dict(beat="M1")]), taxonomy, SEATTLE)
    rows = {r.case_id: r for r in I.unify(a, b).collect()}
    assert {k: (r.city, r.beat, r.arrest_made, r.domestic) for k, r in rows.items()} == {
        "y": ("chicago", "7", True, False), "n": ("chicago", None, None, None), "2020-1": ("seattle", "M1", None, None)}
    assert rows["y"].datetime == dt.datetime(2020, 3, 1, 0, 30) and len(rows["y"]) == 14


@pytest.fixture(scope="module")
def unified(spark):
    """(category, year, month, hour, block, arrest) of made-up incidents, and one of another city."""
    rows = [("Theft", 2020, 1, 0, "A", 1), ("Theft", 2020, 1, 5, "A", 0), ("Theft", 2021, 2, 5, "B", -1),
            ("Assault", 2021, 1, 23, "B", 1), ("Fraud", 2023, 12, 5, None, -1), ("Fraud", 2023, 12, 5, "C", -1)]
    return spark.createDataFrame([("chicago", *r) for r in rows] + [("seattle", "Theft", 2020, 7, 3, "A", -1)],
                                 "city string, crime_category string, year int, month int, hour int,"
                                 " block_address string, arrest_made int")


def _set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_counts_shares_and_trends(unified):
    assert _set(I.category_breakdown_from(unified), "city", "rank", "crime_category", "incidents", "share") == {
        ("chicago", 1, "Theft", 3, 0.5), ("chicago", 2, "Fraud", 2, 0.3333), ("chicago", 3, "Assault", 1, 0.1667),
        ("seattle", 1, "Theft", 1, 1.0)}
    assert _set(I.yearly_trend_from(unified), "city", "year", "incidents", "prev_incidents", "change_pct") == {
        ("chicago", 2020, 2, None, None), ("chicago", 2021, 2, 2, 0.0), ("chicago", 2023, 2, None, None),
        ("seattle", 2020, 1, None, None)}
    hours = {(r.city, r.hour): (r.incidents, r.share) for r in I.hourly_profile_from(unified).collect()}
    assert len(hours) == 48 and hours["chicago", 5] == (4, 0.6667) and hours["seattle", 5] == (0, 0.0)
    months = {(r.city, r.crime_category, r.month): r.incidents for r in I.seasonal_profile_from(unified).collect()}
    assert len(months) == 12 * 6 and sum(months.values()) == 14
    assert (months["chicago", "Theft", 1], months["chicago", "ALL", 1], months["chicago", "Fraud", 1]) == (2, 3, 0)
    assert _set(I.arrest_rate_from(unified.where("city = 'chicago'")), "crime_category", "known", "arrests", "arrest_rate") == {
        ("Theft", 2, 1, 0.5), ("Assault", 1, 1, 1.0), ("Fraud", 0, 0, None)}
    assert _set(I.top_blocks_from(unified, 2), "city", "rank", "block_address", "incidents", "share") == {
        ("chicago", 1, "A", 2, 0.3333), ("chicago", 2, "B", 2, 0.3333), ("seattle", 1, "A", 1, 1.0)}
    assert ("chicago", 2020, 1, "Theft", 2) in _set(
        I.incident_monthly_from(unified), "city", "year", "month", "crime_category", "real_crime_count")


def test_block_report_reads_incidents_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("chicago", b) for b in ("A", "A", "B", None)], 2).map(seen)
    unified = spark.createDataFrame(rows, "city string, block_address string")
    assert _set(I.top_blocks_from(unified), "rank", "block_address", "incidents", "share") == {
        (1, "A", 2, 0.5), (2, "B", 1, 0.25)}
    assert read.value == 4


def test_labels_without_a_category(spark, taxonomy):
    clean = spark.createDataFrame([("chicago", "ODD LABEL", "Other")] * 2 + [("chicago", "NEW", "Other"), ("chicago", "THEFT", "Theft")],
                                  "city string, crime_type_raw string, crime_category string")
    assert _set(I.unmapped_labels_from(clean, taxonomy), "crime_type_raw", "rows", "in_taxonomy") == {
        ("ODD LABEL", 2, True), ("NEW", 1, False)}


def test_column_rules(spark):
    """Numbers, times and texts at the edges of their rules."""
    rules = [
        (C.whole_number, {"5": 5, "-3.0": -3, "1e3": 1000, "5\n": 5, "5.5": None, "1_0": None, " ": None}),
        (C.whole_number_raw, {"5": 5, " 5": None, "5\n": None}),
        (C.zero_pad, {"820": "0820", "12345": "12345", " 1A ": "001A", "nan": None}),
        (C.tristate_flag, {"TRUE": 1, "false": 0, " true": -1, "Y": -1, "": -1}),
        (C.parse_coordinate, {"41.1234565": 41.123456, "-0": 0.0, "NaN": None, "n/a": None, "1,5": None}),
        (C.epoch_seconds, {"123.9": 123, "yesterday": None, "253402300800": None, "253402300799": 253402300799}),
        (C.normalize_whitespace, {" a \t\n b ": "a b", " ": None}),
        (C.normalize_label, {" theft ": "THEFT", "": ""})]
    for rule, cases in rules:
        df = spark.createDataFrame([(k,) for k in [*cases, None]], "v string")
        got = {r.v: r.x for r in df.select("v", rule("v").alias("x")).collect()}
        missing = {C.tristate_flag: -1, C.normalize_label: ""}.get(rule)
        assert got == cases | {None: missing}, rule.__name__
    moments = {-1: (1969, 12, 31, 23, "Wednesday"), 0: (1970, 1, 1, 0, "Thursday"), 1709251199: (2024, 2, 29, 23, "Thursday")}
    df = spark.createDataFrame([(k,) for k in moments], "e long")
    parts = [v.alias(k) for k, v in C.utc_parts("e").items()]
    assert {r[0]: tuple(r)[1:] for r in df.select("e", *parts).collect()} == moments
