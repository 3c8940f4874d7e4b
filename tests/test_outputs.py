"""The named tables and files that a whole run leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civiclens.plans import incidents, topics
from civiclens.sources.sinks import output_path, publish, write_csv, write_text_report
from civiclens.sources.tables import Tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_rerun_replaces_a_table_but_not_the_rows_already_returned(spark):
    tables = Tables(spark, "unused")
    first = publish(tables, "reruns", spark.range(5).withColumn("part", F.lit("a")), ("part",))
    second = publish(tables, "reruns", spark.range(2).withColumn("part", F.lit("b")), ("part",))
    assert (first.count(), second.count(), spark.table("reruns").count()) == (5, 2, 2)
    # a new session without a lasting catalog finds the files by name, and can replace them
    spark.sql("DROP TABLE reruns")
    assert spark.read.parquet(output_path(spark, "reruns")).count() == 2
    publish(tables, "reruns", spark.range(3))
    assert spark.table("reruns").count() == 3


def test_a_failed_run_leaves_the_old_table(spark):
    tables = Tables(spark, "unused")
    publish(tables, "kept", spark.range(4))
    with pytest.raises(Exception, match="broken"):
        publish(tables, "kept", spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert spark.table("kept").count() == 4


def test_reports_keep_line_order_and_csv_keeps_text(spark):
    lines = [(i, f"{'  ' * (i % 3)}line {i}") for i in range(1, 500)]
    write_text_report(spark.createDataFrame(lines[::-1], "line_no int, line string").repartition(7), "lines")
    read = spark.read.text(output_path(spark, "lines.txt"), wholetext=True).collect()
    assert [r.value for r in read] == ["".join(f"{line}\n" for _, line in lines)]
    said = [("a", 'x "y", z'), ("b", "two\nlines")]
    write_csv(spark.createDataFrame(said, "city string, said string"), "said", ("city",))
    back = spark.read.csv(output_path(spark, "said.csv"), header=True, multiLine=True, escape='"')
    assert sorted((r.city, r.said) for r in back.collect()) == said


def test_topic_report_is_one_text_file(spark, tiny):
    lines = topics.topic_report(spark, tiny).orderBy("line_no").collect()
    text = spark.read.text(output_path(spark, "topic_report.txt"), wholetext=True).collect()
    assert [r.value for r in text] == ["".join(f"{r.line}\n" for r in lines)] and lines
