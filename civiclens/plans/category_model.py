"""Predicting an incident's crime category from when and where it happened.

One multinomial logistic regression per city learns from all years before the latest. Its features
are known values of hour, weekday, month and beat, and the scaled coordinates, so a model's size
depends on the calendar and the number of beats, never on the number of incidents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.columns import share
from civiclens.plans import incidents as I
from civiclens.session import discard, materialize, use_utc
from civiclens.sources.sinks import publish
from civiclens.sources.tables import Tables

PARTS = ("hour", "weekday", "month", "beat")
CHECKED = 5  # one in so many training rows checks whether the features help at all
KEY = ("city", "case_id", "crime_category")


def _features(unified: DataFrame) -> DataFrame:
    return unified.select(
        *KEY, F.year("datetime").alias("year"), F.hour("datetime").cast("string").alias("hour"),
        F.weekday("datetime").cast("string").alias("weekday"), F.month("datetime").cast("string").alias("month"),
        F.coalesce("beat", F.lit(" ")).alias("beat"), "latitude", "longitude")


def _fit(rows: DataFrame) -> PipelineModel:
    codes = [f"{c}_code" for c in PARTS]
    label = StringIndexer(inputCol="crime_category", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
    return Pipeline(stages=[
        label,
        # a beat that the training years don't have gets a code of its own
        StringIndexer(inputCols=list(PARTS), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_known" for c in PARTS], dropLast=False),
        VectorAssembler(inputCols=["latitude", "longitude"], outputCol="point"),
        StandardScaler(inputCol="point", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=[f"{c}_known" for c in PARTS] + ["scaled"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, standardization=False, maxIter=60),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=label.labels),
    ]).fit(rows)


def _most_frequent(rows: DataFrame) -> str:
    counts = rows.groupBy("crime_category").count()
    return counts.orderBy(F.desc("count"), "crime_category").first().crime_category


def _helps(train: DataFrame) -> bool:
    """Whether a model beats the most frequent category on training rows that it hasn't seen, by
    more than one standard error of the difference."""
    part = F.pmod(F.xxhash64("case_id"), F.lit(CHECKED))
    rest, checked = train.where(part != 0), train.where(part == 0)
    if rest.isEmpty() or checked.isEmpty():
        return False
    # fitting leaves out labels of which no row is known
    known = checked.join(F.broadcast(rest.select("crime_category").distinct()), "crime_category", "left_semi")
    right = lambda c: (F.col(c) == F.col("crime_category")).cast("int")
    gain = right("predicted_category") - right("usual")
    judged = _fit(rest).transform(known).withColumn("usual", F.lit(_most_frequent(rest)))
    n, mean, spread = judged.agg(F.count("*"), F.avg(gain), F.stddev_pop(gain)).first()
    return bool(n) and mean > spread / n ** 0.5


def predict_latest_year(unified: DataFrame) -> DataFrame:
    """``predicted_category`` of each city's incidents of its latest year, and ``usual_category``, the
    most frequent one of the years before, from which alone the city's model learns.

    Where time and place tell nothing about the category, the most frequent one is predicted. A city
    with a single year gives no rows. A null beat is a beat of its own.
    """
    rows = materialize(_features(unified), "category-features")
    latest = {r.city: r.year for r in rows.groupBy("city").agg(F.max("year").alias("year")).collect()}
    found = []
    for city, year in sorted(latest.items()):
        own = rows.where(F.col("city") == city)
        train, test = own.where(F.col("year") < year).drop("year"), own.where(F.col("year") == year)
        if train.isEmpty():
            continue
        usual = _most_frequent(train)
        if train.select("crime_category").distinct().count() > 1 and _helps(train):
            # test rows may have categories that the model can't know, so it never sees them
            blind = test.withColumnRenamed("crime_category", "_actual").withColumn("crime_category", F.lit(usual))
            predicted = _fit(train).transform(blind).drop("crime_category").withColumnRenamed("_actual", "crime_category")
        else:
            predicted = test.withColumn("predicted_category", F.lit(usual))
        found.append(predicted.select(*KEY, "predicted_category", F.lit(usual).alias("usual_category")))
    none = rows.select(*KEY, F.lit("").alias("predicted_category"), F.lit("").alias("usual_category")).limit(0)
    result = materialize(reduce(DataFrame.unionByName, found, none), "category-predictions")
    discard(rows)
    return result


def accuracy_from(predictions: DataFrame) -> DataFrame:
    """Per city, the share of right predictions beside that of always naming the most frequent category."""
    right = lambda c: F.count_if(F.col(c) == F.col("crime_category"))
    return predictions.groupBy("city").agg(
        F.count("*").alias("incidents"), share(right("predicted_category"), F.count("*")).alias("accuracy"),
        share(right("usual_category"), F.count("*")).alias("accuracy_of_most_frequent"))


def predict_incident_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted categories of each city's latest year. Their accuracy is written to the table
    ``incident_category_accuracy``."""
    use_utc(spark)
    tables = Tables(spark, base_dir)
    predictions = predict_latest_year(I.unified_from(tables))
    publish(tables, "incident_category_accuracy", accuracy_from(predictions))
    return predictions.drop("usual_category")
