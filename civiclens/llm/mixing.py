"""Mixing sources to target weights by Poisson replication, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import materialize
from civiclens.sources.tables import read_table

# Rates above this are split into several draws, as exp(-rate) would vanish.
LARGEST_DRAW = 200


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                 power: float = 0.5) -> DataFrame:
    """Mean number of copies for each ``source``: its target share over its actual share.

    ``weights`` gives target weights by source; sources that it doesn't name get none. Without
    it, the weight is the source's row count to ``power``: 1 leaves shares as they are, 0 makes
    them equal. Null is a source of its own, named by None. The total number of rows is kept.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "named string, weight double")
        weighted = (counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left")
                    .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    rows, total = weighted.agg(F.sum("n"), F.sum("weight")).first()
    share = F.try_divide(F.col("weight"), F.lit(total or 0.0))
    return weighted.select("source", (share * (rows or 0) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5,
                seed: int = 17) -> DataFrame:
    """``docs`` with each document repeated by a Poisson number, plus ``copy`` (from 1), shuffled.

    The mean is the rate of the document's source (see ``source_rates``), and the draw inverts
    the distribution at a hash of ``doc_id`` and ``seed``, so runs repeat. Rows of equal doc_id
    draw alike. Many documents get no copy: that is how a source shrinks. An existing column
    ``copy`` is replaced. Nulls in other columns and empty texts play no part.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("parts")
    # cumulative probabilities of 0, 1, 2, ... up to where the rest is below 1e-16
    steps = F.sequence(F.lit(1), F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 20).cast("int"))
    start = F.struct(F.exp(-F.col("mean")).alias("p"), F.array(F.exp(-F.col("mean"))).alias("sums"))
    add = lambda acc, k: F.struct(
        (acc["p"] * F.col("mean") / k).alias("p"),
        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1)
                                      + acc["p"] * F.col("mean") / k)).alias("sums"))
    rates = materialize(
        source_rates(docs, weights, power).withColumn("parts", parts).withColumn("mean", mean)
        .select(F.col("source").alias("_source"), F.col("parts").alias("_parts"),
                F.aggregate(steps, start, add, lambda acc: acc["sums"]).alias("_sums")),
        "source-rates")
    uniform = lambda part: (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), part), 11)
                            * F.lit(2.0**-53))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("_sums", lambda total: total <= uniform(part))))
    order = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", draws).where("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_source", "_parts", "_sums", "_copies")
            .withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .drop("_order"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed by the square roots of its source sizes."""
    return mix_sources(read_table(spark, base_dir, "documents"))
