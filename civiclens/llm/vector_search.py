"""Nearest vectors by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns each unit vector;
its bucket is the signed axis nearest to it. A query probes the axes nearest to itself in each of
several tables, and what it finds there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.llm.vectors import compare_buckets, units, usable
from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

# Measured on 10,000 random vectors of 64 dimensions, the hardest case: recall 0.97.
TABLES, PROBES = 8, 10


def _rotations(vectors: np.ndarray, tables: int, seed: int = 5) -> Iterator[np.ndarray]:
    """The vectors, padded to a power of two, under each table's pseudo-rotation."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    rng = np.random.default_rng(seed)
    for _ in range(tables):
        turned = padded
        for _ in range(3):
            turned = turned * rng.choice([-1.0, 1.0], size)
            step = 1
            while step < size:
                pairs = turned.reshape(len(turned), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1],
                                   pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
                step *= 2
            turned = turned / np.sqrt(size)
        yield turned


def signed_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Buckets (rows x tables x probes) of the axes nearest to each vector, the nearest first."""
    found = []
    for table, turned in enumerate(_rotations(vectors, tables)):
        both = np.concatenate([turned, -turned], axis=1)
        nearest = np.argsort(-both, axis=1, kind="stable")[:, :probes]
        found.append(nearest + table * both.shape[1])
    return np.stack(found, axis=1)


def _with_buckets(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                axes = signed_axes(units(batch.column("vector")), tables, probes)
                axes = axes.reshape(len(batch), -1)
                offsets = np.arange(0, axes.size + 1, axes.shape[1], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, axes.ravel().astype("i8"))],
                    ["id", "vector", "buckets"])

    return (vectors.mapInArrow(run, "id long, vector array<float>, buckets array<long>")
            .select("id", "vector", F.explode("buckets").alias("bucket")))


def _nearest(k: int):
    def compare(queries: pa.Table, index: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(queries) or not len(index):
            return
        index = index.sort_by("id")
        ids, vectors = index["id"].to_numpy(), units(index["vector"].combine_chunks())
        for at in range(0, len(queries), 512):
            part = queries.slice(at, 512)
            own = part["id"].to_numpy()
            scores = units(part["vector"].combine_chunks()) @ vectors.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            # equal vectors may differ in the last digits; they rank by id
            best = np.argsort(-scores.round(12), axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, axis=1).ravel()
            told = np.isfinite(score)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, best.shape[1])[told]), pa.array(ids[best].ravel()[told]),
                 pa.array(score[told])], ["query_id", "vec_id", "score"])
    return compare


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 5, tables: int = TABLES,
                    probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``, by cosine.

    Both need a unique ``vec_id`` and ``embedding`` of one length. Returns ``query_id``, ``rank``
    (from 1, ties to the smaller vec_id), ``vec_id`` and ``score``. A query's own vec_id is no
    candidate. Vectors that are null, all zero, or have null or non-finite parts take no part. A
    query that finds fewer than ``k`` is compared with every row, so it gets all there are.
    """
    ready = lambda df: df.where(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    role = lambda df, indexed: df.withColumn("in_index", F.lit(indexed)).withColumn(
        "in_queries", F.lit(not indexed))
    index = role(_with_buckets(ready(table), tables, 1), True)
    schema = "query_id long, vec_id long, score double"
    search = lambda asked, indexed: compare_buckets(
        indexed.unionByName(role(asked, False)), _nearest(k), schema)
    found = materialize(search(_with_buckets(ready(queries), tables, probes), index).groupBy(
        "query_id", "vec_id").agg(F.max("score").alias("score")), "nearest")
    served = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = ready(queries).join(served, F.col("id") == F.col("query_id"), "left_anti")
    # the first table's buckets hold every row once; all axes together are a full search
    first = role(_with_buckets(ready(table), 1, 1), True)
    rest = materialize(search(_with_buckets(short, 1, 1 << 30), first), "nearest")
    all_found = found.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "vec_id")
    ranked = materialize(all_found.withColumn("rank", F.row_number().over(order))
                         .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"),
                         "nearest")
    discard(found, rest)
    return ranked


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every row whose vec_id is divisible by 50."""
    table = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0))
