"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random directions and quantised. Several such numbers make a bucket
key, one for each of several tables, and vectors of a bucket are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.components import connected_components
from civiclens.llm.vectors import compare_buckets, units, usable
from civiclens.llm.words import mix
from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

THRESHOLD = 0.95
# A pair at cosine 0.95 shares a bucket with probability 0.998, closer pairs more surely.
TABLES, PROJECTIONS, WIDTH = 24, 5, 1.0


def table_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """Bucket keys (rows x TABLES) of unit vectors."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor(vectors @ directions / WIDTH + rng.uniform(size=TABLES * PROJECTIONS))
    steps = steps.astype("i8").view("u8").reshape(-1, TABLES, PROJECTIONS)
    key = np.tile(np.arange(1, TABLES + 1, dtype="u8"), (len(vectors), 1))
    for k in range(PROJECTIONS):
        key = mix(key * np.uint64(31) + steps[:, :, k])
    return key.view("i8")


def _compare(threshold: float):
    def compare(queries: pa.Table, index: pa.Table) -> Iterator[pa.RecordBatch]:
        table = queries["table_no"][0].as_py()
        for at in range(0, len(queries), 1024):
            part = queries.slice(at, 1024)
            q, i = (t["id"].to_numpy() for t in (part, index))
            linked = units(part["vector"].combine_chunks()) @ units(
                index["vector"].combine_chunks()).T >= threshold
            linked &= q[:, None] != i[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # count a pair in the first table that brings it together
            keys = [np.stack(t["keys"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES))
                    for t in (part, index)]
            fresh = np.ones(len(a), bool)
            for t in range(table):
                fresh &= keys[0][a, t] != keys[1][b, t]
            links = np.bincount(a[fresh], index["copies"].to_numpy()[b[fresh]], len(q))
            # every row gets the least id that links within this block reach
            mine, theirs = q.copy(), i.copy()
            while True:
                before = mine.copy()
                np.minimum.at(mine, a, theirs[b])
                np.minimum.at(theirs, b, mine[a])
                if (mine == before).all():
                    break
            ids = np.concatenate([q, i])
            reached = np.concatenate([mine, theirs])
            links = np.concatenate([links, np.zeros(len(i))]).astype("i8")
            told = (ids != reached) | (links > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[told]) for x in (ids, reached, links)], ["id", "reached", "links"])
    return compare


def linked_vectors(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at a cosine of at least ``threshold``),
    ``component_id`` (least vec_id that links reach, itself included) and ``kept`` (true for that
    vector alone).

    Equal vectors are compared once and counted in full. A vector that is null, all zero, or has
    null or non-finite parts links with nothing. ``table`` needs a unique ``vec_id`` and
    ``embedding``; vectors of another length than the first are an error. Other columns are
    ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = table_keys(units(batch.column("vector")))
                offsets = np.arange(0, keys.size + 1, TABLES, dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, keys.ravel())],
                    [*batch.schema.names, "keys"])

    vectors = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    # -0.0 and 0.0 are one value
    same = F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0)))
    ready = vectors.where(usable("vector"))
    classes = materialize(
        ready.groupBy(same.alias("digest"))
        .agg(F.min(F.struct("id", "vector")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "first.*", "copies")
        .mapInArrow(run, "digest long, id long, vector array<float>, copies long, keys array<long>"),
        "vectors")
    rows = classes.select("id", "vector", "copies", "keys", F.posexplode("keys").alias("table_no", "bucket"),
                          F.lit(True).alias("in_index"), F.lit(True).alias("in_queries"))
    found = materialize(compare_buckets(rows, _compare(threshold), "id long, reached long, links long"),
                        "vector-links")
    groups = connected_components(found, "id", "reached")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = materialize(
        classes.select("digest", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "vector-groups")
    discard(classes, found)
    alone = ~usable("vector")
    # vectors that can't be compared get a digest of their own, which matches none
    digest = F.when(alone, F.xxhash64(F.lit("none"), "id")).otherwise(same)
    return (vectors.select("id", digest.alias("digest")).join(named, "digest", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups over the whole ``embeddings`` table."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
