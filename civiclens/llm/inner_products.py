"""Exact search for the largest inner products of integer vectors.

Vectors are kept in blocks by descending length. The block of the longest gives each query its first
hits; by Cauchy-Schwarz, blocks too short to beat them are not visited. Within a block, vectors are
rotated to the singular vectors of the whole table, so that their first components carry most of a
product. A partial sum plus the product of the remaining lengths bounds the whole, and only pairs
that may still enter a query's hits are multiplied in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

BLOCK = 8192  # vectors of a block; a task holds one
RUN = 4096  # queries that a task holds
CHUNK, GROUP = 512, 256  # vectors and queries bounded at a time
ROUNDING = 1e-9  # far above the error of a double product, relative to the lengths


def quantized(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``vector`` (floor of ``scale`` times each component) and its ``length``.

    Rows with a null id and vectors that are null or have null or non-finite parts are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    square = lambda total, x: total + x.cast("double") * x.cast("double")
    return (table.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), square))))


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The column ``vector`` as an integer matrix."""
    flat = pa.chunked_array(table.column("vector")).combine_chunks().flatten().to_numpy()
    return flat.reshape(len(table), -1)


def rotation(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of ``vector`` over all rows, the strongest first.

    Tasks add up products of components; only their sums, one for each pair of dimensions, reach
    the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                rows = _matrix(batch).astype("f8")
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)),
                                              pa.array(total.ravel())], ["cell", "product"])

    cells = (vectors.select("vector").mapInArrow(products, "cell long, product double")
             .groupBy("cell").agg(F.sum("product").alias("product")).toPandas().sort_values("cell"))
    size = round(len(cells) ** 0.5)
    return np.linalg.eigh(cells["product"].to_numpy().reshape(size, size))[1][:, ::-1]


def _best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int):
    """The ``k`` best of each query, in order: the highest scores, then the smallest ids."""
    order = np.lexsort((vec_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    order = order[np.arange(len(order)) - first < k]
    return query[order], score[order], vec_id[order]


def search_block(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
                 vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int):
    """(query, score, vec_id, pairs multiplied): the ``k`` best of a block for each query.

    Only products of at least ``floors`` are told. A query's own id is no candidate.
    """
    ends = sorted({max(1, len(turn) // 8), max(1, len(turn) // 4), max(1, len(turn) // 2)})
    lengths = np.linalg.norm(vectors.astype("f8"), axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    sides = []
    for rows in (queries, vectors):
        turned = rows @ turn
        left = [np.sqrt(np.square(turned[:, end:]).sum(axis=1)) for end in ends]
        sides.append((turned, left))
    (q_turned, q_left), (v_turned, v_left) = sides
    q_lengths = np.linalg.norm(queries.astype("f8"), axis=1)
    told, multiplied = [], 0
    for at in range(0, len(queries), GROUP):
        own = np.arange(at, min(at + GROUP, len(queries)))
        floor = floors[own].astype("f8")
        hits = (own[:0], vectors[:0, 0], ids[:0])
        for start in range(0, len(vectors), CHUNK):
            # vectors from here on are no longer than this one
            live = own[q_lengths[own] * lengths[start] * (1 + ROUNDING) >= floor]
            if not len(live):
                break
            part = slice(start, start + CHUNK)
            sums = q_turned[live, :ends[0]] @ v_turned[part, :ends[0]].T
            slack = ROUNDING * q_lengths[live][:, None] * lengths[part]
            bound = sums + q_left[0][live][:, None] * v_left[0][part] + slack
            i, j = np.nonzero(bound >= floor[live - at][:, None])
            sums, slack = sums[i, j], slack[i, j]
            i, j = live[i], j + start
            for before, end, q_rest, v_rest in zip(ends, ends[1:], q_left[1:], v_left[1:]):
                sums = sums + np.einsum("ij,ij->i", q_turned[i, before:end], v_turned[j, before:end])
                keep = sums + q_rest[i] * v_rest[j] + slack >= floor[i - at]
                i, j, sums, slack = i[keep], j[keep], sums[keep], slack[keep]
            other = query_ids[i] != ids[j]
            i, j = i[other], j[other]
            multiplied += len(i)
            score = np.einsum("ij,ij->i", queries[i], vectors[j])
            hits = _best(*map(np.concatenate, zip(hits, (i, score, ids[j]))), k)
            full = np.flatnonzero(np.bincount(hits[0] - at, minlength=len(own)) == k)
            last = np.searchsorted(hits[0], full + at, side="right") - 1
            floor[full] = np.maximum(floor[full], hits[1][last])
        told.append(hits)
    query, score, vec_id = map(np.concatenate, zip(*told))
    good = score >= floors[query]
    return query[good], score[good], vec_id[good], multiplied


def _search(queries: DataFrame, index: DataFrame, turn: np.ndarray, k: int) -> DataFrame:
    """Each run of queries meets the blocks it was dealt to; ``floor`` is the least useful score."""
    def compare(asked: pa.Table, block: pa.Table) -> pa.Table:
        own = asked["vec_id"].to_numpy()
        empty = not len(asked) or not len(block)
        query, score, vec_id, _ = (np.empty((4, 0), "i8") if empty else search_block(
            _matrix(asked), own, asked["floor"].to_numpy(), _matrix(block),
            block["vec_id"].to_numpy(), turn, k))
        return pa.table({"query_id": own[query], "vec_id": vec_id, "score": score})

    return (queries.groupBy("block", "run").cogroup(index.groupBy("block", "run"))
            .applyInArrow(compare, "query_id long, vec_id long, score long"))


def largest_products(table: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product with each row of ``queries``.

    Both need ``vec_id`` and ``embedding``, all of one length; each component x counts as
    floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1, ties to the smaller vec_id),
    ``vec_id`` and ``score``, exact as long as it fits a long. Every row but those with the query's
    own vec_id is a candidate, so a query has fewer hits only if there are fewer. Vectors that are
    null or have null or non-finite parts take no part; zero vectors do. Repeated rows of the table
    are listed each; of queries with one vec_id, the one with the smallest vector is asked.
    """
    vectors = materialize(quantized(table, scale), "products-vectors")
    asked = quantized(queries, scale).groupBy("vec_id").agg(
        F.min(F.struct("vector", "length")).alias("v")).select("vec_id", "v.*")
    schema = "query_id long, rank int, vec_id long, score long"
    n, n_asked = vectors.count(), asked.count()
    if not n or not n_asked:
        return table.sparkSession.createDataFrame([], schema)
    turn = rotation(vectors)
    blocks, runs = -(-n // BLOCK), -(-n_asked // RUN)
    index = materialize(vectors.repartitionByRange(blocks, F.desc("length"), "vec_id")
                        .withColumn("block", F.spark_partition_id()), "products-index")
    asked = materialize(asked.withColumn("run", F.pmod(F.xxhash64("vec_id"), F.lit(runs)).cast("int")),
                        "products-queries")
    dealt = index.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    lengths = index.groupBy("block").agg(F.max("length").alias("longest"))

    least = F.lit(-(1 << 63)).cast("long")
    first = materialize(_search(asked.withColumn("block", F.lit(0)).withColumn("floor", least),
                                dealt.where("block = 0"), turn, k), "products-first")
    floors = (first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("hits"))
              .select("query_id", F.when(F.col("hits") >= k, F.col("least")).alias("reached")))
    last = index.agg(F.max("block")).first()[0]
    able = F.col("length") * F.col("longest") * (1 + ROUNDING) >= F.col("floor")
    others = (asked.join(floors, F.col("vec_id") == F.col("query_id"), "left")
              .withColumn("floor", F.coalesce("reached", least))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
              .join(lengths, "block").where(able & (F.col("block") > 0)))
    rest = _search(others.select("vec_id", "vector", "floor", "block", "run"),
                   dealt.where("block > 0"), turn, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = materialize(first.union(rest).withColumn("rank", F.row_number().over(order))
                         .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"),
                         "products")
    discard(vectors, index, asked, first)
    return ranked


def largest_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest products over all ``embeddings`` for rows whose vec_id is divisible by 50."""
    table = read_table(spark, base_dir, "embeddings")
    return largest_products(table, table.where(F.col("vec_id") % 50 == 0))
