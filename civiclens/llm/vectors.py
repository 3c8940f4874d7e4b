"""Comparing vectors that share a hash bucket, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 2048


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, no null or non-finite parts, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(column) -> np.ndarray:
    """A list column without nulls as a matrix of unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # lengths can't overflow or vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_buckets(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare(queries, index)`` on the rows of each bucket.

    ``rows`` has ``bucket``, ``in_index`` and ``in_queries`` beside what ``compare`` reads from
    the two tables it gets. A large bucket's index rows are split into parts of about BLOCK rows;
    every part meets all queries of the bucket, in runs, so no task holds a whole bucket. Buckets
    without a possible pair are left out.
    """
    sizes = (rows.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum(F.col("in_index").cast("long")).alias("n_index"),
        F.sum(F.col("in_queries").cast("long")).alias("n_queries"))
        .where("size > 1 and n_index > 0 and n_queries > 0")
        .select("bucket", F.ceil(F.col("n_index") / BLOCK).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = (rows.join(sizes, "bucket").withColumn("own", own)
             .withColumn("part", F.explode(F.when(F.col("in_queries"), everywhere)
                                           .otherwise(F.array("own"))))
             .withColumn("in_index", F.col("in_index") & (F.col("part") == F.col("own")))
             .drop("parts", "own")
             .repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.desc("in_index")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        state = {"key": None, "index": None}

        def flush():
            if held:
                table = pa.Table.from_batches(held).combine_chunks()
                held.clear()
                if state["index"] is None:  # index rows come first
                    state["index"] = table.filter(table["in_index"])
                yield from compare(table.filter(table["in_queries"]), state["index"])

        for batch in batches:
            bucket = batch.column("bucket").to_numpy(zero_copy_only=False)
            part = batch.column("part").to_numpy(zero_copy_only=False)
            new = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0)) + 1
            for start, end in zip([0, *new], [*new, len(batch)]):
                if start == end:
                    continue
                key = (bucket[start], part[start])
                if key != state["key"] or sum(map(len, held)) > 4 * BLOCK:
                    yield from flush()
                if key != state["key"]:
                    state.update(key=key, index=None)
                held.append(batch.slice(start, end - start))
        yield from flush()

    return dealt.mapInArrow(run, schema)
