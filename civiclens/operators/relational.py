"""Generic relational building blocks: ordered dedup, top-k, lookups, dense grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows; larger sides
# are left to the planner (sort-merge or shuffled hash join).
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if its row count is proven small, otherwise return it as is.

    The count is one cheap job over a lookup table; it keeps a table that has grown
    beyond expectation from being shipped to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_extreme(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or smallest) ``order`` tuple.

    ``row_number() = 1`` lets the scan drop columns that later steps don't use, and Spark keeps
    only the first row per key of each map task before the shuffle.
    """
    order_by = [F.desc(c) if latest else F.asc(c) for c in order]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", first).where("_place = 1").drop("_place")


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    exchange, so only ``k`` rows per group and map task are shuffled.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def value_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Frequencies of non-null key combinations."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mode_by_group(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per group, ties by the lowest value.

    Two hash aggregations (count per value, then the best count per group); both
    combine map-side, so a hot group is never gathered in one task.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    # highest count first, then the lowest value: the minimum of (-count, value)
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counts.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b._v").alias(out))


def hours_grid(df: DataFrame, key: str, n: int = 24, start: int = 0,
               name: str = "hour") -> DataFrame:
    """Every ``key`` value of ``df`` paired with each of ``n`` consecutive integers."""
    return (df.select(key).distinct()
            .select(key, F.explode(F.sequence(F.lit(start), F.lit(start + n - 1))).alias(name)))
