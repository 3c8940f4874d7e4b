"""Connected components of a link table as a distributed union-find in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.session import discard, materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every id that occurs in ``links``: columns ``id`` and ``component``.

    ``component`` is the smallest id reachable over links. Each round points every node at
    its least neighbour (or itself), then contracts the links to these parents, until no link
    joins two different nodes. "Least" goes by id, which settles stars at once, and in every
    other round by a new hash, so long chains shrink by a constant factor whatever their ids.
    All steps are joins and partial aggregations: a node with very many links is never gathered
    in one task. Self links and repeated links count once; an empty table gives an empty result.
    """
    open_links = materialize(
        links.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .where("u < v").distinct(), "links")
    found = None
    step = 0
    while not open_links.isEmpty():
        rank = lambda c: F.xxhash64(c, F.lit(step)) if step % 2 else F.lit(0)
        order = lambda c: F.struct(rank(c).alias("rank"), F.col(c).alias("id"))
        both = open_links.select("u", "v").union(open_links.select("v", "u"))
        parents = materialize(
            both.groupBy("u").agg(F.min(order("v")).alias("near"))
            .select(F.col("u").alias("node"), F.least("near", order("u"))["id"].alias("parent")),
            "parents")
        if found is None:
            moved = parents.select(F.col("node").alias("id"), F.col("parent").alias("root"))
        else:
            moved = (found.join(parents, found.root == parents.node, "left")
                     .select("id", F.coalesce("parent", "root").alias("root")))
        of = lambda c: parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent"))
        contracted = materialize(
            open_links.join(of("u"), "u").join(of("v"), "v")
            .select(F.least("u_parent", "v_parent").alias("u"),
                    F.greatest("u_parent", "v_parent").alias("v"))
            .where("u < v").distinct(), "links")
        moved = materialize(moved, "roots")
        discard(open_links, parents, *([found] if found is not None else []))
        open_links, found, step = contracted, moved, step + 1
    if found is None:
        return open_links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    discard(open_links)
    least = found.groupBy("root").agg(F.min("id").alias("component"))
    return found.join(least, "root").select("id", "component")
