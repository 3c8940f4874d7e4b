"""From hash buckets to groups of near-duplicates, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.llm.components import connected_components
from civiclens.llm.words import distinct, mix, similarity, slices
from civiclens.session import discard, materialize


NEIGHBOURS = 2  # compared with each stray on either side of it in a bucket
BLOCK = 2_000  # members of a bucket that one task compares with as many others
LEADS = (0.1, 0.0)  # how much closer than the threshold sketches must be, as a share of what is left to 1
SKETCH_WORDS = 16  # of 64 bits each
SLOTS = 1 << 24


def _following(keys: Column, at: Column) -> Column:
    """The start of each of the four keys after ``at``, as one number to sort a bucket by."""
    def start(after: int) -> Column:
        key = F.coalesce(F.get(keys, at + after), F.lit(0))
        return F.shiftleft(F.shiftrightunsigned(key, 48), 64 - 16 * after)

    return start(1).bitwiseOR(start(2)).bitwiseOR(start(3)).bitwiseOR(start(4))


def _strays(members: DataFrame, groups: DataFrame, tasks: int) -> DataFrame:
    """Pairs (``a``, ``b``) of neighbours in a bucket that are in different components so far.

    Buckets are sorted by range, so a large one is dealt to several tasks. A pair parted by a border
    between tasks is met in the other buckets that it shares.
    """
    placed = (members.join(groups.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
              .select("key", "order", "id", F.coalesce("component", "id").alias("component")))
    parted = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
              .where("lo < hi").select("key"))
    dealt = (placed.join(parted, "key").repartitionByRange(tasks, "key", "order", "id")
             .withColumn("task", F.spark_partition_id()))
    bucket = Window.partitionBy("task", "key").orderBy("order", "id")
    after = F.array(*[F.lead(F.struct("id", "component"), n).over(bucket) for n in range(1, NEIGHBOURS + 1)])
    return (dealt.withColumn("near", after).select("id", "component", F.explode("near").alias("near"))
            .where(F.col("near.component") != F.col("component"))
            .select(F.least("id", "near.id").alias("a"), F.greatest("id", "near.id").alias("b")).distinct())


def _likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` has no equal in ``wanted``.

    Each value stands for one of ``SLOTS`` bits, so the broadcast table has a fixed greatest size. It
    spares a following join from shuffling rows that it would drop.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    word = F.shiftright(slot, 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    words = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(words), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns))


def may_link(a: str, b: str, threshold: float) -> Column:
    """False only if the sketches ``a`` and ``b`` rule out a Jaccard similarity of ``threshold``.

    A bit of a sketch tells whether an odd number of the set's elements fall on it. Bits that differ
    therefore number no more than the elements that only one of the sets has.
    """
    bits = sum(F.bit_count(F.get(f"{a}.bits", F.lit(n)).bitwiseXOR(F.get(f"{b}.bits", F.lit(n))))
               for n in range(SKETCH_WORDS))
    most = (F.col(f"{a}.size") + F.col(f"{b}.size")) * (1 - threshold) + 1e-6
    return ((F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) * (1 + threshold) <= most)
            & (bits * (1 + threshold) <= most))


def _open_pairs(members: DataFrame, groups: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """All pairs (``a``, ``b``) that share a bucket, are in different components so far and may link.

    The members of a large bucket are dealt to blocks, and every two blocks meet in a place of their
    own, so no task gets a whole large bucket.
    """
    placed = (members.select("key", "id").join(groups, "id", "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    parted = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.ceil(F.count("*") / BLOCK).alias("blocks"))
              .where("lo < hi").select("key", "blocks"))
    block, other = F.col("block"), F.col("other")
    dealt = (placed.join(parted, "key").join(sketches, "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", F.least(block, other).alias("lo"), F.greatest(block, other).alias("hi"),
                     F.struct("id", "component", "block", "sketch").alias("item")))
    a, b = (dealt.withColumnRenamed("item", side) for side in ("a", "b"))
    once = (F.col("a.block") < F.col("b.block")) | ((F.col("lo") == F.col("hi")) & (F.col("a.id") < F.col("b.id")))
    return (a.join(b.hint("merge"), ["key", "lo", "hi"])
            .where(once & (F.col("a.component") != F.col("b.component")) & may_link("a.sketch", "b.sketch", threshold))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def bucket_components(keyed: DataFrame, texts: DataFrame, sketch: Callable[[DataFrame], DataFrame],
                      similarity: Callable[[DataFrame], DataFrame], threshold: float) -> DataFrame:
    """Groups of items that links of at least ``threshold`` similarity connect.

    ``keyed``, a written table, has ``id`` and ``keys``, an array of bucket keys; ``texts`` has
    ``id`` and ``text``, and rows of one id have one text. ``sketch`` takes such texts and returns
    ``id`` and ``sketch`` (see ``may_link``). ``similarity`` takes pairs (``a``, ``b``,
    ``text_a``, ``text_b``) and returns ``a``, ``b`` and their exact Jaccard ``similarity``. Returns
    ``id`` and ``component`` (its smallest id) of every item with a link.

    First each bucket's members are compared with its smallest one, which settles groups of copies.
    Members that this leaves apart are then compared with their neighbours in each of their buckets,
    sorted by the keys that follow there: the more keys two items share, the nearer they lie. Last,
    all pairs of a bucket that are still in different groups are compared, so no link between two
    items that share a bucket is missed. Sketches rule out most of these pairs without their texts.
    Pairs with closer sketches come first: they join most groups that any link joins, and pairs
    within a group need no comparison.
    """
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (keyed.select("id", "keys", F.posexplode("keys").alias("at", "key"))
            .select("id", "key", _following(F.col("keys"), F.col("at")).alias("order")))
    leaders = materialize(keyed.select("id", F.explode("keys").alias("key")).groupBy("key")
                          .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
                          .where("last > leader").select("key", "leader"), "shared-keys")
    members = materialize(_likely(rows, "key", leaders).distinct().join(leaders.hint("merge"), "key"), "buckets")
    ids = materialize(members.select("id").distinct(), "bucket-ids")
    found = materialize(_likely(texts, "id", ids).dropDuplicates(["id"]).join(ids.hint("merge"), "id", "left_semi"),
                        "bucket-texts")
    needed = materialize(found.join(sketch(found).hint("merge"), "id"), "sketched-texts")
    discard(leaders, ids, found)

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda c: needed.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"),
                                       F.col("sketch").alias(f"sketch_{c}"))
        both = (pairs.join(side("a"), "a").join(side("b"), "b").where(may_link("sketch_a", "sketch_b", threshold))
                .select("a", "b", "text_a", "text_b"))
        # comparing takes long for few bytes, so it is spread by number, not by size
        return materialize(similarity(both.repartition(tasks)).where(F.col("similarity") >= threshold)
                           .select("a", "b"), "bucket-links")

    star = linked(members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    groups = connected_components(star)
    near = linked(_strays(members, groups, tasks))
    links, done = star.union(near), []
    for lead in LEADS:
        joined = materialize(connected_components(links), "groups")
        found = linked(_open_pairs(members, joined, needed.select("id", "sketch"), threshold + lead * (1 - threshold)))
        links = links.union(found)
        done += [joined, found]
    result = materialize(connected_components(links), "groups")
    discard(members, needed, star, near, groups, *done)
    return result


def text_sketches(texts: DataFrame, cut: Callable, size: int) -> DataFrame:
    """``id`` and ``sketch`` of the shingle set of each text, for ``may_link``."""
    width = 64 * SKETCH_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                n = len(part)
                row, element, _ = distinct(*cut(part.column("text"), size))
                at, count = np.unique(row * width + (mix(element) % np.uint64(width)).astype("i8"), return_counts=True)
                odd = np.zeros(n * width, bool)
                odd[at[count % 2 == 1]] = True
                bits = pa.ListArray.from_arrays(np.arange(n + 1, dtype="i4") * SKETCH_WORDS, np.packbits(odd).view("i8"))
                sizes = pa.array(np.bincount(row, minlength=n))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.StructArray.from_arrays([sizes, bits], ["size", "bits"])], ["id", "sketch"])

    return texts.select("id", "text").mapInArrow(run, "id long, sketch struct<size: long, bits: array<long>>")


def text_similarity(pairs: DataFrame, cut: Callable, size: int) -> DataFrame:
    """``pairs`` (a, b, text_a, text_b) with the Jaccard ``similarity`` of their texts' shingle
    sets in place of the texts. ``cut`` makes the shingles of ``size`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1_000_000):
                found = similarity(part.column("text_a"), part.column("text_b"), cut, size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(found)], ["a", "b", "similarity"])

    return pairs.mapInArrow(run, "a long, b long, similarity double")
