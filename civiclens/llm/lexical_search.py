"""Exact ranked search of words in documents, as inner products searched through ball trees.

A document is a sparse vector of damped term frequencies, and an item of weights for its terms. Tasks
hold some thousand documents each and build a tree over them, in which a node has a centroid and
radii. They bound the score of all documents below the node, so an item looks into the most promising
subtrees first and stops when no other can reach its hits. A single radius over all terms would rule
nothing out, as texts differ in too many words, so nodes keep one for each term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.llm.words import slices
from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # in UTF-8, after ASCII lower-casing
PART = 4096  # documents in a tree, on average
TERMS = 8192  # distinct terms of the items that are searched together, at most but for a large item
LEAF = 8  # documents of a leaf
SKETCH = 32  # dimensions that documents are hashed to for splitting
ROUNDING = 1 + 1e-9  # far above the error of a bound in doubles


def term_counts(table: DataFrame, key: str) -> DataFrame:
    """``key``, ``n`` (terms with repeats), ``terms`` and ``counts`` (aligned) of each ``text``.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.large_binary()).to_pylist()
                bags = [Counter(TERM.findall((text or b"").lower())) for text in texts]
                ends = np.cumsum([0, *map(len, bags)]).astype("i4")
                terms = pa.array([term for bag in bags for term in bag], pa.binary()).cast("string")
                counts = pa.array([c for bag in bags for c in bag.values()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array([bag.total() for bag in bags], pa.int64()),
                     pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, counts)],
                    [key, "n", "terms", "counts"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, "text").mapInArrow(
        count, f"`{key}` {kind}, n long, terms array<string>, counts array<long>")


class BallTree:
    """A binary tree over documents given as (doc, term, value), sorted by doc, none without terms."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, weight: np.ndarray):
        n, size = doc[-1] + 1, len(weight)
        rng = np.random.default_rng(7)
        cell, sign = rng.integers(0, SKETCH, size), rng.choice([-1.0, 1.0], size)
        sketch = np.bincount(doc * SKETCH + cell[term], sign[term] * value * weight[term],
                             n * SKETCH).reshape(n, SKETCH)
        levels = max(0, int(np.ceil(np.log2(n / LEAF))))
        self.order, self.edges = self._split(sketch, levels)
        # terms of the documents in their new order
        place = np.argsort(self.order)
        resorted = np.argsort(place[doc], kind="stable")
        doc, self.term, self.value = place[doc][resorted], term[resorted], value[resorted]
        self.starts = np.searchsorted(doc, np.arange(n + 1))
        leaf = np.searchsorted(self.edges, doc, side="right") - 1
        self.reach = self._bounds(leaf, size)

    @staticmethod
    def _split(sketch: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
        """Halve the documents ``levels`` times, between the two that lie farthest apart."""
        order, edges = np.arange(len(sketch)), np.array([0, len(sketch)])
        for _ in range(levels):
            for start, end in zip(edges, edges[1:]):
                rows = sketch[order[start:end]]
                one = rows[np.argmax(np.square(rows - rows.mean(axis=0)).sum(axis=1))]
                other = rows[np.argmax(np.square(rows - one).sum(axis=1))]
                order[start:end] = order[start:end][np.argsort(rows @ (other - one), kind="stable")]
            edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2]))
        return order, edges

    def _bounds(self, leaf: np.ndarray, size: int) -> np.ndarray:
        """Centroid plus radius for each node and term; the children of node i are 2i+1 and 2i+2."""
        documents = np.diff(self.edges).astype("f8")
        cell = leaf * size + self.term
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=-1))
        told, value = cell[order][first], self.value[order].astype("f8")
        held = documents[told // size]
        everywhere = np.diff(np.append(first, len(order))) == held
        mean = np.add.reduceat(value, first) / held
        least = np.where(everywhere, np.minimum.reduceat(value, first), 0.0)
        centre, radius = np.zeros((2, len(documents), size))
        centre.ravel()[told] = mean
        radius.ravel()[told] = np.maximum(np.maximum.reduceat(value, first) - mean, mean - least)
        levels = [centre + radius]
        while len(centre) > 1:
            share = documents[:, None] / np.repeat(documents[::2] + documents[1::2], 2)[:, None]
            above = (centre * share)[::2] + (centre * share)[1::2]
            apart = np.abs(centre - np.repeat(above, 2, axis=0)) + radius
            centre, radius = above, np.maximum(apart[::2], apart[1::2])
            documents = documents[::2] + documents[1::2]
            levels.append(centre + radius)
        return np.concatenate(levels[::-1])

    def search(self, items: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[list, int]]:
        """For each row of integer term weights, its ``k`` best (-score, id) above score 0, and how
        many documents were scored. ``ids`` are those of the documents; ties go to the smaller."""
        bounds = (items @ self.reach.T) * ROUNDING
        inner = len(self.edges) - 2  # nodes above the leaves
        ids = ids[self.order]
        for weights, bound in zip(items, bounds):
            best, scored, floor = [], 0, 1
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                node = heappop(heap)[1]
                if node < inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= floor:
                            heappush(heap, (-bound[child], child))
                    continue
                start, end = self.edges[node - inner:node - inner + 2]
                at = self.starts[start:end]
                own = slice(at[0], self.starts[end])
                scores = np.add.reduceat(weights[self.term[own]] * self.value[own], at - at[0])
                scored += len(at)
                best = sorted([*best, *((-s, i) for s, i in zip(scores.tolist(), ids[start:end].tolist())
                                        if s >= floor)])[:k]
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
            yield best, scored


def _search_part(k: int):
    def search(asked: pa.Table, postings: pa.Table) -> pa.Table:
        item, doc_id, score = [], [], []
        items, first, item_code = np.unique(asked["item"].to_numpy(), return_index=True,
                                            return_inverse=True)
        if len(asked) and len(postings):
            numbers, at, code = np.unique(asked["number"].to_numpy(), return_index=True,
                                          return_inverse=True)
            weights = np.zeros((len(items), len(numbers)), "i8")
            weights[item_code, code] = asked["weight"].to_numpy() * asked["count"].to_numpy()
            row, place, doc = np.unique(postings["row"].to_numpy(), return_index=True,
                                        return_inverse=True)
            order = np.argsort(doc, kind="stable")
            term = np.searchsorted(numbers, postings["number"].to_numpy())
            tree = BallTree(doc[order], term[order], postings["value"].to_numpy()[order],
                            asked["weight"].to_numpy()[at])
            found = tree.search(weights, postings["doc_id"].to_numpy()[place], k)
            for where, (best, _) in zip(first, found):
                item += [where] * len(best)
                doc_id += [i for _, i in best]
                score += [-s for s, _ in best]
        item = pa.array(item, pa.int64())
        return pa.table({"item": asked["item"].take(item), "item_id": asked["item_id"].take(item),
                         "doc_id": pa.array(doc_id, pa.int64()), "score": pa.array(score, pa.int64())})
    return search


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` that score highest for each of ``items``, whole texts read.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; null texts have no
    terms. A term's weight falls with the documents that hold it; its frequency in a document is damped,
    more so in long ones. Scores are exact integers. Returns ``item_id``, ``rank`` (from 1, ties to the
    smaller doc_id), ``doc_id`` and ``score``, for scores above 0 only. Rows that repeat are documents
    or items of their own; documents without a doc_id are left out.
    """
    numbered = lambda df: df.withColumn("row", F.monotonically_increasing_id())
    bags = materialize(numbered(term_counts(docs.where(F.col("doc_id").isNotNull()), "doc_id")),
                       "search-documents")
    asked = materialize(numbered(term_counts(items, "item_id")), "search-items")
    documents, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    item_terms = asked.select(F.col("row").alias("item"), "item_id",
                              F.inline(F.arrays_zip(F.col("terms").alias("term"),
                                                    F.col("counts").alias("count"))))
    words = materialize(item_terms.select("term").distinct()
                        .withColumn("number", F.monotonically_increasing_id()), "search-terms")
    held = materialize(
        bags.select("row", "doc_id", "n", F.inline(F.arrays_zip(F.col("terms").alias("term"),
                                                                F.col("counts").alias("tf"))))
        .join(words, "term").drop("term"), "search-postings")

    parts = max(1, -(-documents // PART))
    blocks = max(1, -(-item_terms.count() // TERMS))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.coalesce("df", F.lit(0)) + 1)))
    dealt = materialize(
        item_terms.join(words, "term")
        .join(held.groupBy("number").agg(F.count("*").alias("df")), "number", "left")
        .select("item", "item_id", "number", "count", weight.alias("weight"),
                F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block")), "search-weights")
    damping = F.expr(f"75 + (25 * n * {documents}L) div {max(1, length)}L")
    postings = (held.withColumn("m", damping)
                .withColumn("value", F.expr("(1000000000 * tf) div (1000 * tf + 12 * m)"))
                .join(dealt.select("number", F.col("block").alias("asking")).distinct(), "number")
                .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
                .select(F.col("asking").alias("block"), "part", "row", "doc_id", "number", "value"))
    everywhere = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    kind = items.schema["item_id"].dataType.simpleString()
    found = (everywhere.groupBy("block", "part").cogroup(postings.groupBy("block", "part"))
             .applyInArrow(_search_part(k), f"item long, item_id {kind}, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                         .select("item_id", "rank", "doc_id", "score"), "search-ranks")
    discard(bags, asked, words, held, dealt)
    return ranked


def ranked_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty ``documents`` that match each ``benchmark`` item best."""
    return ranked_documents(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "benchmark"))
