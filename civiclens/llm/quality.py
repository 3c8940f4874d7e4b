"""Quality classifier by co-training: one classifier sees the words, the other metadata and layout.

Both learn from the labelled documents, then label unlabelled ones for each other over several
rounds where they are sure. A final calibration on held-out labels combines both scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.words import slices, word_codes
from civiclens.sources.tables import read_table

BUCKETS = 1 << 18
# Classes of UTF-8 bytes whose shares describe the layout of a text.
CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
           "marks": b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", "blanks": b" \t\r", "breaks": b"\n"}
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
META = ["lang", "source"]
SLICE_BYTES = 1_000_000  # of texts that a task takes apart at a time


def _entries(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, view) of a batch with ``text`` and META: view 0 holds one feature for each
    distinct word, view 1 the metadata values and the layout shares in steps."""
    n = len(batch)
    coded = [(x or "").encode() + b"\n" for x in batch.column("text").to_pylist()]
    raw, ends = b"".join(coded), np.cumsum([len(x) for x in coded], dtype="i8")
    offsets = np.concatenate([[0], ends])
    letters = pa.Array.from_buffers(pa.large_string(), n, [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(raw.translate(LETTERS))])
    row, code, hashes = word_codes(letters)
    word = np.unique((row.astype("u8") << np.uint64(32))
                     | (hashes[code] % np.uint64(BUCKETS)))
    rows = [(word >> np.uint64(32)).astype("i8")]
    features = [(word & np.uint64(0xFFFFFFFF)).astype("i8")]
    data, sizes = np.frombuffer(raw, "u1"), np.diff(offsets)
    columns = {"size": np.log2(sizes).astype("i8").astype(str)}
    for name, members in CLASSES.items():
        marked = np.zeros(256, "u4")
        marked[list(members)] = 1
        total = np.concatenate([[0], np.cumsum(marked[data], dtype="i8")])
        columns[name] = (40 * (total[ends] - total[offsets[:-1]]) // sizes).astype(str)
    columns |= {c: np.array(batch.column(c).fill_null("?").to_pylist(), dtype=object) for c in META}
    for name, values in columns.items():
        named = np.array([f"{name}={v}" for v in values], dtype=object)
        rows.append(np.arange(n))
        features.append((pd.util.hash_array(named, categorize=False)
                         % np.uint64(BUCKETS)).astype("i8"))
    view = np.repeat([0, 1], [len(word), n * len(columns)])
    return np.concatenate(rows), np.concatenate(features), view


class _Logistic:
    """Logistic regression on sets of hashed features, fitted by AdaGrad with an L2 penalty."""

    def __init__(self, rare: float, passes: int = 100, rate: float = 0.5, penalty: float = 1e-4):
        self.rare, self.passes, self.rate, self.penalty = rare, passes, rate, penalty
        self.weights = np.zeros(BUCKETS + 1)

    def fit(self, row, feature, label, weight) -> _Logistic:
        n, taught = len(label), (weight > 0)[row]
        # a feature of very few documents would only be learned by heart
        least = max(3, self.rare * (weight > 0).sum())
        used = np.bincount(feature[taught], minlength=BUCKETS) >= least
        keep = used[feature] & taught
        row, feature = row[keep], feature[keep]
        self.weights[:] = 0
        seen = np.full(BUCKETS + 1, 1e-8)
        for _ in range(self.passes):
            error = weight * (1 / (1 + np.exp(-self._score(row, feature, n))) - label)
            slope = np.append(np.bincount(feature, error[row], BUCKETS), error.sum()) / weight.sum()
            slope += self.penalty * self.weights
            seen += slope**2
            self.weights -= self.rate * slope / np.sqrt(seen)
        return self

    def _score(self, row, feature, n):
        total = np.bincount(row, self.weights[feature], n) + self.weights[-1]
        return np.clip(total, -30, 30)

    score = _score


@dataclass
class QualityModel:
    """Fitted views and the calibration (weight of either score, offset) that joins them."""
    views: list[_Logistic]
    blend: np.ndarray

    def probability(self, row, feature, view, n: int) -> np.ndarray:
        scores = [m.score(row[view == v], feature[view == v], n) for v, m in enumerate(self.views)]
        return 1 / (1 + np.exp(-(np.stack([*scores, np.ones(n)], 1) @ self.blend)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6_000, rounds: int = 3,
                sure: float = 0.97) -> QualityModel | None:
    """Fit on at most ``sample`` labelled and as many unlabelled documents, chosen by hash.

    A document is good if its quality is 1 and toxic is 0, and bad if quality is 0 or toxic is 1;
    other labels count as missing. The bound keeps the fit on one machine; scoring has none.
    Returns None if the labels lack good or bad documents.
    """
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0.0).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 1.0)
    known = labels.select("doc_id", good.alias("good")).where("good is not null")
    chance = F.xxhash64("doc_id", F.lit("fit"))
    labelled = known.orderBy(chance).limit(sample)
    others = (docs.select("doc_id").join(known, "doc_id", "left_anti").orderBy(chance)
              .limit(sample).withColumn("good", F.lit(None).cast("double")))
    chosen = F.broadcast(labelled.union(others))  # at most 2 * sample ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                row, feature, view = _entries(part)
                order = np.argsort(row, kind="stable")
                coded = (feature * 2 + view)[order].astype("i4")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(part)))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("good"),
                     pa.ListArray.from_arrays(ends.astype("i4"), coded)],
                    ["doc_id", "good", "features"])

    rows = (docs.select("doc_id", "text", *META).join(chosen, "doc_id")
            .mapInArrow(run, "doc_id long, good double, features array<int>").toArrow()
            .sort_by("doc_id"))
    label = rows["good"].to_numpy()
    if not {0.0, 1.0} <= set(label):
        return None
    coded = rows["features"].combine_chunks()
    row = np.repeat(np.arange(len(label), dtype="i4"), coded.value_lengths().to_numpy(zero_copy_only=False))
    coded = coded.flatten().to_numpy()
    view, feature = coded % 2, coded // 2
    held = ~np.isnan(label) & (np.arange(len(label)) % 5 == 0)
    given = ~np.isnan(label) & ~held
    targets = [np.where(given, label, 0.0) for _ in range(2)]
    weights = [given.astype("f8") for _ in range(2)]
    models = [_Logistic(rare=0.001), _Logistic(rare=0.0)]
    scores = [np.zeros(len(label))] * 2
    for step in range(rounds):
        for v, model in enumerate(models):
            mine = view == v
            model.fit(row[mine], feature[mine], targets[v], weights[v])
            scores[v] = model.score(row[mine], feature[mine], len(label))
        for v in range(2) if step < rounds - 1 else ():
            # a view teaches only as far as the held-out labels bear out that it is sure
            p = 1 / (1 + np.exp(-scores[v]))
            confident = np.maximum(p, 1 - p) >= sure
            checked = held & confident
            if checked.any() and ((p > 0.5) == label)[checked].mean() >= sure:
                taught = np.isnan(label) & confident
                targets[1 - v] = np.where(taught, (p > 0.5) * 1.0, targets[1 - v])
                weights[1 - v] = np.where(taught, 0.5, weights[1 - v])
    x, y = np.stack([*scores, np.ones(len(label))], 1)[held], label[held]
    start = np.array([0.5, 0.5, 0.0])
    blend, seen = start.copy(), np.full(3, 1e-8)
    for _ in range(1000):  # neither view can count against itself
        p = 1 / (1 + np.exp(-np.clip(x @ blend, -30, 30)))
        slope = (x.T @ (p - y) + blend - start) / len(y)
        seen += slope**2
        blend -= 0.1 * slope / np.sqrt(seen)
        blend[:2] = np.maximum(blend[:2], 0)
    return QualityModel(models, blend)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``good_probability`` and ``kept`` (probability at least 0.5) of every document.

    Whole texts are scored. Null texts count as empty and null metadata as unknown. Without a
    model (no usable labels) nothing is rejected and the probability is null.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("good_probability"),
                           F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two fixed-size weight vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                p = shared.value.probability(*_entries(part), len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(p), pa.array(p >= 0.5)],
                    ["doc_id", "good_probability", "kept"])

    return docs.select("doc_id", "text", *META).mapInArrow(
        run, "doc_id long, good_probability double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects, columns as they were."""
    rejected = score_quality(docs, fit_quality(docs, labels)).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
