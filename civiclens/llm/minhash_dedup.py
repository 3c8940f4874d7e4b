"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a document sends arrivals of a Poisson process, at a rate equal to its weight,
to random registers; a register keeps the shingle that arrives first. Two documents agree in a
register with the probability Jaccard similarity of their weighted shingles. Registers are
banded into bucket keys, and pairs from a bucket are verified on the full texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.linking import bucket_components, text_similarity, text_sketches
from civiclens.llm.words import distinct, mix, slices, word_shingles
from civiclens.session import materialize
from civiclens.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5  # finds a pair of similarity 0.8 with probability 0.9999


def prob_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n_rows: int,
                 registers: int) -> np.ndarray:
    """Signatures (n_rows x registers) of weighted sets given as (row, element, weight).

    Arrivals are drawn from hashes of the element alone, so equal elements behave alike in all
    sets. An element stops once its next arrival is later than all registers of its row.
    """
    first = np.full(n_rows * registers, np.inf)
    kept = np.zeros(n_rows * registers, "u8")
    clock = np.zeros(len(element))
    active = np.arange(len(element))
    step = 0
    while len(active):
        draw = mix(element[active] + np.uint64((step * 0x9E3779B97F4A7C15 + 1) % 2**64))
        uniform = ((draw >> np.uint64(12)).astype("f8") + 0.5) * 2.0**-52
        clock[active] -= np.log(uniform) / weight[active]
        slot = row[active] * registers + (mix(draw) % np.uint64(registers)).astype("i8")
        now = clock[active]
        np.minimum.at(first, slot, now)
        wins = now == first[slot]
        kept[slot[wins]] = element[active[wins]]
        latest = first.reshape(n_rows, registers).max(axis=1)
        active = active[now < latest[row[active]]]
        step += 1
    return kept.reshape(n_rows, registers)


def band_keys(docs: DataFrame, size: int = SHINGLE_WORDS, bands: int = BANDS,
              rows: int = ROWS) -> DataFrame:
    """``id``, ``digest`` (of the exact text) and ``keys``, one bucket key for each band.

    Texts without words have no keys. A shingle that occurs n times weighs 1 + ln(n).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = len(part)
                row, element, count = distinct(*word_shingles(part.column("text"), size))
                signature = prob_minhash(row, element, 1 + np.log(count), n, bands * rows)
                key = np.tile(np.arange(1, bands + 1, dtype="u8"), (n, 1))
                for k in range(rows):
                    key = mix(key * np.uint64(31) + signature[:, k::rows])
                full = np.bincount(row, minlength=n) > 0
                offsets = np.concatenate([[0], np.cumsum(full * bands)]).astype("i4")
                keys = pa.ListArray.from_arrays(offsets, key[full].ravel().view("i8"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("digest"), keys], ["id", "digest", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.md5("text").alias("digest"),
                        "text")
    return texts.mapInArrow(run, "id long, digest string, keys array<long>")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Group of every document: ``doc_id``, ``group_id`` (smallest doc_id that links reach) and
    ``kept`` (true for that document alone).

    Documents link if the Jaccard similarity of their sets of ``size``-word shingles, lower-cased
    and split at white space, is at least ``threshold``. A text shorter than that is one shingle.
    Equal texts always share a group and are compared once. A text that is null or has no words
    has nothing to compare, so it stays in a group of its own. ``doc_id`` must be unique and not
    null; other columns are ignored. An empty table gives an empty result.
    """
    keyed = materialize(band_keys(docs, size), "band-keys")
    alone = F.size("keys") == 0
    classes = (keyed.where(~alone).groupBy("digest")
               .agg(F.min(F.struct("id", "keys")).alias("first")))
    different = materialize(classes.select("first.*"), "distinct-keys")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    groups = bucket_components(
        different, texts, lambda found: text_sketches(found, word_shingles, size),
        lambda pairs: text_similarity(pairs, word_shingles, size), threshold)
    named = (classes.select("digest", F.col("first.id").alias("id")).join(groups, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("group_id")))
    member = F.when(alone, F.col("id").cast("string")).otherwise(F.col("digest"))
    return (keyed.select("id", member.alias("digest")).join(named, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
