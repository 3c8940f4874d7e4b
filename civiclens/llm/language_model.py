"""Language-model scores of whole texts by a weighted backoff automaton of word pairs.

The automaton has a root and a state for every word. A state's arcs hold the smoothed
log-probabilities of the words seen after it; for any other word its failure arc leads, at a fixed
cost, to the root, which knows every word. The automaton grows with the corpus, so no task holds
it: texts are dealt into blocks, and each block asks for the counts of the pairs that occur in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.words import mix, slices, word_codes
from civiclens.sources.tables import read_table

BLOCK_BYTES = 8_000_000
SHARD_KEYS = 2_000_000
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
BACKOFF = 0.6  # share of the root's distribution in every state
DISCOUNT = 0.75  # taken from each word's count for unseen words


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, token hash) of all words and the end of every text; only A-Z are lower-cased."""
    row, code, hashes = word_codes(texts, split=pc.ascii_split_whitespace, lower=pc.ascii_lower)
    rows = np.arange(len(texts))
    counts = np.bincount(row, minlength=len(texts)) + 1
    token = np.full(len(row) + len(texts), END)
    token[np.arange(len(row)) + row] = hashes[code]
    return np.repeat(rows, counts), token


def _ngrams(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of tokens, the sorted distinct keys of words and pairs, and the place among them of
    every token, of the token before it, and of the pair."""
    row, token = _tokens(texts)
    before = np.roll(token, 1)
    first = np.diff(row, prepend=-1) != 0
    pair = np.where(first, START, before) * np.uint64(0x9E3779B97F4A7C15) + token
    keys, place = np.unique(np.concatenate([mix(token), mix(mix(pair))]), return_inverse=True)
    word, pair = place[:len(token)], place[len(token):]
    # texts start as often as they end, so the end's count serves for the start
    end = np.searchsorted(keys, mix(np.array([END])))[0] if len(token) else 0
    return row, keys, word, np.where(first, end, np.roll(word, 1)), pair


def _pack(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the shuffle's compression finds the zeros."""
    return values.view("u1").reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _ask(shards: int):
    """The block's distinct keys and their counts in its training texts, by shard of the keys."""
    def run(key, table):
        row, keys, word, _, pair = _ngrams(table["text"])
        trained = table["trained"].to_numpy()[row]
        counts = np.bincount(np.concatenate([word[trained], pair[trained]]), minlength=len(keys))
        ends = np.searchsorted(keys, np.arange(1, shards, dtype="u8") * np.uint64(2**64 // max(2, shards)))
        rows = [(s, key[0].as_py(), _pack(np.diff(k, prepend=np.uint64(0))), _pack(c))
                for s, (k, c) in enumerate(zip(np.split(keys, ends),
                                               np.split(counts.astype("u4"), ends))) if len(k)]
        columns = list(zip(*rows))
        return pa.table({"shard": pa.array(columns[0], pa.int32()),
                         "block": pa.array(columns[1], pa.int32()),
                         "keys": pa.array(columns[2], pa.binary()),
                         "counts": pa.array(columns[3], pa.binary())})
    return run


def _answer(table):
    """Counts over all blocks, for each block in the order of its keys."""
    keys = [np.cumsum(_unpack(k, "u8"), dtype="u8") for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpack(c, "u4") for c in table["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts)[place].astype("i8")
    parts = np.split(total, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "totals": pa.array([_pack(p) for p in parts], pa.binary())})


def _score(tokens: int, types: int):
    """Traverse each text of a block from left to right over the block's part of the automaton."""
    def run(texts, answers):
        row, _, word, state, pair = _ngrams(texts["text"])
        answers = answers.sort_by("shard")
        count = np.concatenate([_unpack(t, "i8") for t in answers["totals"].to_pylist()])
        n, seen, left, arc = len(texts), count[word], count[state], count[pair]
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (types + 1)))
        root = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * types / (types + 1)) / max(tokens, 1)
        if not tokens:
            root = np.ones(len(seen))
        # a state without arcs is no state: its words start from the root at no cost
        failure = np.where(left > 0, BACKOFF, 1.0)
        weight = np.log10(failure * root + (1 - failure) * arc / np.maximum(left, 1))
        add = lambda x: np.bincount(row, x, n)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": pc.invert(texts["trained"]),
            "n_tokens": add(np.ones(len(row))).astype("i8"), "n_known": add(seen > 0).astype("i8"),
            "train_tokens": np.full(n, tokens), "base_score": add(base), "score": add(weight)})
    return run


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                token, count = np.unique(_tokens(part.column("text"))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view("i8")), pa.array(count)],
                                                 ["token", "n"])

    counts = texts.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n"))
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    return tokens or 0, types


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probability of every whole text, under a model of the texts where ``trained`` holds.

    Returns ``doc_id``, ``held_out`` (not trained on), ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the training texts have), ``train_tokens``, ``base_score`` (words
    alone, with 0.1 added to each count) and ``score`` (the automaton). Words are divided by ASCII
    white space. A null text counts as empty, and ``trained`` being null as false. Other columns
    are ignored; an empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    shards = 1 << max(0, math.ceil(math.log2(max(1, size / 5 / SHARD_KEYS))))
    ready = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id",
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    tokens, types = corpus_size(ready.where("trained"))
    asked = ready.groupBy("block").applyInArrow(
        _ask(shards), "shard int, block int, keys binary, counts binary")
    answered = asked.groupBy("shard").applyInArrow(_answer, "block int, shard int, totals binary")
    return ready.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        _score(tokens, types), "doc_id long, held_out boolean, n_tokens long, n_known long,"
        " train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from the nine tenths whose id's CRC-32 isn't divisible
    by ten."""
    docs = read_table(spark, base_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
