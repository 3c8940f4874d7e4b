"""Byte-level BPE encoding and decoding of whole texts with a ready vocabulary.

A text is split by a pattern; each distinct piece of a batch is encoded once, by folding ranked
merges over its bytes, all pieces side by side. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.words import slices
from civiclens.sources.tables import read_table

# The split pattern that belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NONE = np.int64(1) << 40


@dataclass
class Vocabulary:
    """Token ids by bytes, and the rank of every pair of ids that may merge (sorted by pair)."""
    ids: dict[bytes, int]
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read lines of a base64 token and its rank; the rank is the id."""
        with open(path, "rb") as lines:
            ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        found = [(ids[t[:i]] << 32 | ids[t[i:]], rank) for t, rank in ids.items()
                 for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids]
        pairs, ranks = np.array(sorted(found), dtype="i8").reshape(-1, 2).T
        return cls(ids, pairs.copy(), ranks.copy())

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def tokens(self) -> pa.Array:
        """The bytes of every id, in order; ids that aren't in use are empty."""
        table = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            table[i] = token
        return pa.array(table, pa.large_binary())


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in one array, and the number of ids of each piece.

    In every step each unfinished piece merges its pair of lowest rank, the leftmost if several
    are equal, until no pair of neighbours is a token. A piece that is a token needs no merge.
    """
    whole = np.array([vocabulary.ids.get(p, -1) for p in pieces], dtype="i8")
    done_piece, done_id = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
    open_pieces = np.flatnonzero(whole < 0)
    data = np.frombuffer(b"".join(pieces[i] for i in open_pieces), "u1")
    single = np.array([vocabulary.ids[bytes([b])] for b in range(256)], dtype="i8")
    piece = np.repeat(open_pieces, [len(pieces[i]) for i in open_pieces])
    token = single[data]
    last = np.append(piece[1:] != piece[:-1], True) if len(piece) else np.empty(0, bool)
    rank = np.full(len(token), NONE)
    inner = np.flatnonzero(~last)
    rank[inner] = vocabulary.merge_ranks(token[inner], token[inner + 1])
    while len(token):
        start = np.flatnonzero(np.diff(piece, prepend=-1))
        best = np.minimum.reduceat(rank << 22 | np.arange(len(rank)) - np.repeat(
            start, np.diff(np.append(start, len(rank)))), start)
        ended = best >> 22 >= NONE
        if ended.any():
            out = np.repeat(ended, np.diff(np.append(start, len(rank))))
            done_piece.append(piece[out])
            done_id.append(token[out])
            if out.all():
                break
            best, keep = best[~ended], ~out
            piece, token, rank = piece[keep], token[keep], rank[keep]
            start = np.flatnonzero(np.diff(piece, prepend=-1))
        at = start + (best & ((1 << 22) - 1))
        token[at] = best >> 22
        keep = np.ones(len(token), bool)
        keep[at + 1] = False
        at -= np.arange(len(at))  # one token is gone from each earlier piece
        piece, token, rank = piece[keep], token[keep], rank[keep]
        for pair in (at - 1, at):
            pair = pair[pair >= 0]
            joined = np.zeros(len(pair), bool)
            there = pair + 1 < len(piece)
            joined[there] = piece[pair[there]] == piece[pair[there] + 1]
            rank[pair[~joined]] = NONE
            rank[pair[joined]] = vocabulary.merge_ranks(token[pair[joined]], token[pair[joined] + 1])
    piece, ids = np.concatenate(done_piece), np.concatenate(done_id)
    return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))


def encode(docs: DataFrame, path: str, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``; a null text counts as empty.

    ``path`` names a vocabulary file that the driver can read. Strings of control tokens are
    ordinary text. Other columns stay; an existing column ``ids`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(path))  # fixed size
    docs = docs.drop("ids")
    schema = docs.select("*", F.array().cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in batches:
            for part in slices(batch, "text"):
                found = [split(t or "") for t in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, found), "i8", len(found))
                flat = np.empty(sizes.sum(), dtype=object)
                flat[:] = [p for pieces in found for p in pieces]
                code, distinct = pd.factorize(flat)
                ids, counts = encode_pieces([p.encode() for p in distinct], vocabulary.value)
                many = counts[code]
                ends = np.concatenate([[0], np.cumsum(many)])
                first = (np.cumsum(counts) - counts)[code]
                out = ids[np.repeat(first - ends[:-1], many) + np.arange(ends[-1])]
                offsets = ends[np.concatenate([[0], np.cumsum(sizes)])].astype("i4")
                coded = pa.ListArray.from_arrays(offsets, out.astype("i4"))
                yield pa.RecordBatch.from_arrays([*part.columns, coded],
                                                 [*part.schema.names, "ids"])

    return docs.mapInArrow(run, schema)


def decode(coded: DataFrame, path: str) -> DataFrame:
    """``coded`` with ``decoded``, the bytes of its column ``ids``; null ids decode to no bytes."""
    tokens = coded.sparkSession.sparkContext.broadcast(Vocabulary.read(path).tokens())
    coded = coded.drop("decoded")
    schema = coded.select("*", F.lit(b"").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column("ids")
                joined = tokens.value.take(lists.flatten())
                starts = np.frombuffer(joined.buffers()[1], "i8")[: len(joined) + 1] \
                    if len(joined) else np.zeros(1, "i8")
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                offsets = starts[np.concatenate([[0], np.cumsum(counts)])]
                data = pa.Array.from_buffers(pa.large_binary(), len(part), [
                    None, pa.py_buffer(offsets.tobytes()), joined.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, data.cast(pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return coded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids (decimal, joined by commas) and of
    the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), path).drop("text"), path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token digests of the whole ``documents`` table, by the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(read_table(spark, base_dir, "documents"), path)
