"""Words of Arrow text columns as numpy arrays, for operators that hash whole texts in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer (splitmix): spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch, column: str, most: int = SLICE_CHARS) -> Iterator:
    """Cut a record batch or table into runs of rows with about ``most`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def word_codes(texts: pa.Array, split=pc.utf8_split_whitespace, lower=pc.utf8_lower):
    """(row, code, hashes): the row and the distinct-word number of every word, in order, and
    the 64-bit hash of each distinct word. Null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.take(pa.array(np.arange(len(texts))))  # Arrow's lower-casing misreads slices
    lists = split(lower(pc.fill_null(texts, "").cast(pa.large_string())))
    words = lists.flatten()
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, "u8")
    empty = np.flatnonzero(distinct == "")
    if len(empty):
        full = code != empty[0]
        row, code = row[full], code[full]
    return row, code, hashes


def shingles(row: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within a row; a shorter row is one run."""
    n = len(words)
    if not n:
        return row[:0], words[:0]
    start = np.flatnonzero(np.diff(row, prepend=-1))
    left = np.repeat(np.append(start[1:], n), np.diff(np.append(start, n))) - np.arange(n)
    hashed = np.zeros(n, "u8")
    for k in range(size):
        there = left > k
        there_n = n - k
        step = np.where(there[:there_n], words[k:], np.uint64(0))
        hashed[:there_n] = hashed[:there_n] * np.uint64(0x9E3779B97F4A7C15) + step
        hashed[there_n:] *= np.uint64(0x9E3779B97F4A7C15)
    whole = left >= size
    whole[start] = True
    return row[whole], mix(hashed[whole])


def word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the runs of ``size`` words of each text."""
    row, code, hashes = word_codes(texts)
    return shingles(row, hashes[code], size)


def distinct(row: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, element, count) of the distinct elements of each row, in order.

    Row and hash share 64 bits: batches have far fewer than 2**20 rows, hashes keep 44 bits.
    """
    shift = np.uint64(20)
    key = (row.astype("u8") << np.uint64(44)) | (element >> shift)
    key, count = np.unique(key, return_counts=True)
    return (key >> np.uint64(44)).astype("i8"), key << shift, count


def similarity(first: pa.Array, second: pa.Array, cut: Callable, size: int) -> np.ndarray:
    """Jaccard similarity of the shingle sets of two columns of texts, row by row."""
    n = len(first)
    row, element, _ = distinct(*cut(pa.concat_arrays([first, second]), size))
    total = np.bincount(row % n, minlength=n)
    union = np.bincount(distinct(row % n, element)[0], minlength=n)
    return (total - union) / np.maximum(union, 1)
