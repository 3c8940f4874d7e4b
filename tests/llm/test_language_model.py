"""Language-model scores against a direct computation, and better than single words on new text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civiclens.llm import language_model
from civiclens.llm.language_model import score_texts, scored_documents


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def _expected(texts, trained):
    words, pairs, left = Counter(), Counter(), Counter()
    for i, text in texts.items():
        if trained(i):
            tokens = _words(text)
            words.update(tokens)
            pairs.update(zip(["\n\n", *tokens], tokens))
            left.update(["\n\n", *tokens[:-1]])
    n, v = sum(words.values()), len(words)
    result = {}
    for i, text in texts.items():
        tokens, score, base = _words(text), 0.0, 0.0
        for a, b in zip(["\n\n", *tokens], tokens):
            root = (max(words[b] - 0.75, 0) + 0.75 * v / (v + 1)) / n
            score += math.log10(0.6 * root + 0.4 * pairs[a, b] / left[a] if left[a] else root)
            base += math.log10((words[b] + 0.1) / (n + 0.1 * (v + 1)))
        result[i] = (len(tokens), sum(words[t] > 0 for t in tokens), n, base, score)
    return result


@pytest.mark.parametrize("block_bytes", [2_000, 8_000_000])
def test_scores_equal_a_direct_computation(spark, tiny, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "SHARD_KEYS", block_bytes)
    rows = spark.read.parquet(f"{tiny}/documents.parquet").limit(60).collect()
    texts = {r.doc_id: r.text for r in rows} | {
        -1: None, -2: "", -3: " \x0b\n", -4: "É é A a\x85b\xa0c", -5: "the the the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    result = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    expected = _expected(texts, lambda i: i % 3 != 0)
    assert len(result) == len(texts)
    for r in result:
        assert r.held_out == (r.doc_id % 3 == 0)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(
            expected[r.doc_id], rel=1e-9)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_beats_single_words_on_held_out_documents(spark, data_root):
    rows = scored_documents(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
