"""Byte-level BPE against the tiktoken library, and an exact round trip."""

from __future__ import annotations

import os
import random

import tiktoken

from civiclens.llm.byte_bpe import PATTERN, VOCABULARY, Vocabulary, decode, encode


def test_equals_the_reference_tokenizer(spark, tiny):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    known = tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={},
                              mergeable_ranks=Vocabulary.read(path).ids)
    rng = random.Random(2)
    odd = [None, "", " ", "\n\n  x", "a" * 3000, "aaaa bbbb aaab", "<|endoftext|>", "😀👩‍👩‍👧 é́", "\x00\x01",
           "don't we'll 12345 ４５", "日本語のテキスト" * 50, "".join(chr(rng.randrange(32, 0x3000)) for _ in range(4000))]
    texts = odd + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode(encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
