"""Ranked lexical search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from civiclens.llm import lexical_search
from civiclens.llm.lexical_search import BallTree, ranked_documents

DOCS = "doc_id long, text string, n string, item_id int, row int"
ITEMS = "item_id string, text string, doc_id long, term string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _brute(docs, items, k=20):
    bags = [(i, _terms(t)) for i, t in docs]
    lengths = [bag.total() for _, bag in bags]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(term for _, bag in bags for term in bag)
    result = []
    for item, text in items:
        scores = []
        for (i, bag), length in zip(bags, lengths):
            m = 100 - 25 + 25 * length * n // max(1, total)
            score = sum(count * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t, count in _terms(text).items() if t in bag)
            if score > 0:
                scores.append((-score, i))
        result += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def _found(spark, docs, items, k=20):
    found = ranked_documents(spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCS),
                             spark.createDataFrame([(*i, 3, "y") for i in items], ITEMS), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in found.collect())


def _texts(n, seed=2):
    rng = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(400)] + ["Straße", "ÉCOLE", "東京", "don't", "A1-b2"])
    chance = 1 / np.arange(1, len(words) + 1)
    rng.shuffle(chance)
    draw = lambda size: " ".join(rng.choice(words, size, p=chance / chance.sum()))
    return [draw(rng.integers(1, 60)) for _ in range(n)], draw


def test_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PART", 200)
    monkeypatch.setattr(lexical_search, "TERMS", 150)
    texts, draw = _texts(900)
    texts[100:140] = [texts[0]] * 40  # more ties than hits
    texts[200:204] = [None, "", "--- !", "w1 " * 30000]
    docs = [(7 * i % 900, t) for i, t in enumerate(texts)]
    items = [(f"q{i}", draw(12)) for i in range(30)] + [("copy", texts[0]), ("none", "absent"),
                                                        ("null", None), ("mixed", "éCOLE École don t")]
    assert _found(spark, docs, items) == _brute(docs, items)


def test_repeated_rows_and_empty_tables(spark):
    docs, items = [(1, "red fox"), (2, "blue fox"), (3, "green")], [("a", "red red fox")]
    assert _found(spark, docs, items, 1) == _brute(docs, items, 1)
    assert _found(spark, docs * 2, items) == _brute(docs * 2, items)
    assert _found(spark, docs + [(None, "red")], items) == _brute(docs, items)
    assert _found(spark, [], items) == _found(spark, docs, []) == _found(spark, [(1, None)], items) == []


def test_subtrees_that_cannot_reach_the_hits_are_not_scored():
    rng = np.random.default_rng(4)
    doc, term = np.nonzero(rng.random((2000, 500)) < 0.03 * (1 + 20 * (rng.random(500) < 0.02)))
    doc = np.unique(doc, return_inverse=True)[1]
    value, weight = rng.integers(1, 10**6, len(doc)), rng.integers(1, 10**4, 500)
    items = np.where(rng.random((20, 500)) < 0.02, weight, 0)
    whole = np.zeros((doc[-1] + 1, 500), "i8")
    whole[doc, term] = value
    tree = BallTree(doc, term, value, weight)
    scored = 0
    for item, (best, n) in zip(items, tree.search(items, np.arange(len(whole)), 5)):
        scores = whole @ item
        assert best == sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:5]
        scored += n
    assert scored < 0.6 * len(whole) * len(items)
