"""Source mixing against its target shares; the quality classifier by held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from civiclens.llm.mixing import mix_sources
from civiclens.llm.quality import fit_quality, keep_good, score_quality


def test_mixing_meets_target_shares_and_repeats(spark):
    rows = [(i, "big" if i % 10 else None if i % 20 else "small", f"text {i}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy string")
    weights = {"big": 1.0, "small": 2.0, None: 1.0}
    mixed = mix_sources(docs, weights)
    found = [tuple(r) for r in mixed.select("doc_id", "source", "copy").collect()]
    shares = Counter(source for _, source, _ in found)
    assert sum(shares.values()) == pytest.approx(20_000, rel=0.03)
    assert shares["small"] == pytest.approx(10_000, rel=0.04)
    assert shares[None] == pytest.approx(5_000, rel=0.06)
    copies = Counter(doc for doc, source, _ in found if source == "small")
    none = sum(1 for i in range(0, 20_000, 20) if i not in copies)
    assert none <= 3  # the mean is 10 copies
    assert len(set(found)) == len(found)
    again = mix_sources(docs, weights).select("doc_id", "source", "copy").collect()
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in again)
    assert mix_sources(docs.limit(0)).count() == 0


def test_large_rates_are_drawn_in_parts(spark):
    docs = spark.createDataFrame([(i, "rare" if i < 5 else "rest") for i in range(5000)],
                                 "doc_id long, source string")
    mixed = mix_sources(docs, {"rare": 1.0})
    assert mixed.count() == pytest.approx(5000, abs=5 * 71)
    assert {r.source for r in mixed.collect()} == {"rare"}


# The words and the junk are made up for these tests.
def _documents(n, start, rng):
    words = ["river", "stone", "paper", "walks", "green", "table", "seven", "light", "under", "house"]
    for i in range(start, start + n):
        text = rng.choices(words, k=rng.randint(20, 80))
        kind = rng.choice(["good", "good", "rude", "junk"])
        if kind == "rude":
            text[rng.randrange(len(text))] = rng.choice(["zorkhead", "blargface"])
        elif kind == "junk":
            text = [f"{w.upper()}!!" for w in text]
        yield i, " ".join(text), rng.choice(["en", "fr", None]), f"s{i % 3}", kind


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = list(_documents(3000, 0, rng))
    docs = spark.createDataFrame([r[:4] for r in rows] + [(9000, None, None, None), (9001, "", "", "")],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame(
        [(i, int(kind != "junk"), int(kind == "rude")) for i, _, _, _, kind in rows if i < 1500]
        + [(1600, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(kept) == 3002
    right = [kept[i] == (kind == "good") for i, _, _, _, kind in rows if i >= 1500]
    assert sum(right) / len(right) > 0.98
    assert keep_good(docs, labels.limit(0)).count() == 3002
    assert keep_good(docs, labels).columns == docs.columns
