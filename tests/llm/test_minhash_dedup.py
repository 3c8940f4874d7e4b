"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from civiclens.llm.minhash_dedup import drop_near_duplicates, near_duplicates, prob_minhash


def _sets(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _brute_groups(texts: dict[int, str | None], threshold=0.8) -> dict[int, int]:
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = {i: _sets(t) for i, t in texts.items()}
    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    return {i: root(i) for i in ids}


def _variants() -> dict[int, str | None]:
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: dict[int, str | None] = {}
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.randint(30, 300))
        for copy in range(rng.randint(1, 8)):
            changed = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts[1000 - 20 * base - copy] = " ".join(changed)
    texts |= {1: None, 2: None, 3: "", 4: " \n ", 5: "one two", 6: "One  two", 7: "two one",
              8: "x " * 20_000, 9: "x " * 20_000, 10: "été déjà vu ici là-bas"}
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = _variants()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, group_id string")
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in rows} == _brute_groups(texts)
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows) and len(rows) == len(texts)


def test_groups_on_generated_tables(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == _brute_groups(texts)


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, None, 9)],
                                 "doc_id long, text string, kept int")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [
        (1, "a b c d e f", 7), (3, None, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(0)
    element = rng.integers(0, 2**63, 300).astype("u8")
    weight = rng.uniform(0.5, 4, 300)
    first, second = np.arange(0, 220), np.arange(60, 300)
    sig = prob_minhash(np.repeat([0, 1], [220, 240]), np.concatenate([element[first], element[second]]),
                       np.concatenate([weight[first], weight[second]]), 2, 4096)
    p, q = weight[first].sum(), weight[second].sum()
    x = weight
    pa = np.where(np.arange(300) < 220, x / p, 0)
    pb = np.where(np.arange(300) >= 60, x / q, 0)
    expected = sum(1 / np.maximum(pa / pa[i], pb / pb[i]).sum() for i in range(60, 220))
    assert abs((sig[0] == sig[1]).mean() - expected) < 0.04


def test_large_group_of_unlike_copies_stays_whole(spark):
    """Copies of one text, a third with three changes of their own and the others with five. Only pairs
    with one of the former reach 0.8, so most copies don't link to the first."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = {}
    for doc in range(1500):
        words = list(base)
        for at in rng.sample(range(5, 395, 10), 5 if doc % 3 < 2 else 3):
            words[at] = f"x{rng.randrange(10**6)}"
        texts[doc] = " ".join(words)
    texts |= {2000 + i: " ".join(f"y{rng.randrange(5000)}" for _ in range(300)) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert groups == {i: 0 if i < 1500 else i for i in texts}
