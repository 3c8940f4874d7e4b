"""Topic fits on planted vocabularies, and the sharing out of words against one document at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civiclens.operators.topic_model import _exp_digamma, fit_topics, word_shares


def test_planted_words_share_a_topic(spark):
    rng = random.Random(4)
    planted = {("a", 1): 3, ("b", 1): 2, ("b", 2): 4}
    words = {key: [[f"{key[0]}{t}{c}" for c in "uvwxyz"] for t in range(k)] for key, k in planted.items()}
    rows = [(*key, rng.choices(rng.choice(words[key]), k=7) + ["unlisted"]) for key in planted for _ in range(400)]
    rows += [("a", 1, []), ("a", 1, ["unlisted"]), ("c", 1, ["au0"])]  # nothing to learn from
    docs = spark.createDataFrame(rows, "name string, part int, tokens array<string>")
    vocabularies = {key: sorted(sum(lists, [])) for key, lists in words.items()}
    found = fit_topics(docs, ("name", "part"), vocabularies, planted)
    for key, k in planted.items():
        tops = {frozenset(vocabularies[key][i] for i in np.argsort(-row)[:6]) for row in found[key]}
        assert tops == {frozenset(w) for w in words[key]} and found[key].shape == (k, 6 * k)


def test_fits_of_all_groups_advance_in_one_job(spark):
    """More groups make no more jobs, so that small ones don't queue behind each other."""
    def jobs(groups: int) -> int:
        docs = spark.createDataFrame([(i % groups, ["x", "y"]) for i in range(60)], "g int, tokens array<string>")
        name = f"topic fits of {groups}"
        spark.sparkContext.setJobGroup(name, name)
        keys = [(g,) for g in range(groups)]
        fit_topics(docs, ("g",), {key: ["x", "y"] for key in keys}, {key: 2 for key in keys}, passes=3)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    try:
        assert 0 < jobs(12) <= jobs(1) + 2
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_words_are_shared_out_as_for_single_documents():
    rng = np.random.default_rng(2)
    topics = rng.gamma(1, 1, (3, 20)) + 0.01
    sizes = rng.integers(1, 9, 50)
    terms = rng.integers(0, 20, sizes.sum())
    expected = np.zeros((3, 20))
    for doc in np.split(terms, np.cumsum(sizes)[:-1]):
        mixture = np.full(3, 1 / 3 + len(doc) / 3)
        for _ in range(2000):
            share = topics[:, doc] * _exp_digamma(mixture)[:, None]
            share /= share.sum(axis=0)
            mixture = 1 / 3 + share.sum(axis=1)
        np.add.at(expected.T, doc, share.T)
    found = word_shares(terms, sizes, topics)
    assert np.abs(found - expected).max() < 0.1
    assert found.sum(axis=0) == pytest.approx(np.bincount(terms, minlength=20))
    # digamma(1) is minus Euler's constant
    assert np.log(_exp_digamma(np.array([1.0]))) == pytest.approx(-0.5772156649)
