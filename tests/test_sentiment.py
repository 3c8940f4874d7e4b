"""Sentiment in context: each rule on a sentence of its own, worked by hand.

The sentences are made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from civiclens.operators.sentiment import add_contextual_sentiment

LEXICON = [("good", 1.9), ("bad", -2.5), ("safe", 1.9), ("kind", 2.4), ("stop", -1.2), ("pretty", 2.2)]
MODIFIERS = [
    ("very", "degree", 0.293), ("so", "degree", 0.293), ("kind of", "degree", -0.293), ("a bit", "degree", -0.293),
    ("pretty", "degree", 0.293), ("not", "factor", -0.74), ("never", "factor", -0.74), ("without", "factor", -0.74),
    ("least", "factor", -0.74), ("at least", "factor", 1.0), ("never so", "factor", 1.25),
    ("without doubt", "factor", 1.0), ("without a doubt", "factor", 1.0), ("isn't", "factor", -0.74),
    ("bus stop", "idiom", 0.0), ("to die for", "idiom", 3.0), ("yeah right", "idiom", -2.0)]

# text, sum of valences, sentiment words and idioms
SENTENCES = [
    ("good", 1.9, 1),
    ("the park", 0.0, 0),
    # degree words, weaker with distance; only three words back
    ("very good", 1.9 + 0.293, 1),
    ("very bad", -2.5 - 0.293, 1),
    ("very much good", 1.9 + 0.293 * 0.95, 1),
    ("so very much good", 1.9 + 0.293 * 0.95 + 0.293 * 0.9, 1),
    ("very one two three good", 1.9, 1),
    ("a bit good", 1.9 - 0.293, 1),
    # the longest phrase counts, so "kind" is no sentiment here
    ("kind of good", 1.9 - 0.293, 1),
    ("kind and good", 2.4 + 1.9, 2),
    # negation, also of what is strengthened, and twice
    ("not good", 1.9 * -0.74, 1),
    ("not very good", (1.9 + 0.293) * -0.74, 1),
    ("very not good", 1.9 * -0.74 - 0.293 * 0.95, 1),
    ("not never bad", -2.5 * 0.74 * 0.74, 1),
    ("it isn’t good", 1.9 * -0.74, 1),
    # exceptions to negation
    ("never so good", 1.9 * 1.25, 1),
    ("without doubt good", 1.9, 1),
    ("without a doubt good", 1.9, 1),
    ("at least safe", 1.9, 1),
    ("least safe", 1.9 * -0.74, 1),
    # idioms have their own valence, whatever comes before
    ("the bus stop", 0.0, 1),
    ("not to die for", 3.0, 1),
    ("yeah, right", -2.0, 1),
    # a word in the lexicon is a sentiment word even if it may also strengthen
    ("pretty good", 2.2 + 1.9, 2),
    # capitals stand out only among other words
    ("GOOD park", 1.9 + 0.733, 1),
    ("GOOD PARK", 1.9, 1),
    ("VERY good", 1.9 + 0.293 + 0.733, 1),
    ("VERY bad", -2.5 - 0.293 - 0.733, 1),
    ("KIND OF good", 1.9 - 0.293 + 0.733, 1),
    # contrast
    ("good but bad", 1.9 * 0.5 - 2.5 * 1.5, 2),
    ("Good. But safe", 1.9 * 0.5 + 1.9 * 1.5, 2),
    # marks
    ("good!!", 1.9 + 2 * 0.292, 1),
    ("bad!!!!!!", -2.5 - 4 * 0.292, 1),
    ("bad?", -2.5, 1),
    ("bad???", -2.5 - 3 * 0.18, 1),
    ("bad????", -2.5 - 0.96, 1),
    ('so "good",  \n 🚓', 1.9 + 0.293, 1),
    ("!!!", 0.0, 0), ("", 0.0, 0), (None, 0.0, 0),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(i, s[0]) for i, s in enumerate(SENTENCES)], "i int, words string")
    out = add_contextual_sentiment(df, "words", spark.createDataFrame(LEXICON, "token string, valence double"),
                                   spark.createDataFrame(MODIFIERS, "phrase string, kind string, value double"))
    assert out.columns == ["i", "words", "hits", "sentiment_compound", "sentiment_label"]
    return {r.i: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(SENTENCES)), ids=[repr(s[0]) for s in SENTENCES])
def test_hand_worked_sentence(scored, i):
    _, total, hits = SENTENCES[i]
    compound = total / math.sqrt(total * total + 15)
    assert (scored[i].hits, scored[i].sentiment_compound) == (hits, pytest.approx(compound, abs=5.1e-5))
    label = "positive" if compound >= 0.05 else "negative" if compound <= -0.05 else "neutral"
    assert scored[i].sentiment_label == label
