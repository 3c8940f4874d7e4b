"""Place names in texts, found as whole tokens whatever the gazetteer's size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civiclens.operators.lookup import phrase_lookup
from civiclens.operators.text import add_places, add_sentiment

# Made-up places and texts.
PLACES = [("seattle", "Ashford"), ("seattle", "Ashford Park"), ("seattle", "Old Ashford Park Gate"),
          ("seattle", "Pier 9"), ("chicago", "Union Square"), ("seattle", "Union Square"), ("chicago", "Ashford")]
TEXTS = [
    ("seattle", "Near OLD ashford, park gate", ["Ashford", "Ashford Park", "Old Ashford Park Gate"]),
    ("seattle", "ashfordpark and ashfords and pier 99", []),
    ("seattle", "pier-9, then Pier 9 again", ["Pier 9"]),
    ("chicago", "Ashford Park by Union Square", ["Ashford", "Union Square"]),
    ("seattle", "x" * 993 + " Ashford", []),  # the name ends beyond the first 1,000 characters
    ("seattle", "x" * 992 + " Ashford", ["Ashford"]),
    ("nowhere", "Ashford", []), ("seattle", "", []), ("seattle", None, []), (None, "Ashford", []),
]


@pytest.mark.parametrize("more", [0, 5000])
def test_nested_names_of_the_own_city(spark, more):
    extra = [("seattle", f"Ashford Block {i}") for i in range(more)]
    gazetteer = spark.createDataFrame(PLACES + extra, "city string, name string")
    df = spark.createDataFrame([(i, c, t) for i, (c, t, _) in enumerate(TEXTS)], "i int, city string, said string")
    rows = {r.i: r for r in add_places(df, "said", gazetteer).collect()}
    assert {i: rows[i].places for i in rows} == {i: sorted(t[2]) for i, t in enumerate(TEXTS)}
    assert rows[3].locations_mentioned == "Ashford, Union Square"


def test_empty_gazetteer_and_lexicon(spark):
    df = spark.createDataFrame([("seattle", "Ashford is good")], "city string, said string")
    none = spark.createDataFrame([], "city string, name string")
    assert add_places(df, "said", none).first().places == []
    row = add_sentiment(df, "said", spark.createDataFrame([], "token string, valence double")).first()
    assert (row.hits, row.sentiment_compound, row.sentiment_label) == (0, 0.0, "neutral")


def test_plain_sentiment_adds_up_valences(spark):
    lexicon = spark.createDataFrame([("good", 1.9), ("café", 0.6)], "token string, valence double")
    df = spark.createDataFrame([("GOOD good, not goods; Café cafe",)], "said string")
    row = add_sentiment(df, "said", lexicon).first()
    total = 1.9 * 2 + 0.6
    assert (row.hits, row.sentiment_compound) == (3, round(total / (total ** 2 + 15) ** 0.5, 4))


def test_words_that_start_no_phrase_are_not_looked_up(spark):
    table = spark.createDataFrame([("x", ["old", "mill"], 1)], "scope string, phrase array<string>, value int")
    find = phrase_lookup(table)
    df = spark.createDataFrame([(["the", "mill"],), (["a", "b"],)], "words array<string>")
    # reading the scope fails, so it must not be read for these words
    scope = F.when(F.size("words") > 0, F.raise_error(F.lit("read"))).cast("string")
    assert [r.found for r in df.select(find(scope, F.col("words"), F.lit(0)).alias("found")).collect()] == [None, None]
