"""Lookups of words and phrases in small tables, inside the plan and without a join.

A table becomes one literal: a list of buckets by the key's hash, each a map of the few keys in it. A
lookup reads one bucket, so its cost doesn't depend on the table's size. As most words of a text are in no
table, a word is first looked for in the set of known ones, which takes a fraction of that time. The tables
are word lists and gazetteers, which don't grow with the data; they pass through the driver into the plan.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.columns import with_value

Lookup = Callable[[Column], Column]


def lookup(table: DataFrame) -> Lookup:
    """A function from a key to its value, null if absent, for a table (``key``, ``value``).

    Keys are text and each occurs once; rows with a null key are left out.
    """
    value_of, known = _buckets(table), _one_of(table.select("key"))
    return lambda key: F.when(known(key), value_of(key))


def _one_of(words: DataFrame) -> Lookup:
    """Whether a word is in a table's only column."""
    known = [word for word, in words.distinct().collect() if word is not None]
    return lambda word: word.isin(known)


def _buckets(table: DataFrame) -> Lookup:
    table = table.where(F.col("key").isNotNull())
    size = max(1, table.count())
    buckets: list[dict] = [{} for _ in range(size)]
    rows = table.select("key", F.to_json(F.struct("value")).alias("value"), _bucket(F.col("key"), size))
    for key, value, bucket in rows.collect():
        buckets[bucket][key] = json.loads(value).get("value")
    kind = table.schema["value"].dataType.simpleString()
    literal = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{kind}>>")
    return lambda key: with_value(key, lambda k: F.try_element_at(F.get(literal, _bucket(k, size)), k))


def _bucket(key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def phrase_lookup(table: DataFrame) -> Callable[[Column, Column, Column], Column]:
    """Phrases of a table (``scope``, ``phrase``, ``value``) that start at a word of a text.

    ``phrase`` is an array of words. The function returned takes a scope, a text's words and a position
    from 0. It gives the ``words`` (their number) and ``value`` of each phrase of that scope found
    there, the longest first. Positions where no phrase can start cost one lookup.
    """
    keyed = table.where(F.size("phrase") > 0).select(
        "scope", "phrase", "value", F.size("phrase").alias("words"),
        _key(F.col("scope"), F.col("phrase")).alias("key"))
    starts = _one_of(keyed.select(F.get("phrase", F.lit(0))))
    value_of = _buckets(keyed.groupBy("key").agg(F.min("value").alias("value")))
    lengths_of = _buckets(
        keyed.groupBy(_key(F.col("scope"), F.slice("phrase", 1, 1)).alias("key"))
        .agg(F.sort_array(F.collect_set("words"), asc=False).alias("value")))

    def found(scope: Column, words: Column, at: Column) -> Column:
        lengths = lengths_of(_key(scope, F.slice(words, at + 1, F.lit(1))))
        inside = F.filter(lengths, lambda n: at + n <= F.size(words))
        hits = F.transform(inside, lambda n: F.struct(
            n.alias("words"), value_of(_key(scope, F.slice(words, at + 1, n))).alias("value")))
        return F.when(starts(F.get(words, at)), F.filter(hits, lambda h: h["value"].isNotNull()))

    return found


def _key(scope: Column, words: Column) -> Column:
    return F.concat_ws(" ", scope, words)
