"""How quality filters interact: what each would remove in every order of applying them.

Every document passes or fails each filter, so a part of the table is described by one count for
each pattern of failures: a tensor with an axis of length two (pass, fail) for every filter. Any
figure of any order is a contraction of that tensor, which selects pass, fail or all on each axis.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
STEP_COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """The text filters by letter, true where a text fails.

    A: under 100 words; B: fewer than 80 % of the words are distinct; C: more than 10 % capital
    letters A-Z; D: holds one of ``#$%&*|``. Words are what ASCII white space parts. An empty text
    fails A alone.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals.cast("long") > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column],
                   repeats: str = "E") -> DataFrame:
    """Documents, good ones and toxic ones for each part and pattern of failures.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. Returns ``part`` (the language; null counts as empty), a boolean for each filter and
    the longs ``documents``, ``good`` and ``toxic``.

    The filter ``repeats`` fails every text that a smaller doc_id has too (texts are compared by
    their SHA-256). Only counts by text meet, so any number of copies is no burden. Of rows with
    the same text and doc_id one passes; a null doc_id comes last. Null texts are empty texts.
    Documents without a label are neither good nor toxic; of several labels the highest counts.
    """
    letters = list(failures)
    text = F.coalesce("text", F.lit(""))
    tested = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"), *[failures[x].alias(x) for x in letters])
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", *letters, "good", "toxic"]
    by_text = materialize(
        tested.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
        .groupBy("content", *kind)
        .agg(F.count("*").alias("n"),
             F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")).alias("id")),
        "filter-patterns")
    # all copies fail, then the first of each text is moved to those that pass
    first = by_text.groupBy("content").agg(F.min(F.struct("id", *kind)).alias("first"))
    moved = first.select("first.*").select(*kind, F.explode(F.array(
        F.struct(F.lit(False).alias(repeats), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit(True).alias(repeats), F.lit(-1).cast("long").alias("n")))).alias("move"))
    counts = materialize(
        by_text.select(*kind, F.lit(True).alias(repeats), "n")
        .unionByName(moved.select(*kind, "move.*"))
        .groupBy("part", *letters, repeats)
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
             F.sum(F.col("n") * F.col("toxic")).alias("toxic")),
        "filter-counts")
    discard(by_text)
    return counts


def _every_order(tensor: np.ndarray, letters: str) -> pd.DataFrame:
    """All figures of one part; the tensor's first axis holds documents, good and toxic ones."""
    axes = range(1, len(letters) + 1)

    def select(choice: Mapping[str, np.ndarray]) -> np.ndarray:
        """Contract each filter's axis with its choice; axes without one count all."""
        vectors = [x for axis, letter in zip(axes, letters) for x in (choice.get(letter, ALL), [axis])]
        return np.einsum(tensor, [0, *axes], *vectors, [0])

    lost = {}  # by the filter and the set of filters before it: the order among those is no matter
    rows = []
    for order in permutations(letters):
        for step, letter in enumerate(order):
            before = frozenset(order[:step])
            if (letter, before) not in lost:
                passed = dict.fromkeys(before, PASS)
                lost[letter, before] = (select(passed | {letter: PASS})[0],
                                        select(passed | {letter: FAIL}))
            kept, removed = lost[letter, before]
            rows.append(("".join(order), step + 1, letter, kept, *removed))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "letter", "kept", "removed",
                                        "good_lost", "toxic_lost"])
    fails = {x: select({x: FAIL})[0] for x in letters}
    alone = {x: select(dict.fromkeys(letters, PASS) | {x: FAIL})[0] for x in letters}
    steps["redundant"] = steps["letter"].map(fails) - steps["removed"]
    steps["unique_fails"] = steps["letter"].map(alone)
    steps["shapley"] = steps.groupby("letter")["removed"].transform("sum")
    return steps


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """What every filter does at every step of every order, for each part of ``counts``.

    ``counts`` has ``part``, a boolean for each letter (true: fails) and ``documents``, ``good`` and
    ``toxic``, as from ``failure_counts``. One row per part, ``filter_order`` and ``step`` (from 1):
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails this filter, but was removed
    before), ``unique_fails`` (fails this filter only), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, the filter's removals summed over all orders. No counts, no rows.
    The orders number the factorial of the filters, so more than seven are refused.
    """
    if len(letters) > 7:
        raise ValueError(f"{factorial(len(letters))} orders are too many")

    def contract(group: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((3, *[2] * len(letters)), "i8")
        for row in group.itertuples(index=False):
            cell = tuple(int(getattr(row, x)) for x in letters)
            tensor[(slice(None), *cell)] += np.array([row.documents, row.good, row.toxic], "i8")
        return _every_order(tensor, letters).assign(part=group["part"].iloc[0])[columns]

    columns = ["part", "filter_order", "step", *STEP_COLUMNS]
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{x} long" for x in STEP_COLUMNS)
    return counts.groupBy("part").applyInPandas(contract, schema)


def audited_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five filters over all ``documents``, by language: four on the text, one on repeats."""
    docs = read_table(spark, base_dir, "documents")
    failures = text_failures(F.coalesce(docs["text"], F.lit("")))
    return audit_orders(failure_counts(docs, read_table(spark, base_dir, "labels"), failures),
                        "".join(failures) + "E")
