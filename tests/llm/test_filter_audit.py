"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from civiclens.llm.filter_audit import audit_orders, failure_counts, text_failures

DOCS = "doc_id long, text string, lang string, content string, part int, n int, good string"
LABELS = "doc_id long, quality int, toxic int"


def _audit(spark, docs, labels):
    table = spark.createDataFrame([(*d, "x", 1, 2, "y") for d in docs], DOCS)
    failures = text_failures(F.coalesce(table["text"], F.lit("")))
    counts = failure_counts(table, spark.createDataFrame(labels, LABELS), failures)
    return audit_orders(counts, "ABCDE")


def _fails(text, doc_id, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)),
             "E": any(i < doc_id and (t or "") == text for i, t, _ in docs)}
    return {x for x, failed in tests.items() if failed}


def _expected(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    result = {}
    for part in {lang or "" for *_, lang in docs}:
        own = {i: _fails(t or "", i, docs) for i, t, lang in docs if (lang or "") == part}
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order, 1):
                failing = {i for i in own if letter in own[i]}
                removed = failing & left
                redundant = len(failing - left)
                left -= removed
                removals[letter] += len(removed)
                result[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(own[i] == {letter} for i in own),
                    len(removed & good), len(removed & toxic)]
        for (where, order, step), row in result.items():
            if where == part:
                row.append(removals[order[step - 1]])
    return result


def test_every_order_matches_applying_the_filters(spark):
    long = " ".join(f"word{i}" for i in range(100))
    accented = " ".join(f"ÉÀ{i} x" for i in range(99))  # a no-break space parts no words
    texts = [long, long, long + " #", "word " * 120, "WORD " * 120, long.upper(), None, "", " \n\t",
             accented, accented + "\x0bx", "a|b", long, "\x0c".join("Ab" * 60), "word\x1cword", long,
             "é" * 9 + "A", "é" * 8 + "A", " ".join(["a"] * 21 + [str(i) for i in range(79)]),
             " ".join(["a"] * 22 + [str(i) for i in range(78)])]
    docs = [(100 - 3 * i if i % 2 else 3 * i, t, ["en", "de", None, ""][i % 4])
            for i, t in enumerate(texts)]
    labels = [(i, n % 2, n % 3 % 2) for n, (i, *_) in enumerate(docs) if n % 5] + [(999, 1, 1)]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in _audit(spark, docs, labels).collect()}
    assert got == _expected(docs, labels)


def test_repeated_rows_nulls_and_empty_tables(spark):
    assert _audit(spark, [], []).count() == 0
    docs = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (None, "other", "en")]
    labels = [(1, 1, 0), (1, None, 1), (None, 1, 1)]
    last = _audit(spark, docs, labels).where("filter_order = 'BCDEA'").orderBy("step").collect()
    assert [r.removed for r in last] == [0, 0, 0, 2, 2]
    assert (last[3].good_lost, last[3].toxic_lost) == (1, 1)
