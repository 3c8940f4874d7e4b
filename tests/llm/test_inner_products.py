"""Exact inner-product search against full integer products."""

from __future__ import annotations

import numpy as np

from civiclens.llm import inner_products
from civiclens.llm.inner_products import largest_products, search_block

SCHEMA = "vec_id long, embedding array<float>, score string, block int"


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def _brute(rows, asked, k=5):
    whole = {i: np.floor(256 * np.array(v, "f8")).astype("i8") for i, v in rows}
    result = []
    for q in asked:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
        result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return result


def _vectors(n, dim=24, seed=3):
    rng = np.random.default_rng(seed)
    basis = rng.normal(size=(dim, dim)) * np.linspace(2, 0.05, dim)[:, None]
    rows = rng.normal(size=(n, dim)) @ basis * rng.lognormal(0, 0.7, (n, 1))
    rows[n // 2:n // 2 + 20] = rows[0]  # ties
    rows[5] = 0
    return [(i, [float(x) for x in np.float32(r)]) for i, r in enumerate(rows)]


def _rows(found):
    return sorted(tuple(r) for r in found.collect())


def test_matches_full_products_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 300)
    monkeypatch.setattr(inner_products, "RUN", 20)
    rows = _vectors(2000)
    table = _table(spark, rows)
    found = _rows(largest_products(table, table.where("vec_id % 50 = 0")))
    assert found == _brute(rows, range(0, 2000, 50))


def test_short_vectors_and_small_partial_sums_are_not_multiplied():
    rows = np.array([v for _, v in _vectors(4000)])
    whole = np.floor(256 * rows).astype("i8")
    ids = np.arange(len(whole))
    turn = np.linalg.svd(whole.astype("f8"), full_matrices=False)[2].T
    floors = np.full(80, -(1 << 63))
    query, score, vec_id, multiplied = search_block(whole[::50], ids[::50], floors, whole, ids, turn, 5)
    assert multiplied < 0.25 * len(whole) * 80
    expected = _brute(list(enumerate(rows)), range(0, 4000, 50))
    assert [(50 * q, i, s) for q, s, i in zip(query, score, vec_id)] == [
        (q, i, s) for q, _, i, s in expected]


def test_odd_rows_and_few_candidates(spark):
    good = [(0, [1.0, -0.5]), (1, [0.0, 0.0]), (2, [-1.0, 0.001])]
    odd = [(50, None), (51, [None, 1.0]), (100, [float("nan"), 1.0]), (3, [float("inf"), 0.0]),
           (None, [9.0, 9.0])]
    table = _table(spark, good + odd)
    asked = table.where("vec_id % 50 = 0")
    assert _rows(largest_products(table, asked)) == _brute(good, [0])
    repeated = _rows(largest_products(table.union(table), asked.union(asked)))
    assert [r[2] for r in repeated] == [1, 1, 2, 2]
    assert largest_products(table.limit(0), asked).count() == 0
    assert largest_products(table, asked.limit(0)).count() == 0
    assert largest_products(table.where("vec_id = 0"), asked).count() == 0
