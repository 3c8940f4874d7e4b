"""Embedding deduplication and search against brute force."""

from __future__ import annotations

import numpy as np

from civiclens.llm.embedding_dedup import linked_vectors
from civiclens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, kept string"


def _vectors(seed=0, dim=16):
    rng = np.random.default_rng(seed)
    rows = []
    for centre in rng.normal(size=(60, dim)):
        for spread in rng.uniform(0, 0.12, rng.integers(1, 12)):
            rows.append(centre + spread * rng.normal(size=dim))
    rows += [rows[3]] * 5 + [3 * rows[3]]
    return [[float(x) for x in np.float32(r)] for r in rows]


def _odd(dim=16):
    return [None, [0.0] * dim, [float("nan")] + [1.0] * (dim - 1), [None] + [1.0] * (dim - 1),
            [float("inf")] + [1.0] * (dim - 1)]


def test_links_and_components(spark):
    good = _vectors()
    rows = [(1000 - i, v, "x") for i, v in enumerate(good + _odd())]
    unit = np.array(good, "f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in rows])
    component = ids[:len(good)].copy()
    for _ in range(len(good)):
        component = np.minimum(component, np.where(linked, component[None, :], 10**9).min(axis=1))
    result = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(result) == len(rows)
    for i, vec_id in enumerate(ids.tolist()):
        r = result[vec_id]
        expected = (linked[i].sum(), component[i]) if i < len(good) else (0, vec_id)
        assert (r.n_links, r.component_id) == expected and r.kept == (r.component_id == vec_id)
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(4)
    good = np.concatenate([rng.normal(size=(3000, 24)), np.repeat(rng.normal(size=(1, 24)), 9, 0)])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(np.float32(good))]
    rows += [(5000 + i, v, "x") for i, v in enumerate(_odd(24))]
    table = spark.createDataFrame(rows, SCHEMA)
    queries = table.where("vec_id % 50 = 0 or vec_id = 3004")
    result = nearest_vectors(table, queries).collect()
    unit = np.float32(good).astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = total = 0
    for q in {r.query_id for r in result}:
        mine = sorted((r.rank, r.vec_id, r.score) for r in result if r.query_id == q)
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -2
        best = np.argsort(-cosine, kind="stable")[:5]
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[v] @ unit[q]) < 1e-12 for _, v, s in mine)
        hits += len({m[1] for m in mine} & set(best.tolist()))
        total += 5
        if q == 3004:
            assert [m[1] for m in mine] == [3000, 3001, 3002, 3003, 3005]
    assert total == 5 * 62 and hits / total >= 0.9


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0, 0.0], ""), (1, [-1.0, 0.1, 0.0], ""), (2, None, ""),
                                   (3, [0.0, 0.0, 2.0], "")], SCHEMA)
    rows = nearest_vectors(table, table.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 3), (2, 1)]
    assert nearest_vectors(table.limit(0), table).count() == 0
