"""Latent Dirichlet allocation by variational Bayes, for many groups of documents at once.

Each pass over the documents is one aggregation: tasks share out the words of their own documents among
the topics and add up what each topic gets, and only these sums reach the driver. A group of any size is
dealt to many tasks, and all groups advance in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.operators.relational import top_k

DOCS_PER_TASK = 25_000
START_DOCS = 1_000
SETTLED = 1e-3  # mean change of a document's topic weights below which they are final
OFFSET, DECAY = 1.0, 0.7  # pass n counts (OFFSET + n) ** -DECAY against all before it


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0, from the series for x + 6."""
    far = x + 6
    square = 1 / (far * far)
    series = np.log(far) - 0.5 / far - square * (1 / 12 - square * (1 / 120 - square / 252))
    return np.exp(series - sum(1 / (x + n) for n in range(6)))


def _first_topics(terms: np.ndarray, sizes: np.ndarray, k: int, width: int, seed: int) -> np.ndarray:
    """Topics to start from: the company that ``k`` frequent terms keep which are least alike in it.

    From even weights alone, two topics often end up sharing one subject while others merge.
    """
    count = np.zeros((len(sizes), width))
    np.add.at(count, (np.repeat(np.arange(len(sizes)), sizes), terms), 1)
    often = count.sum(axis=0)
    together = count.T @ count - np.diag(often)
    company = together / np.maximum(together.sum(axis=1, keepdims=True), 1)
    direction = company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-12)
    apart, chosen = np.ones(width), []
    for _ in range(k):
        chosen.append(int(np.argmax(often * apart)))
        apart = np.minimum(apart, 1 - direction @ direction[chosen[-1]])
        apart[chosen] = 0
    return np.random.default_rng(seed).gamma(100, 0.01, (k, width)) * (0.5 + width * company[chosen])


def word_shares(terms: np.ndarray, sizes: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """How much of each term's occurrences falls to each topic, summed over documents.

    ``terms`` holds the documents' terms one after the other and ``sizes`` their numbers, none of
    them 0. ``topics`` is the expected weight of each term (column) in each topic (row).
    """
    k, width = topics.shape
    total = np.zeros((k, width))
    weights, mixture = topics[:, terms], 1 / k + np.tile(sizes / k, (k, 1))
    while len(sizes):
        share = weights * np.repeat(_exp_digamma(mixture), sizes, axis=1)
        share /= share.sum(axis=0)
        moved = 1 / k + np.add.reduceat(share, np.cumsum(sizes) - sizes, axis=1)
        done = np.abs(moved - mixture).mean(axis=0) < SETTLED
        mixture = moved
        # taking documents out costs about as much as another step for all
        if 4 * done.sum() >= len(done):
            final = np.repeat(done, sizes)
            for topic in range(k):
                total[topic] += np.bincount(terms[final], share[topic, final], minlength=width)
            terms, weights = terms[~final], weights[:, ~final]
            sizes, mixture = sizes[~done], mixture[:, ~done]
    return total


def _encoded(docs: DataFrame, vocabularies: Sequence[Sequence[str]]) -> DataFrame:
    """``fit`` and ``terms``, the places of the document's tokens in the vocabulary of its fit."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = batch.column("fit").to_numpy()
            for fit in np.unique(fits):
                tokens = batch.filter(pa.array(fits == fit)).column("tokens")
                at = pc.index_in(tokens.flatten(), pa.array(vocabularies[fit], tokens.type.value_type))
                known = at.is_valid().to_numpy(zero_copy_only=False)
                sizes = np.bincount(pc.list_parent_indices(tokens).to_numpy()[known], minlength=len(tokens))
                sizes = sizes[sizes > 0]
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), fit, "i4")), pa.ListArray.from_arrays(ends, at.drop_null())],
                    ["fit", "terms"])

    return docs.select("fit", "tokens").mapInArrow(encode, "fit int, terms array<int>")


def _pass(docs: DataFrame, topics: Sequence[np.ndarray]) -> list[np.ndarray]:
    """``word_shares`` of all documents of each fit."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            fits = batch.column("fit").to_numpy()
            for fit in np.unique(fits):
                terms = batch.filter(pa.array(fits == fit)).column("terms")
                found = word_shares(terms.flatten().to_numpy(), pc.list_value_length(terms).to_numpy().astype("i8"),
                                    topics[fit])
                totals[fit] = totals.get(fit, 0) + found
        for fit, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "fit": np.full(total.size, fit, "i4"), "cell": np.arange(total.size, dtype="i4"),
                "share": total.ravel()})

    sums = (docs.mapInArrow(add_up, "fit int, cell int, share double")
            .groupBy("fit", "cell").agg(F.sum("share").alias("share")).toArrow())
    fit, cell, share = (sums.column(c).to_numpy() for c in ("fit", "cell", "share"))
    totals = [np.zeros(t.shape) for t in topics]
    for n, total in enumerate(totals):
        total.ravel()[cell[fit == n]] = share[fit == n]
    return totals


def fit_topics(docs: DataFrame, groups: Sequence[str], vocabularies: Mapping[tuple, Sequence[str]],
               k: Mapping[tuple, int], seed: int = 42, passes: int = 20) -> dict[tuple, np.ndarray]:
    """For each group in ``vocabularies``: the weight of each of its terms (columns) in each of its ``k`` topics.

    ``docs`` has the columns ``groups``, which name a document's group, and ``tokens``; it is read twice,
    so it should be a written table. Tokens outside the vocabulary don't count. Priors are 1/k. The weights
    to start from come from up to 1,000 documents of each group; every pass reads all documents.
    """
    names = list(vocabularies)
    numbers = docs.sparkSession.createDataFrame(
        [(*name, n) for n, name in enumerate(names)],
        ", ".join(f"{g} {docs.schema[g].dataType.simpleString()}" for g in groups) + ", fit int")
    # one row per group
    coded = _encoded(docs.join(F.broadcast(numbers), list(groups)), [vocabularies[n] for n in names])
    tasks = max(1, -(-docs.count() // DOCS_PER_TASK))
    # a task gets documents of few groups, so that it has few sums to pass on
    dealt = coded.repartitionByRange(tasks, "fit", F.xxhash64("terms")).cache()
    try:
        drawn: list[list] = [[] for _ in names]
        for row in top_k(dealt.withColumn("_u", F.rand(seed)), ["fit"], [F.asc("_u")], START_DOCS).collect():
            drawn[row.fit].append(row.terms)
        weights = [_first_topics(np.array(sum(terms, []), "i8"), np.array([len(t) for t in terms], "i8"),
                                 k[name], len(vocabularies[name]), seed) for name, terms in zip(names, drawn)]
        for n in range(1, passes + 1):
            expected = [_exp_digamma(w) / _exp_digamma(w.sum(axis=1, keepdims=True)) for w in weights]
            new = (OFFSET + n) ** -DECAY
            weights = [(1 - new) * w + new * (total + 1 / len(w))
                       for w, total in zip(weights, _pass(dealt, expected))]
    finally:
        dealt.unpersist()
    return dict(zip(names, weights))
