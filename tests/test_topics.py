"""Topic corpus, vocabulary and report checked against plain Python."""

from __future__ import annotations

import random
from collections import Counter

from civiclens.functions.columns import clean_topic_text
from civiclens.plans.topics import corpus_from, report_lines_from, scope_counts, scoped, vocabulary_from

STOP = ["the", "and", "was", "this"]


def test_titles_are_cleaned(spark):
    titles = ["Shots fired http://x.io/abc, near 5th & Pine!!", "Café closed -- again", "  A bus\tis late ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    got = [r[0] for r in df.orderBy("i").select(clean_topic_text("title")).collect()]
    assert got == ["shots fired near pine", "caf closed again", "bus late", ""]


def test_corpus_and_vocabulary_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{c}" for c in "abcdefghijklmnop"] + ["common", "the", "and"]
    words = [w.replace("w", "word") for w in words]
    rows = []
    for i in range(300):
        title = [rng.choice(words) for _ in range(rng.randint(2, 9))] + ["common"]
        cat = ["Theft", "Assault", "Other"][i % 3]
        rows.append(("f1", i, "chicago" if i % 4 else "seattle", cat, " ".join(title)))
    enriched = spark.createDataFrame(rows, "source_file string, file_pos long, city string,"
                                           " crime_category string, title string")
    stop = spark.createDataFrame([(s, False) for s in STOP], "term string, custom boolean")
    corpus = corpus_from(enriched, stop)
    got = {r.file_pos: list(r.tokens) for r in corpus.collect()}
    expect = {}
    for _, pos, city, cat, title in rows:
        ws = title.split()
        if len(ws) >= 5:
            expect[pos] = [w for w in ws if w not in STOP]
    assert got == expect

    sc = scoped(corpus)
    vocab = vocabulary_from(sc, scope_counts(sc)).collect()
    docs = {}
    for _, pos, city, cat, _t in rows:
        if pos in expect:
            for scope in ("all", f"category_{cat}"):
                docs.setdefault((city, scope), []).append(expect[pos])
    want = set()
    for key, ds in docs.items():
        if len(ds) < 20:
            continue
        df_ = Counter(t for d in ds for t in set(d))
        tot = Counter(t for d in ds for t in d)
        ok = [t for t in df_ if df_[t] >= 2 and df_[t] <= 0.95 * len(ds)]
        ok.sort(key=lambda t: (-tot[t], t))
        for i, t in enumerate(ok[:500]):
            want.add((*key, t, i, df_[t], tot[t]))
    assert {(r.city, r.scope, r.term, r.term_index, r.doc_freq, r.total) for r in vocab} == want


def test_report_layout(spark):
    topics = spark.createDataFrame(
        [("seattle", "all", 1, "rain, bus", 30), ("chicago", "category_Theft", 2, "bike", 21),
         ("chicago", "category_Theft", 1, "car, phone", 21), ("chicago", "all", 1, "loop", 40)],
        "city string, cluster string, topic int, top_words string, n_posts long")
    lines = [r.line for r in report_lines_from(topics).orderBy("line_no").collect()]
    assert lines == [
        "CHICAGO:", "  all (40 posts)", "    Topic 1: loop", "  category_Theft (21 posts)",
        "    Topic 1: car, phone", "    Topic 2: bike", "SEATTLE:", "  all (30 posts)",
        "    Topic 1: rain, bus",
    ]
