"""Comment depth by breadth-first joins against a direct parent walk."""

from __future__ import annotations

from civiclens.plans.posts import thread_depth

COLS = ("id string, source_file string, file_pos long, dump_city string, subreddit string,"
        " title string, selftext string, body string, score string, num_comments string,"
        " created_utc string, author string, permalink string, link_id string, parent_id string")


def _rec(i, link, parent, pos):
    return (i, "f.jsonl", pos, "chicago", "x", None, None, "text", "1", "0", "0", "u", None, link, parent)


def test_depth_matches_parent_walk(spark):
    # Made-up thread: chains, a comment whose parent is missing, and a two-comment loop.
    recs = [
        _rec("c1", "t3_p1", "t3_p1", 1),
        _rec("c2", "t3_p1", "t1_c1", 2),
        _rec("c3", "t3_p1", "t1_c2", 3),
        _rec("c4", "t3_p1", "t1_c1", 4),
        _rec("c5", "t3_p1", "t1_gone", 5),
        _rec("c6", "t3_p2", "t1_c7", 6),
        _rec("c7", "t3_p2", "t1_c6", 7),
        _rec("c8", "t3_p2", "t1_c1", 8),
        _rec("c1", "t3_p1", "t1_c4", 9),
    ]
    df = spark.createDataFrame(recs, COLS)
    got = {r.comment_id: r.depth for r in thread_depth(df).collect()}

    first = {}
    for r in recs:
        first.setdefault(r[0], r)
    parent = {k: (v[13][3:], v[14]) for k, v in first.items()}

    def walk(cid, seen=()):
        post, par = parent[cid]
        if par == f"t3_{post}":
            return 0
        if not par.startswith("t1_"):
            return None
        up = par[3:]
        if up in seen or up not in parent or parent[up][0] != post:
            return None
        d = walk(up, seen + (cid,))
        return None if d is None else d + 1

    assert got == {c: walk(c) for c in parent}


def test_depth_of_a_long_thread(spark):
    recs = [_rec(f"c{i}", "t3_p", "t3_p" if i == 0 else f"t1_c{i - 1}", i) for i in range(1100)]
    got = {r.comment_id: r.depth for r in thread_depth(spark.createDataFrame(recs, COLS)).collect()}
    assert got == {f"c{i}": i for i in range(1100)}
