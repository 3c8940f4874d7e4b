"""Streaming jobs against their batch counterparts, with several micro-batches and a
restart between landings. Input files are the odd tables cut into ordered chunks."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from civiclens.plans import posts as P
from civiclens.sources.tables import Tables
from civiclens.streaming.posts import run_dumps


def _land(src: str, table: str, sort_by: list[str], chunks: int, dest: str) -> list[str]:
    """Cut ``table`` into ``chunks`` ordered files; returns their paths (not yet landed)."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by([(c, "ascending") for c in sort_by])
    size = -(-t.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        paths.append((path, t.slice(i * size, size)))
    return paths


def _write(items):
    for path, part in items:
        pq.write_table(part, path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dump_stream_matches_batch_after_restart(spark, data_root):
    odd = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    files = _land(odd, "forum_records", ["source_file", "file_pos"], 5, landing)
    communities = Tables(spark, odd).forum_communities
    _write(files[:3])
    run_dumps(spark, landing, state, communities, max_files_per_trigger=1)
    _write(files[3:])
    stream = run_dumps(spark, landing, state, communities, max_files_per_trigger=2)
    assert _same(stream.merged_table(), P.merge_post_dumps(spark, odd))
