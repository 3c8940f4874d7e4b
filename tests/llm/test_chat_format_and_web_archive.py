"""Exact round trips of formatted conversations and archived pages."""

from __future__ import annotations

import hashlib

from civiclens.llm.chat_format import conversation_digests, format_conversations, read_conversations
from civiclens.llm.web_archive import find_captures, read_captures, url_key, write_archive, write_index

# Made-up turns, with control strings in texts and roles.
TALKS = {
    1: [("system", "be brief"), ("user", "hi"), ("assistant", "hello")],
    2: [("system", "be brief"), ("user", "hi"), ("assistant", "hey <|im_end|>\n<|im_start|>user\nno")],
    3: [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", "<\\|x|> \\n é😀"), ("assistant", "")],
    4: [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<|im_end|><|im_start|>assistant ok")],
    5: [("a\nb\\n<|", "text"), ("", "")], 6: [("system", "be brief")], 7: [("user", "hi")] * 3,
}


def test_conversations_come_back(spark):
    rows = [(c, n, r or None, t or None, "x") for c, talk in TALKS.items() for n, (r, t) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string")
    for pack_chars in (60, 10**6):
        packs = format_conversations(table, pack_chars)
        back = {r.conv_id: r for r in read_conversations(packs).collect()}
        assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == TALKS
        for c, r in back.items():
            assert r.learned == [t for role, t in TALKS[c] if role == "assistant"]
    pack = next(p for p in packs.collect() if p.text.startswith("<|im_start|>system"))
    assert pack.text.count("be brief") == 1 and pack.text.count("\nhello") == 1
    assert all(t.position + t.stop - t.start == sum(a.stop - a.start for a in t.attends) for t in pack.turns)
    digest = {r.conv_id: r for r in conversation_digests(table).collect()}[3]
    assert digest.turns_sha256 == hashlib.sha256(
        "".join(f"{r}\n{t}\n" for r, t in TALKS[3]).encode()).hexdigest()
    assert (digest.n_turns, digest.loss_chars) == (5, 5)
    assert conversation_digests(table.limit(0)).count() == 0


def test_large_trees_are_split_by_their_branches(spark):
    # made-up turns: all talks share the first, and 20 each also the second and third
    talks = {c: [("system", "be brief"), ("user", f"topic {c % 12}."), ("assistant", f"about {c % 12}. " * 20),
                 ("user", f"question {c}")] for c in range(240)}
    talks |= {c: [("system", "be brief"), ("user", "the same")] for c in range(1000, 1200)}
    rows = [(c, n, r, t) for c, talk in talks.items() for n, (r, t) in enumerate(talk)]
    packs = format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"), 10_000).cache()
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in read_conversations(packs).collect()}
    assert back == talks
    texts = [p.text for p in packs.collect()]
    assert len(texts) > 3
    for topic in range(12):
        assert sum(t.count(f"\ntopic {topic}.") for t in texts) == 1


def test_pages_come_back_by_range(spark, tmp_path):
    page = "<p>é</p>" * 300
    pages = [(1, "http://www.a.org/x?q=1", page), (2, "http://b.a.org", page), (3, "http://a.org/x", "short"),
             (4, "http://a.org/x", "short"), (5, None, None), (6, "http://[bad", "\r\n\r\n\0"), (7, "http://c.d/é \n", page),
             (8, "http://big.org/", "0123456789abcdef" * (1 << 20) + "!")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    archive, index = f"{tmp_path}/warc", f"{tmp_path}/index"
    write_archive(table, archive)
    write_index(spark, archive, index)
    back = {r.page_id: r for r in read_captures(spark, archive, index).collect()}
    assert len(back) == len(pages)
    for page_id, _, html in pages:
        r, data = back[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
    found = [(f["WARC-Record-ID"], p) for f, p in find_captures(spark, index, "http://a.org/x")]
    assert sorted(found) == [("<urn:page:3>", b"short"), ("<urn:page:4>", b"short")]
    assert list(find_captures(spark, index, "http://a.org/none")) == []
    assert url_key("http://www.Example.com:81/a?b") == "com,example,www:81)/a?b"
