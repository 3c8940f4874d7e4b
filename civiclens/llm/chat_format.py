"""Chat formatting as prefix trees: turns that conversations share from the start are emitted once.

A pack holds conversations with the same first turn. Its text lists the tree's turns depth-first.
Each turn has a position (that it would have in its own conversation) and the intervals of text
that it may attend to: its ancestors and itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import discard, materialize
from civiclens.sources.tables import read_table

PACK_CHARS = 1_000_000
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
PACKS = """text string,
    turns array<struct<start: int, stop: int, position: int, text_start: int, text_stop: int,
                       loss: boolean, attends: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>"""


def escape(text: str) -> str:
    """Take control strings apart: a backslash goes between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def build_pack(conversations: list[tuple[int, list[tuple[str, str]]]]) -> dict:
    """One pack from (conv_id, [(role, text), ...]) of conversations that have turns."""
    pieces, turns, last, size, path = [], [], [], 0, []
    # in sorted order, each conversation shares its longest common start with the one before
    for conv_id, said in sorted(conversations, key=lambda c: (c[1], c[0])):
        shared = 0
        while shared < min(len(path), len(said)) and path[shared][0] == said[shared]:
            shared += 1
        del path[shared:]
        for role, text in said[shared:]:
            head, body = f"{OPEN}{_role(role)}\n", escape(text)
            piece = f"{head}{body}{CLOSE}\n"
            above = turns[path[-1][1]] if path else None
            attends = [dict(a) for a in above["attends"]] if above else []
            if attends and attends[-1]["stop"] == size:
                attends[-1]["stop"] = size + len(piece)
            else:
                attends.append({"start": size, "stop": size + len(piece)})
            turns.append({
                "start": size, "stop": size + len(piece),
                "position": above["position"] + above["stop"] - above["start"] if above else 0,
                "text_start": size + len(head), "text_stop": size + len(head) + len(body),
                "loss": role == "assistant", "attends": attends})
            path.append(((role, text), len(turns) - 1))
            pieces.append(piece)
            size += len(piece)
        last.append({"conv_id": conv_id, "last_turn": path[-1][1]})
    return {"text": "".join(pieces), "turns": turns, "conversations": last}


def _crowded(said: DataFrame, pack_chars: int) -> DataFrame:
    """``conv_id``, ``start`` and ``part`` of the conversations that begin with turns of which the
    conversations have more than ``pack_chars`` characters: the hash of the longest such start, and
    a number that those with the same next turn share."""
    crowded = said.groupBy("root").agg(F.sum("chars").alias("n")).where(F.col("n") > pack_chars)
    starts = F.aggregate("said", F.array().cast("array<bigint>"), lambda done, t: F.concat(
        done, F.array(F.xxhash64(F.get(done, F.size(done) - 1), t["role"], t["text"]))))
    steps = F.transform("starts", lambda start, at: F.struct(
        at.alias("depth"), start.alias("start"), F.get("starts", at + 1).alias("next")))
    # only hashes are joined here, not texts
    hashed = said.select("root", "conv_id", "chars", starts.alias("starts"))
    paths = materialize(hashed.join(crowded.select("root"), "root", "left_semi")
                        .select("conv_id", "chars", F.inline(steps)), "conversation-starts")
    large = paths.groupBy("start").agg(F.sum("chars").alias("n")).where(F.col("n") > pack_chars)
    last = (paths.join(large.select("start"), "start", "left_semi").groupBy("conv_id")
            .agg(F.max(F.struct("depth", "start", "next", "chars")).alias("last"))
            .select("conv_id", "last.start", "last.next", "last.chars"))
    parts = last.groupBy("start").agg(F.ceil(F.sum("chars") / pack_chars).alias("parts"))
    placed = materialize(last.join(parts, "start").select("conv_id", "start", F.pmod(
        F.coalesce("next", F.xxhash64("conv_id")), "parts").cast("int").alias("part")), "packs")
    discard(paths)
    return placed


def format_conversations(rows: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of all conversations in ``rows`` (conv_id, turn, role, text); see PACKS.

    Turns go by ``turn``, equal ones by role and text; repeated rows are turns of their own. Null
    roles and texts count as empty. Where conversations with one first turn have more than about
    ``pack_chars`` characters in all, they are split by their following turns over several packs of
    about that size, each with its own copy of what comes before. Only equal conversations that
    are still too many are split by hash. Other columns are ignored; an empty table gives an empty
    result.
    """
    blank = lambda c: F.coalesce(c, F.lit("")).alias(c)
    said = (rows.select("conv_id", "turn", blank("role"), blank("text")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said"),
                 F.sum(F.length(F.coalesce("text", F.lit(""))) + 40).alias("chars"))
            .withColumn("root", F.xxhash64(F.col("said")[0]["role"], F.col("said")[0]["text"])))
    dealt = (said.join(_crowded(said, pack_chars), "conv_id", "left")
             .withColumns({"start": F.coalesce("start", "root"), "part": F.coalesce("part", F.lit(-1))}))

    def run(table):
        pack = build_pack([(c, [(t["role"], t["text"]) for t in s]) for c, s in
                           zip(table["conv_id"].to_pylist(), table["said"].to_pylist())])
        return pa.Table.from_pylist([pack], schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    turn = pa.struct([*((n, pa.int32()) for n in ("start", "stop", "position", "text_start", "text_stop")),
                      ("loss", pa.bool_()), ("attends", pa.list_(span))])
    conversation = pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])
    schema = pa.schema([("text", pa.string()), ("turns", pa.list_(turn)),
                        ("conversations", pa.list_(conversation))])
    return dealt.select("start", "part", "conv_id", "said").groupBy("start", "part").applyInArrow(run, PACKS)


def read_conversations(packs: DataFrame) -> DataFrame:
    """What the packs say of each conversation: ``conv_id``, ``formatted`` (its own text, as it
    attends to it), ``turns`` (role and text) and ``learned`` (its texts under the loss mask)."""
    turn = re.compile(f"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.S)
    said = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("turns", pa.list_(said)), ("learned", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in (p for i in range(len(batch)) for p in batch.slice(i, 1).to_pylist()):
                masks = [(t["text_start"], t["text_stop"]) for t in pack["turns"] if t["loss"]]
                rows = []
                for c in pack["conversations"]:
                    seen = pack["turns"][c["last_turn"]]["attends"]
                    formatted = "".join(pack["text"][s["start"]:s["stop"]] for s in seen)
                    rows.append({
                        "conv_id": c["conv_id"], "formatted": formatted,
                        "turns": [{"role": _plain_role(r), "text": unescape(t)}
                                  for r, t in turn.findall(formatted)],
                        "learned": [unescape(pack["text"][a:b]) for a, b in masks
                                    if any(s["start"] <= a and b <= s["stop"] for s in seen)]})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.mapInArrow(run, """conv_id long, formatted string,
        turns array<struct<role: string, text: string>>, learned array<string>""")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of every conversation, read back from the packs."""
    back = read_conversations(format_conversations(rows))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the whole ``conversations`` table."""
    return conversation_digests(read_table(spark, base_dir, "conversations"))
