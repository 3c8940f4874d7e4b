"""Web archives (WARC) with a two-level capture index.

Records are gzip members of their own, written by Spark's text writer, so any store that Spark
reaches will do. The index sorts captures by reversed-host URL keys into compressed blocks; a
sparse directory has the first key of each block. A look-up searches the directory, reads one or
two blocks, and then only the byte range of the record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import scratch_path
from civiclens.sources.tables import read_table

REVISIT_BYTES = 1000  # smaller payloads are stored each time
BLOCK_CAPTURES = 3000
EMPTY = gzip.compress(b"", mtime=0)
PRINTABLE = "".join(map(chr, range(33, 127)))


def url_key(url: str) -> str:
    """``http://www.example.com/a`` as ``com,example,www)/a``, so that a site's pages are neighbours."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:  # not a URL: it sorts as it is
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += f"Content-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n", mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload (after the HTTP header) of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    return fields, body.partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` (unique page_id, url, html) as WARC files under ``path``, a new folder.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest page_id is
    stored and the others refer to it. A null html is an empty payload. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    marks = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"),
                         F.octet_length(payload).alias("size")).where(F.col("size") >= REVISIT_BYTES)
    stored = (marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = marks.join(stored, "digest").where("page_id <> refers_to").select("page_id", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    data = _record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
                    # the writer ends each row with a zero byte, which is the member's own last one
                    rows.append((data if data[-1] == 0 else data + EMPTY)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    (pages.select("page_id", "url", "html").join(revisits.hint("merge"), "page_id", "left")
     .mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 20_000).text(path))


def _members(data: bytes) -> Iterator[tuple[int, int]]:
    """(offset, length) of the gzip members in a file that aren't empty."""
    view, at = memoryview(data), 0
    while at < len(data):
        reader, stop, size = zlib.decompressobj(31), at, 0
        while not reader.eof:
            size += len(reader.decompress(view[stop:stop + 65536]))
            stop += 65536
        stop = min(stop, len(data)) - len(reader.unused_data)
        if size:
            yield at, stop - at
        at = stop


def write_index(spark: SparkSession, archive: str, path: str) -> None:
    """Write the captures of ``archive`` in blocks (``blocks``) and their first keys (``directory``)."""
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                data, rows = data.as_py(), []
                for offset, length in _members(data):
                    fields, _ = parse_record(data[offset:offset + length])
                    url = fields["WARC-Target-URI"]
                    rows.append({"key": url_key(url), "url": url, "file": file, "offset": offset,
                                 "length": length})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows):
            lines = "\n".join(json.dumps(r) for r in rows)
            return pa.RecordBatch.from_pylist([{
                "first_key": rows[0]["key"], "last_key": rows[-1]["key"],
                "block": zlib.compress(lines.encode())}])
        held: list = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK_CAPTURES:
                yield block(held[:BLOCK_CAPTURES])
                held = held[BLOCK_CAPTURES:]
        if held:
            yield block(held)

    found = (spark.read.format("binaryFile").load(archive).select("path", "content")
             .mapInArrow(captures, "key string, url string, file string, offset long, length long"))
    # offset breaks ties, so a URL with very many captures spreads over partitions
    (found.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
     .mapInArrow(pack, "first_key string, last_key string, block binary")
     .withColumn("block_no", F.monotonically_increasing_id()).write.parquet(f"{path}/blocks"))
    (spark.read.parquet(f"{path}/blocks").select("first_key", "last_key", "block_no")
     .write.parquet(f"{path}/directory"))


def find_captures(spark: SparkSession, path: str, url: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of ``url``: header fields and payload. Only their byte ranges are read."""
    key = url_key(quote(url, safe=PRINTABLE))
    hits = (spark.read.parquet(f"{path}/directory")
            .where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block_no"))
    blocks = spark.read.parquet(f"{path}/blocks")
    for hit in hits.toLocalIterator():
        block = blocks.where(F.col("block_no") == hit.block_no).first().block
        rows = [json.loads(x) for x in zlib.decompress(block).decode().split("\n")]
        at = bisect_left(rows, key, key=lambda r: r["key"])
        while at < len(rows) and rows[at]["key"] == key:
            yield parse_record(_read_range(spark, **{k: rows[at][k] for k in ("file", "offset", "length")}))
            at += 1


def _read_range(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    target = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).open(target)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_captures(spark: SparkSession, archive: str, path: str) -> DataFrame:
    """Every capture in the index: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``
    and ``payload_digest`` (those of revisits from what they refer to). As all records are wanted,
    each file is read once as a whole and cut at the index's offsets."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block").to_pylist():
                rows = [json.loads(x) for x in zlib.decompress(block).decode().split("\n")]
                yield pa.RecordBatch.from_pylist(
                    [{k: r[k] for k in ("file", "offset", "length")} for r in rows])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name[len("<urn:page:"):-1]) if name else None
        for batch in batches:
            for spans, data in zip(batch.column("spans").to_pylist(), batch.column("content")):
                data, rows = memoryview(data.as_buffer()), []
                for span in spans:
                    fields, payload = parse_record(data[span["offset"]:span["offset"] + span["length"]])
                    whole = fields["WARC-Type"] == "response"
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"],
                                 number(fields.get("WARC-Refers-To")), len(payload) if whole else None,
                                 hashlib.sha1(payload).hexdigest() if whole else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    ["page_id", "record_type", "refers_to", "size", "digest"])

    spans = (spark.read.parquet(f"{path}/blocks").select("block")
             .mapInArrow(entries, "file string, offset long, length long").groupBy("file")
             .agg(F.collect_list(F.struct("offset", "length")).alias("spans")))  # those of one file
    files = spark.read.format("binaryFile").load(archive).select(F.col("path").alias("file"), "content")
    found = files.join(spans.hint("merge"), "file").select("spans", "content").mapInArrow(
        records, "page_id long, record_type string, refers_to long, size long, digest string")
    stored = found.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("size").alias("_size"), F.col("digest").alias("_digest"))
    return found.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("size", "_size").alias("payload_bytes"),
        F.coalesce("digest", "_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive and index the whole ``pages`` table, and read it back through the index."""
    archive, index = scratch_path(spark, "warc"), scratch_path(spark, "warc-index")
    write_archive(read_table(spark, base_dir, "pages"), archive)
    write_index(spark, archive, index)
    return read_captures(spark, archive, index)
