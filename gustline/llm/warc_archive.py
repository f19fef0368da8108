"""Web pages as WARC archives: a sharded writer whose files are the same on every run, and their reader.

Pages are dealt to shards by ranges of page_id and sorted within them.  Each task
streams its records into files under temporary names, starts a new file when one
reaches its size, and renames finished ones; a manifest written last lists the files
that count, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.edit_fingerprint import pack, unpack

SHARD_BYTES = 64 << 20
FILE_BYTES = 256 << 20
SHARED_BYTES = 1000
READ_BYTES = 1 << 20
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _fields(pairs: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the record of a page: its response, or a revisit of the page that holds the same payload."""
    payload = (html or "").encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n" + _fields([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]) + b"\r\n"
    block += payload if refers_to is None else b""
    head = b"WARC/1.1\r\n" + _fields([
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>"),
        ("WARC-Target-URI", url and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)),
        ("WARC-Date", date), ("WARC-Payload-Digest", digest),
        ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
        ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("Page-Id", page_id), ("Refers-To-Page-Id", refers_to),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]) + b"\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


class _File:
    """An archive under a temporary name until finish() gives it its own."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, path = _store(folder)
        self.name, self.path, self.temporary = name, f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self.out, self.size, self.records, self.digest = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha1()

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def finish(self) -> pa.RecordBatch:
        self.out.close()
        self.store.move(self.temporary, self.path)
        return pa.RecordBatch.from_pylist([{"file": self.name, "bytes": self.size, "records": self.records, "sha1": self.digest.hexdigest()}])


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    file, shard, number = None, None, 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            if file and (row["shard"] != shard or file.size >= file_bytes):
                yield file.finish()
                file = None
            if row["shard"] != shard:
                shard, number = row["shard"], 0
            if file is None:
                file, number = _File(folder, f"pages-{shard:08d}-{number:05d}.warc.gz"), number + 1
            file.add(warc_record(row["page_id"], row["url"], unpack(row["packed"]), row["refers_to"], date))
    if file:
        yield file.finish()


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of pages (page_id, url, html) to archives in folder, a fresh place all executors share.

    Of rows with equal payloads of at least 1000 bytes, that of the largest page_id
    is a response and the others revisit it; all smaller payloads are responses.  A
    null html is an empty payload, a null url or page_id leaves out its header.  Rows
    that repeat whole are all written, each as its page_id says.  The same rows give
    the same files; `date` is the records' WARC-Date.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", pack("html").alias("packed"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    kept = rows.filter(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    span = rows.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.sum("size").alias("total")).first()
    shards = max(1, -(-(span.total or 0) // shard_bytes))
    width = ((span.high or 0) - (span.low or 0)) // shards + 1
    wide = lambda value: F.lit(str(value)).cast("decimal(20,0)")  # ids may span more than a long holds
    shard = F.coalesce(F.floor((F.col("page_id").cast("decimal(20,0)") - wide(span.low or 0)) / wide(width)), F.lit(0)).cast("long")
    placed = rows.join(kept, "digest", "left").select(
        shard.alias("shard"), "page_id", "url", "packed", "digest", F.when(F.col("page_id").eqNullSafe(F.col("kept")), None).otherwise(F.col("kept")).alias("refers_to"))
    written = placed.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "url", "digest").mapInArrow(
        partial(_write, folder=folder, file_bytes=file_bytes, date=date), "file string, bytes long, records long, sha1 string")
    written.write.parquet(f"{folder}/manifest")


def _records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    data, packer, parts = b"", zlib.decompressobj(31), []
    while True:
        data = data or stream.read(READ_BYTES)
        if not data:
            if parts:
                raise ValueError("the archive ends within a record")
            return
        parts.append(packer.decompress(data))
        data = packer.unused_data
        if packer.eof:
            yield b"".join(parts)
            packer, parts = zlib.decompressobj(31), []


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in batch.column("file").to_pylist():
            store, path = _store(folder)
            rows: list[dict] = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in _records(stream):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    response = fields["WARC-Type"] == "response"
                    if response and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: a payload does not match its digest")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    number = lambda key: int(fields[key]) if key in fields else None
                    rows.append({"page_id": number("Page-Id"), "payload_bytes": length, "payload_digest": digest,
                                 "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-Id")})
                    if len(rows) == 10_000:
                        yield _table(rows)
                        rows = []
            yield _table(rows)


def _table(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, kinds[k]) for n, k in (f.split() for f in _RECORDS.split(", "))]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in the archives that folder's manifest lists.

    The digest is the payload's SHA-1 in lower-case hex, recomputed for responses;
    a payload that does not match its header stops the read.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(partial(_read, folder=folder), _RECORDS)
