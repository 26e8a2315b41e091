"""WARC archives: a deterministic, sharded writer and the matching reader."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, records long, bytes long, sha1 string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")
CAPTURED = "2000-01-01T00:00:00Z"


def record_id(page_id: int | None) -> str:
    """A record's id, from which ``page_of`` reads the page's."""
    return f"<urn:uuid:{UUID(int=1 << 64 if page_id is None else page_id & (1 << 64) - 1)}>"


def page_of(record: str | None) -> int | None:
    if not record:
        return None
    number = UUID(record[len("<urn:uuid:"):-1]).int
    return None if number >> 64 else number - (number >> 63 << 64)


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One record with its headers: the payload itself, or for a revisit the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Block-Digest: sha1:{payload_digest(block)}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(data) + pack.flush()


class _Shard:
    """The files of one task, each written under a temporary name and renamed when it is whole. A
    second attempt of the task writes the same bytes, so it may replace what the first left."""

    def __init__(self, folder: str, shard: int, max_bytes: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.max_bytes, self.count, self.out = shard, max_bytes, 0, None

    def add(self, data: bytes) -> tuple | None:
        if self.out is None:
            self.name = f"part-{self.shard:05d}-{self.count:04d}.warc.gz"
            self.temporary = f"{self.root}/{self.name}.{uuid4().hex}.tmp"
            self.out, self.bytes, self.records, self.digest = self.store.open_output_stream(self.temporary), 0, 0, sha1()
            self.count += 1
        packed = _gzip(data)
        self.out.write(packed)
        self.digest.update(packed)
        self.bytes += len(packed)
        self.records += 1
        return self.close() if self.bytes >= self.max_bytes else None

    def close(self) -> tuple | None:
        if self.out is None:
            return None
        self.out.close()
        self.out = None
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return self.name, self.records, self.bytes, self.digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", max_bytes: int = 256 << 20, captured: str = CAPTURED) -> None:
    """Writes one record for each row of ``pages`` into gzipped WARC files in ``folder``, a new folder
    that all executors reach, and then the manifest that makes them count.

    Records are sorted by page id over all files. A file ends with the record that brings it to
    ``max_bytes``. Of pages with equal payloads, the one with the smallest id is stored and the others
    refer to it; rows that repeat that id are stored again. Null pages have an empty payload; a row
    without an id is always stored. Other columns are ignored, whatever their names.
    """
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digests = source.select("id", F.unhex(F.sha1("html")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = digests.join(first, "digest").where("id != first").select("id", "first").distinct()
    # What a page refers to goes ahead of the page, so that only one sort moves the payloads.
    rows = (source.withColumn("first", F.lit(None).cast("long"))
            .unionByName(refers.select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "first"))
            .withColumn("page", F.col("html").isNotNull())
            .repartitionByRange("id").sortWithinPartitions("id", "page", "url", "html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done, refers_to = _Shard(folder, TaskContext.get().partitionId(), max_bytes), [], (None, None)
        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(k) for k in range(4)), strict=True):
                page_id = page_id.as_py()
                if not html.is_valid:
                    refers_to = page_id, first.as_py()
                    continue
                to = refers_to[1] if page_id is not None and refers_to[0] == page_id else None
                done.append(shard.add(record(page_id, url.as_py(), html.as_py().encode(), to, captured)))
        done = [x for x in [*done, shard.close()] if x]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["file", "records", "bytes", "sha1"])

    rows.mapInArrow(run, MANIFEST).write.json(f"{folder}/manifest")


def _records_in(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; every record is a gzip member of its own."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data if unpack.eof else stream.read(1 << 20)
            if not rest and not unpack.eof:
                raise ValueError("the archive ends inside a record")
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[:int(headers["Content-Length"])]


def read_record(headers: dict[str, str], block: bytes) -> tuple:
    """A row of ``RECORDS``. A response's digest is computed anew and has to be the header's."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, kind,
            page_of(headers.get("WARC-Refers-To")), payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives that the manifest in ``folder`` lists, a task for each file.

    Files outside the manifest come from attempts that failed and are not read."""
    files = spark.read.schema(MANIFEST).json(f"{folder}/manifest").select("file")
    n_files = max(files.count(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in _records_in(stream):
                        rows.append(read_record(headers, block)[:7 if with_payload else 6])
                        size += len(block)
                        if len(rows) == 5000 or with_payload and size > 1 << 25:
                            yield _record_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _record_batch(rows)

    schema = RECORDS if with_payload else RECORDS.rpartition(",")[0]
    return files.repartition(n_files, "file").mapInArrow(run, schema)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), fields)],
                                      [n for (n, _), _ in zip(fields, rows[0])])
