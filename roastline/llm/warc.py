"""Web pages as WARC archives, written and read as a table of record chunks.

A payload of any size travels as rows of (record, chunk number, bytes), so
Python never holds a whole record: digests are carried from chunk to chunk, and
records are compressed and parsed as streams. Pages with equal payloads are
stored once; the others become revisit records that refer to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm import files
from roastline.llm.stages import Stages, join_checked, shared_path

CHUNK_BYTES = 1 << 20
FILE_BYTES = 64 << 20
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunk_records(pages: DataFrame, *columns: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Payload ``body`` (binary) of every row as rows of ``chunk`` (from 0), ``last`` and ``data``.

    The chunks of a record follow each other; an empty payload has one empty chunk.
    """
    last = F.floor(F.greatest(F.octet_length("body") - 1, F.lit(0)) / chunk_bytes).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("body", i * chunk_bytes + 1, F.lit(chunk_bytes)))
    return pages.select(*columns, last.alias("last"), parts.alias("parts")).select(
        *columns, "last", F.posexplode("parts").alias("chunk", "data"))


def _digest(sha: hashlib._Hash) -> str:
    return base64.b32encode(sha.digest()).decode()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows with ``data`` as a buffer of its batch, not copied."""
    for batch in batches:
        data = batch.column("data")
        for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
            yield row | {"data": data[i].as_buffer()}


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def payload_digests(pages: DataFrame) -> DataFrame:
    """``page_id``, ``mark`` (a hash of the payload), ``bytes`` and SHA-1 ``digest`` of every page."""
    schema = pa.schema([("page_id", pa.int64()), ("mark", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha, size, rows = hashlib.sha1(), 0, []
        for row in _rows(batches):
            if row["chunk"] == 0:
                sha, size = hashlib.sha1(), 0
            sha.update(row["data"])
            size += len(row["data"])
            if row["chunk"] == row["last"]:
                rows.append((row["page_id"], row["mark"], size, _digest(sha)))
            if len(rows) == 10_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)

    return chunk_records(pages, "page_id", "mark").mapInArrow(run, "page_id long, mark long, bytes long, digest string")


def _header(row: dict) -> bytes:
    """Header lines of a record, up to its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    revisit = row["first"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_ID}{'' if row['page_id'] is None else row['page_id']}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{row['digest']}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['bytes'])}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + "".join(row["url"].split()))
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID}{row['first']}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 3) -> DataFrame:
    """Write a WARC record for every row of ``page_id, url, html`` and return the stored list of files.

    Of the pages with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is a response record and the others revisit it; repeated
    rows of that page are responses too. A null html is an empty payload. A
    page without an id is never referred to.
    """
    stages = Stages(pages.sparkSession)
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    raw = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("body")).withColumn(
        "mark", F.xxhash64("body"))
    found = stages.keep(payload_digests(raw))
    shared = found.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    facts = stages.keep(found.distinct().join(shared.drop("n"), "digest", "left").select(
        F.col("page_id").alias("id"), F.col("mark").alias("m"), "bytes", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first")))
    known = join_checked(raw, facts, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("m")), row_bytes=128)
    known = known.withColumn("body", F.when(F.col("first").isNull(), F.col("body")).otherwise(F.lit(b"")))
    schema = pa.schema([("file", pa.string()), ("records", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, uri, packer, records = [], None, "", None, 0
        for row in _rows(batches):
            if row["chunk"] == 0:
                if out is not None and out.tell() > FILE_BYTES:
                    out.close()
                    done.append((uri, records))
                    out = None
                if out is None:
                    (out, uri), records = files.create(folder, ".warc.gz"), 0
                packer = zlib.compressobj(level, wbits=31)  # every record is a gzip member of its own
                out.write(packer.compress(_header(row)))
            out.write(packer.compress(row["data"]))
            if row["chunk"] == row["last"]:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
        if out is not None:
            out.close()
            done.append((uri, records))
        yield _batch(done, schema)

    return stages.keep(chunk_records(known, "page_id", "url", "bytes", "digest", "first").mapInArrow(run, "file string, records long"))


def _read_fields(stream: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of written archives: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest``.

    With ``with_payload`` there is a row for every ``chunk`` of a record, with
    its ``data``; size and digest stand on the last one. The digest of a
    response is computed from its payload and must equal the header's.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    if with_payload:
        fields, kinds = [*fields, ("chunk", pa.int32()), ("data", pa.binary())], kinds + ", chunk int, data binary"
    schema = pa.schema(fields)

    def records(uri: str) -> Iterator[tuple]:
        with gzip.open(files.open_at(uri)) as stream:
            while stream.readline():  # the version line
                head = _read_fields(stream)
                stream.readline()
                http = _read_fields(stream)
                about = _page(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], _page(head.get("warc-refers-to"))
                size, digest = int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
                left, chunk, sha = (size if about[2] == "response" else 0), 0, hashlib.sha1()
                while True:
                    data = stream.read(min(left, CHUNK_BYTES))
                    sha.update(data)
                    left -= len(data)
                    if not left or not data:
                        break
                    if with_payload:
                        yield *about, None, None, chunk, data
                    chunk += 1
                if left or about[2] == "response" and _digest(sha) != digest:
                    raise ValueError(f"damaged payload of page {about[0]} in {uri}")
                yield *about, size, digest, *((chunk, data) if with_payload else ())
                stream.read(4)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                for row in records(uri):
                    rows.append(row)
                    if len(rows) == (16 if with_payload else 10_000):
                        yield _batch(rows, schema)
                        rows = []
        yield _batch(rows, schema)

    # A row stands for a whole file, so rows are dealt one by one.
    return archives.select("file").repartition(max(1, min(archives.count(), 100_000)), "file").mapInArrow(run, kinds)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and list the records as read back."""
    return read_archives(write_archives(pages, shared_path(pages.sparkSession, "warc")))
