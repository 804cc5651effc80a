"""Token-id files: all documents in ascending id order, entropy coded, read back in parallel.

A file holds the documents of one id range. It is a row of segments of whole
documents, each with its document ids, their token counts and the coded
tokens. The returned table of contents names every segment.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm import files
from roastline.llm.range_coder import decode, encode
from roastline.llm.stages import Stages, shared_path
from roastline.llm.tokens import ENCODED_BYTES, encoder
from roastline.llm.words import by_size

SEGMENT_TOKENS = 3_000_000
_LENGTHS = "<QQ"  # bytes of the compressed head, documents


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of every text, each closed by ``end_id``, in ascending doc_id order.

    Takes ``doc_id`` and ``text``, whatever other columns there are. A null
    text is empty and has the end id alone; a null doc_id comes first. Returns
    the stored table of contents: ``part, segment, file, at, size, n_docs, n_tokens``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, uri, at, rows = TaskContext.get().partitionId(), None, "", 0, []
        docs, ids, lengths = [], [], []

        def flush() -> None:
            nonlocal out, uri, at
            if out is None:
                out, uri = files.create(folder, ".ids")
            doc = pa.concat_arrays(docs)
            known = np.asarray(doc.is_valid())
            tokens, n = np.concatenate(ids), np.concatenate(lengths)
            head = zlib.compress(doc.fill_null(0).to_numpy().tobytes() + n.astype(np.int64).tobytes() + known.tobytes(), 1)
            segment = struct.pack(_LENGTHS, len(head), len(doc)) + head + encode(tokens)
            out.write(segment)
            rows.append((part, len(rows), uri, at, len(segment), len(doc), len(tokens)))
            at += len(segment)
            docs.clear(), ids.clear(), lengths.clear()

        size = 0
        for batch in by_size(batches, most=ENCODED_BYTES):
            found, bounds = encoder(tokenizer).encode(batch.column("text"))
            docs.append(batch.column("doc_id"))
            ids.append(np.insert(found, bounds[1:], end_id))
            lengths.append(np.diff(bounds) + 1)
            size += len(ids[-1])
            if size >= SEGMENT_TOKENS:
                flush()
                size = 0
        if docs:
            flush()
        if out is not None:
            out.close()
        names = ["part", "segment", "file", "at", "size", "n_docs", "n_tokens"]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.string() if i == 2 else pa.int64()) for i in range(7)], names=names)

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return Stages(documents.sparkSession).keep(ordered.mapInArrow(
        run, "part long, segment long, file string, at long, size long, n_docs long, n_tokens long"))


def read_token_files(contents: DataFrame, with_ids: bool = False) -> DataFrame:
    """The documents of a table of contents: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it. The checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """
    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = files.read_at(row["file"], row["at"], row["size"])
                size, n = struct.unpack_from(_LENGTHS, data)
                at = struct.calcsize(_LENGTHS)
                head = zlib.decompress(data[at:at + size])
                doc, length = np.frombuffer(head, np.int64, 2 * n).reshape(2, n)
                known = np.frombuffer(head, bool, n, 16 * n)
                ids = decode(data[at + size:]).astype("<u4", copy=False)
                ends = np.cumsum(length)
                parts = [memoryview(ids[a:b]) for a, b in zip(ends - length, ends)]
                columns = [pa.array(doc, mask=~known), pa.array(row["start"] + ends - length), pa.array(length),
                           pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
                yield pa.record_batch(columns, names=[k.split()[0] for k in kinds.split(", ")])

    parts = contents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = contents.withColumn("inside", inside).join(before, "part").select(
        "file", "at", "size", (F.col("base") + F.col("inside")).alias("start"))
    # A row stands for megabytes of ids, so rows are dealt one by one, not coalesced by their own size.
    spread = max(1, min(contents.count(), 100_000))
    return starts.repartition(spread, "file", "at").mapInArrow(run, kinds)


def token_round_trip(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and describe them as read back."""
    folder = shared_path(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer, folder, end_id))
