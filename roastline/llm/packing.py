"""Packing of tokenized documents into training sequences of a fixed length.

Best fit in bulk-synchronous rounds. In every round all waiting pieces and all
gaps are sorted by size; one sweep over the merged order gives each piece, the
largest first, the smallest gap that holds it (its successor). Where pieces
want the same gap, their rank decides, and the others look again in the next
round, when the gaps have shrunk. If nothing fits, new sequences are opened.

Pieces are dealt by a hash to lanes of a bounded size, which run their rounds
in parallel. All lanes together waste less than one sequence per lane more
than a single one would, and no task ever holds more than one lane.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages
from roastline.llm.tokens import ENCODED_BYTES, encoder
from roastline.llm.words import by_size

LANE_PIECES = 250_000


def _successors(sizes: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (piece, gap): pieces from the largest on take the smallest free gap that holds them."""
    size = np.r_[gaps, sizes]
    step = np.r_[np.ones(len(gaps), np.int64), -np.ones(len(sizes), np.int64)]
    order = np.lexsort((-step, -size))
    step = step[order]
    depth = np.cumsum(step)
    low = np.minimum.accumulate(np.minimum(depth, 0))
    lost = (step < 0) & (depth < np.r_[0, low[:-1]])  # no gap is left above this piece
    order, step, level = order[~lost], step[~lost], (depth - low)[~lost]
    level = level + (step < 0)
    by = np.argsort(level, kind="stable")  # within a level gaps and pieces take turns
    order, step, level = order[by], step[by], level[by]
    pair = np.flatnonzero((step[:-1] > 0) & (step[1:] < 0) & (level[:-1] == level[1:]))
    return order[pair + 1] - len(gaps), order[pair]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; pieces are between 1 and ``capacity`` long."""
    sequence = np.full(len(lengths), -1, np.int64)
    offset = np.zeros(len(lengths), np.int64)
    waiting = np.argsort(-lengths, kind="stable")
    gaps = np.empty(0, np.int64)
    while len(waiting):
        piece, gap = _successors(lengths[waiting], gaps)
        if len(piece):
            placed = waiting[piece]
            sequence[placed], offset[placed] = gap, capacity - gaps[gap]
            gaps[gap] -= lengths[placed]
        else:
            piece = np.arange(math.ceil(lengths[waiting].sum() / capacity))  # the largest open sequences
            placed = waiting[piece]
            sequence[placed] = len(gaps) + piece
            gaps = np.r_[gaps, capacity - lengths[placed]]
        waiting = np.delete(waiting, piece)
    return sequence, offset


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    Only documents longer than ``capacity`` are cut; all their pieces but the
    first are full. A null or empty text has the end id alone. ``ids`` are
    little-endian unsigned 32-bit integers, and the checksum is theirs.
    """
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in by_size(batches, most=ENCODED_BYTES):
            ids, bounds = encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            first = bounds + np.arange(len(bounds))
            total = np.diff(first)
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = total - (pieces - 1) * capacity  # of the first piece
            start = np.where(piece == 0, 0, short[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, short[doc], capacity)
            at = first[doc] + start
            parts = [memoryview(ids[a:b]) for a, b in zip(at, at + length)]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
            if with_ids:
                columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
            yield pa.record_batch(columns, names=[k.split()[0] for k in kinds.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, kinds)


def pack_pieces(pieces: DataFrame, capacity: int, lane_pieces: int = LANE_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    Every sequence is filled from offset 0 without gaps. Full pieces are a
    sequence each. Equal lengths and repeated rows need no order: any of them
    may take either place. Pieces with ``ids`` need a unique ``row``.
    """
    short = pieces.where(F.col("length") < capacity)
    lanes = max(1, math.ceil(short.count() / lane_pieces))
    lane = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lanes)).alias("lane")

    def fill(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), capacity)
        sequence = sequence * lanes + table["lane"][0].as_py()
        return table.drop_columns(["lane"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    packed = short.drop("ids").select("*", lane).groupBy("lane").applyInArrow(fill, f"{kinds}, sequence_id long, offset long")
    if "ids" in pieces.columns:  # far larger than what decides the places, so no lane holds them
        packed = packed.join(short.select("row", "ids"), "row")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Cut all documents into token pieces and pack them into as few sequences as best fit finds.

    Takes ``doc_id`` and ``text``, whatever other columns there are. Returns the
    columns of ``cut_documents`` and ``pack_pieces``, a row per piece. The ids
    of a sequence are those of its pieces in order of ``offset``.
    """
    pieces = cut_documents(documents, tokenizer, end_id, capacity, with_ids)
    if not with_ids:
        return pack_pieces(Stages(documents.sparkSession).keep(pieces), capacity)
    pieces = Stages(documents.sparkSession).keep(pieces.withColumn("row", F.monotonically_increasing_id()))
    return pack_pieces(pieces, capacity).drop("row").withColumn("ids_crc32", F.crc32("ids"))
