"""Byte-level BPE with a public file of ranks: texts to token ids and back.

A text is split by a pattern, and the bytes of each match merge on their own:
again and again, the leftmost pair with the lowest rank becomes one token. Here
many matches of about one length are the rows of a padded matrix. In every
round each row merges one pair, so each loses one cell and the matrix stays
rectangular. Ranks of pairs come from a hash table in flat arrays.

Workers remember the chunks of text that they have merged, so a word that
occurs a million times is merged once. A very long match is a matrix row of its
own and merges all places of its lowest pair in one round.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.tokens import ChunkEncoder
from roastline.llm.words import by_size, gather

#: How the public byte-level vocabularies split text before bytes merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.int32(2**31 - 1)  # the rank of a pair that never merges
_CELLS = 1 << 19
_WIDEST = 256  # longer matches are merged one by one


class PairRanks:
    """Rank of the token that two tokens form, in an open hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a, b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self._bits = max(4, int(4 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, np.int32)
        keys = left << 32 | right
        slots, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self._keys[slots[waiting]] < 0]
            self._keys[slots[free]] = keys[free]  # of several for one slot, the last stays
            placed = free[self._keys[slots[free]] == keys[free]]
            self._ranks[slots[placed]] = rank[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            slots[waiting] = slots[waiting] + 1 & len(self._keys) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; a negative token stands for no token."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        out = self._ranks[slots]
        found = self._keys[slots]
        out[found != keys] = _NONE
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(open_):
            slots[open_] = slots[open_] + 1 & len(self._keys) - 1
            found = self._keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


def merge_matrix(tokens: np.ndarray, ranks: PairRanks) -> list[np.ndarray]:
    """Merge every row of a matrix of byte tokens, padded with -1 on the right, to the end."""
    out: list[np.ndarray] = [tokens[:0, 0]] * len(tokens)
    row = np.arange(len(tokens))
    pair = ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
    while len(row):
        at = pair.argmin(1) if pair.shape[1] else np.zeros(len(row), np.int64)
        rank = pair[np.arange(len(row)), at] if pair.shape[1] else np.full(len(row), _NONE)
        done = rank == _NONE
        if done.any():
            for i, cells, n in zip(row[done].tolist(), tokens[done], (tokens[done] >= 0).sum(1)):
                out[i] = cells[:n]
            row, tokens, pair, at, rank = (x[~done] for x in (row, tokens, pair, at, rank))
            if not len(row):
                break
        i = np.arange(len(row))
        tokens[i, at] = rank  # a token's id is its rank
        keep = np.ones(tokens.shape, bool)
        keep[i, at + 1] = False
        tokens = tokens[keep].reshape(len(row), -1)
        keep = np.ones(pair.shape, bool)
        keep[i, at] = False
        pair = pair[keep].reshape(len(row), -1)
        for side in (at - 1, at):  # the pairs that end and begin with the new token
            near = np.flatnonzero((side >= 0) & (side < pair.shape[1]))
            pair[near, side[near]] = ranks(tokens[near, side[near]], tokens[near, side[near] + 1])
    return out


def merge_long(tokens: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Merge one long row, all places of the lowest pair at once.

    The result is that of one merge at a time from the left: if a merge makes a
    pair of a still lower rank, those right of it wait for another round.
    """
    pair = ranks(tokens[:-1], tokens[1:])
    while len(pair) and (rank := pair.min()) != _NONE:
        at = np.flatnonzero(pair == rank)
        run = np.r_[0, np.cumsum(np.diff(at) > 1)]  # overlapping places: every second one merges
        at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        while True:
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            merged = tokens.copy()
            merged[at] = rank
            merged = merged[keep]
            place = at - np.arange(len(at))
            before, after = place[place > 0] - 1, place[place < len(merged) - 1]
            left, right = ranks(merged[before], merged[before + 1]), ranks(merged[after], merged[after + 1])
            lower = np.r_[before[left < rank] + 1, after[right < rank]]
            first = int(np.searchsorted(place, lower.min())) + 1 if len(lower) else len(at)
            if first >= len(at):
                break
            at = at[:first]
        keep = np.ones(len(pair), bool)
        keep[at] = False
        pair = pair[keep]
        pair[before], pair[after] = left, right
        tokens = merged
    return tokens


class Ids(NamedTuple):
    ids: list[int]


class MatrixMerger:
    """Token ids of short texts by a vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self._split = regex.compile(pattern).findall
        self._pairs = PairRanks(ranks)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of each word, merged in matrices of words of about one length."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(size, kind="stable")
        out: list[np.ndarray] = [self._bytes[:0]] * len(words)
        at = int(np.searchsorted(size[order], 1))
        while at < len(order):
            width = int(size[order[at]])
            if width > _WIDEST:
                out[order[at]] = merge_long(self._bytes[np.frombuffer(words[order[at]], np.uint8)], self._pairs)
                at += 1
                continue
            width = min(_WIDEST, width + width // 4)
            end = min(int(np.searchsorted(size[order], width, "right")), at + _CELLS // width)
            rows = order[at:end]
            matrix = np.full((len(rows), width), -1, np.int32)
            matrix[np.arange(width) < size[rows, None]] = self._bytes[np.frombuffer(b"".join(words[i] for i in rows), np.uint8)]
            for i, ids in zip(rows, merge_matrix(matrix, self._pairs)):
                out[i] = ids
            at = end
        return out

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool = False) -> list[Ids]:
        matches = [self._split(text) for text in texts]
        words = {word: i for i, word in enumerate(dict.fromkeys(word for found in matches for word in found))}
        merged = [ids.tolist() for ids in self.merge([word.encode() for word in words])]
        return [Ids([i for word in found for i in merged[words[word]]]) for found in matches]


class BytePairCodec(ChunkEncoder):
    """Encodes text columns by a file of ranks, chunk by chunk, and decodes ids."""

    def __init__(self, path: str, pattern: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._tokenizer = MatrixMerger(ranks, pattern)
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        tokens = sorted(ranks, key=ranks.get)
        size[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self._text, self._size, self._start = np.frombuffer(b"".join(tokens), np.uint8), size, np.cumsum(size) - size
        self._forget()

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, one after the other, and where each id's bytes begin, with the end."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self._size) or not self._size[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        text, first = gather(self._text, self._start[ids], self._size[ids])
        return text, np.r_[first, len(text)]


@cache
def codec(path: str, pattern: str = PATTERN) -> BytePairCodec:
    """The worker's codec of a file of ranks."""
    return BytePairCodec(path, pattern)


def _encode(batches: Iterable[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        ids, bounds = codec(ranks).encode(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.record_batch([batch.column("doc_id"), lists], names=["doc_id", "ids"])


def _decode(batches: Iterable[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        text, first = codec(ranks).decode(lists.flatten().to_numpy(zero_copy_only=False))
        bounds = first[np.r_[0, np.cumsum(size)]]
        data = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)])
        yield pa.record_batch([*batch.columns, data.cast(pa.binary())], names=[*batch.schema.names, "bytes"])


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids array<int>``, a row per row of ``documents``.

    ``ranks`` is a file with a token in base64 and its rank on each line. Null
    and empty texts have no ids; strings of special tokens are ordinary text.
    Repeated rows stay, and texts of any length are encoded as a whole.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(lambda batches: _encode(batches, ranks), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The text of ``ids`` as UTF-8 ``bytes`` beside ``doc_id`` and ``ids``; null ids give no bytes.

    An id that the vocabulary lacks is an error.
    """
    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(lambda batches: _decode(batches, ranks), "doc_id long, ids array<int>, bytes binary")


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode all documents: ``doc_id, ids binary, bytes binary``.

    Both steps run in one pass over the texts. ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode(_encode(batches, ranks), ranks):
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(lists.offsets.to_numpy() * np.int32(4)), pa.py_buffer(ids)])
            yield pa.record_batch([batch.column("doc_id"), packed, batch.column("bytes")], names=["doc_id", "ids", "bytes"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids binary, bytes binary")
