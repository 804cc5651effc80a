"""A static range asymmetric numeral system for arrays of token ids.

All blocks of a segment share one frequency table. A block is coded by
``LANES`` interleaved states, and its index entry (a checkpoint) holds these
states, the place of its code words and the checksum of its ids. Any block can
thus be decoded alone; here the blocks of a segment are decoded side by side.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 64
_STEPS = 1024
_SCALE = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEAD = struct.Struct("<4sQQQQQ")


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**_SCALE, with at least 1 for each id that occurs."""
    total, whole = int(counts.sum()), 1 << _SCALE
    if np.count_nonzero(counts) > whole:
        raise ValueError(f"more than {whole} different ids in one segment")
    scaled = np.maximum(counts * whole // total, counts > 0)
    over = int(scaled.sum()) - whole
    if over < 0:
        scaled[np.argmax(scaled)] -= over
    while over > 0:  # take from the frequent ids in proportion
        spare = np.maximum(scaled - 1, 0)
        cut = np.minimum(spare, -(-spare * over // max(1, int(spare.sum()))))
        ends = np.cumsum(cut)
        cut = np.where(ends <= over, cut, np.maximum(cut - (ends - over), 0))
        scaled -= cut
        over -= int(cut.sum())
    return scaled


def encode(ids: np.ndarray) -> bytes:
    """Code a non-empty array of ids (0 to 2**18 - 1)."""
    n = len(ids)
    steps = min(_STEPS, -(-n // LANES))
    blocks = -(-n // (steps * LANES))
    counts = np.bincount(ids)
    freq = _frequencies(counts)
    first = np.cumsum(freq) - freq
    grid = np.full(blocks * steps * LANES, np.argmax(counts), ids.dtype)
    grid[:n] = ids
    sums = [zlib.crc32(np.ascontiguousarray(ids[a:a + steps * LANES], "<u4")) for a in range(0, n, steps * LANES)]
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2)).reshape(steps, -1)
    freq64, first64 = freq.astype(np.uint64), first.astype(np.uint64)
    state = np.full(blocks * LANES, _LOW, np.uint64)
    words = np.empty(grid.shape, np.uint32)
    sent = np.empty(grid.shape, bool)
    top = np.uint64(63 - _SCALE)
    for t in range(steps - 1, -1, -1):
        f = freq64[grid[t]]
        full = state >> top >= f
        words[t], sent[t] = state.astype(np.uint32), full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << np.uint64(_SCALE)) + (state - whole * f) + first64[grid[t]]
    sent = sent.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    body = words.reshape(steps, blocks, LANES).transpose(1, 0, 2)[sent].tobytes()
    sizes = sent.sum(axis=(1, 2)).astype(np.uint32)
    table = zlib.compress(freq.astype(np.uint32).tobytes(), 6)
    index = sizes.tobytes() + np.array(sums, np.uint32).tobytes() + state.tobytes()
    return _HEAD.pack(b"ANS1", n, blocks, steps, len(table), len(index)) + table + index + body


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` coded; raises ValueError if a checksum differs."""
    magic, n, blocks, steps, table, index = _HEAD.unpack_from(data)
    if magic != b"ANS1":
        raise ValueError("not a segment of coded ids")
    at = _HEAD.size
    freq = np.frombuffer(zlib.decompress(data[at:at + table]), np.uint32).astype(np.int64)
    at += table
    sizes = np.frombuffer(data, np.uint32, blocks, at)
    sums = np.frombuffer(data, np.uint32, blocks, at + 4 * blocks)
    state = np.frombuffer(data, np.uint64, blocks * LANES, at + 8 * blocks).copy()
    words = np.frombuffer(data, np.uint32, int(sizes.sum()), at + index).astype(np.uint64)
    words = np.r_[words, np.uint64(0)]
    place = np.cumsum(sizes).astype(np.int64) - sizes
    slot = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)
    # Per slot: the frequency of its id and its distance from the id's first slot.
    wide = freq[slot].astype(np.uint64)
    rest = (np.arange(1 << _SCALE) - (np.cumsum(freq) - freq)[slot]).astype(np.uint64)
    out = np.empty((steps, blocks * LANES), np.uint32)
    mask = np.uint64((1 << _SCALE) - 1)
    for t in range(steps):
        low = (state & mask).astype(np.int64)
        out[t] = slot[low]
        state = wide[low] * (state >> np.uint64(_SCALE)) + rest[low]
        need = state < _LOW
        by_block = need.reshape(blocks, LANES)
        rank = np.cumsum(by_block, axis=1)
        word = words[np.minimum((place[:, None] + rank - by_block).ravel(), len(words) - 1)]
        state = np.where(need, state << _WORD | word, state)
        place += rank[:, -1]
    ids = np.ascontiguousarray(out.reshape(steps, blocks, LANES).transpose(1, 0, 2)).reshape(-1)[:n]
    for i, a in enumerate(range(0, n, steps * LANES)):
        if zlib.crc32(np.ascontiguousarray(ids[a:a + steps * LANES], "<u4")) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    return ids
