"""Token ids of whole text columns with a public tokenizer file.

Tokenizers split text at white space before they merge, so a text's ids are
those of its chunks (a word with the blanks before it, a run of punctuation),
one after the other. Every distinct chunk is
encoded once per worker and its ids are then copied to all its places. That is
several times faster than encoding every text, with the same ids.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from roastline.llm.words import _SPACES, mix, text_bytes

_MOST_CHUNKS = 2_000_000
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_STEP = 1 << 19
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_IS_ALNUM = np.zeros(256, bool)
_IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_IS_POINT = ~_IS_ALNUM
_IS_POINT[[*range(0x21), *range(0x7F, 0x100)]] = False
# After the last byte of a blank beyond ASCII a run of blanks may go on, so no chunk begins there.
_UNSURE = np.zeros(256, bool)
_UNSURE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

#: Bytes of text to encode at once: working arrays are many times as large, and more text at once is no faster.
ENCODED_BYTES = 512 << 10


@cache
def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(_STEP, base, np.uint64)])


class ChunkEncoder:
    """Encodes columns with one tokenizer file and remembers the chunks it has seen.

    It suits files whose pieces never reach over the start of a run of blanks,
    as those of byte-level and word-end BPE do.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._at = np.empty(0, np.int64)
        self._n = np.empty(0, np.int32)
        self._ids = np.empty(0, np.int32)

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        if len(self._keys) > _MOST_CHUNKS:
            self._forget()
        found = [e.ids for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        n = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter((i for x in found for i in x), np.int32, int(n.sum()))
        at = len(self._ids) + np.cumsum(n) - n
        self._ids = np.concatenate([self._ids, ids])
        keys = np.concatenate([self._keys, keys])
        by = np.argsort(keys)
        self._keys = keys[by]
        self._at, self._n = np.concatenate([self._at, at])[by], np.concatenate([self._n, n])[by]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column and each text's bounds in them; null is empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        space = _IS_SPACE[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & ~space[:-1]
        high = data >= 0x80
        begins[3:] &= ~(high[2:-1] & (_UNSURE[data[1:-2]] | _UNSURE[data[:-3]]))
        begins[1:] &= ~((data[:-1] >= 0x1C) & (data[:-1] <= 0x1F))
        # A letter or digit never shares a piece with punctuation after it, nor a lone line end with what follows.
        begins[1:] |= _IS_POINT[data[1:]] & _IS_ALNUM[data[:-1]]
        begins[2:] |= begins[1:-1] & space[1:-1] & (data[1:-1] != 0x20) & (data[2:] > 0x20) & ~_UNSURE[data[2:]]
        begins[:3] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        size = np.diff(np.r_[start, len(data)])
        key = self._hash(data, start, size)
        distinct, first, which = np.unique(key, return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        if not known.all():
            if len(self._keys) > _MOST_CHUNKS:  # forgets the known ones too
                known[:] = False
            text = data.tobytes()
            new = first[~known]
            self._learn(distinct[~known], [text[a:a + n].decode() for a, n in zip(start[new].tolist(), size[new].tolist())])
            at = np.searchsorted(self._keys, distinct)
        n = self._n[at][which].astype(np.int64)
        ends = np.cumsum(n)
        shift = self._at[at][which] - (ends - n)
        ids = self._ids[np.arange(int(ends[-1])) + np.repeat(shift, n)]
        bounds = np.r_[0, ends][np.searchsorted(start, offsets)]
        return ids, bounds

    @staticmethod
    def _hash(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A 64-bit key of every chunk, from prefix sums over slices of whole chunks."""
        out, i = np.empty(len(start), np.uint64), 0
        powers, inverses = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
        ends = start + size
        while i < len(start):
            j = max(i + 1, int(np.searchsorted(ends, start[i] + _STEP, "right")))
            a, b = int(start[i]), int(ends[j - 1])
            if b - a > _STEP:  # one very long chunk
                p = np.multiply.accumulate(np.r_[np.uint64(1), np.full(b - a, _BASE, np.uint64)])
            else:
                p = powers
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(_CODES[data[a:b]] * p[:b - a], out=sums[1:])
            s = start[i:j] - a
            out[i:j] = mix((sums[ends[i:j] - a] - sums[s]) * inverses[s] + size[i:j].astype(np.uint64))
            i = j
        return out


@cache
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder of a tokenizer file."""
    return ChunkEncoder(path)
