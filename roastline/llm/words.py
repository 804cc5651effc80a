"""Words of whole Arrow batches of text as numpy arrays.

A word is a run of word bytes; all separators used here are ASCII, so UTF-8
text is split on its bytes. Each word becomes a 64-bit key: a polynomial hash
read off two prefix sums, so no Python code runs per word or per document.
Equal words have equal keys; two different words share a key with a
probability of about 2**-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE = 1 << 18
_rng = np.random.default_rng(20240701)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _SLICE, _BASE, np.uint64)])
_INVERSES = np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * _SLICE, pow(_BASE, -1, 2**64), np.uint64)])


class Alphabet(NamedTuple):
    """Which bytes belong to words, and the code each byte adds to a key."""

    is_word: np.ndarray
    codes: np.ndarray


def alphabet(separators: Iterable[int], fold_case: bool = True) -> Alphabet:
    """Bytes outside ``separators`` form words; with ``fold_case`` A-Z equal a-z."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    codes = _BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[~is_word] = 0
    return Alphabet(is_word, codes)


_SPACES = [*range(0x09, 0x0E), 0x20]
#: Words between blanks, tabs and line ends; upper and lower ASCII case are one.
SPACED = alphabet(_SPACES)
#: The same words with their case kept.
SPACED_CASED = alphabet(_SPACES, fold_case=False)
#: Words of digits, ASCII letters and all characters beyond ASCII; case folded.
ALNUM = alphabet([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """The words of a batch: ``first[i]:first[i + 1]`` are those of text i."""

    key: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _cuts(word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of about _SLICE bytes that end after a separator."""
    at, n = 0, len(word)
    while at < n:
        end = min(at + _SLICE, n)
        while end < n:
            gaps = np.flatnonzero(~word[end:end + _SLICE])
            if len(gaps):
                end += int(gaps[0]) + 1
                break
            end = min(end + _SLICE, n)
        yield at, end
        at = end


def split_words(texts: pa.Array, alphabet: Alphabet = SPACED) -> Words:
    """Split every text of a column into words."""
    data, offsets = text_bytes(texts)
    word = alphabet.is_word[data]
    fresh = np.zeros(len(data) + 1, bool)  # a text begins here, so a word ends before
    fresh[offsets] = True
    keys, starts, lengths = [], [], []
    for a, b in _cuts(word):
        inside, new = word[a:b], fresh[a:b]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | new[1:]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new[1:]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends)
        if not len(s):
            continue
        n = b - a
        powers, inverses = (_POWERS, _INVERSES) if n <= len(_POWERS) else (
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, x[1], np.uint64)]) for x in (_POWERS, _INVERSES))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(alphabet.codes[data[a:b]] * powers[:n], out=sums[1:])
        size = e - s + 1
        keys.append(mix((sums[e + 1] - sums[s]) * inverses[s] + size.astype(np.uint64)))
        starts.append(s + a)
        lengths.append(size.astype(np.int32))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    return Words(join(keys, np.uint64), doc, first, start, join(lengths, np.int32))


def window_keys(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of ``size`` words, and which of them lie in one text."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.key[k:k + n]
    return mix(total), words.doc[:n] == words.doc[size - 1:]


@cache
def _trim():
    """The C library's function that returns freed memory to the system, where there is one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Return freed memory to the system. A Python worker goes on to other tasks and would keep it for arrays as large."""
    pa.default_memory_pool().release_unused()
    if _trim():
        _trim()(0)


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut and join batches so that each holds about ``most`` bytes of text, or one longer row.

    Memory that earlier tasks have freed is returned first, and that of this task after the last slice.
    """
    return_memory()
    waiting, held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        if waiting and held + offsets[-1] > most:
            yield pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]
            waiting, held = [], 0
        at = 0
        while offsets[-1] - offsets[at] > most and at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
        if at < batch.num_rows:
            waiting.append(batch.slice(at))
            held += int(offsets[-1] - offsets[at])
    if waiting:
        yield pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]
    del waiting
    return_memory()


class Memo:
    """Values of word keys that a task has computed before, as rows of one array."""

    def __init__(self, most: int = 1_500_000):
        self._most, self._keys, self._rows = most, np.empty(0, np.uint64), None

    def rows(self, keys: np.ndarray, compute) -> np.ndarray:
        """The rows of distinct sorted ``keys``; ``compute(where)`` makes those of new ones."""
        if len(self._keys) > self._most:
            self._keys, self._rows = np.empty(0, np.uint64), None
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any() or self._rows is None:
            made = compute(np.flatnonzero(new))
            joined = np.concatenate([self._keys, keys[new]])
            by = np.argsort(joined)
            self._keys = joined[by]
            self._rows = made[by] if self._rows is None else np.concatenate([self._rows, made])[by]
            at = np.searchsorted(self._keys, keys)
        return self._rows[at]


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given spans, one after the other, and where each span begins in them."""
    ends = np.cumsum(length, dtype=np.int64)
    first = ends - length
    return data[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - first, length)], first


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of per-word values (or rows of them) over the words of each text."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
