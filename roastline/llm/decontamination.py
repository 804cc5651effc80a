"""Benchmark decontamination with a distributed positional inverted index.

The index of the training text is stored in shards of some megabytes of text.
A shard has, for each of its terms, the sorted word positions (postings) and
answers queries alone. A phrase is found from its rarest test terms on: their
position lists, each moved back by the term's offset in the phrase, are
intersected until only true starts are left. Proximity search asks instead that
all terms of a phrase lie within a span of words, in any order.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm import files
from roastline.llm.stages import Stages, shared_path
from roastline.llm.words import ALNUM, by_size, return_memory, split_words

#: Characters of benchmark text that are searched for at a time.
BLOCK_CHARS = 4_000_000


def build_index(documents: DataFrame, shard_bytes: int = 4 << 20) -> DataFrame:
    """The stored index of ``doc_id`` and ``text``: a row per shard, in binary columns.

    ``docs`` and ``known`` are the document ids and whether they are not null,
    ``first`` the position of each document's first word, ``terms`` the sorted
    term keys, ``ends`` where each term's postings end, ``places`` the postings.
    """
    columns = ["docs", "known", "first", "terms", "ends", "places"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=shard_bytes):
            words = split_words(batch.column("text"), ALNUM)
            order = np.argsort(words.key, kind="stable")
            key = words.key[order]
            last = np.flatnonzero(np.r_[key[1:] != key[:-1], True]) if len(key) else np.empty(0, np.int64)
            doc = batch.column("doc_id")
            parts = [doc.fill_null(0).to_numpy(), np.asarray(doc.is_valid()), words.first.astype(np.uint32), key[last],
                     (last + 1).astype(np.uint32), order.astype(np.uint32)]
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in parts], names=columns)

    return Stages(documents.sparkSession).keep(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                                               .mapInArrow(run, ", ".join(f"{c} binary" for c in columns)))


class Phrases(NamedTuple):
    """Distinct phrases of up to ``terms.shape[1]`` terms; unused places have size 0 after ``size``."""

    terms: np.ndarray
    size: np.ndarray
    items: list[list[str]]


def phrases_of(items: Iterable[tuple[str | None, str | None]], size: int) -> Phrases:
    """All windows of ``size`` words of every text; a shorter text is one phrase, a wordless one none."""
    names, texts = zip(*items) if items else ((), ())
    words = split_words(pa.array(texts, pa.string()), ALNUM)
    found: dict[bytes, set[str]] = {}
    for name, a, b in zip(names, words.first.tolist(), words.first[1:].tolist()):
        for i in range(a, max(b - size + 1, min(a + 1, b))):
            found.setdefault(words.key[i:min(i + size, b)].tobytes(), set()).update([] if name is None else [name])
    terms = np.zeros((len(found), size), np.uint64)
    for row, phrase in zip(terms, found):
        row[:len(phrase) // 8] = np.frombuffer(phrase, np.uint64)
    return Phrases(terms, np.array([len(p) // 8 for p in found], np.int64), [sorted(x) for x in found.values()])


def _lists(terms: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the postings of the wanted terms begin, and how many there are."""
    if not len(terms):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    begin = np.where(at > 0, ends[at - 1], 0).astype(np.int64)
    return begin, np.where(terms[at] == wanted, ends[at] - begin, 0)


def term_frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of the given terms occurs in the whole index."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column("terms"), batch.column("ends")):
                total += _lists(np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(ends.as_buffer(), np.uint32), vocabulary)[1]
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    counts = index.select("terms", "ends").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return out


def find_phrases(shard: dict[str, np.ndarray], phrases: Phrases, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (phrase, position) at which a phrase stands in a shard; ``order`` ranks its terms, rarest first."""
    rows = np.arange(len(phrases.size))
    places, first = shard["places"].astype(np.int64), shard["first"].astype(np.int64)
    at_rank = np.empty(len(places), np.int64)  # the term that stands at each position
    at_rank[places] = np.repeat(np.arange(len(shard["terms"])), np.diff(np.r_[0, shard["ends"].astype(np.int64)]))
    begin, n = _lists(shard["terms"], shard["ends"], phrases.terms[rows, order[:, 0]])
    phrase = np.repeat(rows, n)
    inside = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    start = places[begin[phrase] + inside] - order[phrase, 0]
    doc = np.searchsorted(first, start + order[phrase, 0], "right") - 1
    fits = (start >= first[doc]) & (start + phrases.size[phrase] <= first[doc + 1])
    phrase, start = phrase[fits], start[fits]
    for k in range(1, phrases.terms.shape[1]):
        if not len(phrase):
            break
        used = k < phrases.size[phrase]
        offset = order[phrase, k]
        place = np.where(used, start + offset, start)
        same = shard["terms"][at_rank[place]] == phrases.terms[phrase, offset]
        phrase, start = phrase[same | ~used], start[same | ~used]
    return phrase, start


def find_near(shard: dict[str, np.ndarray], phrases: Phrases, order: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """All (phrase, position of its rarest term) with every other term less than ``span`` words away, in the same text."""
    places, first = shard["places"].astype(np.int64), shard["first"].astype(np.int64)
    rows = np.arange(len(phrases.size))
    begin, n = _lists(shard["terms"], shard["ends"], phrases.terms[rows, order[:, 0]])
    phrase = np.repeat(rows, n)
    centre = places[begin[phrase] + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)]
    doc = np.searchsorted(first, centre, "right") - 1
    low, high = np.maximum(first[doc], centre - span + 1), np.minimum(first[doc + 1], centre + span)
    rank = np.repeat(np.arange(len(shard["terms"])), np.diff(np.r_[0, shard["ends"].astype(np.int64)]))
    by_term = rank * (len(places) + 1) + places  # sorted: terms, then positions
    for k in range(1, phrases.terms.shape[1]):
        used = k < phrases.size[phrase]
        wanted = phrases.terms[phrase, order[phrase, k]]
        at = np.minimum(np.searchsorted(shard["terms"], wanted), max(0, len(shard["terms"]) - 1))
        next_one = np.searchsorted(by_term, at * (len(places) + 1) + low)
        found = by_term[np.minimum(next_one, max(0, len(by_term) - 1))] < at * (len(places) + 1) + high
        found &= (next_one < len(by_term)) & (shard["terms"][at] == wanted)
        good = found | ~used
        phrase, centre, low, high = phrase[good], centre[good], low[good], high[good]
    return phrase, centre


def _rank_terms(index: DataFrame, phrases: Phrases) -> np.ndarray:
    """Each phrase's term places, the rarest term of the index first."""
    vocabulary, which = np.unique(phrases.terms, return_inverse=True)
    often = term_frequencies(index, vocabulary)[which.reshape(phrases.terms.shape)]
    often[np.arange(phrases.terms.shape[1]) >= phrases.size[:, None]] = np.iinfo(np.int64).max
    return np.argsort(often, axis=1, kind="stable")


def _stored_blocks(index: DataFrame, benchmark: DataFrame, size: int, folder: str) -> list[tuple[str, int]]:
    """Write the benchmark's phrases and their term order to shared files, some items at a time."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    blocks, items, length = [], [], 0

    def store() -> None:
        phrases = phrases_of(items, size)
        if len(phrases.size):
            data = pickle.dumps((phrases, _rank_terms(index, phrases)))
            out, uri = files.create(folder, ".phrases")
            with out:
                out.write(data)
            blocks.append((uri, len(data)))
        items.clear()

    for row in rows.toLocalIterator():
        items.append((row.item_id, row.text))
        length += len(row.text or "")
        if length > BLOCK_CHARS:
            store()
            length = 0
    if items:
        store()
    return blocks


@lru_cache(maxsize=1)
def _load(uri: str, size: int) -> tuple[Phrases, np.ndarray]:
    return pickle.loads(files.read_at(uri, 0, size))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10, near: int | None = None) -> DataFrame:
    """Words of every document that belong to a passage of the benchmark.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Passages are all windows of ``size`` words; with ``near`` set,
    windows whose terms all stand less than that many words from the rarest
    one count, in any order. Returns ``doc_id, n_words, n_hit`` (words inside a
    found passage; with ``near``, their rarest words), ``items`` (sorted ids of
    the items found), ``n_items``, ``items_sha256`` of the comma-joined ids, and
    ``contaminated``.
    Null and wordless texts have no words and no hits; passages of items
    without an id count, but not among the items. A large benchmark is searched in blocks of ``BLOCK_CHARS``
    characters, of which a task holds one at a time.
    """
    index = build_index(documents)
    blocks = _stored_blocks(index, benchmark, size, shared_path(documents.sparkSession, "phrases"))
    kinds = {"docs": np.int64, "known": bool, "first": np.uint32, "terms": np.uint64, "ends": np.uint32, "places": np.uint32}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {c: np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in kinds.items()}
                first = shard["first"].astype(np.int64)
                cover = np.zeros(len(shard["places"]) + 1, np.int64)
                items: list[set[str]] = [set() for _ in shard["docs"]]
                for uri, length in blocks:
                    query, order = _load(uri, length)
                    if near is None:
                        phrase, start = find_phrases(shard, query, order)
                        ends = start + query.size[phrase]
                    else:
                        phrase, start = find_near(shard, query, order, near)
                        ends = start + 1
                    np.add.at(cover, start, 1)
                    np.add.at(cover, ends, -1)
                    doc = np.searchsorted(first, start, "right") - 1
                    for pair in np.unique(doc * len(query.size) + phrase).tolist():
                        items[pair // len(query.size)].update(query.items[pair % len(query.size)])
                hit = np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)]
                lists = [sorted(x) for x in items]
                sums = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in lists]
                yield pa.record_batch([pa.array(shard["docs"], mask=~shard["known"]), pa.array(np.diff(first)),
                                       pa.array(hit[first[1:]] - hit[first[:-1]]), pa.array(lists, pa.list_(pa.string())),
                                       pa.array(sums, pa.string())], names=["doc_id", "n_words", "n_hit", "items", "items_sha256"])
                del shard, first, cover, hit
                return_memory()

    return index.mapInArrow(run, "doc_id long, n_words long, n_hit long, items array<string>, items_sha256 string").select(
        "*", F.size("items").cast("long").alias("n_items"), (F.col("n_hit") > 0).alias("contaminated"))
