"""Ranked lexical search of many queries over all documents by two hierarchies.

Documents and queries are sparse vectors over the words of the queries: a
document holds what each word would add to a score, a query how often it names
the word. Similar vectors lie side by side, and every eight neighbours share a
parent that holds the maxima of their coordinates. The product of two parents
is thus never below the score of any pair under them. The search descends both
hierarchies at once and drops a pair of nodes as soon as its product is below
the weakest k-th score that any query under it has found so far. What reaches
the bottom is an exact score, so the ranking is exact.

All scores are integers: a word weighs ``1000 * ln((2N + 2) / (2df + 1))``,
rounded down, and adds to a document by its saturated, length-normed frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.llm.stages import Stages, add_counters
from roastline.llm.words import ALNUM, by_size, split_words

FANOUT = 8
LEVELS = 4  # a document tree has up to FANOUT ** (LEVELS - 1) documents
#: Queries that one pass over the documents answers, in characters of text.
BLOCK_CHARACTERS = 16 << 20
_PRODUCTS = 1 << 20  # coordinates multiplied at once
_TOPS = 8  # top nodes of queries that descend at once
_NO_ID = -2**63


class Vectors(NamedTuple):
    """Sparse rows: row i has the coordinates ``first[i]:first[i + 1]``, sorted by term."""

    first: np.ndarray
    term: np.ndarray
    value: np.ndarray


def vectors(row: np.ndarray, term: np.ndarray, value: np.ndarray, n: int, combine: np.ufunc) -> Vectors:
    """Rows 0 to n - 1 of (row, term, value) entries; equal places are combined."""
    place = row.astype(np.int64) << 32 | term
    order = np.argsort(place, kind="stable")
    place = place[order]
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(place)])
    value = combine.reduceat(value[order], new) if len(new) else value[:0]
    place = place[new]
    return Vectors(np.searchsorted(place, np.arange(n + 1, dtype=np.int64) << 32), place & 0xFFFFFFFF, value)


def rows_of(v: Vectors) -> np.ndarray:
    return np.repeat(np.arange(len(v.first) - 1), np.diff(v.first))


def hierarchy(leaves: Vectors, levels: int) -> list[Vectors]:
    """The leaves and above them ever fewer nodes with their children's maxima, the top last."""
    out = [leaves]
    for _ in range(levels - 1):
        below = out[-1]
        n = -(-(len(below.first) - 1) // FANOUT)
        out.append(vectors(rows_of(below) // FANOUT, below.term, below.value, n, np.maximum))
    return out


def products(left: Vectors, right: Vectors, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (left[a], right[b]); it walks the coordinates of ``right``."""
    out = np.zeros(len(a), np.int64)
    places = rows_of(left) << 32 | left.term
    size = np.diff(right.first)[b]
    ends = np.cumsum(size)
    at = 0
    while at < len(a) and len(places):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + _PRODUCTS, "right")))
        n = size[at:end]
        first = np.cumsum(n) - n
        j = np.arange(int(n.sum())) + np.repeat(right.first[b[at:end]] - first, n)
        want = np.repeat(a[at:end].astype(np.int64) << 32, n) | right.term[j]
        i = np.minimum(np.searchsorted(places, want), len(places) - 1)
        total = np.r_[0, np.cumsum(np.where(places[i] == want, left.value[i] * right.value[j], 0))]
        out[at:end] = total[first + n] - total[first]
        at = end
    return out


class Best:
    """The k best documents that each query has found, and its k-th score."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)  # a score of 0 is no match
        self.query, self.doc, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.r_[x, y] for x, y in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.doc, self.score = (x[rank < self.k] for x in (query, doc, score))
        last = rank == self.k - 1
        self.floor[query[last]] = score[last]


class Queries:
    """A block of queries as a hierarchy over the words that they name."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALNUM)
        self.words, term = np.unique(words.key, return_inverse=True)
        often = np.bincount(term, minlength=len(self.words))
        found = vectors(words.doc, term, np.ones(len(term), np.int64), len(texts), np.add)
        size = np.diff(found.first)
        self.rows = np.flatnonzero(size)  # queries without a word match nothing
        common = np.zeros(len(size), np.int64)  # the commonest word tells the language, mostly
        row = rows_of(found)
        by = np.lexsort((often[found.term], row))
        common[row[by]] = found.term[by]
        self.rows = self.rows[np.argsort(common[self.rows], kind="stable")]
        place = np.full(len(size), -1)
        place[self.rows] = np.arange(len(self.rows))
        self.tree = hierarchy(vectors(place[row], found.term, found.value, len(self.rows), np.add), LEVELS)

    def frequencies(self, texts: pa.Array) -> tuple[np.ndarray, Vectors]:
        """All words of each text, and how often it has each word of the queries."""
        words = split_words(texts, ALNUM)
        at = np.minimum(np.searchsorted(self.words, words.key), max(0, len(self.words) - 1))
        known = self.words[at] == words.key if len(self.words) else np.zeros(len(at), bool)
        term = at[known]
        return np.diff(words.first), vectors(words.doc[known], term, np.ones(len(term), np.int64), len(texts), np.add)


class Corpus(NamedTuple):
    """Documents with a word, all their words, and the weight of each word of the queries."""

    documents: int
    words: int
    weight: np.ndarray


def weigh(documents: DataFrame, queries: Queries) -> Corpus:
    """Count the words of the queries over all documents."""
    n = len(queries.words)

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n + 2, np.int64)
        for batch in by_size(batches):
            length, found = queries.frequencies(batch.column("text"))
            total[:n] += np.bincount(found.term, minlength=n)
            total[n:] += np.count_nonzero(length), int(length.sum())
        return total

    *held, docs, words = add_counters(documents.select(F.col("text").cast("string")), count, n + 2).tolist()
    return Corpus(docs, words, np.array([int(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in held], np.int64))


def impacts(length: np.ndarray, found: Vectors, corpus: Corpus) -> Vectors:
    """What each word adds to the score of a document that holds it."""
    norm = 75 + 25 * length.astype(np.int64) * corpus.documents // max(1, corpus.words)
    value = corpus.weight[found.term] * (1_000_000_000 * found.value // (1000 * found.value + 12 * norm[rows_of(found)]))
    return Vectors(found.first, found.term, value)


def similar_order(v: Vectors) -> np.ndarray:
    """Rows by their weightiest word, so that neighbours share large coordinates."""
    row = rows_of(v)
    by = np.lexsort((v.value, row))
    top = np.full(len(v.first) - 1, -1, np.int64)
    top[row[by]] = v.term[by]
    return np.argsort(top, kind="stable")


def take(v: Vectors, rows: np.ndarray) -> Vectors:
    size = np.diff(v.first)[rows]
    first = np.r_[0, np.cumsum(size)]
    at = np.arange(first[-1]) + np.repeat(v.first[rows] - first[:-1], size)
    return Vectors(first, v.term[at], v.value[at])


def descend(docs: Vectors, ids: np.ndarray, queries: list[Vectors], best: Best) -> None:
    """Find the best of one tree of documents for all queries."""
    tree = hierarchy(docs, LEVELS)
    floors = [best.floor]
    for _ in queries[1:]:
        floors.append(np.minimum.reduceat(floors[-1], np.arange(0, len(floors[-1]), FANOUT)))
    for at in range(0, len(floors[-1]), _TOPS):  # few enough queries for all pairs of the first trees
        q = np.arange(at, min(at + _TOPS, len(floors[-1])))
        d = np.zeros(len(q), np.int64)
        for level in reversed(range(LEVELS)):
            bound = products(tree[level], queries[level], d, q)
            near = bound >= floors[level][q]
            d, q = d[near], q[near]
            if level:
                steps = np.arange(FANOUT)
                d = np.repeat(d, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) * FANOUT + steps[:, None]
                q = np.repeat(q, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) * FANOUT + steps
                inside = (d < len(tree[level - 1].first) - 1) & (q < len(floors[level - 1]))
                d, q = d[inside], q[inside]
        best.add(q, ids[d], bound[near])


def search_block(documents: DataFrame, ids: pa.Array, queries: Queries, k: int) -> DataFrame:
    """The k best documents of every partition for a block of queries: ``query, doc_id, score``."""
    corpus = weigh(documents, queries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.rows), k)
        for batch in by_size(batches, most=16 << 20):
            length, found = queries.frequencies(batch.column("text"))
            scores = impacts(length, found, corpus)
            doc = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            order = similar_order(scores)
            order = order[np.diff(scores.first)[order] > 0]
            step = FANOUT ** (LEVELS - 1)
            for at in range(0, len(order), step):
                rows = order[at:at + step]
                descend(take(scores, rows), doc[rows], queries.tree, best)
        doc = pa.array(best.doc, mask=best.doc == _NO_ID)
        yield pa.record_batch([ids.take(pa.array(queries.rows[best.query])), doc, pa.array(best.score)], names=["query", "doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "query long, doc_id long, score long")


def top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 20, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The ``k`` best documents for every row of ``items``: ``item_id, rank, doc_id, score``.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    items. Words are runs of letters, digits and characters beyond ASCII; A-Z
    equal a-z. Null texts have no words, so they neither find nor are found.
    Only scores above 0 count; equal scores rank by doc_id, a null one first.
    Repeated documents each take a rank, and a repeated item is ranked again.
    Blocks of items of a bounded size are held by every task, each for one pass
    that counts words and one that searches. With no items there are no rows.
    """
    stages = Stages(documents.sparkSession)
    asked = stages.keep(items.select("item_id", F.col("text").cast("string").alias("text")).withColumn("query", F.monotonically_increasing_id()))
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(characters / block_characters))
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").toArrow()
        queries = Queries(part["text"].combine_chunks())
        if len(queries.rows):
            found.append(search_block(documents, part["query"].combine_chunks(), queries, k))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    # Many partitions each send their best, so these first meet in groups.
    near = reduce(DataFrame.unionByName, found).withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    ranked = top(top(near, ["query", "lane"], k).drop("rank", "lane"), ["query"], k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
