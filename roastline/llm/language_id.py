"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's is the product over its words. Probabilities are
fitted by expectation-maximisation on words of labelled texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages, join_checked
from roastline.llm.words import ALNUM, Memo, by_size, gather, split_words, sum_by_text, text_bytes

UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SIFT = np.uint64((1 << 21) - 1)


class Pieces(NamedTuple):
    """Sorted hashes of a vocabulary's pieces, a table that rules most others out, and the longest piece's bytes."""

    keys: np.ndarray
    maybe: np.ndarray
    longest: int


@cache
def read_pieces(path: str) -> Pieces:
    """All single bytes, and every piece of the vocabulary that can occur in a word; blank-led ones begin words."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    lower = {p for p in pieces if regex.fullmatch(rb"(?V0) ?[0-9a-z\x80-\xff]+", p)} | {bytes([b]) for b in range(256)}
    keys = np.array(sorted({reduce(lambda h, b: (h * int(_BASE) + b + 1) % 2**64, p, 0) for p in lower}), np.uint64)
    maybe = np.zeros(int(_SIFT) + 1, bool)
    maybe[keys & _SIFT] = True
    return Pieces(keys, maybe, max(map(len, lower)))


class Lattice:
    """All ways to cut words into pieces, as a graph that is walked for all words at once.

    A word has a node where it begins and one after each of its bytes. Nodes are
    stored by place, longer words first; an edge is a piece between two nodes.
    """

    def __init__(self, data: np.ndarray, first: np.ndarray, length: np.ndarray, pieces: Pieces):
        word = np.repeat(np.arange(len(first)), length)
        place = np.arange(len(data)) - first[word]
        order = np.argsort(-length, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.longest = pieces.longest
        self.active = np.searchsorted(-length[order], -np.arange(length.max() if len(length) else 0), "left")
        self.base = np.cumsum(np.r_[0, len(first), self.active])  # of each place's nodes; the last is their number
        self.last, self.rank = self.base[length] + rank, rank
        ends, hashed, found = np.arange(len(data)), np.zeros(len(data), np.uint64), []
        for k in range(pieces.longest):
            hashed = np.r_[np.uint64(0), hashed[:-1]] * _BASE + data + np.uint64(1)
            ends = ends[place[ends] >= k]
            here = ends[pieces.maybe[hashed[ends] & _SIFT]]
            at = np.minimum(np.searchsorted(pieces.keys, hashed[here]), len(pieces.keys) - 1)
            same = pieces.keys[at] == hashed[here]
            found.append((here[same], at[same]))
        node = self.base[place + 1] + rank[word] - len(first)
        edges = np.zeros(len(data), np.int64)
        for here, _ in found:
            edges[node[here]] += 1
        self.edge = np.r_[0, np.cumsum(edges)]
        self.piece, self.source = (np.empty(self.edge[-1], np.int32) for _ in range(2))
        free = self.edge[:-1].copy()
        for k, (here, at) in enumerate(found):
            to = free[node[here]]
            self.piece[to], self.source[to] = at, self.base[place[here] - k] + rank[word[here]]
            free[node[here]] += 1

    def _steps(self) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """For every place: its nodes, the edges that end there, and where each node's edges begin."""
        for j in range(len(self.active)):
            nodes = slice(self.base[j + 1], self.base[j + 2])
            cuts = self.edge[nodes.start - self.base[1]:nodes.stop - self.base[1] + 1]
            yield j, nodes, slice(cuts[0], cuts[-1]), cuts - cuts[0]

    def forward(self, prob: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
        """Log probability of every word, summed over all its segmentations, for each column of ``prob``.

        ``share`` receives every edge's part of the probability of the node where it ends.
        """
        alpha = np.ones((self.base[-1], prob.shape[1]))
        scale = np.zeros((len(self.rank), prob.shape[1]))
        for j, nodes, edges, cuts in self._steps():
            flow = alpha[self.source[edges]] * prob[self.piece[edges]]
            alpha[nodes] = total = np.add.reduceat(flow, cuts[:-1])
            if share is not None:
                share[edges] = flow / np.repeat(total, np.diff(cuts), axis=0)
            if j % 8 == 7 and j + 1 < len(self.active):  # keep long words from running out of small numbers
                n = self.active[j + 1]
                top = total[:n].copy()
                scale[:n] += np.log(top)
                for place in range(max(0, j + 2 - self.longest), j + 2):
                    alpha[self.base[place]:self.base[place] + n] /= top
        return np.log(alpha[self.last]) + scale[self.rank]

    def expected(self, prob: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected count of every piece over all segmentations; ``weight`` counts words by column."""
        share = np.empty((len(self.piece), prob.shape[1]))
        self.forward(prob, share)
        visits = np.zeros((self.base[-1], prob.shape[1]))
        visits[self.last] = weight
        for _, nodes, edges, cuts in reversed(list(self._steps())):
            share[edges] *= np.repeat(visits[nodes], np.diff(cuts), axis=0)
            visits[self.source[edges]] += share[edges]  # no two edges of a place begin at the same node
        return np.stack([np.bincount(self.piece, column, len(prob)) for column in share.T], axis=1)


def _blocks(length: np.ndarray, most: int = 1 << 18) -> Iterator[slice]:
    """Runs of words of about ``most`` bytes together, or one longer word: a lattice is many times as large."""
    ends, a = np.cumsum(length), 0
    while a < len(length):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + most, "right")))
        yield slice(a, b)
        a = b


def _words(texts: pa.Array) -> tuple:
    """Distinct words of a column, which one each word is, one place of each, and a function that spells chosen ones."""
    data, _ = text_bytes(texts)
    words = split_words(texts, ALNUM)
    keys, where, which = np.unique(words.key, return_index=True, return_inverse=True)

    def spell(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, begins and lengths of the chosen words, each with a leading blank."""
        size = words.length[where[rows]].astype(np.int64)
        letters, begins = gather(data, words.start[where[rows]], size)
        lower = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
        return np.insert(lower, begins, 0x20), begins + np.arange(len(size)), size + 1

    return words, keys, which, where, spell


def fit_languages(labelled: DataFrame, vocabulary: str, per_language: int = 400, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and the piece probabilities of each, learned from ``text`` and ``lang`` of labelled rows.

    About ``per_language`` documents of each language are used, chosen by a
    hash of their text; the bound makes the fit's cost independent of the input.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    share = Stages(labelled.sparkSession).keep(rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share")))
    chosen = join_checked(rows, share, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            langs = batch.column("lang").dictionary_encode()
            words, keys, which, _, spell = _words(batch.column("text"))
            lang = langs.indices.to_numpy()[words.doc]
            pair, n = np.unique(which * len(langs.dictionary) + lang, return_counts=True)
            data, first, size = spell(np.arange(len(keys)))
            spelled = pa.array([bytes(data[a:a + s]) for a, s in zip(first, size)], pa.binary())
            word, lang = np.divmod(pair, max(1, len(langs.dictionary)))
            yield pa.record_batch([langs.dictionary.take(pa.array(lang)), spelled.take(pa.array(word)), pa.array(n)], names=["lang", "word", "n"])

    counts = chosen.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    pieces = read_pieces(vocabulary)
    prob = np.full((len(pieces.keys), len(langs)), 1.0 / len(pieces.keys))
    if not langs:
        return langs, prob
    words = counts["word"].combine_chunks().dictionary_encode()
    weight = np.zeros((len(words.dictionary), len(langs)))
    np.add.at(weight, (words.indices.to_numpy(), np.searchsorted(langs, counts["lang"].to_pylist())), counts["n"].to_numpy())
    length = pc.binary_length(words.dictionary).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(words.dictionary.to_pylist()), np.uint8)
    ends = np.cumsum(length)
    for _ in range(rounds):
        found = np.full(prob.shape, 0.05)
        for block in _blocks(length):
            size, begin = length[block], ends[block.start] - length[block.start]
            found += Lattice(data[begin:begin + size.sum()], np.cumsum(size) - size, size, pieces).expected(prob, weight[block])
        prob = found / found.sum(axis=0)
    return langs, prob


def identify_language(documents: DataFrame, model: tuple[list[str], np.ndarray], vocabulary: str) -> DataFrame:
    """``lang_pred`` and ``score`` of every document, beside its ``doc_id``.

    The score is the language's share of the probability, from 0 to 1, with the
    evidence damped for long texts. A text that is null or has no letter is
    ``und`` with score 0; so is every text if the model has no language.
    Equal texts get equal results; ties go to the first language by name.
    Words of any length are read whole.
    """
    langs, prob = model
    held = documents.sparkSession.sparkContext.broadcast((langs, prob.astype(np.float32)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = held.value
        pieces = read_pieces(vocabulary)
        scores = Memo()  # of this task only: its worker goes on to other jobs, which need the memory
        for batch in by_size(batches, most=2 << 20):
            texts = batch.column("text")
            data, offsets = text_bytes(texts)
            plain = np.r_[0, np.cumsum((data | 32) - np.uint8(97) < 26)]
            letter = plain[offsets[1:]] > plain[offsets[:-1]]
            for i in np.flatnonzero(~letter & (np.diff(offsets) > 0)):
                letter[i] = bool(regex.search(r"\p{L}", texts[int(i)].as_py()))
            if not names:
                letter[:] = False
            words, keys, which, where, spell = _words(texts)

            def measure(rows: np.ndarray) -> np.ndarray:
                out = np.zeros((len(rows), len(names)), np.float32)
                for block in _blocks(words.length[where[rows]]) if names else ():
                    out[block] = Lattice(*spell(rows[block]), pieces).forward(table)
                return out

            by_word = scores.rows(keys, measure)
            total = sum_by_text(by_word[which], words.first) if names else np.zeros((batch.num_rows, 1))
            best = total.argmax(axis=1)
            mean = (total - total.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(np.diff(words.first), 1))[:, None]
            score = np.where(letter, 1 / np.exp(mean).sum(axis=1), 0.0)
            pred = pa.array([*names, UNKNOWN]).take(pa.array(np.where(letter, best, len(names))))
            yield pa.record_batch([batch.column("doc_id"), pred, pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
