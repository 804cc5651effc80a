"""Document quality from random-indexing word vectors and a small network.

Every word kind has a sparse random index vector. A word's vector is the sum of
its neighbours' index vectors over the whole corpus, so words of like use get
like vectors. A document pools the vectors of its words, and a two-layer network
turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages, add_counters
from roastline.llm.words import alphabet, by_size, mix, split_words

_BUCKETS = 1 << 14  # words share vectors by hash, so the table has a fixed size
_WIDTH = 32
_LETTERS = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_NAMES = alphabet(set(range(256)) - set(_LETTERS), fold_case=False)
_POINTS = alphabet([*range(0x21), 0x7F, *_LETTERS], fold_case=False)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of letters and every run of punctuation, in text order, and its text."""
    names, points = split_words(texts, _NAMES), split_words(texts, _POINTS)
    order = np.argsort(np.r_[names.start, points.start], kind="stable")
    return (np.r_[names.key, points.key][order] % np.uint64(_BUCKETS)).astype(np.int64), np.r_[names.doc, points.doc][order]


def word_vectors(documents: DataFrame) -> np.ndarray:
    """A unit vector per word bucket, weighted less for frequent words; from all whole texts."""
    bits = mix(np.arange(_BUCKETS, dtype=np.uint64) + np.uint64(1))
    spots = [((bits >> np.uint64(s)) % np.uint64(_WIDTH)).astype(np.int64) for s in (0, 20)]
    signs = [1 - 2 * ((bits >> np.uint64(s)) & np.uint64(1)).astype(np.int64) for s in (50, 51)]

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(_BUCKETS * (_WIDTH + 1))
        for batch in by_size(batches, most=2 << 20):
            token, doc = _tokens(batch.column("text"))
            total += np.bincount(token * (_WIDTH + 1) + _WIDTH, minlength=len(total))
            same = doc[1:] == doc[:-1]
            left, right = token[:-1][same], token[1:][same]
            for word, near in ((left, right), (right, left)):
                for spot, sign in zip(spots, signs):
                    total += np.bincount(word * (_WIDTH + 1) + spot[near], sign[near], len(total))
        return total

    sums = add_counters(documents.select("text"), count, _BUCKETS * (_WIDTH + 1)).reshape(_BUCKETS, _WIDTH + 1).astype(np.float64)
    vectors, n = sums[:, :_WIDTH], sums[:, _WIDTH]
    vectors = vectors / np.maximum(n, 1)[:, None]
    vectors -= (vectors * n[:, None]).sum(axis=0) / max(1, n.sum())
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors * (1e-3 / (1e-3 + n / max(1, n.sum())))[:, None] ** 0.5).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean vector of its words and of its distinct words, its length and its share of distinct words."""
    out = np.zeros((len(texts), 2 * _WIDTH + 2), np.float32)
    token, doc = _tokens(texts)
    pair = np.unique(doc.astype(np.int64) * _BUCKETS + token)
    n = np.bincount(doc, minlength=len(texts))
    once = np.bincount(pair // _BUCKETS, minlength=len(texts))
    for at, words, count in ((0, token, n), (_WIDTH, pair % _BUCKETS, once)):
        full = np.flatnonzero(count)
        if len(full):
            begins = (np.cumsum(count) - count)[full]
            out[full, at:at + _WIDTH] = np.add.reduceat(vectors[words], begins, axis=0) / count[full, None]
    out[:, -2] = np.log1p(n)
    out[:, -1] = once / np.maximum(n, 1)
    return out


class Network(NamedTuple):
    """Two layers with their input scaling and the calibrating temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 3e-3, seed: int = 1) -> Network:
    """Fit on four fifths of the rows by Adam; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    mean, scale = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6
    z = (x - mean) / scale
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            inner = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (inner > 0)
            step += 1
            for w, g, m, v in zip(weights, (z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net = Network(mean, scale, *weights, 1.0)
    logit = net.logit(x[held if len(held) else used])
    true = y[held if len(held) else used]
    loss = lambda t: np.logaddexp(0, np.where(true > 0, -logit, logit) / t).mean()
    return net._replace(temperature=float(min(np.geomspace(0.5, 8, 40), key=loss)))


def classify_quality(documents: DataFrame, labels: DataFrame, train: Column, most_labelled: int = 20_000) -> DataFrame:
    """Probability from 0 to 1 that a document is good, learned from labels of rows where ``train`` holds.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1 good, 0 bad; null is no label). About ``most_labelled``
    labelled documents, chosen by a hash, are used. Returns ``doc_id``,
    ``score`` and ``predicted`` (1 from 0.5 on). Null and empty texts get the
    score of a text without words. Without labels of both kinds the score is
    the labels' mean, or 0.5 if there is none.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held = documents.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=1 << 20):
            rows = pooled(batch.column("text"), held.value)
            yield pa.record_batch([batch.column("doc_id"), pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "x"])

    features = Stages(documents.sparkSession).keep(docs.mapInArrow(pool, "doc_id long, x binary"))
    marked = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.max("quality").alias("quality")).where(train)
    share = most_labelled / max(1, marked.count())
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = features.join(marked, "doc_id").orderBy("doc_id").select("x", "quality").toArrow()
    y = sample["quality"].to_numpy().astype(np.float64)
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float32).reshape(len(y), 2 * _WIDTH + 2).astype(np.float64)
    net = fit_network(x, y) if len(np.unique(y)) == 2 else None
    usual = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float32).reshape(batch.num_rows, -1)
                found = net.score(rows) if net else np.full(len(rows), usual)
                yield pa.record_batch([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
