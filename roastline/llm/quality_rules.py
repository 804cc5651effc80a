"""Quality rules: document statistics judged by gradient-boosted trees.

The statistics are exact counts over whole texts. Trees are fitted on a bounded
sample of labelled documents; features that can only speak against a document
(symbols, repeated lines and words, capitals) never raise its score. The fitted
trees are flat numpy arrays, and whole batches walk them at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages
from roastline.llm.words import SPACED_CASED, by_size, mix, split_words, sum_by_text, text_bytes, window_keys

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_points", "n_lines", "n_digits"]

#: Feature formulas, and how each may move the score: -1 only down, 0 freely.
FEATURES = {
    "ln(1 + n_words)": 0,
    "word_chars / greatest(n_words, 1)": 0,
    "n_symbols / greatest(word_chars, 1)": -1,
    "n_dup_lines / greatest(n_lines, 1)": -1,
    "n_repeat_words / greatest(n_words, 1)": -1,
    "n_upper / greatest(word_chars, 1)": -1,
    "n_points / greatest(n_words, 1)": 0,
    "n_lines / greatest(n_words, 1)": 0,
    "n_digits / greatest(word_chars, 1)": 0,
}


def _duplicates(key: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each row, how many earlier rows of its owner have its key (0, or at least 1)."""
    both = mix(key + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(both, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    return again


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of every text of a column; null is empty."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, SPACED_CASED)
    n_words = np.diff(words.first)

    def in_text(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[offsets[1:]] - total[offsets[:-1]]

    blank = ~SPACED_CASED.is_word[data]
    out = {"n_words": n_words, "word_chars": in_text(~blank & (data & 0xC0 != 0x80)),
           "n_symbols": in_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)))}
    # Lines: their bytes between line ends, with a text's end as one.
    ends = np.unique(np.r_[np.flatnonzero(data == 0x0A), offsets[1:][np.diff(offsets) > 0]])
    begins = np.r_[0, ends[:-1] + (data[np.minimum(ends[:-1], len(data) - 1)] == 0x0A)] if len(ends) else ends
    begins = np.minimum(begins, ends)
    filled = np.r_[0, np.cumsum(~blank)]
    has_word = filled[ends] > filled[begins] if len(ends) else np.zeros(0, bool)
    begins, ends = begins[has_word], ends[has_word]
    owner = np.searchsorted(offsets, begins, "right") - 1
    raw = data.tobytes()
    keys = np.fromiter((hash(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())), np.int64, len(begins)).view(np.uint64)
    again = _duplicates(keys, owner)
    out["n_dup_lines"] = np.bincount(owner[again], minlength=len(n_words))
    out["n_lines"] = np.bincount(owner, minlength=len(n_words))
    # Words inside a three-word window that occurs twice or more in the text.
    window, inside = window_keys(words, 3)
    at = np.flatnonzero(inside)
    both = mix(window[at] + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, n = np.unique(both, return_inverse=True, return_counts=True)
    twice = at[n[which] > 1]
    repeated = np.zeros(len(words.key), bool)
    for k in range(3):
        repeated[twice + k] = True
    out["n_repeat_words"] = sum_by_text(repeated, words.first)
    out["n_upper"] = in_text((data >= 65) & (data <= 90))
    out["n_points"] = in_text(np.isin(data, np.frombuffer(b".,;:!?", np.uint8)))
    out["n_digits"] = in_text((data >= 48) & (data <= 57))
    return {k: out[k].astype(np.int64) for k in COUNTS}


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the COUNTS of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            counts = count_statistics(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, counts.values())], names=["doc_id", *COUNTS])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


class Trees(NamedTuple):
    """Flattened trees: a node's feature (-1: leaf), threshold, left child (the right one follows it) and value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for every row of features."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                f = self.feature[node]
                down = self.left[node] + (x[rows, np.maximum(f, 0)] > self.threshold[node])
                node = np.where(f < 0, node, down)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trend: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3,
              bins: int = 64, penalty: float = 1.0) -> Trees:
    """Boost depth-limited trees on the logistic loss; ``trend`` holds each feature's allowed direction."""
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    feature, threshold, left, value, roots = [], [], [], [], []

    def node() -> int:
        for column, empty in ((feature, -1), (threshold, 0.0), (left, 0), (value, 0.0)):
            column.append(empty)
        return len(feature) - 1

    total = np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        roots.append(node())
        todo = [(roots[-1], np.arange(len(y)), 0, -np.inf, np.inf)]
        while todo:
            at, rows, level, low, high = todo.pop()
            g, h = gradient[rows].sum(), weight[rows].sum()
            best = (1e-6, None)
            for f, c in enumerate(cuts if level < depth else []):
                gl = np.bincount(binned[rows, f], gradient[rows], len(c) + 1).cumsum()[:-1]
                hl = np.bincount(binned[rows, f], weight[rows], len(c) + 1).cumsum()[:-1]
                wl, wr = gl / (hl + penalty), (g - gl) / (h - hl + penalty)
                gain = gl * wl + (g - gl) * wr - g * g / (h + penalty)
                gain[(hl < 1) | (h - hl < 1) | (trend[f] * (wr - wl) < 0)] = 0
                if len(c) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (np.clip(wl[k], low, high) + np.clip(wr[k], low, high)) / 2))
            if best[1] is None:
                value[at] = rate * float(np.clip(g / (h + penalty), low, high))
                total[rows] += value[at]
                continue
            f, k, middle = best[1]
            feature[at], threshold[at], left[at] = f, cuts[f][k], node()
            node()
            under = binned[rows, f] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            for child, part, limits in zip((left[at], left[at] + 1), (rows[under], rows[~under]), bounds[trend[f]]):
                todo.append((child, part, level + 1, *limits))
    return Trees(np.array(feature), np.array(threshold), np.array(left), np.array(value), np.array(roots), depth)


def judge_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, least_score: float = 0.5) -> DataFrame:
    """Statistics of every document and whether the rules keep it.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null is no label). About ``most_labelled``
    labelled documents, chosen by a hash, are used for fitting. Returns
    ``doc_id``, the COUNTS, ``base_failed`` (fewer than 50 words, or over half
    of them repeated), ``score`` and ``kept``: the base rules hold and the
    score is at least ``least_score``. Without labels of both kinds the base
    rules decide alone, with score 1. Null texts have no words and fail.
    """
    spark = documents.sparkSession
    stats = Stages(spark).keep(document_statistics(documents))
    names = list(FEATURES)
    marked = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.max("quality").alias("quality"))
    share = most_labelled / max(1, marked.count())
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stats.join(marked, "doc_id").selectExpr(*[f"double({f}) f{i}" for i, f in enumerate(names)], "double(quality) y").toArrow()
    table = np.column_stack([c.to_numpy() for c in sample.columns]) if sample.num_rows else np.zeros((0, len(names) + 1))
    trees = fit_trees(table[:, :-1], table[:, -1], list(FEATURES.values())) if len(np.unique(table[:, -1])) == 2 else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f"f{i}").to_numpy() for i in range(len(names))])
            score = trees.score(x) if trees else np.ones(len(x))
            yield pa.record_batch([*batch.columns[:len(COUNTS) + 2], pa.array(score)], names=["doc_id", *COUNTS, "base_failed", "score"])

    base = "n_words < 50 or 100 * n_repeat_words > 50 * n_words base_failed"
    scored = stats.selectExpr("doc_id", *COUNTS, base, *[f"double({f}) f{i}" for i, f in enumerate(names)]).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
