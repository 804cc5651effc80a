"""Ranked search against a score of every pair of item and document; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from roastline.llm.ranked_search import search
from tests.llm.conftest import LOWER

WORD = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def _ranking(docs, items, k):
    counts = [(r.doc_id, Counter(_words(r.text))) for r in docs.collect()]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: int(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = []
    for item in items.collect():
        found = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n // max(1, total)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _words(item.text) if t in c)
            if score > 0:
                found.append((-score, doc_id is not None, doc_id or 0))
        out += [(item.item_id, i + 1, doc if has else None, -s) for i, (s, has, doc) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def _found(docs, items, k, **how):
    return sorted((tuple(r) for r in search(docs, items, k, **how).collect()), key=str)


def test_ranking_equals_all_pairs(spark, documents, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    expected = _ranking(documents, items, 20)
    assert len(expected) > 20
    assert _found(documents, items, 20) == expected
    assert _found(documents.repartition(5), items, 20, block_characters=2000) == expected


def test_odd_rows_and_ties(spark, odd_documents):
    items = spark.createDataFrame([("a", "one ONE two"), ("b", None), ("c", "..."), ("a", "a b é 日本"), (None, "the stop of"), ("d", "unseen")],
                                  "item_id string, text string")
    for k in (1, 3, 50):
        assert _found(odd_documents, items, k) == _ranking(odd_documents, items, k)
    assert _found(odd_documents, items.limit(0), 5) == [] == _found(odd_documents.limit(0), items, 5)


def test_pruned_ranking_of_many_like_documents(spark):
    rng = random.Random(3)
    words = [f"w{int(i ** 1.5)}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, weights=range(60, 0, -1), k=rng.randint(1, 12)))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(str(i), text) for i, text in rows[:90]], "item_id string, text string")
    assert _found(docs, items, 7) == _ranking(docs, items, 7)
