"""License notices and texts in documents, found by patience alignment with templates.

A document is a candidate for a template if it holds enough of its words, close
together and in a fitting order. Equal words of a copy lie at about the same distance in text and template, which
tells where each copy begins. There the two word sequences are aligned: words
that are unique in both are anchors, the longest increasing run of anchors is
kept, and the gaps between them are aligned in the same way. The aligned share
of the template is its coverage. Licenses repeat each other's sentences, so
words that fit several templates belong to the one that fits best.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.words import ALNUM, by_size, split_words

_GRANT = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
_GNU = {"GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
        "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
        "AGPL-3.0": ("Affero General Public License", "3")}
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Short notices and standard headers by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                   "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    # The sentence that all BSD licenses begin with; alone it doesn't tell which one is meant.
    "LicenseRef-BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                       "the following conditions are met"],
    "MIT": ["Released under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    **{f"CC-{k}-4.0": [f"This work is licensed under a Creative Commons {v} 4.0 International License", f"Licensed under CC {k} 4.0"]
       for k, v in _COMMONS.items()},
    **{f"{k}-only": [f"This work is licensed under the GNU {v}, version {n}", _GRANT.format(v) + f"version {n}"] for k, (v, n) in _GNU.items()},
    **{f"{k}-or-later": [_GRANT.format(v) + f"either version {n} of the License, or (at your option) any later version"]
       for k, (v, n) in _GNU.items()},
}


def standard_templates() -> dict[str, list[str]]:
    """The notices, and the full texts in ``license_texts``, by SPDX identifier.

    A GNU license has the same text with and without later versions; the text
    alone is told as ``-only``.
    """
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for file in files("roastline.llm").joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return out


#: Templates of fewer words are notices and headers, not license texts.
_SHORT = 80


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal words (place in text, place in template), increasing in both."""
    pairs, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        there = {w: i for i, w in enumerate(template[c:d], c)}
        once = Counter(template[c:d])
        seen = Counter(w for w in text[a:b] if w in there)
        anchors = [(i, there[text[i]]) for i in range(a, b) if seen[text[i]] == 1 == once[text[i]]]
        ends, last, before = [], [], []  # patience piles: top places, top anchors, and each anchor's predecessor
        for i, (_, place) in enumerate(anchors):
            pile = bisect_left(ends, place)
            ends[pile:pile + 1], last[pile:pile + 1] = [place], [i]
            before.append(last[pile - 1] if pile else -1)
        chain, i = [], last[-1] if last else -1
        while i >= 0:
            chain.append(anchors[i])
            i = before[i]
        pairs += chain
        for (a, c), (b, d) in zip([(a - 1, c - 1), *chain[::-1]], [*chain[::-1], (b, d)]) if chain else ():
            todo.append((a + 1, b, c + 1, d))
    return sorted(pairs)


def _densest(pairs: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The most pairs whose text places span at most ``size`` words."""
    best, first = (0, 0), 0
    for last in range(len(pairs)):
        while pairs[last][0] - pairs[first][0] >= size:
            first += 1
        best = max(best, (last + 1 - first, -first))
    return pairs[-best[1]:best[0] - best[1]]


class _Place(NamedTuple):
    """Where a template was found: the aligned words of the text, and how well they fit."""

    name: str
    coverage: float
    words: list[int]
    fit: int


class _Template:
    """A template's words as numbers, and the search for its copies."""

    def __init__(self, name: str, sequence: list[int], marks: set[int], least_coverage: float):
        self.name, self.sequence = name, sequence
        self.size = len(sequence)
        self.span = self.size + self.size // 2 + 1
        self.need = max(1, self.size - int((1 - least_coverage) * self.size + 1e-9))
        self.limit = Counter(sequence)
        self.kinds, self.often = np.unique(sequence, return_counts=True)
        self.places: dict[int, int] = {}  # of each word in the template, as bits
        for j, w in enumerate(sequence):
            self.places[w] = self.places.get(w, 0) | 1 << j
        # A short notice may lack a word, but none that its license is named by.
        self.marks = marks & set(sequence) if self.size < _SHORT else set()
        rare = [(w, j) for j, w in enumerate(sequence) if self.limit[w] <= 3]
        self.rare = np.array(sorted(rare), np.int64).reshape(-1, 2)

    def common_run(self, text: list[int]) -> int:
        """Length of the longest common subsequence of template and text, for all template places at once."""
        full = left = (1 << self.size) - 1
        for word in text:
            met = left & self.places[word]
            left = (left + met | left - met) & full
        return self.size - left.bit_count()

    def _stretches(self, word: np.ndarray, place: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of the text that can hold a copy; every copy lies whole in one of them.

        A copy has ``need`` words of the template within ``span`` words, in its
        order. An occurrence counts in a window until the template's number of
        later ones is in it, too.
        """
        order = np.argsort(word, kind="stable")
        later = np.arange(len(word)) + self.often[np.searchsorted(self.kinds, word[order])]
        inside = np.minimum(later, len(word) - 1)
        replaced = (later < len(word)) & (word[order[inside]] == word[order])
        gone = np.where(replaced, np.minimum(place[order[inside]], place[order] + self.span), place[order] + self.span)
        common = np.arange(1, len(word) + 1) - np.searchsorted(np.sort(gone), place, "right")
        block = np.unique(place[common >= self.need] // self.span)
        begins = np.unique(np.r_[block, block[block > 0] - 1]) * self.span
        out, last = [], None
        for begin, a, b in zip(begins.tolist(), np.searchsorted(place, begins), np.searchsorted(place, begins + 2 * self.span)):
            if b - a < self.need or self.common_run(word[a:b].tolist()) < self.need:
                continue
            if out and begin == last + self.span and begin - int(place[out[-1][0]]) < 3 * self.span:
                out[-1] = out[-1][0], int(b)
            else:
                out.append((int(a), int(b)))
            last = begin
        return out

    def _aligned(self, text: list[int], at: np.ndarray, begin: int, end: int) -> _Place | None:
        a, b = np.searchsorted(at, [begin, end])
        pairs = _densest([(int(at[a + i]), j) for i, j in align(text[a:b], self.sequence)], self.span)
        if len(pairs) < self.need or not self.marks <= {self.sequence[j] for _, j in pairs}:
            return None
        words = [i for i, _ in pairs]
        return _Place(self.name, len(pairs) / self.size, words, 3 * len(pairs) - self.size - (words[-1] - words[0] + 1))

    def find(self, word: np.ndarray, place: np.ndarray) -> Iterator[_Place]:
        """All copies in a text, given its known words and their places."""
        own = self.kinds[np.minimum(np.searchsorted(self.kinds, word), len(self.kinds) - 1)] == word
        word, place = word[own], place[own]
        todo = self._stretches(word, place)
        wide = self.size // 4 + 1
        while todo:
            a, b = todo.pop()
            if b - a < self.need:
                continue
            text, at = word[a:b], place[a:b]
            low, high = (np.searchsorted(self.rare[:, 0], text, side) for side in ("left", "right"))
            n = high - low
            which = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
            begins = np.sort(np.repeat(at, n) - self.rare[which, 1])
            votes = np.searchsorted(begins, begins + wide, "right") - np.arange(len(begins))
            text = text.tolist()
            while len(votes) and votes.max() >= max(1, len(self.rare) / 5):
                k = int(votes.argmax())
                begin, end = int(begins[k]), int(begins[k]) + wide + self.size
                found = self._aligned(text, at, begin, end) or self._aligned(text, at, begin - self.size // 2, end + self.size // 2)
                if found:
                    yield found
                    todo += [[a, a + int(np.searchsorted(at, found.words[0]))], [a + int(np.searchsorted(at, found.words[-1], "right")), b]]
                    break
                votes[k:k + votes[k]] = 0


def _best_fits(found: Iterable[_Place]) -> list[_Place]:
    """Places most of whose words don't belong to a place that fits better."""
    taken: set[int] = set()
    kept = []
    for place in sorted(found, key=lambda p: (-p.fit, p.words[0], p.name)):
        if 2 * len(taken.intersection(place.words)) <= len(place.words):
            taken.update(place.words)
            kept.append(place)
    return kept


def scan_licenses(documents: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """License notices and texts of every whole document.

    Takes ``doc_id`` and ``text``, whatever other columns there are.
    ``templates`` has one or more texts for every name; without it, the
    standard ones are used. Returns per document ``doc_id``, ``n_licenses`` (how
    many different ones) and ``licenses``: every place where at least
    ``least_coverage`` of a template is found within half as many words again
    as it has, with the license's ``name``, the ``coverage`` and the first and
    last ``word`` of the place (counted from 0), by name and place. Null texts
    have none.
    """
    given = standard_templates() if templates is None else templates
    texts = [(name, text) for name in sorted(given) for text in ([given[name]] if isinstance(given[name], str) else given[name])]
    held = split_words(pa.array([text for _, text in texts] + [name for name, _ in texts], pa.string()), ALNUM)
    vocabulary, ids = np.unique(held.key, return_inverse=True)
    sequences = [ids[a:b].tolist() for a, b in zip(held.first, held.first[1:])]
    known = [_Template(name, words, set(marks), least_coverage)
             for (name, _), words, marks in zip(texts, sequences, sequences[len(texts):]) if words]
    limits = np.zeros((len(known), len(vocabulary)), np.int32)
    for i, template in enumerate(known):
        limits[i, list(template.limit)] = list(template.limit.values())
    found_type = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            words = split_words(batch.column("text"), ALNUM)
            at = np.minimum(np.searchsorted(vocabulary, words.key), len(vocabulary) - 1)
            place = np.flatnonzero(vocabulary[at] == words.key) if len(vocabulary) else np.zeros(0, np.int64)
            word, doc = at[place], words.doc[place]
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            pair, often = np.unique(doc.astype(np.int64) * len(vocabulary) + word, return_counts=True)
            holder, kind = np.divmod(pair, max(1, len(vocabulary)))
            found: list[list[_Place]] = [[] for _ in range(batch.num_rows)]
            for template, limit in zip(known, limits):
                long = np.diff(bounds)[holder] >= template.need
                common = np.bincount(holder[long], np.minimum(often[long], limit[kind[long]]), batch.num_rows)
                for d in np.flatnonzero(common >= template.need):
                    a, b = bounds[d], bounds[d + 1]
                    found[d] += template.find(word[a:b], place[a:b] - words.first[d])
            rows = [[{"name": p.name, "coverage": p.coverage, "first_word": p.words[0], "last_word": p.words[-1]}
                     for p in sorted(_best_fits(places), key=lambda p: (p.name, p.words[0]))] for places in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, found_type)], names=["doc_id", "licenses"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, licenses array<struct<name: string, coverage: double, first_word: long, last_word: long>>").select(
        "doc_id", F.size(F.array_distinct("licenses.name")).alias("n_licenses"), "licenses")
