"""Near duplicates, benchmark passages, statistics and licenses against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from roastline.llm.decontamination import find_contamination
from roastline.llm.license_scan import _Template, align, scan_licenses, standard_templates
from roastline.llm.near_duplicates import near_duplicates
from roastline.llm.quality_rules import document_statistics, judge_quality
from tests.llm.conftest import LOWER

SPACED, ALNUM = "[^\x20\x09-\x0D]+", "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _rows(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def _shingles(text):
    words = re.findall(SPACED, (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _classes(rows):
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = defaultdict(set)
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
            links[a].add(sets[b])
            links[b].add(sets[a])
    return {i: (len(s), find(i), len(links[i] - {s})) for i, s in sets.items()}


def test_classes_equal_all_pairs(documents, odd_documents):
    for docs in (documents, odd_documents):
        found = near_duplicates(docs).collect()
        assert len(found) == docs.count()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found if r.doc_id is not None} == _classes(_rows(docs))
        assert all(r.component_id is None for r in found if r.doc_id is None)


def test_all_links_of_a_large_class_are_counted(spark):
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i % 97], f"x{i}", *base[i % 97 + 1:]])) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, rows[0][1])], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == _classes(_rows(docs)) and found[0][2] > 500


def test_no_documents_no_classes(documents):
    assert near_duplicates(documents.limit(0)).count() == 0


def test_hits_equal_a_scan_of_all_windows(spark, documents, odd_documents, small_dir):
    own = spark.createDataFrame([("b", "one"), ("a", "b c d"), ("c", None), (None, "the"), ("d", "..."), ("e", "a b c d e f")],
                                "item_id string, text string")
    given = spark.read.parquet(f"{small_dir}/benchmark.parquet").selectExpr("string(item_id) item_id", "text")
    for docs, items in ((documents, given), (odd_documents, own), (odd_documents, own.limit(0))):
        windows = defaultdict(set)
        for r in items.collect():
            words = re.findall(ALNUM, (r.text or "").translate(LOWER))
            for i in range(max(len(words) - 9, 1) if words else 0):
                windows[tuple(words[i:i + 10])].update([r.item_id] if r.item_id is not None else [])
        wanted = []
        for doc, text in _rows(docs):
            words, hit, names = re.findall(ALNUM, (text or "").translate(LOWER)), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if (own_names := windows.get(tuple(words[i:i + size]))) is not None:
                        hit.update(range(i, i + size))
                        names |= own_names
            digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
            wanted.append((doc, len(words), len(hit), len(names), digest, bool(hit)))
        found = find_contamination(docs, items).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
        assert Counter(map(tuple, found.collect())) == Counter(wanted)


def test_proximity_ignores_word_order(spark):
    docs = spark.createDataFrame([(1, "left x right"), (2, "right left"), (3, "left x x x right"), (4, "left")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "left right")], "item_id string, text string")
    found = find_contamination(docs, items, near=3)
    assert {r.doc_id for r in found.where("contaminated").collect()} == {1, 2}


def test_statistics_equal_plain_counting(documents, odd_documents):
    for docs in (documents, odd_documents):
        wanted = Counter()
        for doc, text in _rows(docs):
            text = text or ""
            words = re.findall(SPACED, text)
            often = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
            repeated = {j for i in range(len(words) - 2) if often[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
            lines = [x for x in text.split("\n") if re.search(SPACED, x)]
            wanted[doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)] += 1
        found = document_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert Counter(map(tuple, found.collect())) == wanted


def test_rules_learn_labels_and_do_without(spark, documents, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    judged = judge_quality(documents, labels).join(labels, "doc_id").where("quality is not null and not base_failed")
    assert judged.where("int(kept) != quality").count() <= 0.05 * judged.count()
    alone = judge_quality(documents, labels.limit(0))
    assert alone.where("kept = base_failed").count() == 0


def test_alignment_keeps_order_and_finds_notices(spark, odd_documents):
    assert align([1, 2, 3, 9, 4], [1, 2, 4, 3]) in ([(0, 0), (1, 1), (2, 3)], [(0, 0), (1, 1), (4, 2)])
    assert align([], [1]) == []
    docs = spark.createDataFrame([(1, "x of the. Released under the MIT License. the"), (2, "the license under mit released"),
                                  (3, "Licensed under Apache License, Version 2.0")], "doc_id long, text string")
    found = {r.doc_id: [(x.name, x.first_word) for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert found == {1: [("MIT", 3)], 2: [], 3: [("Apache-2.0", 0)]}
    assert scan_licenses(odd_documents).where("n_licenses > 0").count() == 0


def test_license_texts_and_headers_are_told_apart(spark):
    texts = {name: given[-1] for name, given in standard_templates().items() if len(given[-1]) > 600}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "AGPL-3.0-only"} <= set(texts)
    header = """# This program is free software; you can redistribute it and/or modify
        # it under the terms of the GNU {}General Public License as published by
        # the Free Software Foundation; either version {} of the License, or
        # (at your option) any later version."""
    cases = [*texts.items(), ("GPL-2.0-or-later", header.format("", 2)), ("GPL-3.0-or-later", header.format("", 3)),
             ("LGPL-2.1-or-later", header.format("Lesser ", 2.1)), ("AGPL-3.0-or-later", header.format("Affero ", 3)),
             ("MIT", texts["MIT"][texts["MIT"].index("Permission is"):]), ("CC-BY-4.0", "Licensed under CC BY 4.0")]
    docs = spark.createDataFrame([(i, f"some words {text} and more") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [x.name for x in r.licenses] for r in scan_licenses(docs).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(cases)}


def test_other_licenses_are_no_near_matches(spark):
    docs = spark.createDataFrame([(1, "Released under the Foo License"), (2, "Licensed under the Apache License, Version 1.1"),
                                  (3, "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                                      "that the following conditions are met")], "doc_id long, text string")
    assert {r.doc_id: [x.name for x in r.licenses] for r in scan_licenses(docs).collect()} == {1: [], 2: [], 3: ["LicenseRef-BSD"]}


def test_every_place_of_a_license_is_told(spark):
    full, short = standard_templates()["MIT"][-1], "Released under the MIT License."
    docs = spark.createDataFrame([(1, f"{short} {short} a b {short}"), (2, f"{full} {full} Licensed under the Apache License, Version 2.0. {full}")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [(x.name, x.first_word) for x in found[1].licenses] == [("MIT", 0), ("MIT", 5), ("MIT", 12)]
    assert [x.name for x in found[2].licenses] == ["Apache-2.0", "MIT", "MIT", "MIT"] and found[2].n_licenses == 2


def test_shuffled_license_words_hide_no_notice(spark):
    words = [w for texts in standard_templates().values() for text in texts for w in re.findall(ALNUM, text)]
    random.Random(3).shuffle(words)
    text = " ".join([*words[:30_000], "Released under the MIT License", *words[30_000:]])
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert ("MIT", 30_000) in [(x.name, x.first_word) for x in found.licenses]


def test_longest_common_run_is_that_of_a_full_table():
    rng = random.Random(4)
    for _ in range(200):
        template, text = ([rng.randrange(6) for _ in range(rng.randrange(1, 90))] for _ in range(2))
        text = [w for w in text if w in template]
        best = [0] * (len(template) + 1)
        for word in text:
            best = [0, *accumulate((max(best[j + 1], best[j] + (w == word)) for j, w in enumerate(template)), max)]
        assert _Template("any", template, set(), 0.8).common_run(text) == best[-1]
