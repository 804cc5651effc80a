"""Learned scores on texts that were not learned from, and the counts beside them."""

from __future__ import annotations

import gc
import math
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from roastline.llm import jobs
from roastline.llm.language_id import Lattice, fit_languages, identify_language, read_pieces
from roastline.llm.quality_classifier import classify_quality
from roastline.llm.words import Memo


def test_languages_of_held_out_texts(documents, odd_documents, tokenizers):
    vocabulary = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    model = fit_languages(documents.where(jobs.fold(3) != 1), vocabulary)
    found = identify_language(documents.where(jobs.fold(3) == 1), model, vocabulary).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = {r.doc_id: r for r in identify_language(odd_documents, model, vocabulary).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 12))
    assert all(0 <= r.score <= 1 for r in odd.values()) and odd[9].lang_pred != "und"
    nothing = fit_languages(odd_documents.select("doc_id", "text", F.lit(None).cast("string").alias("lang")), vocabulary)
    assert {r.lang_pred for r in identify_language(odd_documents, nothing, vocabulary).collect()} == {"und"}


def test_words_sum_over_all_their_segmentations(tokenizers):
    pieces = read_pieces(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    words = [b" information", b" a", " 日本語".encode(), b" responsibilities", b" internationalization" * 40]
    prob = np.random.default_rng(1).random((len(pieces.keys), 2)) / 1000
    place = {int(k): i for i, k in enumerate(pieces.keys)}

    def piece(part: bytes) -> int | None:
        hashed = 0
        for byte in part:
            hashed = (hashed * 0x9E3779B97F4A7C15 + byte + 1) % 2**64
        return place.get(hashed)

    assert all(piece(p) is not None for p in (b" information", b" responsibilities", b"\x00"))
    size = np.array([len(w) for w in words])
    lattice = Lattice(np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, size, pieces)
    found = lattice.forward(prob)
    for i, word in enumerate(words):
        for lang in range(2):
            total = [Fraction(1)]  # of every prefix, over all ways to cut it
            for end in range(1, len(word) + 1):
                cuts = ((a, piece(word[a:end])) for a in range(max(0, end - pieces.longest), end))
                total.append(sum(total[a] * Fraction(float(prob[p, lang])) for a, p in cuts if p is not None))
            assert abs(found[i, lang] - (math.log(total[-1].numerator) - math.log(total[-1].denominator))) < 1e-6
    counts = lattice.expected(prob, np.ones((len(words), 2)))
    lengths = np.zeros(len(pieces.keys))
    for word in words:
        for a in range(len(word)):
            for b in range(a + 1, min(len(word), a + pieces.longest) + 1):
                if piece(word[a:b]) is not None:
                    lengths[piece(word[a:b])] = b - a
    assert np.allclose(lengths @ counts, size.sum())  # the pieces of every segmentation cover the word


def test_texts_without_blanks_are_learned_whole(spark, tokenizers):
    vocabulary, same = f"{tokenizers}/byte_bpe_multi_50k.tiktoken", "一二三四五六七八九十百"
    labelled = spark.createDataFrame([(same + "春夏秋冬" * 9, "a"), (same + "東西南北" * 9, "b")], "text string, lang string")
    texts = spark.createDataFrame([(1, "冬秋夏春"), (2, "北南西東")], "doc_id long, text string")
    found = identify_language(texts, fit_languages(labelled, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "a", 2: "b"}


def test_workers_free_word_scores_after_a_task(spark, documents, tokenizers):
    vocabulary = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    nothing = documents.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    identify_language(documents, fit_languages(nothing, vocabulary), vocabulary).collect()

    def held(batches):
        for _ in batches:
            yield pa.record_batch({"n": pa.array([sum(isinstance(x, Memo) for x in gc.get_objects())])})

    assert spark.range(8, numPartitions=8).mapInArrow(held, "n long").agg(F.sum("n")).first()[0] == 0


def test_quality_of_held_out_texts(spark, odd_documents):
    docs, labels = (spark.read.parquet(f"{jobs.os.environ['TEST_DATA_DIR']}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    found = classify_quality(docs, labels, jobs.fold(3) != 1).where(jobs.fold(3) == 1).join(labels, "doc_id").where("quality is not null")
    assert found.where("predicted = quality").count() >= 0.93 * found.count()
    odd = classify_quality(odd_documents, labels.limit(0), jobs.fold(3) != 1)
    assert {r.score for r in odd.collect()} == {0.5}


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    classes = {r.doc_id: r.component_id for r in jobs.near_duplicates(docs).collect()}
    assert len(kept) > 0.6 * docs.count()
    assert len({classes[i] for i in kept}) == len(kept)
    hit = {r.doc_id for r in jobs.benchmark_overlap(spark, small_dir).where("contaminated").collect()}
    assert not kept & hit
