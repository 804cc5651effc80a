"""Tokens, packed sequences, coded files and archives give back what went in."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from roastline.llm import jobs, range_coder
from roastline.llm.packing import best_fit, pack_documents
from roastline.llm.stages import shared_path
from roastline.llm.token_files import read_token_files, write_token_files
from roastline.llm.tokens import encoder
from roastline.llm.warc import archive_round_trip, chunk_records, read_archives, write_archives
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_ids_equal_whole_text_ids(tokenizers, name, documents):
    plain = Tokenizer.from_file(f"{tokenizers}/{name}")
    plain.encode_special_tokens = True
    texts = ODD_TEXTS + ["a  b\n\n c", "x \u0085   y　 z", "a\x1c b", " ́x", "İ Σς Σ."] + [r.text for r in documents.collect()]
    ids, bounds = encoder(f"{tokenizers}/{name}").encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_best_fit_fills_sequences_without_gaps(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = best_fit(lengths, 64)
    ends = defaultdict(int)
    for i in np.lexsort((offset, sequence)):
        assert offset[i] == ends[sequence[i]]
        ends[sequence[i]] += lengths[i]
    assert all(e <= 64 for e in ends.values())
    assert len(ends) <= 1.7 * -(-lengths.sum() // 64) + 1


def test_pieces_cover_every_document(odd_documents, tokenizers):
    pieces = pack_documents(odd_documents, f"{tokenizers}/byte_bpe_50k.json", end_id=2, capacity=64, with_ids=True).collect()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)
    first = [p for p in pieces if p.piece == 0]
    assert len(first) == odd_documents.count()
    own = sorted((p for p in pieces if p.doc_id == 18), key=lambda p: p.piece)
    assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert all(p.length == 64 for p in own[1:])


def test_packed_sequences_hold_the_tokens_of_all_documents(spark, small_dir, documents, tokenizers):
    whole = encoder(f"{tokenizers}/byte_bpe_50k.json")
    texts = {r.doc_id: r.text for r in documents.collect()}
    for packed in (jobs.packed_sequences(spark, small_dir), corpus_pipeline.training_sequences(spark, documents, small_dir)):
        sequences, own = defaultdict(bytes), defaultdict(bytes)
        rows = packed.collect()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert len(sequences[r.sequence_id]) == 4 * r.offset and zlib.crc32(r.ids) == r.ids_crc32
            sequences[r.sequence_id] += r.ids
        assert max(map(len, sequences.values())) <= 4 * 1024
        for r in sorted(rows, key=lambda r: r.piece):
            own[r.doc_id] += r.ids
        ids, bounds = whole.encode(pa.array(list(texts.values()), pa.string()))
        assert own == {i: np.r_[ids[a:b], 2].astype("<u4").tobytes() for i, a, b in zip(texts, bounds, bounds[1:])}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=3000))
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.int32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_damage_is_noticed():
    data = bytearray(range_coder.encode(np.arange(5000, dtype=np.int32) % 700))
    data[-9] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))


def test_token_files_hold_all_documents_in_order(spark, odd_documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    rows = read_token_files(write_token_files(odd_documents, path, shared_path(spark, "ids")), with_ids=True).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == odd_documents.count()
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    whole = encoder(path)
    for r in rows:
        if r.doc_id is not None:
            assert np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(pa.array([ODD_TEXTS[r.doc_id]], pa.string()))[0], 1]
    assert read_token_files(write_token_files(odd_documents.limit(0), path, shared_path(spark, "ids"))).count() == 0


def test_archives_give_back_payloads(spark):
    pages = spark.createDataFrame([(4, "u", "aé" * 20), (2, None, "aé" * 20), (3, "x y", None), (9, "", ""), (None, "n", "aé" * 20), (5, "q", "z"),
                                   (5, "q", "z")], "page_id long, url string, html string")
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in archive_round_trip(pages).collect())
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    both, none, z = (60, digest("aé" * 20)), (0, digest("")), (1, digest("z"))
    assert found == [(0, "revisit", 2, *both), (2, "response", None, *both), (3, "response", None, *none), (4, "revisit", 2, *both),
                     (5, "response", None, *z), (5, "response", None, *z), (9, "revisit", 3, *none)]
    chunks = read_archives(write_archives(pages, shared_path(spark, "warc")), with_payload=True).where("page_id = 2").collect()
    assert b"".join(c.data for c in chunks).decode() == "aé" * 20


def test_payloads_are_cut_into_chunks(spark):
    rows = spark.createDataFrame([(1, b"abcdefg"), (2, b"")], "id long, body binary")
    found = chunk_records(rows, "id", chunk_bytes=3).collect()
    assert [(r.id, r.chunk, bytes(r.data)) for r in found] == [(1, 0, b"abc"), (1, 1, b"def"), (1, 2, b"g"), (2, 0, b"")]
