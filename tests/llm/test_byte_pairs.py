"""Byte-level BPE against the tiktoken library; all texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from roastline.llm.byte_pairs import PATTERN, codec, decode_documents, encode_documents, round_trip

PIECES = [*"abthe ings'12 \n\t\r\x1c\x1f\x85\xa0　​,.!?é日ß½", " the", "  ", "don't", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("aehinorst", k=4000)), "the" * 300 + "ab" * 700 + "a" * 2001, " " * 3000 + "x" + "=" * 1000]
    ids, bounds = codec(ranks).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode_ordinary(t) for t in texts]


def test_documents_come_back(documents, odd_documents, ranks, library):
    for docs in (documents, odd_documents, documents.limit(0)):
        decoded = decode_documents(encode_documents(docs, ranks), ranks).collect()
        texts = {(r.doc_id, r.text or "") for r in docs.collect()}
        assert len(decoded) == docs.count()
        assert {(r.doc_id, bytes(r.bytes).decode()) for r in decoded} == texts
        assert all(r.ids == library.encode_ordinary(bytes(r.bytes).decode()) for r in decoded)
        packed = {(r.doc_id, bytes(r.ids), bytes(r.bytes)) for r in round_trip(docs, ranks).collect()}
        assert packed == {(r.doc_id, np.array(r.ids, "<u4").tobytes(), bytes(r.bytes)) for r in decoded}


def test_null_ids_and_unknown_ids(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0, 0])], "doc_id long, ids array<int>")
    assert [bytes(r.bytes) for r in decode_documents(rows, ranks).orderBy("doc_id").collect()] == [b"", b"", b"!!"]
    with pytest.raises(ValueError):
        codec(ranks).decode(np.array([50256]))
