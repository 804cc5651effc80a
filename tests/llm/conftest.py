"""Small tables that the text tests build: all texts are made up for them."""

from __future__ import annotations

import os

import pytest

LOWER = {i: i + 32 for i in range(65, 91)}

#: Texts with nulls, blanks, ties, repeats, one very long word and several scripts.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One", "one two three", "a b c d e", "a b c d e", "a b c d e f", "é é ñ  ß", "日本 語 テキスト",
    "x" * 5000, "12 345 !! ?", "a\nb\na\nb\n\n a\nb", "A B C A B C\nA B C", "q\r\nq\r\nq", "don't  I'LL \t\n stop", "<|endoftext|> plain",
    " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(299)) + " changed", " ".join(f"w{i}" for i in range(200, 500)),
    "of the and " * 400,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with clashing column names, a null id and a repeated row."""
    rows = [(i, text, i * 2, "n") for i, text in enumerate(ODD_TEXTS)] + [(None, "a b c d e", 0, None), (3, "one", 6, "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, node string")


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
