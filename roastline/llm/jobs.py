"""The text operators applied to a folder of tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``documents.parquet`` and, for some jobs, ``labels.parquet``,
``benchmark.parquet`` or ``pages.parquet``. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.byte_pairs import round_trip
from roastline.llm.decontamination import find_contamination
from roastline.llm.language_id import fit_languages, identify_language
from roastline.llm.language_model import score_texts
from roastline.llm.license_scan import scan_licenses
from roastline.llm.near_duplicates import near_duplicates
from roastline.llm.packing import pack_documents
from roastline.llm.quality_classifier import classify_quality
from roastline.llm.quality_rules import judge_quality
from roastline.llm.ranked_search import search
from roastline.llm.token_files import token_round_trip
from roastline.llm.warc import archive_round_trip


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def fold(n: int) -> Column:
    """The document's fold, 0 to n - 1; one fold is held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every document whose five-word shingles overlap by 80 % or more."""
    return near_duplicates(table(spark, base_dir, "documents")).select("doc_id", "n_shingles", "component_id", "n_links")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens, with their token ids."""
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024, with_ids=True)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files and describe them as read back."""
    return token_round_trip(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return judge_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that belong to passages of ten benchmark words."""
    return find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")).drop("items")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of labelled ones."""
    docs = table(spark, base_dir, "documents")
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = identify_language(docs, fit_languages(docs.where(fold(3) != 1), vocabulary), vocabulary)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list their records as read back."""
    return archive_round_trip(table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven folds."""
    scores = score_texts(table(spark, base_dir, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is good, learned from two of three folds of the labels."""
    scores = classify_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), fold(3) != 1)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(table(spark, base_dir, "documents"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded to byte-level BPE ids and decoded again."""
    coded = round_trip(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), k=20)
