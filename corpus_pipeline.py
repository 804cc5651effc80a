"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and is written
as Parquet before the next begins. Documents are told apart by ``doc_id``: a
stage that rejects a document removes every row with its id. A row without a
doc_id can't be referred to, so no filter removes it. Extra columns pass
through all filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm import jobs
from roastline.llm.decontamination import find_contamination
from roastline.llm.language_id import UNKNOWN, fit_languages, identify_language
from roastline.llm.near_duplicates import near_duplicates
from roastline.llm.packing import pack_documents
from roastline.llm.quality_rules import judge_quality
from roastline.llm.stages import Stages, join_checked


#: Documents that pass to Python at once while a filter's verdicts are made.
BATCH_ROWS = 1000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; the list of ids is stored first, so it is found only once."""
    ids = Stages(docs.sparkSession, BATCH_ROWS).keep(rejected.select("doc_id").where("doc_id is not null").distinct())
    return join_checked(docs, ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    vocabulary = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = identify_language(docs, fit_languages(docs, vocabulary), vocabulary)
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return _without(docs, judge_quality(docs, jobs.table(spark, sf_dir, "labels")).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one row of it."""
    classes = Stages(spark).keep(near_duplicates(docs))
    kept = _without(docs, classes.where("doc_id != component_id"))
    again = Stages(spark).keep(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return kept
    twice = join_checked(kept, again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_checked(kept, again, "doc_id", "left_anti").unionByName(twice)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without any passage of the benchmark."""
    return _without(docs, find_contamination(docs, jobs.table(spark, sf_dir, "benchmark")).where("contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; a row per piece of a document, with its token ids."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024, with_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage but the last is stored."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = Stages(spark).keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
