"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with their columns as they came; the last one returns their tokens.
``run`` writes what a stage returns as Parquet before the next one reads it, so
no stage is computed twice and a lost executor costs at most its own tasks.
Tables beside the documents (labels, benchmark) are read from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm import bpe, decontamination, language, quality, simhash
from genrecast.llm.common import in_fold, table
from genrecast.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7. Without
    labels to learn from, all are kept."""
    model = quality.train(docs, table(spark, tables_dir, "labels"), "quality", ~in_fold("doc_id", 4, 2))
    return docs.where(quality.quality_score("text", model) >= 0.7) if model.can_tell else docs


def keyed(docs: DataFrame) -> DataFrame:
    """Each document, all columns in the struct ``doc``, with its text and a key.

    The key is made of id and text, so that it is the same in every run of a
    task, and tells documents apart that have no id or share one. Keys sort by
    id, missing ones last. Rows that repeat both id and text are one document.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", digest.alias("digest"))
    return docs.select(key.alias("key"), "text", F.struct("*").alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a clear language."""
    found = language.identify("text", language.train(docs, ~in_fold("doc_id", 4, 2)))
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).where(language.is_sure("found")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicates, keep the document with the smallest id."""
    docs = keyed(docs)
    groups = simhash.group_near_duplicates(docs, max_bits=4, words_per_shingle=4, id_col="key")
    others = groups.where("key != component_id").select("key")
    return docs.join(others, "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a window of 10 words with the benchmark."""
    docs = keyed(docs)
    found = decontamination.find_passages(docs, table(spark, tables_dir, "benchmark"), id_col="key")
    return docs.join(found.where(F.size("hits") > 0).select("key"), "key", "left_anti").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token count and checksums of each document that is left."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Intermediate results stay in a
    new folder under the session's checkpoint folder."""
    docs, folder = table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
