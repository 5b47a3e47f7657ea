"""From raw documents to training sequences: filter, remove copies and benchmark text, and pack.

Each stage takes the documents that the one before it kept, and its result is written as Parquet for the next. Null texts and
texts without letters go with the first stage. Rows are told apart by id and text: of rows that repeat both one stays, other
texts under a repeated id are judged on their own. Of equal texts the longest stays, then the smallest id; of near copies the
smallest id. An empty table gives no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kedai.llm import decontamination, exact_dedup, languages, near_duplicates, packing
from kedai.session import materialize


def few_at_a_time(spark: SparkSession) -> None:
    """Documents may be long, so Python workers get fewer of them at once than Spark's default of 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no language explains."""
    few_at_a_time(spark)
    return languages.in_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    few_at_a_time(spark)
    return exact_dedup.without_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    few_at_a_time(spark)
    return near_duplicates.without_near_copies(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    few_at_a_time(spark)
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 1024 tokens."""
    few_at_a_time(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact dedup", exact_copies),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark_text),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; the result has one row per piece of a document."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
