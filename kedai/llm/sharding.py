"""Contiguous shards of near-equal byte size, from global prefix sums of the documents' sizes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.ordering import running_totals


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """Cut the documents, in the order of their ids, into ``shards`` runs of near-equal size.

    A document's size is its text's UTF-8 bytes plus ``overhead``. It belongs to the shard in which the middle of its
    bytes falls, so a shard's size is off the mean by about a document at most.

    Returns ``doc_id``, ``size``, ``text_crc32`` (to check a shard's contents after copying), ``shard`` and ``slot``
    (place in the shard, from 0). A null text counts as empty, documents with a null id come first, repeated rows are
    placed each on their own, other columns are not read, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = running_totals(sized, [F.col("doc_id"), F.col("size"), F.col("text_crc32")], F.col("size"))
    total = F.broadcast(placed.agg(F.sum("size").alias("_all")))
    middle = F.col("total_before") + F.expr("size div 2")
    placed = placed.join(total).withColumn("shard", F.floor(middle / F.col("_all") * shards).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row_index").alias("_first"))  # a row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_index") - F.col("_first")).alias("slot"))


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, contiguous by document id."""
    shards = balanced_shards(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
