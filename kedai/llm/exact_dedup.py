"""Find documents whose texts are equal apart from white space.

A first pass over the texts' digests fills a filter of possibly repeated ones; a second pass tests each digest
against it. Only digests that the filter marks are shuffled to find groups, all other documents pass straight through.
The filter has 16 bits a document up to ``most_slots``; a larger corpus marks more unique digests in vain, which costs
shuffling but changes no result.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.removal import join_rows, text_hash
from kedai.llm.repeats import marked, repeat_filter
from kedai.session import materialize, ship_package

#: Characters that do not count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_copies(docs: DataFrame, most_slots: int = 1 << 27) -> DataFrame:
    """For every document, the copy of its text that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without white space), ``n_chars``
    and ``text_hash`` (of the text as it is).
    Of equal texts the one with the most code points stays, then the one with the smallest id. A null text counts as
    empty. Rows that repeat an id and its text are copies that share the fate of that id; a null id is never kept
    before another one. Other columns are not read, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                                      F.length(text).alias("n_chars"), text_hash(F.col("text")).alias("text_hash")),
                          "text-digests")
    slots = min(most_slots, max(1 << 19, 1 << (16 * digests.count()).bit_length()))

    def both(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch["key"].to_numpy(zero_copy_only=False).astype(np.uint64)
        return np.stack([keys, keys >> np.uint64(32)]).astype(np.int64) & (slots - 1)

    def slots_of(batch):
        for own in both(batch):
            own, times = np.unique(own, return_counts=True)
            yield own
            yield own[times > 1]

    key = F.xxhash64("text_sha256").alias("key")
    repeated = repeat_filter(digests.select(key), slots_of, slots)

    def test(batches):
        for batch in batches:
            first, second = (marked(repeated.value, own) for own in both(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(first & second)],
                                             ["doc_id", "text_sha256", "n_chars", "text_hash", "again"])

    tested = materialize(digests.select("*", key).mapInArrow(
        test, "doc_id long, text_sha256 string, n_chars int, text_hash long, again boolean"), "tested-digests")
    again = tested.where("again")
    groups = materialize(again.groupBy("text_sha256").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"), F.count("*").alias("group_size"))
        .select("text_sha256", (-F.col("best.minus_id")).alias("keep_id"), "group_size"), "copy-groups")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256", "n_chars", "text_hash"]
    alone = tested.where("not again").withColumn("keep_id", F.col("doc_id")).withColumn("group_size", F.lit(1).cast("long"))
    found = alone.select(columns).unionByName(again.join(groups, "text_sha256").select(columns))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256", "n_chars", "text_hash")


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows with a null id stay.

    Rows are told apart by id and text, so another text under the same id is not touched. Of rows that repeat both, one
    stays.
    """
    copies = exact_copies(docs).where("group_size > 1 and doc_id is not null")
    # Under one id, copies that differ in white space compete once more; the longest stays.
    own = copies.groupBy("doc_id", "text_sha256").agg(F.max(F.struct("n_chars", "text_hash")).alias("best"))
    rows = copies.groupBy("doc_id", "text_sha256", "text_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("times"))
    fates = materialize(rows.join(own, ["doc_id", "text_sha256"]).select(
        "doc_id", "text_hash", "times", (F.col("kept") & (F.col("text_hash") == F.col("best.text_hash"))).alias("kept"))
        .where("not kept or times > 1"), "copies-to-drop")
    left = join_rows(docs, fates, "left_anti")
    repeated = fates.where("kept")
    if repeated.isEmpty():
        return left
    one = join_rows(docs, repeated, "left_semi").groupBy("doc_id", text_hash(F.col("text"))).agg(
        F.first(F.struct(*docs.columns)).alias("row")).select("row.*")
    return left.unionByName(one)


def copies_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return exact_copies(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
