"""Drop rows from a table of documents without shuffling the texts of those that stay."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.encoding import give_back_memory
from kedai.session import materialize, ship_package

#: Rows that are sent to every executor, about 100 MB. With more, the documents are shuffled to them instead.
MOST_SENT = 2_000_000


def text_hash(text: Column) -> Column:
    """Tells the texts under one ``doc_id`` apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def join_rows(docs: DataFrame, chosen: DataFrame, how: str, most_sent: int = MOST_SENT) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows of ``chosen``, a written table of ``doc_id`` and
    ``text_hash``. No column is added to ``docs``, so none can clash."""
    keys = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    if chosen.count() <= most_sent:
        keys = F.broadcast(keys)
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (text_hash(docs["text"]) == keys["_hash"]), how)


def filter_texts(docs: DataFrame, keep: Callable[[str | None], bool]) -> DataFrame:
    """The rows of ``docs`` whose text ``keep`` accepts, each judged on its own, with all their columns.

    Only the ids of rejected rows are written; texts don't come back from Python.
    """
    ship_package(docs.sparkSession)

    def rejected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_out = pa.array([not keep(text.as_py()) for text in batch.column(2)], pa.bool_())
            yield batch.select([0, 1]).filter(left_out)
        give_back_memory()

    return join_rows(docs, materialize(docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text").mapInArrow(
        rejected, "doc_id long, text_hash long"), "rejected-texts"), "left_anti")
