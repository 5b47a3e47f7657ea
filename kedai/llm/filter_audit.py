"""What each quality filter removes on its own, and what it only removes because of the filters before it.

Five filters judge every document. A document becomes a 32-bit word: bit ``s`` is set when it survives the set of
filters that the bits of ``s`` name. Counting the words' bits position by position gives the survivors of all 32 sets at
once, and from these follow the effects of the filters in all 120 orders, without applying any order to the documents.

Bits are counted with carry-save adders: three words of one weight become a sum of the same weight and a carry of twice
that weight, for all 32 positions in a few operations.
"""

from __future__ import annotations

import hashlib
import os
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, rows
from kedai.session import materialize, ship_package

#: The filters, in the order of their bits: too short, repetitive, shouting, markup, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

SETS = 1 << len(FILTERS)
#: For each set of failed filters, the sets of filters that such a document survives.
SURVIVAL = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)
GROUPS = ("all", "good", "toxic")


def failed_by_text(text: bytes) -> int:
    """The filters that a text (as UTF-8) fails by itself, one bit each."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * len(text.decode(errors="replace"))) << 2
            | (len(text.translate(None, MARKUP)) < len(text)) << 3)


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    total, weight, bits = np.zeros(32, np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words:
            total += weight * (word >> bits & 1).astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return total


def judge(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (one bit a filter) of every document.

    A null text counts as empty, a null part as the empty string. A document is a copy when a smaller ``doc_id`` has the
    same text anywhere in the table; one without an id is never a copy.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.int32()), ("digest", pa.binary())])

    def judged(batches):
        out = Output(schema)
        for doc_id, name, text in rows(batches):
            out.add((doc_id, name, failed_by_text(text), hashlib.blake2b(text, digest_size=16).digest()))
            if out.full():
                yield out.take()
        yield out.take()

    own = materialize(
        docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                    F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        .mapInArrow(judged, "doc_id long, part string, failed int, digest binary"), "judged-documents")
    # The join is on the ids of first copies, which are spread evenly; the texts' digests are not.
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    return own.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("failed").bitwiseOR(F.lit(COPY))).otherwise(F.col("failed")).alias("failed"))


def survivors(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and group of documents (all, labelled good, labelled toxic), the survivors of each set of filters.

    ``n0`` to ``n31`` count the documents that survive the filters named by the bits of that number. Of several labels
    for a document any that says good or toxic counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").select(
        "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    names = [f"n{s}" for s in range(SETS)]

    def count(batches):
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            index = parts.indices.to_numpy(zero_copy_only=False)
            words = SURVIVAL[batch.column("failed").to_numpy(zero_copy_only=False)]
            order = np.argsort(index, kind="stable")
            edges = np.searchsorted(index[order], np.arange(len(parts.dictionary) + 1))
            flags = [None, *(batch.column(g).to_numpy(zero_copy_only=False) for g in GROUPS[1:])]
            found = []
            for at, name in enumerate(parts.dictionary.to_pylist()):
                here = order[edges[at]:edges[at + 1]]
                for group, flag in zip(GROUPS, flags):
                    found.append((name, group, *position_counts(words[here if flag is None else here[flag[here]]]).tolist()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["part", "documents", *names])

    counted = marked.mapInArrow(count, "part string, documents string, " + ", ".join(f"{n} long" for n in names))
    return counted.groupBy("part", "documents").agg(*(F.sum(n).alias(n) for n in names))


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def effects(n: dict[str, list[int]]) -> list[tuple]:
    """All orders and steps for one part, from its survivors by group."""
    whole, everything = n["all"], SETS - 1
    shapley = [sum(factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) * (whole[s] - whole[s | 1 << f])
                   for s in range(SETS) if not s >> f & 1) for f in range(len(FILTERS))]
    out = []
    for order in permutations(range(len(FILTERS))):
        before, name = 0, "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = whole[before] - whole[after]
            out.append((name, step, whole[after], removed, whole[0] - whole[1 << f] - removed,
                        whole[everything ^ 1 << f] - whole[everything], n["good"][before] - n["good"][after],
                        n["toxic"][before] - n["toxic"][after], shapley[f]))
            before = after
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step: what the filter applied there does.

    ``kept`` documents are left after it, ``removed`` go with it, ``redundant`` fail it but went earlier, ``unique_fails``
    fail no other filter. ``good_lost`` and ``toxic_lost`` are removed documents with that label; ``shapley`` adds up what
    the filter removes over all 120 orders. An empty table gives no rows; extra columns are not read.
    """
    counts = survivors(judge(docs, part), labels)
    by_group = counts.select("part", "documents", F.array(*(f"n{s}" for s in range(SETS))).alias("n")).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("documents", "n"))).alias("n"))  # three groups a part

    def expand(batches):
        for batch in batches:
            for name, n in rows([batch]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f) for c, f in zip(zip(*((name, *row) for row in effects(dict(n)))), types)], AUDIT_NAMES)

    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return by_group.mapInArrow(expand, AUDIT)


AUDIT_NAMES = [column.split()[0] for column in AUDIT.split(", ")]


def filter_audit_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters act together on all documents, by source."""
    return audit_filters(*(spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")) for t in ("documents", "labels")))
