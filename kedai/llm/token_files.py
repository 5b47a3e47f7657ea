"""Token ids of a corpus in Huffman-coded files, in the order of the documents' ids.

Code lengths come from the counts of all ids in the corpus and are limited to 16 bits (more for vocabularies that need
it); codes are canonical, so the files store lengths only. Every 256 ids a checkpoint notes the bit where the next
block starts. Blocks decode independently: a table gives id and length for the next bits, for all blocks at once.

A set of files is a folder: ``codes`` holds each id's code length; ``segments`` holds about a million ids a row, each
with its documents, their token counts, checkpoints and bits. Both are Parquet, so any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, encoded, encoder, rows, shared_tokenizer
from kedai.session import scratch_dir, ship_package

BLOCK = 256
SEGMENT = 1 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code lengths of least total size with none over ``limit`` (package-merge); ``counts`` are positive."""
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    n = len(weights)
    if n < 2:
        return np.ones(n, np.int64)
    level, leaves = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        both = np.concatenate([weights, level[0:even:2] + level[1:even:2]])
        by = np.argsort(both, kind="stable")
        level = both[by]
        leaves.append(by < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(leaves):
        used = int(is_leaf[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes for token ids: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order].astype(np.int64), np.asarray(lengths)[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        spans = 1 << (self.width - lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code[ids], self.length[ids] = first >> (self.width - lengths), lengths
        self.symbol = np.zeros(1 << self.width, np.uint32)
        self.size = np.ones(1 << self.width, np.int64)
        self.symbol[:spans.sum()], self.size[:spans.sum()] = np.repeat(ids, spans), np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids as bits, filled up to whole bytes, and the bit where each id starts."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, shift = starts >> 5, 64 - (starts & 31) - lengths
        bits = self.code[ids] << shift.astype(np.uint64)
        words = int(ends[-1] >> 5) + 2 if len(ids) else 0
        edge = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(words, np.uint64)
        if len(ids):
            sums = np.add.reduceat(bits, edge)  # codes never overlap, so adding sets the bits
            out[word[edge]] = sums >> np.uint64(32)
            out[word[edge] + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[:int(ends[-1] + 7 >> 3) if len(ids) else 0], starts

    def decode(self, bits: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all blocks, one after another; ``counts`` has the ids of each block."""
        data = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint64)
        window = reduce(lambda w, i: w << np.uint64(8) | data[i:len(data) - 4 + i], range(1, 5), data[:-4])
        order = np.argsort(-counts, kind="stable")
        at, offsets = starts[order].astype(np.int64), (np.cumsum(counts) - counts)[order]
        left = len(counts) - np.searchsorted(np.sort(counts), np.arange(1, counts.max(initial=0) + 1))
        out, mask = np.empty(int(counts.sum()), np.uint32), np.uint64((1 << self.width) - 1)
        for step, n in enumerate(left):
            here = at[:n]
            code = window[here >> 3] >> (40 - self.width - (here & 7)).astype(np.uint64) & mask
            out[offsets[:n] + step] = self.symbol[code]
            here += self.size[code]
        return out


def block_counts(tokens: np.ndarray) -> np.ndarray:
    """Ids in each block of documents with these token counts."""
    blocks = -(-tokens // BLOCK)
    counts = np.full(int(blocks.sum()), BLOCK, np.int64)
    last = np.cumsum(blocks)[blocks > 0] - 1
    counts[last] = (tokens - (blocks - 1) * BLOCK)[blocks > 0]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0) -> None:
    """Encode every whole text, end each document with ``end_id``, and write the ids to ``folder``.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are written each on their own, documents
    with a null id come first, other columns are not read, and an empty table gives files without segments.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = shared_tokenizer(spark, tokenizer_file)
    end = np.array([end_id], "<u4")

    def tokens(batches):
        own, out = encoder(definition), Output(pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("w", pa.int8()),
                                                          ("ids", pa.binary())]))
        for doc_id, ids in encoded(batches, own):
            ids = np.concatenate([ids, end])
            width = 2 if ids.max() < 1 << 16 else 4
            packed = ids.astype(f"<u{width}").tobytes()
            out.add((doc_id, len(ids), width, packed), len(packed))
            if out.full():
                yield out.take()
        yield out.take()

    path = scratch_dir(spark, "token-ids")
    docs.select("doc_id", "text").mapInArrow(tokens, "doc_id long, n long, w byte, ids binary").write.option(
        "compression", "zstd").parquet(path)
    kept = spark.read.parquet(path)

    def counts(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            parts: dict[int, list[bytes]] = {}
            for width, ids in rows([batch]):
                parts.setdefault(width, []).append(ids)
            for width, ids in parts.items():
                more = np.bincount(np.frombuffer(b"".join(ids), f"<u{width}"), minlength=len(total))
                more[:len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # One row per id of the vocabulary at most.
    used = kept.select("w", "ids").mapInArrow(counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    used = used.orderBy("id").toPandas()
    limit = max(16, len(used).bit_length() + 1)
    lengths = code_lengths(used["n"].to_numpy(), limit)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(used["id"], lengths, strict=True)],
                          "id long, length long").coalesce(1).write.parquet(f"{folder}/codes")
    book = spark.sparkContext.broadcast(Codebook(used["id"].to_numpy(), lengths))

    # Documents go to files by ranges of their ids; the bounds and each file's tokens are one number per file.
    files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(kept.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.2 / files)))
    part = F.lit(0)
    if cuts:
        bounds = F.array(*(F.lit(int(c)) for c in cuts))
        part = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    sizes = dict(kept.groupBy(part.alias("part")).agg(F.sum("n")).collect())
    before = [sum(n for p, n in sizes.items() if p < i) for i in range(len(cuts) + 1)]

    def join(batches):
        out = Output(pa.schema([("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                ("tokens", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())),
                                ("bits", pa.binary())]), most_rows=4)
        docs_, start, done = [], before[TaskContext.get().partitionId()] if before else 0, 0

        def segment():
            tokens_ = np.array([d[1] for d in docs_])
            blocks = block_counts(tokens_)
            bits, starts = book.value.encode(np.concatenate([np.frombuffer(d[3], f"<u{d[2]}") for d in docs_]))
            out.add((start, [d[0] for d in docs_], tokens_, starts[np.cumsum(blocks) - blocks], bits))

        for doc in rows(batches):
            docs_.append(doc)
            done += doc[1]
            if done >= SEGMENT:
                segment()
                docs_, start, done = [], start + done, 0
                if out.full():
                    yield out.take()
        if docs_:
            segment()
        yield out.take()

    (kept.select(part.alias("part"), "doc_id", "n", "w", "ids").repartitionById(len(cuts) + 1, F.col("part")).drop("part")
     .sortWithinPartitions("doc_id")
     .mapInArrow(join, "start long, doc_ids array<long>, tokens array<long>, checkpoints array<long>, bits binary")
     .write.parquet(f"{folder}/segments"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit)."""
    ship_package(spark)
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    book = spark.sparkContext.broadcast(Codebook(codes["id"].to_numpy(), codes["length"].to_numpy()))

    def decode(batches):
        out = Output(pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                                ("ids", pa.binary())]))
        for start, doc_ids, tokens, checkpoints, bits in rows(batches, step=1):
            tokens = np.array(tokens)
            ids = book.value.decode(bits, np.array(checkpoints), block_counts(tokens)).astype("<u4").tobytes()
            ends = np.cumsum(tokens)
            for doc_id, n, end in zip(doc_ids, tokens.tolist(), ends.tolist(), strict=True):
                out.add((doc_id, start + end - n, n, ids[4 * (end - n):4 * end]), 4 * n)
                if out.full():
                    yield out.take()
        yield out.take()

    return spark.read.parquet(f"{folder}/segments").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read them back: where each one's ids lie, and their checksum."""
    folder = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
