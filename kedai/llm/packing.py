"""Pack tokenized documents into training sequences with the least free space per window.

Whole windows are cut off long documents first. What remains of each document is shorter than a window; of these
lengths, each window takes the multiset that fills it closest. The multiset comes from a subset-sum table held as
the bits of one integer, and walking the table back gives how many pieces of each length to use. One plan serves as
many windows as the pool has pieces for.

Pools are bounded and belong to one partition, so packing needs no shuffle, and a lost task is packed again alike.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, encoded, encoder, shared_tokenizer
from kedai.session import ship_package

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long, "
          "sequence_length long")


def closest_fill(counts: dict[int, int], room: int) -> Counter:
    """Lengths and how often to take each, so that their sum is as near to ``room`` as the counts allow, never above."""
    reach, full, steps = 1, 1 << room, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & ((full << 1) - 1)
            left -= take
            take *= 2
        if reach & full:
            break
    target, chosen = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] += take
            target -= length * take
    return chosen


class Packer:
    """Packs the pieces of one partition; finished rows gather in ``out``."""

    def __init__(self, out: Output, capacity: int, first_sequence: int, pool: int = 4096):
        self.out, self.capacity, self.sequence, self.pool = out, capacity, first_sequence, pool
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Take in one document: its whole windows are written at once, its remainder waits in the pool."""
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            self._write([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], total)], self.capacity)
            start += self.capacity
        if start < total:
            self._wait((doc_id, start, ids[4 * start:], total))
        if self.size >= self.pool:
            self.pack(self.pool // 2)

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2]) // 4].append(piece)
        self.size += 1

    def _write(self, pieces: list[tuple], window: int) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.out.add((doc_id, start, len(ids) // 4, ids, total, self.sequence, at, window), len(ids))
            at += len(ids) // 4
        self.sequence += 1

    def pack(self, keep: int = 0) -> None:
        """Fill windows until at most ``keep`` pieces wait; the last window of all is cut at powers of two."""
        while self.size > keep:
            counts = {n: len(p) for n, p in self.waiting.items() if p}
            seed = max(counts)
            rest = counts | {seed: counts[seed] - 1}
            plan = closest_fill(rest, self.capacity - seed) + Counter([seed])
            slack = self.capacity - sum(n * c for n, c in plan.items())
            for _ in range(1 if slack else min(counts[n] // c for n, c in plan.items())):
                pieces = [self.waiting[n].pop() for n, c in plan.items() for _ in range(c)]
                self.size -= len(pieces)
                if slack and self.size:
                    pieces.append(self._cut(slack))
                    slack = 0
                if slack:
                    self._finish(pieces)
                else:
                    self._write(pieces, self.capacity)

    def _cut(self, length: int) -> tuple:
        """The head of the shortest waiting piece that is longer than ``length``; its tail goes on waiting."""
        doc_id, start, ids, total = self.waiting[min(n for n, p in self.waiting.items() if p and n > length)].pop()
        self.size -= 1
        self._wait((doc_id, start + length, ids[4 * length:], total))
        return doc_id, start, ids[:4 * length], total

    def _finish(self, pieces: list[tuple]) -> None:
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            window = room = 1 << (left.bit_length() - 1)
            part = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                part.append((doc_id, start, ids[:4 * room], total))
                if len(ids) > 4 * room:
                    pieces.append((doc_id, start + room, ids[4 * room:], total))
                room -= len(part[-1][2]) // 4
            self._write(part, window)
            left -= window


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """One row per piece of a document: its ids, and where they lie in which sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (with ``end_id``, which ends each document), ``sequence_id``, ``offset`` (in the
    sequence, without gaps), ``sequence_length``. Sequences have ``capacity`` ids; only the last ids of a partition
    form shorter ones, whose lengths are powers of two, so none needs padding.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed each on their own, a null
    ``doc_id`` stays null, other columns are not read, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    definition = shared_tokenizer(docs.sparkSession, tokenizer_file)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("sequence_length", pa.int64())])
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        own, out = encoder(definition), Output(schema, most_bytes=2 << 20)
        packer = Packer(out, capacity, TaskContext.get().partitionId() << 40)
        for doc_id, ids in encoded(batches, own):
            packer.add(doc_id, ids.tobytes() + end)
            if out.full():
                yield out.take()
        packer.pack()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")
