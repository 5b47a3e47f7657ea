"""Find passages of benchmark items in training documents.

An inverted index of the items is asked with every passage of every document. Scores are BM25, as a share of what the
item's own text would score. Items lie in blocks with the greatest weight of each word per block; blocks whose summed
weights stay below the threshold are skipped, and so are passages whose words could not reach it in any item. What
remains is scored in full. A hit counts if the passage also repeats the wording of both question and answer.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.encoding import Output, rows
from kedai.llm.removal import filter_texts
from kedai.session import materialize, ship_package

#: Items of one index. A larger benchmark is searched in as many turns as it needs.
INDEX_ITEMS = 20_000
_BLOCK = 8
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").lower().encode().translate(_WORDS).split()


def _ngrams(words: list, size: int = 3) -> set[tuple]:
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


class Statistics(NamedTuple):
    """What BM25 needs to know of all items: how many have words, their mean and greatest length, and how many have each
    of the words in question."""

    items: int
    mean: float
    longest: int
    having: dict[bytes, int]


class ItemIndex:
    """BM25 index of benchmark items ``(item_id, question, answer)``, all or some of those that ``known`` describes."""

    def __init__(self, items: list[tuple], known: Statistics, threshold: float, k1: float = 1.2, b: float = 0.75):
        texts = [(i, split_words(q), split_words(a)) for i, q, a in items]
        texts = [t for t in texts if t[1] or t[2]]
        self.items, self.threshold = [t[0] for t in texts], threshold
        self.words: dict[bytes, int] = {}
        sizes = [len(q) + len(a) for _, q, a in texts]
        self.length = max(32, known.longest)
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for n, (_, q, a) in enumerate(texts):
            for word, times in Counter(q + a).items():
                weight = times * (k1 + 1) / (times + k1 * (1 - b + b * sizes[n] / known.mean))
                postings[self.words.setdefault(word, len(self.words))].append((n, weight))
        rarity = [math.log(1 + (known.items - known.having[w] + 0.5) / (known.having[w] + 0.5)) for w in self.words]
        own = np.zeros(len(texts))
        for word, found in postings.items():
            for n, weight in found:
                own[n] += weight * rarity[word]
        self.postings, self.blocks = [], []
        for word in range(len(self.words)):
            at = np.array([n for n, _ in postings[word]])
            weight = np.array([w for _, w in postings[word]]) * rarity[word] / own[at]
            blocks = np.unique(at // _BLOCK)
            self.postings.append((at, weight))
            self.blocks.append((blocks, np.maximum.reduceat(weight, np.searchsorted(at // _BLOCK, blocks))))
        # The most frequent words weigh little. As long as they stay below half the threshold in every item, passages
        # are looked over without them, and the other words must make up the rest.
        self.rest, light, common = threshold, np.zeros(len(texts)), set()
        for word in sorted(range(len(self.words)), key=lambda w: -len(self.postings[w][0])):
            light[self.postings[word][0]] += self.postings[word][1]
            if light.max() >= threshold / 2:
                break
            common.add(word)
            self.rest = threshold - light.max()
        none = (np.zeros(0, np.int64), np.zeros(0))
        rare = [none if w in common else self.blocks[w] for w in range(len(self.words))] + [none]
        self.sizes = np.array([len(blocks) for blocks, _ in rare])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat_blocks, self.flat_most = (np.concatenate([r[i] for r in rare]) for i in (0, 1))
        self.question = [_ngrams([self.words[w] for w in q]) for _, q, _ in texts]
        self.answer = [_ngrams([self.words[w] for w in a]) for _, _, a in texts]

    def score(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All items that the passage reaches the threshold for, with their scores."""
        words = np.unique(words[words >= 0]).tolist()
        if not words:
            return []
        bounds = np.bincount(np.concatenate([self.blocks[w][0] for w in words]),
                             np.concatenate([self.blocks[w][1] for w in words]))
        if bounds.max() < self.threshold:
            return []
        at = np.concatenate([self.postings[w][0] for w in words])
        weight = np.concatenate([self.postings[w][1] for w in words])
        open_ = bounds[at // _BLOCK] >= self.threshold
        scores = np.bincount(at[open_], weight[open_])
        return [(int(n), float(scores[n])) for n in np.flatnonzero(scores >= self.threshold)]

    def passages(self, words: np.ndarray) -> list[int]:
        """The passages of a text in which some block of items may reach the threshold."""
        at = np.flatnonzero(self.sizes[words])
        part, known = at // self.length, words[at]
        later = part > 0
        pairs = np.unique(np.concatenate([part, part[later] - 1]) * len(self.sizes) + np.concatenate([known, known[later]]))
        part, known = np.divmod(pairs, len(self.sizes))
        sizes = self.sizes[known]
        entry = np.repeat(self.starts[known] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        blocks = len(self.items) // _BLOCK + 1
        bounds = np.bincount(np.repeat(part, sizes) * blocks + self.flat_blocks[entry], self.flat_most[entry])
        return np.unique(np.flatnonzero(bounds >= self.rest - 1e-9) // blocks).tolist()

    def search(self, text: str | None, overlap: float) -> list[tuple]:
        """Items in a text: item, score, shares of the question's and answer's word triples, first word, words."""
        own = split_words(text)
        words = np.fromiter(map(self.words.get, own, repeat(-1)), np.int64, len(own))
        if not len(words):
            return []
        # Passages are twice the longest item and start every such length, so each item lies in one as a whole.
        best: dict[int, tuple] = {}
        for n in self.passages(words):
            start = n * self.length
            passage = words[start:start + 2 * self.length]
            hits = self.score(passage)
            if hits:
                own = passage.tolist()
                by_size = {size: _ngrams(own, size) for size in (1, 2, 3)}
            for item, score in hits:
                shares = []
                for wanted in (self.question[item], self.answer[item]):
                    size = len(next(iter(wanted), (0, 0, 0)))
                    shares.append(len(wanted & by_size[size]) / len(wanted) if wanted else 1.0)
                if min(shares) >= overlap and (item not in best or best[item][1] < score):
                    best[item] = (self.items[item], score, *shares, start, len(own))
        return list(best.values())


def indexes(items: DataFrame, threshold: float, index_items: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, about ``index_items`` in each. Scores are those of one index of all items."""
    ship_package(items.sparkSession)
    parts = max(1, math.ceil(items.count() / index_items))
    own = items.select("item_id", "question", "answer", F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)).alias("part"))

    def list_words(batches):
        out = Output(pa.schema([("part", pa.int64()), ("size", pa.int64()), ("words", pa.list_(pa.binary()))]))
        for part, question, answer in rows(batches):
            words = split_words(question) + split_words(answer)
            if words:
                out.add((part, len(words), list(set(words))))
            if out.full():
                yield out.take()
        yield out.take()

    sizes = materialize(own.select("part", "question", "answer").mapInArrow(
        list_words, "part long, size long, words array<binary>"), "item-words")
    number, mean, longest = sizes.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    words = sizes.select("part", F.explode("words").alias("word"))
    having = materialize(words.groupBy("word").agg(F.count("*").alias("having"), F.collect_set("part").alias("parts")), "words-of-items")
    for part in range(parts):
        known = having.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "having").collect()
        yield ItemIndex([tuple(r)[:3] for r in own.where(F.col("part") == part).collect()],
                        Statistics(number, mean or 1.0, longest or 0, {bytes(w): n for w, n in known}), threshold)


def benchmark_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
                       index_items: int = INDEX_ITEMS) -> DataFrame:
    """The benchmark items (``item_id``, ``question``, ``answer``) that occur in each document's whole text.

    Returns ``doc_id``, ``item_id``, ``score`` (1 if the passage has all of the item's words), ``question_overlap``,
    ``answer_overlap``, ``first_word`` and ``words`` of the passage; one row per document and item.

    Null texts have no passages; items without words are never found, and one without a question or an answer is
    judged by the other alone. Repeated documents or items each give their rows, other columns are not read, and an
    empty table on either side gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64()), ("first_word", pa.int64()),
                        ("words", pa.int64())])

    def searched(own: ItemIndex) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(own)

        def search(batches):
            out = Output(schema)
            for doc_id, text in rows(batches):
                for hit in index.value.search(text, overlap):
                    out.add((doc_id, *hit))
                if out.full():
                    yield out.take()
            yield out.take()

        return docs.select("doc_id", "text").mapInArrow(
            search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, "
                    "first_word long, words long")

    return reduce(DataFrame.union, map(searched, indexes(items, threshold, index_items)))


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items whose text is in one piece, with its last third of words as the answer and the rest as the question."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.ceil(F.size(words) * 2 / 3).cast("int")
    return benchmark.select("item_id", F.array_join(F.slice(words, 1, cut), " ").alias("question"),
                            F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``docs`` without those that hold a benchmark item. Each row is judged on its own, also where rows repeat or share
    an id; null texts stay."""
    for own in indexes(question_and_answer(benchmark), threshold):
        index = docs.sparkSession.sparkContext.broadcast(own)
        docs = filter_texts(docs, lambda text, index=index: not index.value.search(text, overlap))
    return docs


def benchmark_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents, one row per document and item."""
    docs, items = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return benchmark_passages(docs, question_and_answer(items))
