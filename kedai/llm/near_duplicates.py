"""Join documents whose sets of word n-grams are similar, and group them by these links.

Documents with equal sets stand for each other from the start. The others order their n-grams from rare to frequent, by
counters of fixed size. Two similar documents must share at least k of their first ``n - required + k`` n-grams, for every
k, so only these prefixes are shuffled. Each document picks its k by the number of candidates it would bring: where
rare n-grams are lacking, the prefix grows and so does the number of n-grams that must match. Whole sets are made again
from the texts, for candidates only.

A large group of near copies would bring a pair for each two of them. So each n-gram first links its documents to
one hub; a second join then compares only documents whose components still differ, which loses no link between
components.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.components import connected_components
from kedai.llm.counting import summed_counts
from kedai.llm.encoding import Output, give_back_memory, rows
from kedai.llm.removal import MOST_SENT, join_rows, text_hash
from kedai.session import materialize, ship_package

#: The prefix may grow until this many of its n-grams have to match.
MOST_MATCHES = 4


class WordHashes(dict):
    """64-bit hashes of words given as bytes; up to ``most`` known words are looked up."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the text's words: A-Z in lower case, cut at ASCII white space."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def ngram_hashes(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Hashes of the text's word n-grams in their order; a shorter text is one n-gram, one without words has none."""
    own = word_hashes(text, known)
    if not len(own):
        return own
    size = min(words, len(own))
    total = np.full(len(own) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ own[i:len(own) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def shingles(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """The text's set of word n-grams: sorted distinct hashes."""
    return np.unique(ngram_hashes(text, words, known))


def _required(n: Column, percent: int) -> Column:
    return F.floor((n * percent + 99) / 100)


def _similar(common: Column, one: Column, other: Column, percent: int) -> Column:
    return common * (100 + percent) >= (one + other) * percent


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, slots: int = 1 << 20) -> DataFrame:
    """For every document, the size of its set of word n-grams and its group of similar documents.

    Two documents are linked when ``100 * common n-grams >= percent * n-grams of either``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    A text without words, or null, has no n-grams and is linked with nothing. Repeated rows are equal sets and share a
    group; different texts under one ``doc_id`` are compared each on their own. A row with a null ``doc_id`` gets the group
    of its equal texts, or null. ``text_hash`` tells texts under one id apart, and ``component`` groups of which the
    smallest id is the same (null for texts that share too few n-grams with any other). Other columns are not read, and an empty table gives no rows.
    ``slots``, a power of two, is the number of counters that order n-grams by frequency; n-grams share them. With too
    few for the corpus more candidates are compared, with the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    mask = np.uint64(slots - 1)

    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            known = WordHashes()  # for a batch only, so that waiting workers hold no memory
            for text, in rows([batch]):
                total[(ngram_hashes(text, words, known) & mask).astype(np.int64)] += 1  # once a text
        give_back_memory()
        return {"": total}

    counted = summed_counts(docs.select("text"), count, slots).get("", np.zeros(slots, np.int64))
    frequency = spark.sparkContext.broadcast(np.minimum(counted, (1 << 32) - 1).astype(np.uint32))

    def profile(batches):
        import xxhash

        out = Output(pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int64()), ("set_id", pa.binary()),
                                ("grams", pa.list_(pa.int64()))]))
        known = WordHashes()
        for doc_id, hashed, text in rows(batches):
            own = shingles(text, words, known)
            times = frequency.value[(own & mask).astype(np.int64)]
            # With too many n-grams that no other text has, a document has no partner.
            if len(own) and 100 * np.count_nonzero(times > 1) >= percent * len(own):
                # A stable sort leaves n-grams of one frequency in the order of their hashes, the same for every text.
                order = np.argsort(times, kind="stable")
                first = own[order[:len(own) - (len(own) * percent + 99) // 100 + MOST_MATCHES]]
                out.add((doc_id, hashed, len(own), xxhash.xxh3_128_digest(own.tobytes()), first.view(np.int64)), 8 * len(first))
            else:
                out.add((doc_id, hashed, len(own), None, None))
            if out.full():
                yield out.take()
        yield out.take()

    profiles = materialize(texts.mapInArrow(
        profile, "doc_id long, text_hash long, n long, set_id binary, grams array<long>"), "ngram-profiles")
    # A set goes by its smallest doc_id; of several sets under one id only the first can, the others take a hash.
    first = F.row_number().over(Window.partitionBy("least.doc_id").orderBy("set_id")) == 1
    sets = materialize(profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("least")).select(
        "set_id", F.col("least.doc_id").alias("least_id"), F.col("least.text_hash").alias("text_hash"),
        F.when(F.col("least").isNotNull(), F.when(first, F.col("least.doc_id")).otherwise(F.xxhash64("set_id"))).alias("doc")),
        "ngram-sets")

    def whole_sets(batches):
        out = Output(pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("grams", pa.list_(pa.int64()))]))
        known = WordHashes()
        for doc_id, hashed, text in rows(batches):
            own = shingles(text, words, known)
            out.add((doc_id, hashed, own.view(np.int64)), 8 * len(own))
            if out.full():
                yield out.take()
        yield out.take()

    def whole(chosen: DataFrame) -> DataFrame:
        """The n-grams of chosen documents; each text is read where it lies and only its n-grams move."""
        keys = chosen.select("doc").distinct().join(sets.select("doc", F.col("least_id").alias("doc_id"), "text_hash"), "doc")
        keys = materialize(keys, "compared-documents")
        made = join_rows(texts, keys, "left_semi").mapInArrow(whole_sets, "doc_id long, text_hash long, grams array<long>")
        return made.join(F.broadcast(keys) if keys.count() <= MOST_SENT else keys, ["doc_id", "text_hash"]).select("doc", "grams")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose n-grams are similar enough, compared in full."""
        one = whole(pairs.select(F.col("a").alias("doc"))).toDF("a", "grams_a")
        other = whole(pairs.select(F.col("b").alias("doc"))).toDF("b", "grams_b").groupBy("b").agg(F.first("grams_b").alias("grams_b"))
        if pairs.count() <= MOST_SENT:
            pairs = F.broadcast(pairs)
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        return materialize(one.join(pairs, "a").join(other, "b").where(
            _similar(common, F.size("grams_a"), F.size("grams_b"), percent)).select("a", "b"), "similar-pairs")

    links = _links(_prefixes(profiles, sets, percent), linked, percent)
    labels = sets.join(connected_components(links).select(F.col("node").alias("doc"), "component"), "doc")
    least = labels.groupBy("component").agg(F.min("least_id").alias("component_id"))
    grouped = labels.join(least, "component").select("set_id", "component_id", "component")
    groups = materialize(sets.join(grouped, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "least_id").alias("component_id"),
        F.coalesce("component", "doc").alias("component")), "ngram-groups")
    shared = profiles.where("set_id is not null").drop("grams").join(groups, "set_id")
    alone = profiles.where("set_id is null").withColumns({"component_id": F.col("doc_id"), "component": F.lit(None).cast("long")})
    result = ["doc_id", F.col("n").alias("n_shingles"), "component_id", "text_hash", "component"]
    return shared.select(result).unionByName(alone.select(result))


def _prefixes(profiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A row per n-gram that a different set's prefix has too: ``place`` in the whole order, ``level`` (the smallest number
    of matches whose prefix has it), ``matches``, the number that the document asks for, ``before``, how many such n-grams
    precede it in the document, and ``own``, the share of the document's first n-grams that no other prefix has."""
    grams = (profiles.where("set_id is not null").groupBy("set_id").agg(F.first("n").alias("n"), F.first("grams").alias("grams"))
             .join(sets.where("doc is not null").select("set_id", "doc"), "set_id")
             .select("doc", "n", F.posexplode("grams").alias("place", "gram")))
    shared = (grams.withColumn("times", F.count("*").over(Window.partitionBy("gram"))).where("times > 1")
              .withColumn("before", F.row_number().over(Window.partitionBy("doc").orderBy("place")) - 1))
    spare, of_doc = F.col("n") - _required(F.col("n"), percent), Window.partitionBy("doc")
    # A candidate is met at least k times, so the frequencies' sum over k bounds the candidates.
    cost = [F.sum(F.when(F.col("place") < spare + k, F.col("times")).otherwise(0)).over(of_doc) / k for k in range(1, MOST_MATCHES + 1)]
    cheapest = F.array_position(F.array(*cost), F.least(*cost))
    return materialize(shared.select(
        "gram", "doc", "n", "place", "before", F.greatest(F.lit(1), F.col("place") - spare + 1).alias("level"),
        F.least(cheapest, _required(F.col("n"), percent)).alias("matches"),
        (1 - F.count("*").over(of_doc) / F.least("n", spare + MOST_MATCHES)).alias("own")).where("level <= matches"), "ngram-prefixes")


def _may_match(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` of one n-gram can be among the first common ones of two similar documents."""
    matches = F.least("x.matches", "y.matches")
    # Of similar documents, the first common n-grams, as many as must match, have fewer common ones before them, so
    # what can still follow is enough; a pair whose common n-grams come too late for that is no candidate. Nor can more
    # be common before than either prefix shares at all, which tells apart the many distant copies of one text.
    met = F.least(matches, F.col("x.before") + 1, F.col("y.before") + 1)
    possible = F.least(met + F.least(F.col("x.n") - F.col("x.place") - 1, F.col("y.n") - F.col("y.place") - 1), "x.n", "y.n")
    return (F.greatest("x.level", "y.level") <= matches) & _similar(possible, F.col("x.n"), F.col("y.n"), percent)


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that share as many n-grams as similar documents must; ``met`` has the structs ``x`` and ``y``, rows of
    two documents' prefixes with the same n-gram."""
    return materialize(
        met.where(_may_match(percent)).groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
        .agg(F.count("*").alias("common"), F.first(F.least("x.matches", "y.matches")).alias("matches"))
        .where("common >= matches").select("a", "b"), "candidates")


def _links(prefixes: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    # The document with the fewest n-grams of its own is likely the one that the others were copied from.
    row = F.struct("own", "doc", "n", "place", "before", "level", "matches")
    links = linked(_candidates(prefixes.select(row.alias("x"), F.min(row).over(Window.partitionBy("gram")).alias("y"))
                               .where("x.doc <> y.doc"), percent))

    labels = connected_components(links).select(F.col("node").alias("doc"), "component")
    labelled = materialize(prefixes.join(labels, "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")), "labelled-prefixes")
    mixed = materialize(labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low < high").select("gram"), "mixed-ngrams")
    left = labelled.join(mixed, "gram", "left_semi")
    return links.union(linked(_candidates(left.alias("x").join(left.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (
        F.col("x.doc") < F.col("y.doc")) & (F.col("x.component") != F.col("y.component"))), percent)))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest id.

    Rows are told apart by id and text: of different texts under that id one stays, if they are near copies too. Rows that
    repeat both share their fate, and rows with a null id stay.
    """
    groups = similar_documents(docs)
    others = groups.where("component_id < doc_id").select("doc_id", "text_hash")
    first = F.min("text_hash").over(Window.partitionBy("doc_id", "component"))
    same_id = groups.where("component_id = doc_id and component is not null").select(
        "doc_id", "text_hash", first.alias("first")).where("text_hash > first").select("doc_id", "text_hash")
    return join_rows(docs, materialize(others.union(same_id), "near-copies"), "left_anti")


def near_copies_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by links of at least 90 % common three-word n-grams."""
    return similar_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), words=3, percent=90)
