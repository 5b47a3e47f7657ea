"""Estimate which languages a document mixes, and in what proportions.

Each language has a distribution over hashed three-byte sequences, counted over its labelled documents. A document is
taken as drawn from a mixture of these; expectation-maximisation finds the proportions. Languages enter the mixture
one by one, the most likely first, as long as each raises the likelihood by more than its penalty.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.counting import summed_counts
from kedai.llm.encoding import Output, rows, stretches
from kedai.llm.removal import filter_texts
from kedai.session import ship_package

UNKNOWN = "und"
BUCKETS = 1 << 15
#: A further language must raise the mean log likelihood of a document's n-grams by this much.
PENALTY = 0.02

_LETTER = regex.compile(r"\p{L}")
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text; ASCII other than letters counts as space."""
    total = np.zeros(BUCKETS, np.int64)
    for part in stretches(text):
        b = np.frombuffer(b" " + part.lower().encode().translate(_PLAIN) + b" ", np.uint8).astype(np.uint32)
        grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(17)
        total += np.bincount(grams, minlength=BUCKETS)
    total[int(np.uint32((32 << 16 | 32 << 8 | 32) * 0x9E3779B1 & 0xFFFFFFFF) >> 17)] = 0  # runs of space
    return total


def mixture(counts: np.ndarray, chances: np.ndarray, steps: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the languages (columns of ``chances``) and the mean log likelihood of an n-gram under them."""
    share = np.full(chances.shape[1], 1 / chances.shape[1])
    weight = counts / counts.sum()
    for _ in range(steps if len(share) > 1 else 0):
        share = share * (weight / (chances @ share) @ chances)
    return share, float(weight @ np.log(chances @ share))


class LanguageModel:
    """Languages and, for each hashed n-gram, its chance in every one of them."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.1
        self.chances = (smooth / smooth.sum(axis=1, keepdims=True)).T.copy()

    def predict(self, text: str | None) -> tuple[str, float, list[str], list[float], float]:
        """The main language and its share, all languages and their shares, and the mean log likelihood."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, [], [], 0.0
        counts = ngram_counts(text)
        seen = np.flatnonzero(counts)
        counts, chances = counts[seen].astype(float), self.chances[seen]
        fits = counts @ np.log(chances) / counts.sum()
        chosen = [int(np.argmax(fits))]
        share, fit = np.ones(1), float(fits[chosen[0]])
        while len(chosen) < len(self.languages):
            # The next language is the one that explains best what the mixture explains worst.
            gain = (counts / (chances[:, chosen] @ share)) @ chances
            gain[chosen] = 0
            more = [*chosen, int(np.argmax(gain))]
            new_share, new_fit = mixture(counts, chances[:, more])
            if new_fit - fit < PENALTY + np.log(counts.sum()) / (2 * counts.sum()):
                break
            chosen, share, fit = more, new_share, new_fit
        order = np.argsort(-share, kind="stable")
        names = [self.languages[chosen[i]] for i in order]
        return names[0], float(min(1.0, share[order[0]])), names, share[order].tolist(), fit


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every document with text and ``lang``; one vector per language reaches the Spark driver."""
    ship_package(docs.sparkSession)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for lang, text in rows(batches):
            totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        return totals

    found = summed_counts(docs.where("lang is not null and text is not null").select("lang", "text"), count, BUCKETS)
    names = sorted(found)
    return LanguageModel(names, np.array([found[name] for name in names]).reshape(len(names), BUCKETS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the main language), ``score`` (its share), ``languages``, ``shares`` and ``fit`` (mean
    log likelihood of the n-grams) of every whole text.

    A null text, one without letters, and any text under a model without languages is ``und`` with score 0. Repeated
    rows are judged each on their own, other columns are not read, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64())), ("fit", pa.float64())])

    def predict(batches):
        out = Output(schema)
        for doc_id, text in rows(batches):
            out.add((doc_id, *shared.value.predict(text)))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>, fit double")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that no language explains: null texts, those without letters, and those whose n-grams are
    less likely under the best mixture than under equal chances. Each row is judged on its own, also where rows repeat or
    share an id; without any labelled document all rows stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def explained(text: str | None) -> bool:
        main, *_, fit = shared.value.predict(text)
        return main != UNKNOWN and fit >= -float(np.log(BUCKETS))

    return filter_texts(docs, explained)


def languages_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by a checksum of their ids, is held out from
    learning."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                  "languages", "shares")
