"""Choose training documents that resemble a target set, by importance resampling.

Two generative models of hashed words and word pairs are counted, one over good labelled documents and one over the
whole corpus. A document's weight is the ratio of its chances under the two. Adding Gumbel noise to the logarithm and
taking the largest values samples documents without replacement in proportion to their weights. How many are taken
follows from the labels: as many as lie above the weight that best tells good labelled documents from the others.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.counting import summed_counts
from kedai.llm.encoding import Output, rows
from kedai.llm.near_duplicates import WordHashes, word_hashes
from kedai.llm.ordering import running_totals
from kedai.session import materialize, ship_package

#: The first half counts words, the second one word pairs.
FEATURES = 1 << 18
#: Counts added to each word and word pair in both models, so that rare ones say little. Most pairs are rare.
SMOOTHING = np.repeat([1.0, 100.0], FEATURES // 2)
#: Labelled documents that the target model learns from at most, chosen by a hash of their ids.
MOST_TARGETS = 20_000
#: A text weighs as one of this many words would, so that long texts don't outweigh all others.
WORDS = 300

_HASHES = WordHashes(most=400_000)


def features(text: str | None) -> np.ndarray:
    """Hashed words and word pairs of the whole text."""
    own = word_hashes(text, _HASHES)
    pairs = (own[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ own[1:]
    own, pairs = (hashes >> np.uint64(64 - 17) for hashes in (own, pairs))
    return np.concatenate([own, pairs + np.uint64(FEATURES // 2)]).astype(np.int64)


def _feature_counts(docs: DataFrame) -> np.ndarray:
    def count(batches):
        total = np.zeros(FEATURES, np.int64)
        for (text,) in rows(batches):
            np.add.at(total, features(text), 1)
        return {"": total}

    return summed_counts(docs.select("text"), count, FEATURES).get("", np.zeros(FEATURES, np.int64))


def importance_weights(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; ``targets`` has the ids of good ones.

    Each document is weighed by models that were counted without it. Otherwise its own words would lift a target above
    documents just like it. At most 20,000 targets are used for learning. A text without words, or null, has no weight
    (null). Repeated rows are weighed each on their own, other columns are not read, and an empty table gives no rows.
    Without targets the weights tell nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = targets.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS)
    chosen = F.broadcast(materialize(chosen.withColumn("is_target", F.lit(True)), "targets"))
    target = _feature_counts(docs.join(chosen, "doc_id", "left_semi"))
    raw = _feature_counts(docs)
    model = spark.sparkContext.broadcast((target, raw, int(target.sum()), int(raw.sum())))

    def weigh(batches):
        out = Output(pa.schema([("doc_id", pa.int64()), ("log_weight", pa.float64())]))
        target, raw, target_size, raw_size = model.value
        for doc_id, text, is_target in rows(batches):
            own, times = np.unique(features(text), return_counts=True)
            size, weight = int(times.sum()), None
            if size:
                learned = 1 if is_target else 0
                share = (target_size - learned * size) / max(1, raw_size - size)
                ratio = (target[own] - learned * times + SMOOTHING[own]) / (share * (raw[own] - times) + SMOOTHING[own])
                weight = WORDS * float(times @ np.log(ratio)) / size
            out.add((doc_id, weight))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").join(chosen, "doc_id", "left").select("doc_id", "text", "is_target").mapInArrow(
        weigh, "doc_id long, log_weight double")


def separating_weight(weights: DataFrame, labels: DataFrame) -> float:
    """The log weight that best tells good documents from others: most good ones at or above it, most others below.

    ``labels`` has ``doc_id`` and ``good``. Without others it is below all weights.
    """
    step = 0.1  # few distinct steps reach the Spark driver, whatever the rows
    steps = (weights.where("log_weight is not null").join(labels.select("doc_id", "good"), "doc_id")
             .groupBy(F.floor(F.col("log_weight") / step).alias("step"))
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("other")).orderBy("step").collect())
    good, other = (max(1, sum(s[name] for s in steps)) for name in ("good", "other"))
    best, least, gain = 0.0, -np.inf, 0.0
    for s, following in zip(steps, [*steps[1:], steps[-1]] if steps else []):
        gain += s["other"] / other - s["good"] / good
        if gain > best + 1e-12:  # halfway to the next weight that occurs
            best, least = gain, max(s["step"] + 1, (s["step"] + 1 + following["step"]) / 2) * step
    return float(least)


def _sampled(weights: DataFrame, wanted: Column, seed: int) -> DataFrame:
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ranked = weights.withColumn("priority", F.col("log_weight") - F.log(-F.log(chance)))
    ranked = running_totals(ranked, [F.desc_nulls_last("priority"), F.asc("doc_id")], F.lit(1))
    return (ranked.join(F.broadcast(ranked.agg(wanted.alias("_wanted"))))
            .withColumn("selected", F.col("row_index") < F.col("_wanted")).drop("row_index", "total_before", "_wanted"))


def resample(weights: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Mark the sampled documents: ``share`` of the rows of ``weights``, by weight, without replacement.

    Adds ``priority`` (log weight plus Gumbel noise, fixed by ``seed`` and ``doc_id``) and ``selected``. Rows without
    a weight come last.
    """
    weights = materialize(weights, "importance")  # dealing rows by ranges reads them twice
    return _sampled(weights, F.ceil(F.count("*") * share), seed)


def resample_by_labels(weights: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Like ``resample``, for as many documents as weigh at least what separates good labelled ones from others.

    ``labels`` has ``doc_id`` and ``good``. Without bad examples all documents that have a weight are selected.
    """
    weights = materialize(weights, "importance")
    return _sampled(weights, F.count_if(F.col("log_weight") >= separating_weight(weights, labels)), seed)


def resampled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample all documents by their resemblance to those labelled as good and not toxic."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    labels = labels.select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return resample_by_labels(importance_weights(docs, labels.where("good")), labels)
