"""Toxicity score of texts: logistic regression over hashed word n-grams.

Features are the words of a text (case and ASCII punctuation ignored), their stems
(first bytes, so that inflected forms agree), pairs of neighbouring words and
skip-grams (two words with one between), hashed into a fixed number of places; a
feature counts once per text.  The weights are learned by
FTRL-proximal: every coordinate has its own learning rate, and the L1 term keeps
weights at exactly zero until the evidence exceeds it.  What is left is a table of
bounded size that is broadcast for scoring, which is a column expression and needs
no shuffle.

Null and empty texts get the score of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.labelled import is_held_out, training_rows
from chainlake.llm.words import PLAIN, distinct, mix, word_blocks


# Lengths in bytes of the stems.
STEMS = (4, 5)


@dataclass(frozen=True)
class ToxicityConfig:
    """``train_rows`` bounds the labelled sample, ``2 ** bits`` the weight table."""

    bits: int = 20
    train_rows: int = 12_000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    threshold: float = 0.3


def text_features(texts: pa.Array, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: the first text, and the text and place of each feature."""
    for block in word_blocks(pc.utf8_lower(texts), PLAIN):
        words, owner = block.hashes, np.repeat(np.arange(len(block)), np.diff(block.offsets))
        places = [words, *(mix(block.stems(size) + np.uint64(size << 56)) for size in STEMS)]
        owners = [owner] * len(places)
        for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
            same = owner[gap:] == owner[:-gap]
            places.append(mix(words[:-gap] * np.uint64(salt) + words[gap:])[same])
            owners.append(owner[gap:][same])
        yield (block.first, np.concatenate(owners),
               (np.concatenate(places) >> np.uint64(64 - bits)).astype(np.int64))


def ftrl_weights(rows: list[tuple[np.ndarray, int]], config: ToxicityConfig) -> np.ndarray:
    """Weights after ``epochs`` passes; the last one is the intercept."""
    # Per coordinate the adjusted gradient sum z and the squared gradient sum n,
    # side by side in memory; the weight follows from both.
    state = np.zeros(((1 << config.bits) + 1, 2))

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        beyond = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0.0)
        return -beyond / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)

    for _ in range(config.epochs):
        for places, label in rows:
            z, n = state[places].T
            w = weight(z, n)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            after = n + gradient * gradient
            state[places, 0] = z + gradient - (np.sqrt(after) - np.sqrt(n)) / config.alpha * w
            state[places, 1] = after
    return weight(*state.T)


def fit_toxicity(documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig(),
                 label: str = "toxic") -> np.ndarray:
    """Learn the weight table from the bounded sample, in one task."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            given = batch.column("label").to_pylist()
            for first, owner, places in text_features(batch.column("text"), config.bits):
                key = distinct((owner << config.bits) + places)
                cuts = np.searchsorted(key >> config.bits, np.arange(1, len(given) - first + 1))
                start = 0
                for i in range(int(owner.max(initial=-1)) + 1):
                    own = (key[start:cuts[i]] & ((1 << config.bits) - 1)).astype(np.int32)
                    rows.append((np.append(own, np.int32(1 << config.bits)), given[first + i]))
                    start = cuts[i]
        w = ftrl_weights(rows, config)
        place = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(w[place])], ["place", "weight"])

    sample = training_rows(documents, labels, label, config.train_rows)
    learned = (sample.repartition(1).sortWithinPartitions("place").select("text", "label")
                     .mapInArrow(fit, "place long, weight double").toPandas())
    weights = np.zeros((1 << config.bits) + 1)
    weights[learned["place"].to_numpy(dtype=np.int64)] = learned["weight"]
    return weights


def toxicity_score(spark: SparkSession, weights: np.ndarray) -> Callable[[str | Column], Column]:
    """A column function: text to the probability (0 to 1) that it is toxic."""
    bits = int(np.log2(len(weights) - 1))
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        total = np.full(len(texts), w[-1])
        for first, owner, places in text_features(texts, bits):
            known = w[places] != 0
            key = distinct((owner[known] << bits) + places[known])
            np.add.at(total, first + (key >> bits), w[key & ((1 << bits) - 1)])
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(total, -35, 35))))

    return score


def score_documents(spark: SparkSession, root: str, config: ToxicityConfig = ToxicityConfig()) -> DataFrame:
    """Learn from ``labels`` and score every document of ``documents``.

    ``(doc_id, held_out, score, predicted)``, one row per input row.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    score = toxicity_score(spark, fit_toxicity(documents, labels, config))
    return (documents.select("doc_id", score("text").alias("score"))
                     .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                             (F.col("score") >= config.threshold).cast("int").alias("predicted")))
