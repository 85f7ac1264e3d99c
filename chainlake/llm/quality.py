"""Quality score of texts: a generalised additive model with pairwise interactions.

Each text is described by simple statistics (:data:`FEATURES`), cut into bins.  The
model is an intercept, one lookup table per feature and one per chosen pair of
features.  The tables are learned by cyclic boosting: in every round each feature in
turn gets a shallow tree over its bins, fitted to the remaining error and added with
a small step; the pairs that explain most of what is then left get their own rounds.
A score is a sum of table entries, so a reader can see what each feature contributes.

Null and empty texts are described by zeros and scored like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.labelled import is_held_out, training_rows
from chainlake.llm.words import word_blocks

FEATURES = ("words", "mean_word_bytes", "upper", "digit", "punctuation", "symbol", "line_breaks", "bars",
            "non_ascii", "repeated_neighbour", "distinct_words", "longest_word", "one_letter_words",
            "words_ending_in_symbol", "commonest_word")


@dataclass(frozen=True)
class QualityConfig:
    """``train_rows`` bounds the labelled sample."""

    train_rows: int = 16_000
    bins: int = 48
    rounds: int = 150
    pair_rounds: int = 40
    pairs: int = 6
    step: float = 0.15
    min_leaf: int = 20
    threshold: float = 0.7


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)], axis=1)

    def margin(self, b: np.ndarray) -> np.ndarray:
        total = np.full(len(b), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def _members(*codes: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in "".join(codes)]] = True
    return table


_UPPER = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _members("0123456789")
_PUNCTUATION = _members(".,;:!?'\"()-")
_SYMBOL = _members("#$%&*+/<=>@[\\]^_`{}~!")
_HIGH = np.arange(256) >= 128


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; shares are of the text's bytes or words."""
    out = np.zeros((len(texts), len(FEATURES)))
    for block in word_blocks(texts):
        rows, size = slice(block.first, block.first + len(block)), np.maximum(np.diff(block.text_start), 1)

        def share(member: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(member)])
            return (total[block.text_start[1:]] - total[block.text_start[:-1]]) / size

        counts = np.diff(block.offsets)
        words, owner = np.maximum(counts, 1), np.repeat(np.arange(len(block)), counts)
        length = block.end - block.start

        def per_word(value: np.ndarray) -> np.ndarray:
            return np.bincount(owner, value, len(block)) / words

        again = np.zeros(len(owner), dtype=bool)
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (owner[1:] == owner[:-1])
        # Sorted by text, then by the upper bits of the word's hash.
        key = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (block.hashes >> np.uint64(20)))
        new = np.ones(len(owner), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        runs = np.diff(np.append(np.flatnonzero(new), len(owner)))
        commonest, longest = np.zeros(len(block)), np.zeros(len(block))
        np.maximum.at(commonest, owner[new], runs)
        np.maximum.at(longest, owner, length)
        last = block.data[block.end - 1] if len(owner) else block.data[:0]
        out[rows] = np.stack([
            counts, per_word(length), share(_UPPER[block.data]), share(_DIGIT[block.data]),
            share(_PUNCTUATION[block.data]), share(_SYMBOL[block.data]), share(block.data == 10),
            share(block.data == ord("|")), share(_HIGH[block.data]), per_word(again), per_word(new), longest,
            per_word(length == 1), per_word(_SYMBOL[last]), commonest / words], axis=1)
    return out


def _tree(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int, min_leaf: int) -> np.ndarray:
    """Leaf values of a shallow regression tree over ordered bins."""
    values = np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(gradient) < 2:
        return values
    g, h, n = np.cumsum(gradient), np.cumsum(weight), np.cumsum(count)
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    gain[(n[:-1] < min_leaf) | (n[-1] - n[:-1] < min_leaf)] = -1.0
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g[-1] ** 2 / (h[-1] + 1):
        return values
    return np.concatenate([_tree(gradient[part], weight[part], count[part], depth - 1, min_leaf)
                           for part in (slice(None, cut), slice(cut, None))])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: its gain and leaf values."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for t in (g, h):
        low, right, bottom = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1]
        parts.append((low, right - low, bottom - low, t[-1, -1] - right - bottom + low))
    gain = sum(a * a / (b + 1) for a, b in zip(*parts))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaves = [a[i, j] / (b[i, j] + 1) for a, b in zip(*parts)]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = leaves
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, config: QualityConfig = QualityConfig()) -> AdditiveModel:
    """Learn the tables by cyclic boosting of shallow trees, then those of the best pairs."""
    grid = np.linspace(0, 1, config.bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x[:, j], grid)) if len(x) else np.zeros(1) for j in range(x.shape[1])]
    rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    model = AdditiveModel(cuts, float(np.log(rate / (1 - rate))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(y):
        return model
    b = model.bins(x)
    margin = model.margin(b)
    counts = [np.bincount(b[:, j], minlength=len(t)) for j, t in enumerate(model.tables)]
    for _ in range(config.rounds):
        for j, table in enumerate(model.tables):
            p = _sigmoid(margin)
            tree = config.step * _tree(np.bincount(b[:, j], y - p, len(table)),
                                       np.bincount(b[:, j], p * (1 - p), len(table)), counts[j], 2, config.min_leaf)
            table += tree
            margin += tree[b[:, j]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell, p = b[:, i] * shape[1] + b[:, j], _sigmoid(margin)
        return _quadrants(np.bincount(cell, y - p, shape[0] * shape[1]).reshape(shape),
                          np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape))

    usable = [j for j, t in enumerate(model.tables) if len(t) > 1]
    ranked = sorted(combinations(usable, 2), key=lambda ij: -pair_tree(*ij)[0])[:config.pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in ranked}
    for _ in range(config.pair_rounds):
        for (i, j), table in model.pairs.items():
            tree = config.step * pair_tree(i, j)[1]
            table += tree
            margin += tree[b[:, i], b[:, j]]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig(),
                label: str = "quality") -> AdditiveModel:
    """Learn the model from a bounded sample; texts become statistics where they lie,
    and only those small rows reach the driver."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = text_statistics(batch.column("text")).T
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), *map(pa.array, columns)],
                                             ["place", "label", *FEATURES])

    schema = "place long, label int, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = (training_rows(documents, labels, label, config.train_rows).mapInArrow(describe, schema)
            .toPandas().sort_values(["place", *FEATURES]))
    return fit_additive(rows[list(FEATURES)].to_numpy(dtype=float), rows["label"].to_numpy(dtype=float), config)


def quality_score(spark: SparkSession, model: AdditiveModel) -> Callable[[str | Column], Column]:
    """A column function: text to the probability (0 to 1) that it is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array(_sigmoid(known.margin(known.bins(text_statistics(texts)))))

    return score


def score_documents(spark: SparkSession, root: str, config: QualityConfig = QualityConfig()) -> DataFrame:
    """Learn from ``labels`` and score every document of ``documents``.

    ``(doc_id, held_out, score, predicted)``, one row per input row.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    score = quality_score(spark, fit_quality(documents, labels, config))
    return (documents.select("doc_id", score("text").alias("score"))
                     .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                             (F.col("score") >= config.threshold).cast("int").alias("predicted")))
