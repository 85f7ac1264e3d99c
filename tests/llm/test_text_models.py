"""Toxicity and quality models on made-up texts: held-out accuracy and odd rows."""

import random
import zlib

import numpy as np
import pytest

from chainlake.llm import quality, toxicity
from chainlake.llm.labelled import is_held_out


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented word salad; "grobnak" stands for an insult, runs of "#" for junk."""
    rng, words = random.Random(1), [f"word{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 60))
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            text[rng.randrange(len(text))] = "Grobnak!"
        if not good:
            text = [w + "###" for w in text]
        texts.append((i, " ".join(text), "extra"))
        labels.append((i, int(good), int(toxic)))
    texts += [(1000, None, None), (1001, "", None), (1002, "x " * 200_000, None)]
    labels += [(0, None, None), (5000, 1, 1)]
    return (spark.createDataFrame(texts, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_held_out_accuracy(spark, corpus, kind):
    documents, labels = corpus
    if kind == "toxic":
        column, limit = toxicity.toxicity_score(spark, toxicity.fit_toxicity(documents, labels)), 0.3
    else:
        column, limit = quality.quality_score(spark, quality.fit_quality(documents, labels)), 0.7
    got = {r[0]: r[1] for r in documents.select("doc_id", column("text")).collect()}
    assert len(got) == 603 and all(0 <= s <= 1 for s in got.values())
    assert got[1000] == got[1001]
    truth = {r["doc_id"]: r[kind] for r in labels.filter("doc_id < 1000").collect() if r[kind] is not None}
    held_out = [i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(got[i] >= limit) == bool(truth[i]) for i in held_out]) > 0.95


def test_held_out_rule(spark):
    rows = spark.range(50)
    got = {r[0]: r[1] for r in rows.select("id", is_held_out(rows["id"])).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(50)}


def test_no_labels(spark, corpus):
    documents, labels = corpus
    none = labels.limit(0)
    weights = toxicity.fit_toxicity(documents, none)
    assert not weights.any()
    assert quality.fit_quality(documents, none).intercept == 0
