"""Clean a corpus for training: score, deduplicate, decontaminate and tokenise it.

Each stage takes the documents that the one before kept, written as Parquet and read
again, so a run that is interrupted loses at most the stage it was in.  All stages but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainlake.llm import contamination, lines, similar, tokens, toxicity
from chainlake.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from
    the labelled documents among the input."""
    config = toxicity.ToxicityConfig()
    weights = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), config)
    return docs.filter(toxicity.toxicity_score(spark, weights)("text") < config.threshold)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that repeat an earlier line; those of which
    nothing is left are copies and go."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_benchmark(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, their number, and digests of ids and decoding."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    return tokens.token_digests(spark, docs, rank_file, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
