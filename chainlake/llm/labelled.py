"""Labelled training rows: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_rows(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(place, text, label)`` of at most ``rows`` labelled documents.

    The sample is a fixed pseudo-random one: documents in the order of a hash of
    their id.  Held-out documents and null labels are left out; of several labels
    of one document the greatest counts.  The chosen ids are at most ``rows``, so
    they are broadcast and the texts are not shuffled to find them.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
                    .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
                    .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "text", "label")
