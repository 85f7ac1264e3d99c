"""Deal documents to shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone.  When a shard
is appended, a document either stays or moves to the new shard, and only the needed
fraction moves; no table of the assignment is kept.  Null ids are one key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.session import materialise

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each 64-bit key.

    A key jumps to ever greater shard numbers, drawn by a linear congruential
    generator that it seeds, and stays at the last one below ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), dtype=np.int64)
    active, here = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64)
    while len(active):
        shard[active] = here
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        there = ((here + 1) * (float(1 << 31) / draw)).astype(np.int64)
        on = there < shards
        active, state, here = active[on], state[on], there[on]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type."""

    @F.arrow_udf("int")
    def jump(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(zero_copy_only=False).astype(np.int64), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` per document.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` its place in the shard
    (from 0, without gaps) and ``grown_shard`` where it goes when one shard is added.
    Places are counted per written part of the table and then offset by the parts
    before it, so no task sees a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    dealt = materialise(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "shards")
    before = (dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("before", F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows"))
                   .drop("rows"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return (dealt.withColumn("place", place).join(before, ["shard", "part"])
                 .select("doc_id", "size", "text_crc32", "law", "shard",
                         (F.col("before") + F.col("place")).alias("slot"), "grown_shard"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents, all columns, into one folder ``shard=N`` per shard."""
    column = "shard"
    while column in documents.columns:
        column = f"{column}_"
    documents.withColumn(column, shard_of(F.col("doc_id"), shards)).write.partitionBy(column).parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document of ``documents``."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
