"""Remove passages that already stand in an earlier document.

Every window of 13 consecutive words is an edge of a de Bruijn graph, from its first
twelve words to its last twelve.  Edges that occur in several documents are kept, each
with the smallest document that holds it.  Joined back to the texts, edges that follow
one another and come from the same source are compacted into one path, a span of the
document with the document it repeats.  All words under such spans are removed.

Edges are matched by two independent 64-bit hashes.  They are worked on in rounds, one
slice of the hash range at a time, which bounds the disk that shuffles take.

Null texts have no words.  Rows without an id are left as they are and are no source.
Rows that share an id are taken to be the same document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.words import gram_hashes, gram_owner, mix, word_blocks
from chainlake.session import materialise

WINDOW = 13
ROUNDS = 5


def _edges(texts: DataFrame, number: int, rounds: int) -> DataFrame:
    """``(edge, check, doc_id, place)``: the windows whose hash falls into a slice."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                edges = gram_hashes(block.hashes, WINDOW)
                at, owner = gram_owner(block.offsets, WINDOW)
                mine = edges[at] % np.uint64(rounds) == number
                at, owner = at[mine], owner[mine]
                check = gram_hashes(mix(block.hashes), WINDOW)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges[at].view(np.int64)), pa.array(check.view(np.int64)),
                     batch.column("doc_id").take(pa.array(owner + block.first)),
                     pa.array(at - block.offsets[owner], pa.int32())], ["edge", "check", "doc_id", "place"])

    return texts.mapInArrow(emit, "edge long, check long, doc_id long, place int")


def repeated_spans(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, first_word, last_word, source_id)``: spans that repeat an earlier document."""
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = []
    for number in range(rounds):
        edges = _edges(texts, number, rounds)
        shared = (edges.groupBy("edge", "check").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
                       .filter("source_id < last_id").drop("last_id"))
        # A key occurs once in the shared edges, so their partitions are even and fit a
        # hash table; the many windows need no sort then.
        repeats = edges.join(shared.hint("shuffle_hash"), ["edge", "check"]).filter("doc_id > source_id")
        found.append(materialise(repeats.select("doc_id", "place", "source_id"), "edges"))
    by_place = Window.partitionBy("doc_id").orderBy("place")
    follows = ((F.col("place") == F.lag("place").over(by_place) + 1)
               & (F.col("source_id") == F.lag("source_id").over(by_place)))
    return (reduce(DataFrame.unionByName, found).distinct()
            .withColumn("starts", F.when(follows, 0).otherwise(1))
            .withColumn("path", F.sum("starts").over(by_place))
            .groupBy("doc_id", "path").agg(F.min("place").alias("first_word"), (F.max("place") + WINDOW - 1).alias("last_word"),
                                           F.first("source_id").alias("source_id")).drop("path"))


def _cut(text: Column, spans: Column) -> Column:

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for value, spans_of in zip(texts.to_pylist(), found.to_pylist()):
            words = (value or "").encode().split()  # of bytes: at ASCII white space only
            total.append(len(words))
            if spans_of:
                stay = np.ones(len(words), dtype=bool)
                for span in spans_of:
                    stay[span["first_word"]:span["last_word"] + 1] = False
                words = [words[i] for i in np.flatnonzero(stay)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return cut(text, spans)


def without_repeated_passages(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: the words left of each text, one space apart."""
    spans = (repeated_spans(documents, rounds).groupBy(F.col("doc_id").alias("span_doc"))
             .agg(F.collect_list(F.struct("first_word", "last_word")).alias("spans")))
    return (documents.select("doc_id", "text").join(spans, F.col("doc_id").cast("long") == F.col("span_doc"), "left")
                     .select("doc_id", _cut(F.col("text"), F.col("spans")).alias("cut")).select("doc_id", "cut.*"))


def dedup_documents(spark, root: str) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` of every document of ``documents``."""
    left = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
