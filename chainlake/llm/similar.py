"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word 5-grams.

Texts with the same words in the same order are one class.  Each class has a short
signature: for each of several hash orders the first of its 5-grams, so every entry is
a randomly sampled token of the set.  The join splits the classes recursively by such
sampled tokens: sets that share the token stay together, buckets that are still large
are split again by another one, up to a fixed depth, and what is left is compared
directly.  Two similar sets part ways in a run with a probability that follows from the
depth, so runs are repeated until the target recall is reached.

Inside a bucket signatures decide who may be similar, and each set is compared only up to
the first close ones, which keeps large groups of near copies linear.  A bucket tells of
each set one other that it hangs together with.  The groups so tied are then compared
exactly, in blocks of bounded size, on their full 5-gram sets.

A text of one to four words is its own single gram.  Null texts and texts without words
link with nothing.  Rows that share an id are taken to be the same document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.words import gram_hashes, gram_owner, mix, word_blocks
from chainlake.operators.graph import component_labels, lowest_reachable
from chainlake.session import materialise

GRAM = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.9999
TOKENS = 32  # sampled tokens per set
BUCKET = 500  # larger buckets are split again
LEVELS = 3  # most tokens that a bucket is split by in a run; near copies hardly part, and each more costs runs
BLOCK = 256  # sets compared with as many others at a time
# Shares of equal signature entries: from MAY_LINK on two sets are tied, and a set looks
# for no further ones after one from CLOSE on.  Whoever is similar to it is then at most
# 1 - CLOSE + 1 - SIMILARITY away from that one, and so tied to it too.
MAY_LINK = 0.35
CLOSE = 0.75


def runs_for(recall: float, similarity: float, levels: int) -> int:
    """Runs after which a pair of the given similarity was together with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** levels))


def text_grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: the first text, how many, and the text and hash of each 5-gram in order."""
    for block in word_blocks(texts):
        at, owner = gram_owner(block.offsets, GRAM)
        grams = gram_hashes(block.hashes, GRAM)[at]
        counts = np.diff(block.offsets)
        short = np.flatnonzero((counts > 0) & (counts < GRAM))
        if len(short):
            whole = [gram_hashes(block.hashes[block.offsets[i]:block.offsets[i + 1]], int(counts[i]))[0] for i in short]
            owner, grams = np.concatenate([owner, short]), np.concatenate([grams, np.array(whole, dtype=np.uint64)])
            order = np.argsort(owner, kind="stable")
            owner, grams = owner[order], grams[order]
        yield block.first, len(block), owner, grams


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, _, owner, grams in text_grams(batch.column("text")):
            if not len(owner):
                continue
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
            key = np.add.reduceat(mix(grams + place.astype(np.uint64) * factors[0]), starts)
            tokens = np.stack([np.minimum.reduceat((grams * f) >> np.uint64(32), starts) for f in factors], axis=1)
            signature = pa.FixedSizeListArray.from_arrays(pa.array(tokens.astype(np.uint32).view(np.int32).ravel()), TOKENS)
            sketch = pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[starts] + first)), pa.array(key.view(np.int64)),
                 signature.cast(pa.list_(pa.int32())), sketch], ["doc_id", "key", "signature", "sketch"])


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted batches cut so that equal values of ``column`` stay together."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        values = table[column].to_numpy()
        cut = int(np.searchsorted(values, values[-1])) if len(values) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One edge from each set of a bucket to the first set that it is tied to, directly or
    over others.  Two sets are tied if they may be similar; a set is compared with those
    before it up to the first close one."""
    for table in _groups(batches, "path"):
        path = table["path"].to_numpy()
        tokens = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, TOKENS)
        start = np.searchsorted(path, path)
        active, rank, left, right = np.flatnonzero(np.arange(len(path)) > start), 0, [], []
        while len(active):
            other = start[active] + rank
            equal = (tokens[active] == tokens[other]).sum(axis=1)
            tied = equal >= MAY_LINK * TOKENS
            left.append(active[tied])
            right.append(other[tied])
            rank += 1
            active = active[equal < CLOSE * TOKENS]
            active = active[start[active] + rank < active]
        if left:
            first = lowest_reachable(np.concatenate(left), np.concatenate(right), len(path))
            tied = np.flatnonzero(first != np.arange(len(path)))
            yield from pa.table({"src": table["doc_id"].take(pa.array(tied)), "dst": table["doc_id"].take(pa.array(first[tied]))}).to_batches()


def candidate_edges(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``(src, dst)``: ties between classes, from repeated runs of recursive splitting.

    Later splits go by the last byte of another token, so rows carry no more than that.
    """
    runs = runs_for(recall, similarity, LEVELS)
    pick = F.pmod(F.col("run") * 7, F.lit(TOKENS))
    nodes = materialise(
        classes.select("doc_id", "signature", "sketch", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
               .select("doc_id", "sketch", F.xxhash64("run", pick, F.get("signature", pick)).alias("path")), "nodes")
    for level in range(1, LEVELS):
        large = materialise(nodes.groupBy(F.col("path").alias("large")).count().filter(F.col("count") > BUCKET).select("large"), "large")
        other = F.pmod(F.xxhash64("path", F.lit(level)), F.lit(TOKENS)).cast("int") + 1
        again = F.xxhash64("path", other, F.substring("sketch", other, F.lit(1)))
        nodes = (nodes.join(large, F.col("path") == F.col("large"), "left")
                      .select("doc_id", "sketch", F.when(F.col("large").isNotNull(), again).otherwise(F.col("path")).alias("path")))
    return (nodes.repartition("path").sortWithinPartitions("path", "doc_id")
                 .mapInArrow(_tie, "src long, dst long").distinct())


def _compare(similarity: float):
    """Exact comparison of a block of sets with another, or within itself."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("doc_id", "copies", "block"))
        owners, grams = [], []
        for first, _, owner, values in text_grams(table["text"]):
            owners.append(owner + first)
            grams.append(values)
        owner, gram = np.concatenate(owners), np.concatenate(grams)
        order = np.lexsort((owner, gram))
        owner, gram = owner[order], gram[order]
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
        owner, gram = owner[new], gram[new]
        size = np.bincount(owner, minlength=len(ids)).astype(np.float64)
        column = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]])) if len(gram) else owner
        shared = np.bincount(column)[column] > 1  # a gram of one set only is in no intersection
        owner, column = owner[shared], column[shared]
        column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
        common = np.zeros((len(ids), len(ids)))
        for low in range(0, int(column.max(initial=-1)) + 1, 4096):
            part = slice(*np.searchsorted(column, [low, low + 4096]))
            has = np.zeros((len(ids), 4096), dtype=np.float32)
            has[owner[part], column[part] - low] = 1
            common += has @ has.T
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9
        linked &= (size > 0)[:, None] & ~np.eye(len(ids), dtype=bool)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= block[:, None] != block[None, :]
        links, label = linked @ copies, ids.copy()
        while True:  # the smallest id that is reachable inside this block
            lower = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        return pa.table({"doc_id": ids, "links": links.astype(np.int64), "label": label})

    return compare


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """``(doc_id, class_id, n_links)`` per document.

    ``n_links`` counts the other documents whose similarity reaches the threshold,
    copies included; ``class_id`` is the smallest id reachable over such links.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = materialise(texts.mapInArrow(_sign, "doc_id long, key long, signature array<int>, sketch binary"), "signed")
    classes = materialise(signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                                                    F.first("signature").alias("signature"), F.first("sketch").alias("sketch")), "classes")
    ties = materialise(candidate_edges(classes, similarity, recall), "ties")
    groups = component_labels(ties).join(classes.select(F.col("doc_id").alias("vertex"), "copies"), "vertex")
    groups = materialise(groups, "groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component")
                     .withColumn("block", F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select(F.col("vertex").alias("doc_id"), "copies", "component", "block",
                             F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    compared = materialise(
        members.hint("merge").join(texts.dropDuplicates(["doc_id"]) if _has_repeats(signed) else texts, "doc_id")
               .groupBy("component", "low", "high")
               .applyInArrow(_compare(similarity), "doc_id long, links long, label long"), "compared")
    labels = component_labels(compared.select(F.col("doc_id").alias("src"), F.col("label").alias("dst")))
    found = (classes.select("key", "doc_id", "copies")
                    .join(compared.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
                    .join(labels.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
                    .select("key", F.coalesce("component", "doc_id").alias("class_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    linked = signed.select("doc_id", "key").join(found, "key").select("doc_id", "class_id", "n_links")
    alone = texts.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti")
    return linked.unionByName(alone.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def _has_repeats(signed: DataFrame) -> bool:
    return not signed.groupBy("doc_id").count().filter("count > 1").isEmpty()


def one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that are the first of their class, all columns as they were;
    rows without an id stay."""
    later = similar_documents(documents, similarity).filter("doc_id <> class_id").select(F.col("doc_id").alias("later_id"))
    return documents.alias("d").join(later.alias("l"), F.col("d.doc_id").cast("long") == F.col("l.later_id"), "left_anti")


def classify_documents(spark, root: str) -> DataFrame:
    """The near-duplicate class and number of links of every document of ``documents``."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
