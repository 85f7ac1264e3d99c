"""Near-duplicate embeddings: tiled comparison of vectors in PCA order.

Unit vectors are turned so that leading dimensions carry most of the variance (the
rotation is learned from a bounded sample).  Two vectors with cosine c are
sqrt(2 - 2c) apart, so space is cut into tiles along the leading dimensions and a vector
is compared only with tiles within that reach.  Inside a tile the leading dimensions are
multiplied first; the rest of a product cannot exceed the product of the suffix norms,
and pairs that cannot reach the threshold stop there.  The others are compared in full,
in double precision.

Equal vectors are one class and are compared once.  Vectors that are null or zero, or
hold null or non-finite components, link with nothing; shorter vectors count as padded
with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.graph import component_labels
from chainlake.session import materialise

COSINE = 0.95
SAMPLE = 20_000  # vectors that the rotation and the tiles are learned from
TILE = 1024  # vectors wanted in a tile
TILE_DIMENSIONS = 8
LEADING = 16
CHUNK = 256  # vectors compared with a tile at a time


@dataclass
class Tiles:
    """A rotation, and boxes over the leading dimensions that together fill space."""

    rotation: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def place(self, leading: np.ndarray) -> np.ndarray:
        """The tile that holds each vector."""
        inside = ((leading[:, None, :] >= self.low) & (leading[:, None, :] < self.high)).all(axis=2)
        return inside.argmax(axis=1)

    def within(self, leading: np.ndarray, reach: float) -> np.ndarray:
        """For each vector and tile: could the tile hold a vector within ``reach``?"""
        gap = np.maximum(0.0, np.maximum(self.low - leading[:, None, :], leading[:, None, :] - self.high))
        return (gap ** 2).sum(axis=2) <= reach * reach + 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Unit vectors in double precision, padded to ``size``."""
    rows = [np.asarray(v, dtype=np.float64) for v in column.to_numpy(zero_copy_only=False)]
    out = np.zeros((len(rows), size))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def learn_tiles(sample: np.ndarray, total: int) -> Tiles:
    """Halve the sample along its widest leading dimension until tiles are small enough."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    rotation = axes[:, ::-1].copy()
    leading = (sample @ rotation)[:, :TILE_DIMENSIONS]
    size = max(16, TILE * len(sample) // max(total, 1))
    edge = np.full(leading.shape[1], np.inf)
    waiting, done = [(np.arange(len(sample)), -edge, edge)], []
    while waiting:
        rows, low, high = waiting.pop()
        spread = np.ptp(leading[rows], axis=0) if len(rows) else np.zeros(len(edge))
        axis = int(np.argmax(spread))
        cut = np.median(leading[rows, axis]) if len(rows) else 0.0
        left = leading[rows, axis] < cut
        if len(rows) <= size or not left.any():
            done.append((low, high))
            continue
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        waiting += [(rows[left], low, below), (rows[~left], above, high)]
    return Tiles(rotation, np.array([d[0] for d in done]), np.array([d[1] for d in done]))


def _linked(own: np.ndarray, tile: np.ndarray, cosine: float) -> np.ndarray:
    """Which vectors reach the threshold; both sides are in PCA order."""
    rest = [np.sqrt(np.maximum(0.0, (m[:, LEADING:] ** 2).sum(axis=1))) for m in (own, tile)]
    bound = own[:, :LEADING] @ tile[:, :LEADING].T + rest[0][:, None] * rest[1]
    open_ = bound >= cosine - 1e-9
    if open_.mean() > 0.05:
        return open_ & (own @ tile.T >= cosine)
    i, j = np.nonzero(open_)
    open_[i, j] = np.einsum("ij,ij->i", own[i], tile[j]) >= cosine
    return open_


def _compare_tiles(shared, size: int, cosine: float):
    """Rows sorted by tile, own vectors first, to links and labels per vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, current = shared.value.rotation, None
        ids, copies, vectors = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, size))
        for batch in batches:
            tile, guest = batch.column("tile").to_numpy(), batch.column("guest").to_numpy(zero_copy_only=False)
            rows = _matrix(batch.column("embedding"), size) @ rotation
            names, counts = batch.column("vec_id").to_numpy(), batch.column("copies").to_numpy()
            borders = np.flatnonzero(np.diff(tile, prepend=tile[:1] - 1) | np.diff(guest.astype(int), prepend=0))
            cuts = np.unique(np.concatenate([borders, np.arange(0, len(tile), CHUNK), [len(tile)]]))
            for a, b in zip(cuts, cuts[1:]):
                if tile[a] != current:
                    current, ids, copies, vectors = tile[a], ids[:0], copies[:0], vectors[:0]
                if not guest[a]:  # compare with the tile so far and among themselves
                    ids, copies = np.concatenate([ids, names[a:b]]), np.concatenate([copies, counts[a:b]])
                    vectors = np.concatenate([vectors, rows[a:b]])
                linked = _linked(rows[a:b], vectors, cosine)
                if not guest[a]:
                    before = len(ids) - (b - a)
                    linked[:, before:] = np.tril(linked[:, before:], -1)
                if linked.any():
                    yield _result(names[a:b], counts[a:b], ids, copies, linked)

    return compare


def _result(left: np.ndarray, left_copies: np.ndarray, right: np.ndarray, right_copies: np.ndarray,
            linked: np.ndarray) -> pa.RecordBatch:
    """Links of both sides, and for each vector the smallest id reachable over them."""
    used = linked.any(axis=0)
    linked, right, right_copies = linked[:, used], right[used], right_copies[used]
    a, b, top = left.copy(), right.copy(), np.iinfo(np.int64).max
    while True:
        low_a = np.minimum(a, np.where(linked, b, top).min(axis=1))
        low_b = np.minimum(b, np.where(linked, low_a[:, None], top).min(axis=0))
        if (low_a == a).all() and (low_b == b).all():
            break
        a, b = low_a, low_b
    links = np.concatenate([linked @ right_copies, left_copies @ linked])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([left, right])), pa.array(links.astype(np.int64)),
                                       pa.array(np.concatenate([a, b]))], ["vec_id", "links", "label"])


def similar_embeddings(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per vector.

    ``n_links`` counts the other vectors whose cosine reaches the threshold,
    ``component_id`` is the smallest id reachable over such links, and a vector is kept
    if that is its own.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    classes = materialise(vectors.filter(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    total, size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not total:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    tiles = learn_tiles(_matrix(sample["embedding"], size), total)
    shared, reach = spark.sparkContext.broadcast(tiles), float(np.sqrt(2 - 2 * cosine))

    @F.arrow_udf("array<int>")
    def reached(column: pa.Array) -> pa.Array:
        """The tile of each vector, then those it visits; of two tiles one visits the other."""
        known, out = shared.value, []
        for first in range(0, len(column), CHUNK):
            leading = (_matrix(column[first:first + CHUNK], size) @ known.rotation)[:, :TILE_DIMENSIONS]
            home, near = known.place(leading), known.within(leading, reach)
            number = np.arange(len(known.low))
            visits = near & (((home[:, None] + number) % 2 == 1) == (home[:, None] < number)) & (home[:, None] != number)
            out += [[h, *np.flatnonzero(v)] for h, v in zip(home, visits)]
        return pa.array(out, pa.list_(pa.int32()))

    rows = (classes.withColumn("tiles", reached("embedding"))
                   .select("vec_id", "copies", "embedding", F.posexplode("tiles").alias("visit", "tile"))
                   .select("tile", (F.col("visit") > 0).alias("guest"), "vec_id", "copies", "embedding"))
    compared = materialise(rows.repartition("tile").sortWithinPartitions("tile", "guest")
                               .mapInArrow(_compare_tiles(shared, size, cosine), "vec_id long, links long, label long"),
                           "compared")
    labels = component_labels(compared.select(F.col("vec_id").alias("src"), F.col("label").alias("dst")).distinct())
    found = (classes.join(compared.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
                    .join(labels.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
                    .select("embedding", F.coalesce("component", "vec_id").alias("component"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (vectors.withColumn("usable", F.when(usable, F.col("embedding")))
                   .join(found.withColumnRenamed("embedding", "usable"), "usable", "left")
                   .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                           F.coalesce("component", "vec_id").alias("component_id"))
                   .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def compare_embeddings(spark, root: str) -> DataFrame:
    """Links and components of every vector of ``embeddings``."""
    return similar_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
