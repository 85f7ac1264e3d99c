"""Iterative graph algorithms on DataFrames.

Each iteration is joins and aggregates over the edge list.  Lineage is cut with
files or checkpoints in ``spark.checkpoint.dir``, so a lost executor recomputes
a bounded number of iterations.  Both loops end when the result is final, never
at a silent cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.session import materialise

# So few edges are contracted in one task; more take rounds over all tasks.
ONE_TASK_EDGES = 500_000

# Convergence is checked, and lineage cut with a reliable checkpoint, every
# this many iterations; in between, iterations are cached and a lost
# partition is recomputed from the last checkpoint.
CHECK_EVERY = 3


def lowest_reachable(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` numbered vertices the lowest one reachable over the edges."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        for end in (left, right):
            np.minimum.at(label, label[end], low)
        label = label[label]
        apart = label[left] != label[right]
        left, right = left[apart], right[apart]
    while (label != label[label]).any():
        label = label[label]
    return label


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vertex of the edges ``(a, b)`` with one vertex that stands for its component."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        edges = pa.Table.from_batches(batches)
        ends = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks]).dictionary_encode()
        number = ends.indices.to_numpy()
        stands = lowest_reachable(number[:len(edges)], number[len(edges):], len(ends.dictionary))
        yield from pa.table({"vertex": ends.dictionary, "into": ends.dictionary.take(pa.array(stands))}).to_batches(max_chunksize=100_000)


def component_labels(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge: the smallest vertex
    reachable from it.

    The graph is contracted until no edge is left.  In a round each vertex merges
    into the neighbour (or itself) that comes first in a pseudo-random order drawn
    anew for the round, so long chains shrink by a constant factor whatever their
    ids.  Every round is written out; then the merges are replayed backwards.  The last
    few edges are contracted at once, by one task of bounded size.
    """
    left = materialise(edges.filter(F.col("src") != F.col("dst"))
                 .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                 .distinct(), "edges")
    merges: list[DataFrame] = []
    while count := left.count():
        if count <= ONE_TASK_EDGES:
            kind = left.schema["a"].dataType.simpleString()
            merges.append(materialise(left.repartition(1).mapInArrow(_contract, f"vertex {kind}, into {kind}"), "merges"))
            break
        order = F.xxhash64(F.col("b"), F.lit(len(merges)))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("rank"), F.col("b"))).alias("best"))
        own = F.struct(F.xxhash64(F.col("a"), F.lit(len(merges))).alias("rank"), F.col("a").alias("b"))
        merge = first.select(F.col("a").alias("vertex"), F.least("best", own)["b"].alias("into"))
        merge = materialise(merge, "merges")
        merges.append(merge)
        a, b = (merge.select(F.col("vertex").alias(c), F.col("into").alias(f"{c}_into")) for c in "ab")
        left = materialise(left.join(a, "a").join(b, "b").filter(F.col("a_into") != F.col("b_into"))
                    .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
                    .distinct(), "edges")
    if not merges:
        return edges.select(F.col("src").alias("vertex"), F.col("src").alias("component")).limit(0)
    roots = merges.pop().withColumnRenamed("into", "root")
    while merges:
        later = roots.select(F.col("vertex").alias("into"), "root")
        roots = (merges.pop().join(later, "into", "left")
                       .select("vertex", F.coalesce("root", "into").alias("root")))
    roots = materialise(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "root").select("vertex", "component")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: the smallest vertex reachable from each vertex,
    itself for a vertex without edges."""
    labels = component_labels(edges)
    return (vertices.select("vertex").distinct().join(labels, "vertex", "left")
                    .select("vertex", F.coalesce("component", "vertex").alias("component")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-5, max_iterations: int = 200) -> DataFrame:
    """``(vertex, rank)``: the PageRank fixed point, dangling mass spread evenly.

    ``edges`` must be distinct ``(src, dst)`` pairs without self-loops.  The
    dangling mass is a scalar subquery inside each iteration's plan, so
    iterations chain without driver round-trips; every few iterations the
    ranks are checkpointed and the largest relative change is checked.  The
    remaining error is then at most about ``tolerance * damping / (1 - damping)``.
    Raises ``RuntimeError`` when the ranks have not settled after ``max_iterations``.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(None).cast("double").alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("__out"))
    graph = (vertices.join(out_deg, vertices["vertex"] == out_deg["src"], "left")
                     .select("vertex", F.coalesce("__out", F.lit(0)).alias("__out")).checkpoint())
    edges = edges.select("src", "dst").checkpoint()
    ranks = graph.select("vertex", "__out", F.lit(1.0 / n).alias("rank"),
                         F.lit(1.0 / n).alias("__prev"))
    base = (1.0 - damping) / n
    cached: list[DataFrame] = []
    for step in range(max_iterations):
        dangling = ranks.filter("__out = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        shares = (edges.join(ranks, edges["src"] == ranks["vertex"])
                       .groupBy("dst").agg(F.sum(F.col("rank") / F.col("__out")).alias("__in")))
        updated = (ranks.join(shares, ranks["vertex"] == shares["dst"], "left")
                        .select("vertex", "__out", F.col("rank").alias("__prev"),
                                (F.lit(base) + F.lit(damping)
                                 * (F.coalesce("__in", F.lit(0.0)) + dangling / F.lit(n)))
                                .alias("rank")))
        if step % CHECK_EVERY != CHECK_EVERY - 1:
            ranks = updated.persist()
            cached.append(ranks)
            continue
        updated = updated.checkpoint()
        delta = updated.agg(F.max(F.abs(F.col("rank") - F.col("__prev")) / F.col("rank"))).first()[0]
        ranks = updated
        while cached:
            cached.pop().unpersist()
        if delta is not None and delta < tolerance:
            return ranks.select("vertex", "rank")
    raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations")
