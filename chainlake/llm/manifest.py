"""A Merkle manifest of a document table, with a proof for every document.

A document's leaf is the SHA-256 of its fields.  The leaves of one language, by doc_id,
are the bottom of a tree in which every run of eight nodes has one parent; the roots of
the languages, in order, are the bottom of a last tree, whose root stands for the table.
Nodes are hashed and shown as lower-case hex text.

A proof lists, level by level, the hashes before and after a node in its run.  Proofs are
made for blocks of leaves at once (an octopus multiproof): a block works out which nodes
it can't derive from its own leaves, fetches those once, derives the shared interior and
then writes out each leaf's own path.

Null fields count as '-'; a null language is a language of its own and comes first.  Rows
that agree in all fields are leaves of their own, next to each other; rows that share only
a doc_id are ordered by their leaf.  An empty table has no leaves and no root.  Columns
other than the five are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.session import materialise

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8
# One block of leaves is the bottom of a subtree of this height, so it holds 8^4 at most.
HEIGHT = 4
BLOCK = FAN**HEIGHT
LAST_TREE = -1
NODE = "tree long, level int, place long, width long, hash string"
PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_hash(*fields: str | Column) -> Column:
    """The SHA-256 of the fields, each written as its length in bytes, ':' and its value."""
    def written(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def missing_nodes(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the places of the nodes that the paths from the given leaves need and
    that these leaves don't determine, in a tree with ``width`` leaves."""
    level = 0
    while width > 1:
        runs = np.unique(places // FAN)
        needed = (runs[:, None] * FAN + np.arange(FAN)).ravel()
        yield level, np.setdiff1d(needed[needed < width], places, assume_unique=True)
        places, width, level = runs, -(-width // FAN), level + 1


def climb(own: dict[int, str], given: dict[tuple[int, int], str], width: int) -> tuple[str, dict[int, list[tuple[str, str]]]]:
    """The root above the leaves ``own`` (place to hash), and each leaf's proof, from
    the nodes ``given`` by level and place."""
    levels, level = [], 0
    while width > 1:
        beside, parents = {}, {}
        for run in dict.fromkeys(place // FAN for place in own):
            places = range(run * FAN, min(run * FAN + FAN, width))
            nodes = [own[p] if p in own else given[level, p] for p in places]
            parents[run] = digest(nodes)
            beside.update((p, ("".join(nodes[:i]), "".join(nodes[i + 1:]))) for i, p in enumerate(places) if p in own)
        levels.append(beside)
        own, width, level = parents, -(-width // FAN), level + 1
    (root,) = own.values()
    paths: dict[int, list[tuple[str, str]]] = {0: []}
    for beside in reversed(levels):
        paths = {place: [pair, *paths[place // FAN]] for place, pair in beside.items()}
    return root, paths


def _subtree(rows: pa.Table) -> pa.Table:
    """The nodes above one block of neighbouring nodes, up to the block's top."""
    tree, level, width = (rows[name][0].as_py() for name in ("tree", "level", "width"))
    nodes = dict(sorted(zip(rows["place"].to_pylist(), rows["hash"].to_pylist())))
    out = []
    for _ in range(HEIGHT):
        if width == 1:
            break
        runs: dict[int, list[str]] = {}
        for place, node in nodes.items():
            runs.setdefault(place // FAN, []).append(node)
        nodes = {run: digest(children) for run, children in runs.items()}
        level, width = level + 1, -(-width // FAN)
        out += [(tree, level, place, width, node) for place, node in nodes.items()]
    columns = zip(*out) if out else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))],
                    names=["tree", "level", "place", "width", "hash"])


def grow(leaves: DataFrame, widest: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (columns of :data:`NODE`, level 0), of which
    the largest has ``widest`` leaves.  Each step adds four levels."""
    nodes = bottom = leaves.select("tree", "level", "place", "width", "hash")
    level = 0
    while widest > 1:
        block = F.floor(F.col("place") / BLOCK)
        above = materialise(bottom.filter("width > 1").groupBy("tree", block.alias("block")).applyInArrow(_subtree, NODE), "nodes")
        nodes, level, widest = nodes.unionByName(above), level + HEIGHT, -(-widest // BLOCK)
        bottom = above.filter(F.col("level") == level)
    return nodes


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the leaf's place among those of its language, and ``width``, their
    number.  Rows are sorted over all tasks and counted per task, so no task needs a whole
    language."""
    order = ["lang", "doc_id", "leaf"]
    rows = materialise(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                             .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", 33)
    of_lang = Window.partitionBy("of")
    runs = (rows.groupBy(F.col("lang").alias("of"), part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
                .withColumn("before", F.sum("rows").over(of_lang.orderBy("part")) - F.col("rows"))
                .withColumn("width", F.sum("rows").over(of_lang)))
    return (rows.join(runs, F.col("lang").eqNullSafe(F.col("of")) & (part == F.col("part")))
                .withColumn("place", F.col("before") + F.col("row") - F.col("first"))
                .drop("of", "part", "first", "rows", "before", "row"))


def _wanted(rows: pa.Table) -> pa.Table:
    """Which nodes a block of leaves has to fetch."""
    tree, width, trees = (rows[name][0].as_py() for name in ("tree", "width", "trees"))
    places = np.sort(rows["place"].to_numpy())
    wanted = [(tree, level, place) for level, missing in missing_nodes(places, width) for place in missing.tolist()]
    wanted += [(LAST_TREE, level, place) for level, missing in missing_nodes(np.array([tree]), trees) for place in missing.tolist()]
    columns = list(zip(*wanted)) or [[]] * 3
    n = len(wanted)
    return pa.table({"for_tree": pa.array([tree] * n, pa.int64()), "for_block": pa.array([int(places[0]) // BLOCK] * n, pa.int64()),
                     "tree": pa.array(columns[0], pa.int64()), "level": pa.array(columns[1], pa.int32()), "place": pa.array(columns[2], pa.int64())})


def _proofs(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """The block's leaves with the roots above them and their proofs."""
    if not rows.num_rows:
        return pa.table([])
    tree, width, trees = (rows[name][0].as_py() for name in ("tree", "width", "trees"))
    given: dict[int, dict[tuple[int, int], str]] = {tree: {}, LAST_TREE: {}}
    for of, level, place, node in zip(*(fetched[name].to_pylist() for name in ("tree", "level", "place", "hash"))):
        given[of][level, place] = node
    places = rows["place"].to_pylist()
    subroot, paths = climb(dict(zip(places, rows["leaf"].to_pylist())), given[tree], width)
    root, above = climb({tree: subroot}, given[LAST_TREE], trees)
    steps = [paths[place] + above[tree] for place in places]
    flat = [step for path in steps for step in path]
    offsets = np.concatenate([[0], np.cumsum([len(path) for path in steps])]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array([p[i] for p in flat], pa.string()) for i in (0, 1)], ["before", "after"])
    n = rows.num_rows
    return pa.table([rows["doc_id"], rows["leaf"], rows["claimed"], pa.array([subroot] * n), pa.array([root] * n),
                     pa.ListArray.from_arrays(pa.array(offsets), pairs)],
                    names=["doc_id", "leaf", "claimed", "subroot", "root", "proof"])


def prove_documents(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, claimed, subroot, root, proof)`` per document.

    ``claimed`` is the leaf that a copy of the document gives, an expression over
    ``documents``; without it the document's own.  ``proof`` holds one ``(before, after)``
    pair per level, from the leaf's run to the root's.
    """
    leaves = materialise(documents.select("doc_id", "lang", leaf_hash(*FIELDS).alias("leaf"),
                                          (leaf_hash(*FIELDS) if claimed is None else claimed).alias("claimed")), "leaves")
    leaves = place_leaves(leaves)
    langs = materialise(leaves.groupBy("lang").agg(F.first("width").alias("width"))
                              .withColumn("tree", F.row_number().over(Window.orderBy("lang")).cast("long") - 1)
                              .withColumnRenamed("lang", "of"), "trees")
    trees, widest = langs.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    leaves = (leaves.join(langs.drop("width"), F.col("lang").eqNullSafe(F.col("of")))
                    .withColumn("trees", F.lit(trees).cast("long")).withColumn("block", F.floor(F.col("place") / BLOCK)))
    nodes = grow(leaves.select("tree", F.lit(0).alias("level"), "place", "width", F.col("leaf").alias("hash")), widest)
    subroots = nodes.filter("width = 1").select(F.lit(LAST_TREE).cast("long").alias("tree"), F.lit(0).alias("level"),
                                                F.col("tree").alias("place"), F.lit(trees).cast("long").alias("width"), "hash")
    nodes = nodes.unionByName(grow(subroots, trees))
    blocks = leaves.select("tree", "block", "place", "width", "trees").groupBy("tree", "block")
    wanted = blocks.applyInArrow(_wanted, "for_tree long, for_block long, tree long, level int, place long")
    fetched = wanted.join(nodes.drop("width"), ["tree", "level", "place"])
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return (leaves.select("tree", "block", "place", "width", "trees", "doc_id", "leaf", "claimed").groupBy("tree", "block")
                  .cogroup(fetched.groupBy("for_tree", "for_block"))
                  .applyInArrow(_proofs, f"doc_id {id_type}, leaf string, claimed string, subroot string, root string,"
                                         " proof array<struct<before: string, after: string>>"))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and a proof give."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify_documents(documents: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` per document:
    whether the claimed leaf and the document's proof give the table's root."""
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (prove_documents(documents, claimed)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded("claimed", "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def manifest_root(documents: DataFrame) -> str | None:
    """The root of the table; null if it has no rows."""
    row = prove_documents(documents).select("root").first()
    return row and row["root"]
