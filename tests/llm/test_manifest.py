"""The Merkle manifest against a tree built in plain Python, on small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chainlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        levels.append(nodes)
    return levels


def siblings(levels, i):
    for level in levels[:-1]:
        run = i // 8 * 8
        yield from level[run:i] + level[i + 1:run + 8]
        i //= 8


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, digest of the siblings) per row."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = [sorted(((r[0] is not None, r[0] or 0, leaf(*r[:5])) for r in rows if r[2] == lang)) for lang in langs]
    trees = [tree([h for *_, h in own]) for own in leaves]
    top = tree([levels[-1][0] for levels in trees])
    return [((d if known else None), h, trees[k][-1][0], top[-1][0], digest(*siblings(trees[k], i), *siblings(top, k)))
            for k, own in enumerate(leaves) for i, (known, d, h) in enumerate(own)], top[-1][0]


def made_up_rows():
    rows = [(i, "s", ("en", "en", None, "é", "zz")[(i % 9) // 2], i % 5, f"Text {i}", "x", 1) for i in range(700)]
    rows += [(i, None, f"l{i}", None, None, None, None) for i in range(800, 812)]
    return rows + rows[:3] + [(5, "other", "en", 0, "", "", 0), (None, None, None, None, None, None, None)]


@pytest.mark.parametrize("copies", [1, 13])
def test_proofs_match_a_plain_tree(spark, copies):
    rows = made_up_rows()
    rows += [(r[0] + 10_000 * k, *r[1:]) for k in range(1, copies) for r in rows[:700]]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.verify_documents(documents).collect()
    wanted, root = plain_manifest(rows)
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(wanted, key=key)
    assert all(r["verified"] and r["folded_root"] == root for r in got)


def test_a_changed_copy_does_not_verify(spark):
    documents = spark.createDataFrame(made_up_rows(), SCHEMA)
    claimed = manifest.leaf_hash(*manifest.FIELDS[:-1], F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    rows = manifest.verify_documents(documents, claimed).collect()
    assert [r["doc_id"] for r in rows if not r["verified"]] == [7]


def test_missing_nodes_are_the_fewest_that_derive_the_root():
    nodes = [f"n{i}" for i in range(150)]
    levels = tree(nodes)
    for own in ([0], [149], [3, 4, 70], list(range(150)), list(range(9, 90))):
        missing = [(level, p) for level, places in manifest.missing_nodes(manifest.np.array(own), 150) for p in places.tolist()]
        given = {(level, p): levels[level][p] for level, p in missing}
        root, paths = manifest.climb({p: nodes[p] for p in own}, given, 150)
        assert root == levels[-1][0] and set(paths) == set(own)
        for place in given:
            with pytest.raises(KeyError):
                manifest.climb({p: nodes[p] for p in own}, {k: v for k, v in given.items() if k != place}, 150)


def test_small_tables(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    assert manifest.manifest_root(spark.createDataFrame([], SCHEMA)) is None
    one = spark.createDataFrame([(1, "s", "en", 2, "ab", "", 0)], SCHEMA)
    (row,) = manifest.verify_documents(one).collect()
    assert row["root"] == row["leaf"] == leaf(1, "s", "en", 2, "ab") and row["proof_sha256"] == digest() and row["verified"]
