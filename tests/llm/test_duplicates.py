"""Duplicate operators against brute-force versions on small made-up rows."""

import random

import numpy as np
import pyarrow as pa

from chainlake.llm import embeddings, lines, passages, similar

TEXT = "doc_id long, text string"


def test_lines(spark):
    rng, words, docs = random.Random(5), [f"w{i}" for i in range(60)], []
    for doc in range(40):
        own = [" ".join(rng.sample(words, rng.randint(1, 14))) for _ in range(rng.randint(0, 5))]
        for _, text in rng.sample(docs, min(2, len(docs))):
            known = [line.split() for line in text.split("\n") if line.split()]
            if known:
                copy = list(rng.choice(known))
                copy[rng.randrange(len(copy))] = rng.choice(words)
                own.append("  ".join(rng.sample(copy, len(copy))))
        docs.append((doc, "\n".join([*own, " " if doc % 7 == 0 else ""])))
    seen, expected = [], {}
    for doc, text in docs:
        left = []
        for line in text.split("\n"):
            own = set(line.split())
            if not own or all(len(own & s) < 0.8 * len(own | s) - 1e-9 for s in seen):
                left.append(line)
            if own:
                seen.append(own)
        expected[doc] = "\n".join(left)
    rows = [(*d, "x") for d in docs] + [(100, None, None), (101, "", None), (None, "left as it is", None)]
    frame = spark.createDataFrame(rows, TEXT + ", line string")
    result = lines.without_repeated_lines(frame, keep_emptied=True)
    assert result.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {**expected, 100: None, 101: "", None: "left as it is"}


def test_lines_at_the_threshold(spark):
    """Nine shared words of ten each: 9 of 11 match, 8 of 12 do not."""
    rows = []
    for i in range(300):
        own = [f"{i}-{j}" for j in range(10)]
        rows += [(3 * i, " ".join(own)), (3 * i + 1, " ".join([*own[1:], "x"])), (3 * i + 2, " ".join([*own[:8], "y", "z"]))]
    kept = {r["doc_id"] for r in lines.kept_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert kept == {doc for doc, _ in rows if doc % 3 != 1}


def test_near_misses_are_settled_by_the_first_proposals(spark, monkeypatch):
    """A line with a few candidates, none of which matches, is not searched for again."""
    rows = []
    for i in range(300):
        own = [f"{i}-{j}" for j in range(10)]
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join([*own[:8], "y", "z"]))]
    monkeypatch.setattr(lines, "_search_all", None)
    assert lines.kept_lines(spark.createDataFrame(rows, TEXT)).count() == len(rows)


def test_a_match_behind_many_near_misses(spark):
    """Long lines that share 340 of 460 words come first, the one that shares 380 of 420 after them."""
    rows, copies = [], set()
    for group in range(4):
        own = [f"{group}-{i}" for i in range(400)]
        rng = random.Random(group)
        for changed in [60] * 8 + [20, 0]:
            line = list(own)
            for i in rng.sample(range(400), changed):
                line[i] = f"{len(rows)}+{i}"
            rows.append((len(rows), " ".join(line)))
        copies.add(len(rows) - 1)
    kept = {r["doc_id"] for r in lines.kept_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert kept == {doc for doc, _ in rows} - copies


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    lines.kept_lines(spark.createDataFrame([(1, "a b")], TEXT))
    texts = spark.range(40, numPartitions=1).selectExpr("repeat(cast(id % 10 AS string), 1000000) AS text")
    assert texts.mapInArrow(sizes, "size long").agg({"size": "max"}).first()[0] < 8_000_000


def test_similar_documents(spark):
    rng, words = random.Random(5), [f"w{i}" for i in range(400)]
    docs = [(0, ""), (1, None), (2, "a b"), (3, "a  b"), (4, "a c")]
    base = [rng.choices(words, k=k) for k in (4, 30, 150, 400)]
    for doc in range(5, 400):
        text = list(base[2] if doc % 2 else rng.choice(base))
        for _ in range(rng.randint(0, max(1, len(text) // 35))):
            text[rng.randrange(len(text))] = rng.choice(words)
        docs.append((doc, " ".join(text)))

    def grams(text):
        own = (text or "").split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = {doc: grams(text) for doc, text in docs}
    links = [(a, b) for a in sets for b in sets if a != b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    count, label = dict.fromkeys(sets, 0), {doc: doc for doc in sets}
    for a, _ in links:
        count[a] += 1
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = min(label[a], label[b])
    got = similar.similar_documents(spark.createDataFrame(docs, TEXT)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {d: (label[d], count[d]) for d in sets}


def test_passages(spark):
    rng, words = random.Random(2), [f"w{i}" for i in range(50)]
    shared = [rng.choices(words, k=k) for k in (12, 13, 40)]
    docs = [(i, " ".join(sum(([*rng.choices(words, k=9), *rng.choice(shared)] for _ in range(4)), []))) for i in range(30)]
    docs += [(40, None), (41, ""), (42, docs[3][1]), (43, " ".join(docs[4][1].split()))]
    first, expected = {}, {}
    split = {doc: (text or "").encode().split() for doc, text in docs}
    for doc, own in split.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), doc)
    for doc, own in split.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < doc for j in range(i, i + 13)}
        left = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        expected[doc] = (left, len(own), len(gone))
    got = passages.without_repeated_passages(spark.createDataFrame(docs, TEXT), rounds=2).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == expected


def test_passages_that_differ_in_a_long_regular_word(spark):
    """Two Thue-Morse words, each the other with a and b swapped, agree under any
    polynomial hash modulo a power of two."""
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"{word} {rest}"), (2, f"{word.translate(str.maketrans('ab', 'ba'))} {rest}"), (3, f"{word} {rest}")]
    got = passages.without_repeated_passages(spark.createDataFrame(docs, TEXT), rounds=2).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {1: 0, 2: 0, 3: 13}


def test_embeddings(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, [float(x) for x in centres[i % 40] + rng.normal(size=16) * 0.25]) for i in range(400)]
    rows += [(500, rows[0][1]), (501, None), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None, 1.0]),
             (505, [x * 3 for x in rows[1][1]])]
    usable = {i: np.array(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(list(usable))
    unit = np.array([v / np.linalg.norm(v) for v in usable.values()])
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    label = ids.copy()
    for _ in ids:
        label = np.minimum(label, np.where(linked, label, 10 ** 6).min(axis=1))
    expected = {i: (0, i) for i, _ in rows} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embeddings.similar_embeddings(frame).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert embeddings.similar_embeddings(frame.limit(0)).count() == 0
