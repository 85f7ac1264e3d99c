"""Tokens, shards, benchmark items and licences on small made-up rows."""

import os

import pytest
import tiktoken

from chainlake.llm import contamination, licenses, sharding, tokens

TEXT = "doc_id long, text string"
# The pattern as the tiktoken library takes it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_tokens_match_the_library_and_round_trip(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    ranks = {token: i for i, token in enumerate(tokens.read_ranks(rank_file))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "a", "don't  we'll  ", "x\x1c\u0085z 　 q  \n\n  k", "日本語テキスト 😀👩‍👩‍👧", "ab" * 300,
             "".join(map(chr, range(1, 1200))), "<|endoftext|>"]
    documents = spark.createDataFrame(list(enumerate(texts)), TEXT)
    encode, decode = tokens.bpe(spark, rank_file)
    rows = documents.select("doc_id", encode("text").alias("ids")).select("doc_id", "ids", decode("ids").alias("back"))
    got = {r["doc_id"]: (r["ids"], bytes(r["back"])) for r in rows.collect()}
    assert got == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_shards(spark):
    texts = [(i, "é" * (i % 9)) for i in range(3000)] + [(5000, None), (None, "x")]
    rows = sharding.assign_shards(spark.createDataFrame(texts, TEXT)).collect()
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and 200 < len(moved) < 480
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 250
    assert {r["doc_id"]: r["size"] for r in rows if r["doc_id"] in (5000, 4)} == {5000: 1, 4: 9}


def test_benchmark_items_are_found_in_any_order(spark):
    item = [f"q{i}" for i in range(30)]
    noise = " ".join(f"n{i}" for i in range(50))
    texts = [(1, f"{noise} {' '.join(item)} {noise}"), (2, f"{' '.join(item[15:]).upper()}. {noise} {' '.join(item[:15])}"),
             (3, f"{noise} {' '.join(item[:10])}"), (4, " ".join(reversed(item))), (5, None), (6, "")]
    documents = spark.createDataFrame([(*t, 0.5) for t in texts], TEXT + ", coverage double")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    for block_bytes in (1 << 20, 40):
        rows = contamination.contaminated(spark, documents, benchmark, block_bytes=block_bytes).collect()
        assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in rows} == {(1, 7, 1.0), (2, 7, 1.0)}
    clean = contamination.without_benchmark(spark, documents, benchmark)
    assert clean.columns == documents.columns and {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 6}


def test_licences(spark):
    texts = [(1, "Some text.\nReleased under the MIT License.\nMore text here to read."), (2, "the MIT institute released it"),
             (3, "licensed under the apache license version 2 0"), (4, None), (5, ""),
             (6, licenses.TEMPLATES[1][1].replace("restriction,", "limits,"))]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, TEXT), licenses.default_templates(spark)).collect()
    found = {(r["doc_id"], r["license"]): r["first_word"] for r in rows}
    assert found == {(1, "MIT"): 2, (3, "Apache-2.0"): 0, (6, "MIT"): 0}


def test_notices_shorter_than_a_shingle(spark):
    texts = [(1, "All rights reserved."), (2, "A story of five words. ALL RIGHTS RESERVED"), (3, "all rights"),
             (4, "all rights are reserved"), (5, "See the Unlicense"), (6, None)]
    templates = licenses.default_templates(spark).unionByName(
        spark.createDataFrame([("Unlicense", "Unlicense")], "license string, text string"), allowMissingColumns=True)
    rows = licenses.scan_licenses(spark.createDataFrame(texts, TEXT), templates).collect()
    assert {(r["doc_id"], r["license"], r["containment"], r["first_word"]) for r in rows} == {
        (1, "LicenseRef-All-Rights-Reserved", 1.0, 0), (2, "LicenseRef-All-Rights-Reserved", 1.0, 5), (5, "Unlicense", 1.0, 2)}


def test_related_licences_are_told_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
              " License as published by the Free Software Foundation; either version {} of the License, or later. ")
    short = "This work is licensed under the GNU {} License, version {}. "
    kinds = {"GPL-2.0": ("General Public", "2"), "GPL-3.0": ("General Public", "3"), "LGPL-2.1": ("Lesser General Public", "2.1"),
             "LGPL-3.0": ("Lesser General Public", "3"), "AGPL-3.0": ("Affero General Public", "3")}
    texts = [(form.format(*words), {license}) for form in (header, short) for license, words in kinds.items()]
    texts += [(header.format(*kinds["GPL-2.0"]) + header.format(*kinds["LGPL-3.0"]), {"GPL-2.0", "LGPL-3.0"}),
              (short.format("General Public", "1"), set()),
              ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-1.1", set())]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], TEXT)
    found = [set() for _ in texts]
    for row in licenses.scan_licenses(documents, licenses.default_templates(spark)).collect():
        found[row["doc_id"]].add(row["license"])
    assert found == [wanted for _, wanted in texts]


def test_only_the_best_of_overlapping_notices_counts(spark):
    words = [f"w{i}" for i in range(30)]
    templates = spark.createDataFrame([("long", " ".join(words)), ("other", " ".join(words[:28] + ["x", "y"]))], "license string, text string")
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:28] + ["x", "y", "z"] + words))], TEXT)
    rows = licenses.scan_licenses(documents, templates).collect()
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in rows} == {(1, "long", 0), (2, "other", 0), (2, "long", 31)}
