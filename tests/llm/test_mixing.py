"""Source mixing on small made-up rows."""

from chainlake.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string, rank int"


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out words by weight again and again until no source is over its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / max(sum(weight[s] for s in names if s not in full), 1)
        over = {s for s in names if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


def documents(spark):
    rows = [(i, "w " * (i % 37), f"s{i % 7 * (i % 3)}", "extra", i) for i in range(900)]
    rows += [(1000, None, "s0", None, None), (1001, "", None, "", 0), (1002, "a b c", None, "", 0), (1003, "long " * 5000, "s1", "", 0)]
    return spark.createDataFrame(rows + rows[:40] + [(None, "no id", "é", "", 0)], SCHEMA)


def test_sources_reach_their_targets(spark):
    rows = mixing.mix_sources(documents(spark)).collect()
    assert len(rows) == documents(spark).count()
    sizes, taken = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    wanted = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - wanted[r["source"]]) < 1e-6
    assert all(abs(taken[s] - wanted[s]) <= 0.5 for s in sizes)


def test_the_mix_does_not_depend_on_order_and_whole_copies_are_certain(spark):
    docs = documents(spark)
    first, again = (sorted(map(str, mixing.mix_sources(d).collect())) for d in (docs, docs.repartition(5).orderBy("rank")))
    assert first == again
    rows = mixing.mix_sources(docs, weights=(1,), share=1.5).collect()
    cut = [r for r in rows if r["size"] and r["taken"] % r["size"]]
    assert len(cut) <= len({r["source"] for r in rows})
    certain = {r["source"] for r in rows if r["source_size"] <= r["target"]}
    assert all(r["taken"] >= r["size"] for r in rows if r["source"] in certain)


def test_inclusion_follows_the_given_chance(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "'w' text", "if(id % 4 = 0, 'a', 'b') source")
    rows = mixing.mix_sources(docs, weights=(1, 1), share=0.4).groupBy("source").sum("taken").collect()
    assert {r["source"]: r["sum(taken)"] for r in rows} == {"a": 4000, "b": 4000}


def test_texts_of_the_mix(spark):
    docs = documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    mix = mixing.mix_sources(docs)
    texts = mixing.mixed_texts(docs, mix)
    assert texts.columns == docs.columns
    words = sum(len(r["text"].split()) for r in texts.collect())
    assert words == sum(r["taken"] for r in mix.collect())


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = mixing.mix_sources(spark.createDataFrame([(1, None, None, None, 1)], SCHEMA)).collect()
    assert (row["size"], row["target"], row["taken"]) == (0, 0.0, 0)
