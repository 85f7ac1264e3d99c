"""The corpus pipeline over a table with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline
from chainlake.session import materialise


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_each_stage_works_on_what_the_one_before_kept(spark, data_root):
    root = os.path.join(data_root, "odd")
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialise(stage(spark, docs, root), name)
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count()
        if name != "line_dedup":  # which alone changes texts
            assert kept.exceptAll(docs).isEmpty()
        docs = kept
    texts = [r["text"] for r in docs.filter("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text").distinct().collect() if r["text"].split()]
    assert len(set(texts)) == len(texts) < first.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert tokens.count() == docs.count() and {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"} <= set(tokens.columns)
