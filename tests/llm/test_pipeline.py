"""The chain from raw documents to tokens, run whole."""

import os

import pytest

import corpus_pipeline
from loomspark.llm import near_dedup, quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "empty"])
def test_documents_become_tokens(spark, data_dir, tmp_path, folder):
    base = os.path.join(data_dir, folder)
    if folder == "empty":
        base = str(tmp_path)
        spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).where("false").write.parquet(base + "/documents.parquet")
    docs = spark.read.parquet(base + "/documents.parquet")
    kept = {r.doc_id for r in near_dedup.keep_one(quality.keep_good(docs)).select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in rows} <= kept and bool(rows) == bool(kept)
    assert all(r.n_tokens == len(r.token_ids) > 0 and r.decoded for r in rows)
