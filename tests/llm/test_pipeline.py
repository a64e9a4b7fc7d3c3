"""The whole pipeline over the smallest tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages(spark, scale):
    if not (os.environ.get("TEST_DATA_DIR") and os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TEST_DATA_DIR or TOKENIZER_DIR is not set")
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "test-pipeline")
        assert docs.columns == columns
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left == ids if name == "source mixing" else left < ids
        ids = left
    index = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert index.count() == docs.count()
