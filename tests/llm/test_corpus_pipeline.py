"""The corpus pipeline: every stage on awkward rows, and the whole on a small data set."""

import os

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS


def test_stages_keep_columns(spark, data_root, odd_docs):
    d = os.path.join(data_root, "sf0.001")
    docs = odd_docs.selectExpr("doc_id", "text", "'en' as lang", "source", "cast(length(text) as long) as n_chars")
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, d)
            assert out.columns[:5] == docs.columns, name
            assert out.count() <= 4 * len(ODD_ROWS), name


def test_run(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, d)
    assert 0 < out.count() < 2 * spark.read.parquet(f"{d}/documents.parquet").count()
    assert out.filter("token_ids is null").count() == 0
