"""The corpus pipeline on whole table folders."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_shrink(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    first = {r["doc_id"] for r in docs.collect()}
    kept = first
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path).checkpoint()
        assert after.columns == docs.columns, name
        ids = {r["doc_id"] for r in after.collect()}
        assert ids <= kept, name
        docs, kept = after, ids
    assert len(kept) > 0.5 * len(first)


def test_run(spark, data_dir):
    tokens = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert tokens.columns == ["doc_id", "source", "ids"]
    assert tokens.where("size(ids) > 0").count() == tokens.count() > 0


def test_corpus_without_language_labels_stays(spark):
    docs = spark.createDataFrame([(1, "a text", None), (None, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2
