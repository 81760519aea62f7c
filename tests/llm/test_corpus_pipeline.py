"""The stages of the corpus pipeline keep what they should and pass documents on unchanged."""

import os

from conftest import data_dir

import corpus_pipeline


def test_stages_pass_documents_on(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    packed = corpus_pipeline.packing(spark, docs, "")
    assert packed.where("piece = 0").count() == counts[-1]
