import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_document_columns(spark, docs, data_root):
    own = {"lang_pred": "mine", "log_weight": 7.0, "toxic_weight": 9.0, "sample_key": 5, "group_first": "a", "spans": "b"}
    docs = docs.withColumns({name: F.lit(value) for name, value in own.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
        same = [c for c in docs.columns if c != "text" or name != "repeated passages"]
        assert out.select(same).exceptAll(docs.select(same)).count() == 0


def test_pipeline_packs_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    n_docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert n_docs / 2 < len(ids) < n_docs
