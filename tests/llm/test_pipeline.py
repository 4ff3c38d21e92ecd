"""The whole corpus pipeline, stage by stage, and on an empty corpus."""

import os

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = spark.createDataFrame(stage(spark, docs, base).toArrow())
        assert 0 < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert kept.select("doc_id").distinct().count() == kept.count(), name
        if name != "pieces":
            assert kept.columns == docs.columns, name
            docs = kept
    assert kept.columns == ["doc_id", "ids"] and kept.count() == docs.count()


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
