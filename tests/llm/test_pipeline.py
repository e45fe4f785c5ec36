import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = {r.doc_id for r in docs.collect()}
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "length", "doc_tokens").collect()
    assert {r.doc_id for r in packed} == left and 0.5 * sizes[0] < len(left) < sizes[0]
    assert all(r.length & (r.length - 1) == 0 for r in packed)


def test_runs_on_odd_rows(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
