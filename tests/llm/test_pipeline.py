import os

import corpus_pipeline
from corpact.llm import queries
from tests.conftest import data_dir


def test_stages_take_effect(spark):
    folder = os.path.join(data_dir(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "piece", "sequence_id", "offset", "length"} <= set(packed.columns)
    left = packed.select("doc_id").distinct().count()
    assert 0.3 * kept < left < kept
    for _, stage in corpus_pipeline.STAGES[:1] + corpus_pipeline.STAGES[3:4]:
        assert stage(spark, docs, folder).columns == columns


def test_leaked_benchmark_items_are_gone(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    leaked = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    assert leaked
    docs = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert not leaked & {r.doc_id for r in docs.collect()}
