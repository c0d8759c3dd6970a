"""The stages on real documents, and on odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_run(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [c for c in documents.columns if c != "text"] + ["token_ids"]
    assert 0.5 * documents.count() < out.count() == out.select("doc_id").distinct().count() < documents.count()


def test_odd_documents_pass_every_stage(spark, small_dir):
    # Made-up rows: nulls in any column, repeated rows, empty and long texts.
    rows = [(None, "some text", None), (1, None, "x"), (2, "", None), (2, "", None), (3, "a long one " * 20_000, "y"), (4, "plain words", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({"component_id": F.lit(1), "toxicity": F.lit("x"), "hit_words": F.lit(0), "token_ids": F.lit(0)})
    for kept, few in ((len(rows), docs), (0, docs.limit(0))):
        for name, stage in corpus_pipeline.STAGES:
            before, few = few.columns, stage(spark, few, small_dir)
            assert name == "token ids" or few.columns == before, name
            assert few.count() == kept, name


def test_one_row_of_each_group_stays(spark, small_dir):
    # Made-up rows: texts repeated under one doc_id, under none, and under both.
    texts = ["the first text has quite a few words", "another one that nobody has given an id", "some third text stands under both of them"]
    rows = [(5, texts[0]), (5, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (9, texts[2]), (8, texts[2]), (5, "no copy of any other text in here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, texts[0]), (None, texts[1]), (8, texts[2]), rows[-1]], key=str)


def test_each_task_needs_one_python_process(spark, small_dir):
    """Executors keep their idle Python processes, so a second one per task costs memory in every later stage too."""
    docs = spark.createDataFrame([(1, "plain words"), (2, "a few more of them")], "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES:
        plan = stage(spark, docs, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("MapInArrow") <= 1, name
