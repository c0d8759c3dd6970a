"""Held-out accuracy of the classifiers, and defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import jobs
from shopstream.llm.labels import labelled_sample
from shopstream.llm.languages import fit_languages, label_languages
from shopstream.llm.quality import fit_quality, score_quality
from shopstream.llm.toxicity import fit_passages, maximal_segments, score_passages

# Made-up texts: null, empty, no words, one very long, a repeated row.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 !!"), (5, "the word " * 30_000), (6, "the word"), (6, "the word"), (7, "x" * 50_000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.withColumns({"label": F.lit("x"), "word": F.lit(1), "score": F.lit(None).cast("int"), "quality": F.lit("old")})


def slow_segments(scores):
    """Maximal segments by definition: the best segment, then the same on both sides of it."""
    best = max(((round(sum(scores[a:b]), 9), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    left, right = slow_segments(scores[:a]), slow_segments(scores[b:])
    return left + [(a, b)] + [(x + b, y + b) for x, y in right]


def test_maximal_segments_equal_the_definition():
    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.uniform(-2, 2) for _ in range(draw.randrange(12))]
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == slow_segments(scores)


def test_toxicity_on_held_out_documents(spark, small_dir):
    scored = jobs.toxicity_scores(spark, small_dir).where("held_out")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = scored.join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.9


def test_quality_on_held_out_documents(spark, small_dir):
    scored = jobs.quality_scores(spark, small_dir).where("held_out")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumnRenamed("quality", "good")
    rows = scored.join(labels, "doc_id").select("predicted", "good").toPandas()
    assert (rows.predicted == rows.good).mean() > 0.95


def test_languages_on_held_out_documents(spark, small_dir):
    found = jobs.languages(spark, small_dir).where("held_out")
    rows = found.join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").select("lang", "lang_pred").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97


def test_rare_languages_are_learned(spark, tmp_path):
    # Made-up texts: four in 10,000 are in another language.
    rare = F.col("id") % 2_500 == 7
    rows = spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.when(rare, "hyvää huomenta kaikille ystäville").otherwise("good morning to all friends").alias("text"),
        F.when(rare, "fi").otherwise("en").alias("lang"),
    )
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.languages(spark, str(tmp_path)).join(rows, "doc_id").where("lang_pred <> lang").count() == 0


def test_odd_rows_are_scored(spark, odd, small_dir):
    documents, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    toxic = fit_passages(labelled_sample(documents, labels, "toxic"))
    quality = fit_quality(labelled_sample(documents, labels, "quality"))
    language = fit_languages(labelled_sample(documents, documents, "lang", 200))
    rows = label_languages(score_quality(score_passages(odd, toxic), quality), language).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert 0 <= row.toxicity <= 1 and 0 <= row.quality <= 1 and 0 <= row.language_share <= 1
        assert (row.language == "und") == (row.doc_id <= 4)
        assert row.word == 1 and row.label == "x"
    none = label_languages(score_quality(score_passages(odd.limit(0), toxic), quality), language)
    assert none.collect() == []


def test_fitting_on_no_rows(spark, odd):
    empty = odd.select("text", F.lit(1).alias("label")).limit(0)
    scored = score_quality(score_passages(odd, fit_passages(empty)), fit_quality(empty)).toPandas()
    assert np.isfinite(scored.toxicity).all() and np.isfinite(scored.quality).all()
    assert label_languages(odd, fit_languages(empty)).where("language <> 'und'").count() == 0
