"""Counts and base scores against a plain count; the class model against the base."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import class_model, jobs
from shopstream.llm.class_model import fit_classes, score_texts


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_scores(spark, monkeypatch, small_dir):
    monkeypatch.setattr(class_model, "LOCAL_WORDS", 3_000)  # so that many words need the join
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "new " * 30_000), (-4, "new")], "doc_id long, text string")
    model = fit_classes(documents.where("doc_id % 7 <> 2"))
    texts = {r.doc_id: r.text for r in documents.union(odd).collect()}
    counts = Counter(w for doc, text in texts.items() if doc >= 0 and doc % 7 != 2 for w in split(text))
    total, size = counts.total(), len(counts)
    assert (model.tokens, model.words) == (total, size)
    better = []
    for row in score_texts(documents.union(odd).withColumn("word", F.lit(0)), model).collect():
        words = split(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        base = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0 and row.perplexity > 1
        if row.doc_id % 7 == 2:
            better.append(row.score > row.base_score)
    assert len(texts) == documents.count() + 4 and sum(better) > 0.95 * len(better)


def test_emissions_of_a_class_sum_to_one(spark):
    rows = spark.createDataFrame([("a b a c a b",), ("b a c c",)], "text string")
    model = fit_classes(rows)
    _, classes = model.classes.find(model.common.prints)
    listed, _ = model.classes.find(model.common.prints)
    classes = [c if ok else class_model.END_CLASS for c, ok in zip(classes, listed)]
    for c in set(classes):
        seen = sum((t - model.discount) / (model.totals[c] + 1) for t, k in zip(model.common.values, classes) if k == c)
        assert math.isclose(seen + 10 ** model.unseen[c], 1)
    assert all(math.isclose(row.sum(), 1) for row in 10**model.moves)


def test_no_training_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_classes(none)
    assert score_texts(none, model).collect() == []
    row = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)


def test_every_document_is_scored(spark, small_dir):
    assert jobs.language_model_scores(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_all_frequent_words_are_clustered(spark):
    # Made-up words: 3,000 nouns and 3,000 verbs, always in turn, with endings that say nothing.
    rows = spark.range(3_000).select(F.array_join(F.array_repeat(F.concat(F.lit("n"), F.col("id") % 3_000, F.lit("xyz v"), F.col("id") * 7 % 3_000, F.lit("xyz")), 60), " ").alias("text"))
    model = fit_classes(rows)
    assert len(model.classes.prints) == 6_000 and (model.classes.values < class_model.CLASSES).all()
    assert model.totals[class_model.CLASSES : class_model.END_CLASS].sum() == 0


def test_repeated_and_missing_ids_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(class_model, "LOCAL_WORDS", 1)  # so that words need the join
    # Made-up rows: one repeated, two without an id.
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (None, "b c d")], "doc_id long, text string")
    found = score_texts(rows, fit_classes(rows)).select("doc_id", "n_tokens").collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 2), (0, 4), (1, 3), (1, 3)]


def test_small_parts_are_counted_together(monkeypatch):
    monkeypatch.setattr(class_model, "COUNTED", 5)
    parts = [(np.arange(i, i + 2), np.full(2, i)) for i in range(7)]
    found = list(class_model.gathered(iter(parts)))
    assert [len(a) for a, _ in found] == [6, 6, 2]
    assert [np.concatenate(c).tolist() for c in zip(*found)] == [np.concatenate(c).tolist() for c in zip(*parts)]
