"""Removed words against a dictionary of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopstream.llm.repeats import WINDOW, remove_repeats, window_prints
from shopstream.llm.texts import prefix_sums, split_words


def slow_removal(rows):
    first = {}
    split = {doc: (text or "").encode().split() for doc, text in rows}
    for doc in sorted(split):
        for i in range(len(split[doc]) - WINDOW + 1):
            first.setdefault(tuple(split[doc][i : i + WINDOW]), doc)
    out = {}
    for doc, words in split.items():
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i : i + WINDOW])] < doc:
                gone |= set(range(i, i + WINDOW))
        out[doc] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def made_up_texts():
    """Texts that share passages of about 50 words, some of few different words or of long runs."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(draw.choice([2, 5, 1000]))}"
    passages = [[word() for _ in range(draw.choice([49, 50, 51, 70, 200]))] for _ in range(12)]
    passages += [["run"] * 60, ["a", "b"] * 40, ["x", "x", "y"] * 30]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(draw.randrange(4)):
            words += [word() for _ in range(draw.randrange(20))] + draw.choice(passages)
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    texts += [None, "", " ", "é " * 49, "é " * 51, "é " * 30_000, texts[0], texts[0]]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_removal_equals_a_dictionary_of_windows(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("starts", F.lit("x"))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(documents).collect()}
    assert found == slow_removal(rows)


def test_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(documents).collect()}
    assert found == slow_removal([tuple(r) for r in documents.collect()])
    assert remove_repeats(documents.limit(0)).collect() == []


def test_repeated_and_missing_doc_ids(spark):
    """Rows of one doc_id have no claim on each other's passages; rows without one take no part."""
    passage, other = " ".join(f"p{i}" for i in range(60)), " ".join(f"q{i}" for i in range(55))
    rows = [
        (None, passage),
        (None, None),
        (3, f"{passage} end"),
        (3, f"a few words more {passage} {other}"),
        (3, "short"),
        (3, None),
        (5, f"{other} tail"),
        (5, f"new {passage}"),
        (5, f"new {passage}"),
    ]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = [(doc, len((text or "").split()), 0, text or "") for doc, text in rows[:6]]
    cut = [(5, 56, 55, "tail"), (5, 61, 60, "new"), (5, 61, 60, "new")]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, whole + cut))


def test_windows_that_share_one_fingerprint_differ_in_the_other():
    words = split_words(pa.array([" ".join(f"w{i}" for i in range(WINDOW + 1)).encode()], pa.binary()))
    colliding = np.zeros(len(words.prints) + 1, np.uint64)
    first, control = window_prints(words, colliding, np.array([0, 1]))
    assert first[0] == first[1]
    assert control[0] != control[1]
    assert len(set(window_prints(words, prefix_sums(words.prints), np.array([0, 1]))[0])) == 2


def test_window_fingerprints_take_twelve_bytes():
    """All windows of a corpus are shuffled with them."""
    words = split_words(pa.array([" ".join(f"w{i}" for i in range(WINDOW)).encode()], pa.binary()))
    assert sum(p.itemsize for p in window_prints(words, prefix_sums(words.prints), np.array([0]))) == 12
