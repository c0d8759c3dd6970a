"""Benchmark hits against a plain search, and the removal of hit words."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shopstream.llm.decontaminate import cut_hits, find_benchmark_hits

ITEM = "One two three four five six seven eight nine ten eleven twelve"
ITEMS = [("a", ITEM), ("b", "tiny item"), ("b", "tiny item"), ("c", None), ("d", "..."), (None, "nameless thing"), ("e", ITEM.upper())]
DOCUMENTS = [
    (1, f"Before, it. {ITEM.replace(' ', '-')}! After."),
    (2, "two three four five six seven eight nine ten eleven and more"),
    (3, "two three four five six seven eight nine ten"),
    (4, None),
    (5, ""),
    (6, "a TINY item, a nameless thing"),
    (7, "tiny item"),
    (8, "one two " * 20_000 + ITEM),
    (8, "clean"),
]


def slow_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        size = min(10, len(parts))
        for a in range(len(parts) - size + 1 if size else 0):
            for b in range(len(own) - size + 1):
                if own[b : b + size] == parts[a : a + size]:
                    hit |= set(range(b, b + size))
                    names |= {name} - {None}
    return len(own), sorted(hit), sorted(names)


def frames(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string").withColumn("item_id", F.lit(0))
    return documents, spark.createDataFrame(ITEMS, "item_id string, text string")


def test_hits_equal_a_plain_search(spark):
    documents, benchmark = frames(spark)
    want = sorted((i, *map(str, slow_hits(t, ITEMS))) for i, t in DOCUMENTS)
    for size in (1 << 20, 60):  # one pass, then several
        found = find_benchmark_hits(documents, benchmark, size).collect()
        assert sorted((r.doc_id, str(r.n_words), str(r.hit_words), str(r.hit_items)) for r in found) == want


def test_cutting_leaves_clean_words(spark):
    documents, benchmark = frames(spark)
    kept = {r.doc_id: r.text for r in cut_hits(find_benchmark_hits(documents.where("doc_id < 8"), benchmark)).collect()}
    assert kept[1] == "Before, it. ! After."
    assert kept[3] == DOCUMENTS[2][1]
    assert kept[4] is None and kept[5] == ""
    assert 7 not in kept  # nothing but a benchmark item


def test_empty_tables(spark):
    documents, benchmark = frames(spark)
    assert find_benchmark_hits(documents.limit(0), benchmark).collect() == []
    assert find_benchmark_hits(documents, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
