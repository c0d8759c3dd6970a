"""Components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shopstream.llm import near_duplicates as near_duplicates_module
from shopstream.llm.components import connected_components
from shopstream.llm.near_duplicates import near_duplicates


def slow_components(rows, size):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        count = max(len(words) - size + 1, min(1, len(words)))
        sets[doc] = {tuple(words[i : i + size]) for i in range(count)}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


def made_up_texts():
    """Groups of edited copies, exact copies, unrelated, short and missing texts."""
    draw = random.Random(3)
    texts = []
    for group in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 20, 60, 150]))]
        for _ in range(draw.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(draw.randrange(1 + len(base) // 8)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += texts[:10] + [None, "", "  ", "one", "ONE", "one two", "one  two", "long " * 20_000, "long " * 19_999]
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_all_pairs(spark):
    rows = made_up_texts()
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "bands": F.lit("x")})
    for size in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, size).collect()}
        assert found == slow_components(rows, size)


def test_copies_of_unlike_copies(spark, monkeypatch):
    """Edits of one source whose own copies are linked with each other only, compared in many small blocks."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(near_duplicates_module, "SLICE_BYTES", 9_000)
    draw = random.Random(8)

    def edited(words, count):
        places = draw.sample(range(len(words)), count)
        return [f"v{draw.randrange(10**6)}" if i in places else word for i, word in enumerate(words)]

    source = [f"w{i}" for i in range(120)]
    texts = [edited(source, 3) for _ in range(60)] + [edited(source, 14) for _ in range(30)]
    for _ in range(4):
        version = edited(source, 16)
        texts += [edited(version, 3) for _ in range(12)]
    draw.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, 2).collect()}
    assert found == slow_components(rows, 2)
    assert 5 < len({component for _, component in found.values()}) < 60


def test_repeated_doc_ids_each_keep_a_row(spark):
    text = "a b c d e f g h"
    rows = spark.createDataFrame([(1, text), (1, text), (1, "x y z"), (2, text), (None, text)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(rows).collect())
    assert found == [(1, 1, 1), (1, 4, 1), (1, 4, 1), (2, 4, 1)]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain).where("component = 0").count() == 301
