"""Splitting texts in bounded memory."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from pyspark.sql import functions as F

from shopstream.llm.texts import BATCH_BYTES, BATCH_SETTING, POWERS, slices, split_words, stored


def test_splitting_many_texts_takes_little_memory():
    """Several tasks share an executor, so each may hold only a few dozen megabytes besides its rows."""
    batch = pa.RecordBatch.from_pydict({"text": [b"some words of a text " * 100] * 3000})
    POWERS.clear()
    tracemalloc.start()
    try:
        counts = [split_words(part["text"]).counts.sum() for part in slices([batch])]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts) == 3000 * 500
    assert peak < 40e6, peak


def test_stored_rows_reach_python_in_small_batches(spark):
    """2,000 texts of 10,000 characters each, in one task."""

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(BATCH_SETTING)
    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("some words"), 1000).alias("text"))
    sizes = [r.size for r in stored(texts.mapInArrow(measure, "size long"), "batches").collect()]
    assert sum(sizes) > 20e6 and max(sizes) < 1.5 * BATCH_BYTES
    assert spark.conf.get(BATCH_SETTING) == before
