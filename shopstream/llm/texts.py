"""Texts as bytes and word fingerprints, for operators that work on Arrow batches.

A column of texts is handled as one byte buffer with bounds per text, cut into
slices of half a megabyte, so that memory does not depend on the batch size.
Words get 64-bit fingerprints from prefix sums over the buffer, so the
fingerprint of any word, or of any run of words, costs the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.warehouse import table_file, work_root

SLICE_BYTES = 1 << 19
#: The session setting for the bytes of rows that a Python process gets at once, and its value for texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, name))


def as_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null becomes empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary"))


def remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a fixed split of the rows."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let rows go to Python in batches of few megabytes, however long their texts are.

    Spark and the Python process both hold whole batches, for each task of an executor.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs one task, not the job.
    """
    spark = rows.sparkSession
    path = work_root(spark, f"llm-{name}")
    with small_batches(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the bounds of its values in them."""
    wide = pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most SLICE_BYTES of text, or one text."""
    for batch in batches:
        bounds = packed(batch.column(column))[1]
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(bounds, bounds[start] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


#: The longest run of powers needed so far, per base.
POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    if base not in POWERS or len(POWERS[base]) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        POWERS[base] = np.multiply.accumulate(factors)
    return POWERS[base][:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted running sums, from which ``span_prints`` reads any span's fingerprint."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_prints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each span of the values: equal spans have equal ones."""
    spans = (sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts]
    return mixed(spans + (ends - starts).astype(np.uint64))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IS_SPACE = np.isin(np.arange(256), list(SPACES))


@dataclass
class Words:
    """The words of some texts: fingerprints, byte spans, and where each text's words begin."""

    prints: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(column: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """The runs of bytes other than ``separators`` in each text; ``lower`` folds A-Z first."""
    data, bounds = packed(column)
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(none.astype(np.uint64), np.zeros(len(bounds), np.int64), none, none)
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = prefix_sums(BYTE_VALUES[LOWER[data] if lower else data])
    return Words(span_prints(sums, starts, ends), np.searchsorted(starts, bounds), starts, ends)
