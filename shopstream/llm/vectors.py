"""Embedding columns as matrices, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers held in one matrix at most, but for a single vector.
BLOCK_NUMBERS = 1 << 19


def common_length(rows: DataFrame, column: str) -> int:
    """The length that most vectors have; 0 if there are none."""
    lengths = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def vector_blocks(batches: Iterable[pa.RecordBatch], column: str, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows whose vector has this length and only finite numbers, with these vectors as a matrix of doubles."""
    step = max(1, BLOCK_NUMBERS // max(length, 1))
    for batch in batches:
        for start in range(0, len(batch), step):
            block = batch.slice(start, step)
            block = block.filter(pc.equal(pc.list_value_length(block[column]), length))
            numbers = block[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            matrix = numbers.reshape(len(block), length)
            whole = np.isfinite(matrix).all(axis=1)
            yield block.filter(pa.array(whole)), matrix[whole]
