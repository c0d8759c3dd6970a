"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of a text, with
a covariance shrunk towards its diagonal. The Cholesky factors are computed once;
a text's score compares its log-densities under both classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import as_bytes, packed, slices, split_words

#: Share of the covariance taken from its diagonal, and variance added to each statistic.
SHRINKAGE, FLOOR = 0.2, 0.05
#: Kinds of bytes whose shares are statistics.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]=+~^_\\/@",
    "stops": b".,;:",
    "marks": b"!?",
    "lines": b"\n",
}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has the row of no words."""
    data, bounds = packed(texts)
    words = split_words(texts, lower=True)
    count, size = words.counts, np.diff(bounds)
    word_bytes = np.add.reduceat(np.append(words.ends - words.starts, 0), words.firsts[:-1]) * (count > 0)
    shares = []
    for members in KINDS.values():
        sums = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[data])])
        shares.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, 1))
    text_of = words.text_of
    order = np.lexsort((words.prints, text_of))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.prints[order]) != 0) | (np.diff(text_of[order]) != 0)
    distinct = np.bincount(text_of[order][new], minlength=len(count))
    same = np.zeros(len(order), bool)
    same[1:] = (words.prints[1:] == words.prints[:-1]) & (text_of[1:] == text_of[:-1])
    repeats = np.bincount(text_of[same], minlength=len(count))
    # Herdan's index: distinct words grow as a power of all words, at any length.
    richness = np.log(np.maximum(distinct, 1) + 1) / np.log(np.maximum(count, 1) + 1)
    columns = [np.log1p(np.minimum(count, 200)), word_bytes / np.maximum(count, 1) / 4, 8 * (1 - richness)]
    columns += [np.log1p(100 * share) for share in shares]
    columns += [np.log1p(100 * repeats / np.maximum(count, 1))]
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """Per class (poor, good): mean, inverse Cholesky factor, and log share less half the log determinant."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        poor, good = (k - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, k in self.classes)
        return 1 / (1 + np.exp(np.clip(poor - good, -50, 50)))


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on (text, label) rows from sums over the sample; label 1 is good.

    A class without texts gets the distribution of all texts and the share of one text.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, good = statistics(batch["text"]), np.array(batch["label"].to_pylist()) == 1
            kept = [rows[~good], rows[good]]
            sums = [[len(x), *x.sum(axis=0), *(x.T @ x).ravel()] for x in kept]
            yield pa.RecordBatch.from_pydict({"good": [0, 1], "sums": sums})

    parts = sample.select(as_bytes().alias("text"), "label").mapInArrow(add_up, "good long, sums array<double>")
    totals = parts.select("good", F.posexplode("sums")).groupBy("good", "pos").agg(F.sum("col").alias("total")).collect()
    width = len(KINDS) + 4
    sums = np.zeros((2, 1 + width + width * width))
    for row in totals:
        sums[row.good, row.pos] = row.total
    whole, classes = sums.sum(axis=0), []
    for own in sums:
        used = own if own[0] > 1 else whole
        count = max(used[0], 1)
        mean = used[1 : width + 1] / count
        spread = used[width + 1 :].reshape(width, width) / count - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + FLOOR * np.eye(width)
        factor = np.linalg.cholesky(spread)
        share = np.log(max(own[0], 1) / max(whole[0], 1))
        classes.append((mean, np.linalg.inv(factor), share - np.log(np.diag(factor)).sum()))
    return QualityModel(classes)


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that a text is good; null texts count as empty."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop("quality")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            scores = pa.array(shared.value.scores(statistics(batch["_text"])), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "quality"])

    schema = rows.withColumn("quality", F.lit(None).cast("double")).schema
    return rows.withColumn("_text", as_bytes()).mapInArrow(score, schema)
