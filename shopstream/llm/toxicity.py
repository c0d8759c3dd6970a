"""Toxic passages as maximum-scoring segments of token log-odds.

Each token's score is its log-odds between toxic and other documents, with a
Dirichlet prior taken from the words that begin alike, so that rare forms of a
known stem score like their stem. A linear-time scan finds all maximal scoring
segments of a document. Their scores are compared with the extreme-value
distribution of segments that chance gives in a text of that length, and the
excess over chance is mapped to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.decontaminate import normalised_words
from shopstream.llm.texts import as_bytes, slices

#: Leading bytes that words of one stem share.
STEM_BYTES = 5
#: Prior strength in words, for a word given its stem and for a stem given the corpus.
PRIOR = 2.0
#: Standard errors by which a score must differ from 0 to be used.
SIGNIFICANT = 3.5
#: A passage's least score, in nats, when the rate of chance passages is counted.
CHANCE_SCORE = 3.0


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, from left to right.

    Keeps a list of candidate segments with the running totals before and after
    each; a new segment absorbs candidates while that raises its score.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = at, before
        while found:
            # The nearest candidate that begins lower; those between can never be joined.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, at + 1, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


@dataclass
class PassageModel:
    """Token scores, the score of all other tokens, and the calibration."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    other: float
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """The maximal segments; stretches of unscored words count as one step each."""
        scores = np.fromiter(map(self.words.get, words, repeat(np.nan)), np.float64, len(words))
        for i in np.flatnonzero(np.isnan(scores)):
            scores[i] = self.stems.get(words[i][:STEM_BYTES], self.other)
        marked = np.flatnonzero(scores > 0)
        if not len(marked):
            return []
        sums = np.concatenate([[0.0], np.cumsum(scores)])
        gaps = sums[marked] - np.concatenate([[0.0], sums[marked[:-1] + 1]])
        steps = np.column_stack([gaps, scores[marked]]).ravel().tolist()
        return [(int(marked[a // 2]), int(marked[(b - 1) // 2]) + 1, s) for a, b, s in maximal_segments(steps)]

    def excess(self, words: list[bytes], passages: list[tuple[int, int, float]]) -> float:
        """Nats by which the passages exceed what chance gives in a text of this length."""
        chance = np.log(self.rate * max(len(words), 1))
        return sum(max(0.0, self.decay * score - chance) for _, _, score in passages)

    def probability(self, excess: float) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * min(excess, 50.0)))))


def log_odds(toxic: np.ndarray, clean: np.ndarray, rates: np.ndarray, sizes: tuple[float, float]) -> np.ndarray:
    """Log-odds per word given counts per class and prior rates; 0 where chance could give the counts."""
    plain = np.log((toxic + 0.5) / sizes[0]) - np.log((clean + 0.5) / sizes[1])
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    odds = np.log((toxic + PRIOR * rates) / sizes[0]) - np.log((clean + PRIOR * (1 - rates)) / sizes[1])
    return np.where(np.abs(plain) > SIGNIFICANT * error, odds, 0.0)


def fit_passages(sample: DataFrame) -> PassageModel:
    """Fit on (text, label) rows, a bounded sample; without both labels, nothing is toxic.

    A word counts once per text, and equal texts count once, so that neither a
    word said over and over nor a copied text passes for evidence.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = (Counter(), Counter())
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                counts[label == 1].update(set(normalised_words(text)))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"word": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]})

    sample = sample.select(as_bytes().alias("text"), "label").distinct()
    words = sample.mapInArrow(count, "word binary, clean long, toxic long").groupBy("word")
    table = words.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    stems = table.groupBy(F.substring("word", 1, STEM_BYTES).alias("word")).agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    sizes = table.agg(F.sum("toxic"), F.sum("clean")).first()
    if not sizes[0] or not sizes[1]:
        return PassageModel({}, {}, -1.0, intercept=-5.0)
    share = sizes[0] / (sizes[0] + sizes[1])
    marked = stems.where(F.col("toxic") >= 3).toPandas()
    odds = log_odds(marked.toxic.to_numpy(), marked.clean.to_numpy(), np.full(len(marked), share), sizes)
    stem_scores = {bytes(w): s for w, s in zip(marked.word, odds, strict=True)}
    stem_rates = {bytes(w): (t + PRIOR * share) / (t + c + PRIOR) for w, t, c in zip(marked.word, marked.toxic, marked.clean, strict=True)}
    listed = table.where(F.col("toxic") + F.col("clean") >= 3).where(F.col("toxic") >= 1).toPandas()
    rates = np.array([stem_rates.get(bytes(w)[:STEM_BYTES], share) for w in listed.word])
    odds = log_odds(listed.toxic.to_numpy(), listed.clean.to_numpy(), rates, sizes)

    # Words without a marked score share what the marked ones leave; it must be negative.
    loud = odds > 0
    left = (sizes[0] - listed.toxic[loud].sum()) / sizes[0], (sizes[1] - listed.clean[loud].sum()) / sizes[1]
    other = min(-0.01, float(np.log(max(left[0], 1e-9) / max(left[1], 1e-9))))
    word_scores = {bytes(w): float(s) if s > 0 else other for w, s in zip(listed.word, odds, strict=True)}
    model = PassageModel(word_scores, {w: float(s) for w, s in stem_scores.items() if s > 0}, other)
    shares = listed.clean[loud].to_numpy() / sizes[1]
    model.decay = chance_decay(np.append(odds[loud], other), np.append(shares, 1 - shares.sum()))
    return calibrated(model, sample)


def chance_decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over words of clean texts."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        if shares @ np.exp(np.minimum(middle * scores, 700)) < 1:
            low = middle
        else:
            high = middle
    return low


def calibrated(model: PassageModel, sample: DataFrame) -> PassageModel:
    """Set the rate of chance passages from clean texts, then fit the logistic map."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, scores = [], []
            for text in batch["text"].to_pylist():
                words = normalised_words(text)
                sizes.append(len(words))
                scores.append([s for _, _, s in shared.value.passages(words)])
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(sizes, pa.int64()), pa.array(scores, pa.list_(pa.float64()))], ["label", "size", "scores"])

    seen = sample.mapInArrow(measure, "label int, size long, scores array<double>").toPandas()
    clean = seen[seen.label != 1]
    chance = sum(np.sum(np.array(scores) >= CHANCE_SCORE) for scores in clean.scores)
    model.rate = (chance + 1) / (clean["size"].sum() * np.exp(-model.decay * CHANCE_SCORE) + 1)
    x = np.array([min(50.0, model.excess(range(n), [(0, 0, s) for s in scores])) for n, scores in zip(seen["size"], seen.scores, strict=True)])
    design, target, weights = np.column_stack([np.ones(len(x)), x]), (seen.label == 1).to_numpy(float), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, design.T @ (target - p) - 0.01 * weights), -2, 2)
    model.intercept, model.slope = float(weights[0]), max(float(weights[1]), 1e-3)
    return model


def score_passages(rows: DataFrame, model: PassageModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages``: word positions and scores.

    Null and empty texts have no passage and get the score of a text without one.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop("toxicity", "toxic_passages")
    passage = pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())])
    schema = rows.withColumns({
        "toxicity": F.lit(None).cast("double"),
        "toxic_passages": F.lit(None).cast("array<struct<first_word:int,end_word:int,score:double>>"),
    }).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            scores, passages = [], []
            for text in batch["_text"].to_pylist():
                words = normalised_words(text)
                found = shared.value.passages(words)
                scores.append(shared.value.probability(shared.value.excess(words, found)))
                passages.append([dict(zip(("first_word", "end_word", "score"), p, strict=True)) for p in found])
            columns = [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "toxicity", "toxic_passages"])

    return rows.withColumn("_text", as_bytes()).mapInArrow(score, schema)
