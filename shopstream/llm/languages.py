"""Language identification, word by word, with a linear-chain conditional random field.

Each word is scored from its affixes, its byte n-grams and the word itself as a
lexicon entry; learned transitions tie neighbouring words. The forward-backward
recursions give every word's language probabilities, also in texts that switch
languages, and their sum over the letters gives the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import BYTE_VALUES, LOWER, as_bytes, packed, prefix_sums, slices, span_prints, split_words

#: About how many texts of each language the model is fitted on.
FIT_TEXTS = 250
FEATURES = 1 << 18
#: Passes over the sample; from the second half on, words carry the labels the model gives them.
PASSES = 6
#: Words of a text that are walked one after the other.
BLOCK_WORDS = 64
UNDETERMINED = "und"
#: All but ASCII letters and bytes of other characters separate words.
NO_LETTER = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])


@dataclass
class Sequences:
    """The words of some texts as hashed features, and where each text's words begin."""

    affixes: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Sequences:
        words = split_words(column, lower=True, separators=NO_LETTER)
        data = LOWER[packed(column)[0]]
        sums = prefix_sums(BYTE_VALUES[data])
        starts, ends = words.starts, words.ends
        spans = [
            (starts, ends),
            (starts, np.minimum(starts + 2, ends)),
            (starts, np.minimum(starts + 4, ends)),
            (np.maximum(ends - 2, starts), ends),
            (np.maximum(ends - 4, starts), ends),
        ]
        prints = [span_prints(sums, a, b) + np.uint64(kind << 40) for kind, (a, b) in enumerate(spans)]
        affixes = np.column_stack(prints) % np.uint64(FEATURES)
        places = np.arange(max(0, len(data) - 2))
        grams = np.zeros(len(data), np.int64)
        grams[: len(places)] = (data[:-2].astype(np.int64) * 65536 + data[1:-1].astype(np.int64) * 256 + data[2:]) * 40503 % FEATURES if len(places) else 0
        return cls(affixes.astype(np.int64), grams, starts, ends, words.firsts)

    @property
    def gram_ends(self) -> np.ndarray:
        return np.maximum(self.ends - 2, self.starts)


def steps(bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The stretches that have a first item with its place, then those that have a second, and so on."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    lefts = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    return [(order[:left], bounds[order[:left]] + step) for step, left in enumerate(lefts)]


def scaled(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Feature weights per language, and transition weights between languages."""

    languages: list[str]
    affixes: np.ndarray
    grams: np.ndarray
    moves: np.ndarray

    def posteriors(self, texts: Sequences) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, and the expected number of moves between languages."""
        count = len(self.languages)
        gram_sums = np.zeros((len(texts.grams) + 1, count))
        np.cumsum(self.grams[texts.grams], axis=0, out=gram_sums[1:])
        scores = gram_sums[texts.gram_ends] - gram_sums[texts.starts]
        for kind in range(texts.affixes.shape[1]):
            scores += self.affixes[texts.affixes[:, kind]]
        local = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
        moves, (ahead, behind) = np.exp(self.moves), self._recursions(local, texts.firsts)
        inner = np.ones(len(local), bool)
        inner[texts.firsts[:-1][np.diff(texts.firsts) > 0]] = False
        inner = np.flatnonzero(inner)
        before, after = ahead[inner - 1], scaled(local[inner] * behind[inner])
        expected = before.T @ (after / np.einsum("ij,ij->i", before @ moves, after)[:, None]) * moves
        return scaled(ahead * behind), expected

    def _recursions(self, local: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the words up to each one, and those after it, say about its language.

        Texts are cut into blocks that are walked side by side, so that a long text takes
        few steps. Each block's product of transitions carries the state across it.
        """
        count, moves = len(self.languages), np.exp(self.moves)
        blocks = np.concatenate([[0], np.cumsum(-(-np.diff(firsts) // BLOCK_WORDS))])
        text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(blocks))
        within = np.arange(len(text_of)) - blocks[text_of]
        walk = steps(np.append(firsts[text_of] + BLOCK_WORDS * within, len(local)))
        opening = (within == 0)[:, None]

        across = np.where(opening[:, None], np.eye(count), moves)
        for step, (block, at) in enumerate(walk):
            product = (across[block].reshape(-1, count) @ moves).reshape(-1, count, count) if step else across[block]
            product = product * local[at][:, None]
            across[block] = product / product.sum(axis=(1, 2), keepdims=True)
        enter, leave = np.ones((2, len(text_of), count))
        chain = steps(blocks)[1:]
        for _, block in chain:
            enter[block] = scaled(np.einsum("ij,ijk->ik", enter[block - 1], across[block - 1]))
        for _, block in reversed(chain):
            leave[block - 1] = scaled(np.einsum("ijk,ik->ij", across[block], leave[block]))

        ahead, behind = np.empty_like(local), np.empty_like(local)
        enter = np.where(opening, 1.0, enter @ moves)
        for step, (block, at) in enumerate(walk):
            ahead[at] = scaled(local[at] * (ahead[at - 1] @ moves if step else enter[block]))
        for step, (block, at) in reversed([*enumerate(walk)]):
            ending = block[len(walk[step + 1][0]) if step + 1 < len(walk) else 0 :]
            behind[at[len(at) - len(ending) :]] = leave[ending]
            if step:
                behind[at - 1] = scaled((local[at] * behind[at]) @ moves.T)
        return ahead, behind


def texts_per_language(documents: DataFrame, column: str = "lang", size: int = FIT_TEXTS) -> DataFrame:
    """About ``size`` documents of each language, or all if there are fewer, as (text, label).

    The choice follows a hash of the row, so it is the same in each run, and no
    language is missing however rare it is.
    """
    rows = documents.where(F.col(column).isNotNull()).select("doc_id", "text", F.col(column).alias("label"))
    shares = rows.groupBy("label").agg((F.lit(size) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(shares), "label").where(place < F.col("share")).select("text", "label")


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Fit on (text, label) rows: a bounded sample of texts and their languages.

    At first every word carries its text's language; later passes use the labels
    that the model gives, so that words of switched passages teach transitions.
    """
    rows = sample.select(as_bytes().alias("text"), "label").toArrow().combine_chunks()
    languages = sorted(set(rows["label"].to_pylist())) or [UNDETERMINED]
    size = len(languages)
    model = LanguageModel(languages, np.zeros((FEATURES, size)), np.zeros((FEATURES, size)), np.zeros((size, size)))
    squares = [np.full_like(w, 1e-2) for w in (model.affixes, model.grams, model.moves)]
    parts = []
    for batch in slices(rows.to_batches()):
        label = np.array([languages.index(x) for x in batch["label"].to_pylist()])
        texts = Sequences.of(batch["text"])
        parts.append((texts, np.repeat(label, np.diff(texts.firsts))))
    for number in range(PASSES):
        for texts, given in parts:
            found, expected = model.posteriors(texts)
            labels = given if number < PASSES // 2 else found.argmax(axis=1)
            gap = np.eye(size)[labels] - found
            inner = np.ones(len(labels), bool)
            inner[texts.firsts[:-1][texts.firsts[:-1] < len(labels)]] = False
            seen = np.zeros((size, size))
            np.add.at(seen, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
            lengths = texts.gram_ends - texts.starts
            inside = np.repeat(texts.starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum()) if len(labels) else np.zeros(0, int)
            steps = [np.zeros_like(model.affixes), np.zeros_like(model.grams), seen - expected]
            for j in range(size):
                for kind in range(texts.affixes.shape[1]):
                    steps[0][:, j] += np.bincount(texts.affixes[:, kind], gap[:, j], FEATURES)
                steps[1][:, j] = np.bincount(texts.grams[inside], np.repeat(gap[:, j], lengths), FEATURES)
            for weights, square, step in zip((model.affixes, model.grams, model.moves), squares, steps, strict=True):
                square += step**2
                weights += 0.3 * step / np.sqrt(square)
    model.moves = np.clip(model.moves, -6, 6)
    return model


def label_languages(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, its ``language_share`` (0 to 1) and ``language_mix``, the share of each language.

    Shares are of the text's letters. A null text, or one without letters, is
    'und' with share 0 and an empty mix.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    added = {"language": "string", "language_share": "double", "language_mix": "map<string,double>"}
    rows = rows.drop(*added)
    schema = rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.languages
        for batch in slices(batches, "_text"):
            texts = Sequences.of(batch["_text"])
            found, _ = shared.value.posteriors(texts)
            sums = np.zeros((len(found) + 1, len(names)))
            np.cumsum(found * (texts.ends - texts.starts)[:, None], axis=0, out=sums[1:])
            totals = sums[texts.firsts[1:]] - sums[texts.firsts[:-1]]
            letters = totals.sum(axis=1)
            known = (letters > 0) & np.array(batch["_lettered"].to_pylist(), bool)
            shares = totals / np.maximum(letters, 1)[:, None]
            best = shares.argmax(axis=1)
            new = [
                pa.array([names[i] if ok else UNDETERMINED for i, ok in zip(best, known, strict=True)], pa.string()),
                pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                pa.array([list(zip(names, s, strict=True)) if ok else [] for s, ok in zip(shares.tolist(), known, strict=True)], pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], [*batch.schema.names[:-2], *added])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.withColumns({"_lettered": lettered, "_text": as_bytes()}).mapInArrow(label, schema)
