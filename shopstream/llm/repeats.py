"""Removal of long passages that an earlier document already has, by recompression.

Rounds of recompression give words, short runs of equal words, and then pairs of
neighbouring symbols names that depend only on their content. Equal passages thus
get equal symbols, except for a few at their ends. Every window of 50 words is
known by one symbol well inside it, together with the words that all windows with
this symbol share. Only where such a key occurs in several documents are the
windows themselves compared, and the words of repeated ones removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import Words, as_bytes, mixed, packed, prefix_sums, slices, span_prints, split_words

WINDOW = 50
LONGEST_RUN, PAIR_ROUNDS = 3, 2
#: Words of a symbol at most.
LONGEST = LONGEST_RUN << PAIR_ROUNDS
#: Words at a window's end whose symbols may depend on what stands outside it:
#: a run, then one symbol of each pair round.
MARGIN = LONGEST_RUN + sum(LONGEST_RUN << i for i in range(PAIR_ROUNDS))
#: Any stretch of this many words holds a whole symbol.
assert WINDOW - 2 * MARGIN >= 2 * LONGEST - 1
#: 64-bit cells of the filter of shared keys: 16 MB, whatever the number of keys.
FILTER_CELLS = 1 << 21


def merged(names: np.ndarray, starts: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with those from ``first`` on, ``length`` at a time, replaced by one named for them."""
    sums = prefix_sums(names)
    names = names.copy()
    names[first] = span_prints(sums, first, first + length)
    inner = np.zeros(len(names) + 1, np.int64)
    np.add.at(inner, first + 1, 1)
    np.add.at(inner, first + length, -1)
    kept = np.cumsum(inner)[:-1] == 0
    return names[kept], starts[kept]


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols that the texts' words are compressed to."""
    names, starts, text_of = words.prints, np.arange(len(words.prints)), words.text_of
    if not len(names):
        return names, starts
    begins = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text_of[1:] != text_of[:-1])]))
    lengths = np.diff(np.append(begins, len(names)))
    short = (lengths > 1) & (lengths <= LONGEST_RUN)
    names, starts = merged(names, starts, begins[short], lengths[short])
    for number in range(PAIR_ROUNDS):
        # A pair is a symbol of the left class before one of the right class, so pairs never overlap.
        left = (mixed(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        same = text_of[starts[1:]] == text_of[starts[:-1]]
        first = np.flatnonzero(left[:-1] & ~left[1:] & same)
        names, starts = merged(names, starts, first, np.full(len(first), 2))
    return names, starts


@dataclass
class Windows:
    """All windows of some texts: first word, text, and key."""

    starts: np.ndarray
    text_of: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: Words, sums: np.ndarray) -> Windows:
        counts = np.maximum(words.counts - WINDOW + 1, 0)
        text_of = np.repeat(np.arange(len(counts)), counts)
        begins = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(words.firsts[:-1], counts)
        if not len(begins):
            return cls(begins, text_of, np.zeros(0, np.uint64))
        names, starts = symbols(words)
        ends = np.append(starts[1:], len(words.prints))
        rank = mixed(names ^ np.uint64(0x5BD1E995))
        low = np.searchsorted(starts, begins + MARGIN)
        high = np.searchsorted(ends, begins + WINDOW - MARGIN, side="right")
        best = low.copy()
        for step in range(1, int((high - low).max())):
            at = np.minimum(low + step, high - 1)
            best = np.where(rank[at] < rank[best], at, best)
        # All windows with this symbol have the words around it in common.
        keys = span_prints(sums, starts - MARGIN * (starts >= MARGIN), np.minimum(ends + MARGIN, len(words.prints)))
        return cls(begins, text_of, keys[best])


def cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's filter cell, and the three bits it sets there."""
    keys = mixed(keys)
    bits = [np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63)) for shift in (40, 46, 52)]
    return (keys % np.uint64(FILTER_CELLS)).astype(np.int64), bits[0] | bits[1] | bits[2]


def shared_keys(texts: DataFrame) -> np.ndarray:
    """A filter of the keys that occur in several documents.

    Its size is fixed: with very many keys it lets more windows through to be
    compared, and the result stays the same.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            windows = Windows.of(words, prefix_sums(words.prints))
            new = np.ones(len(windows.keys), bool)
            new[1:] = (windows.keys[1:] != windows.keys[:-1]) | (windows.text_of[1:] != windows.text_of[:-1])
            documents = batch["doc_id"].take(pa.array(windows.text_of[new]))
            yield pa.RecordBatch.from_arrays([pa.array(windows.keys[new].view(np.int64)), documents], ["key", "doc_id"])

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bits = cells(batch["key"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(bits.view(np.int64))], ["cell", "bits"])

    found = texts.select("doc_id", "text").mapInArrow(keys, "key long, doc_id long").groupBy("key")
    several = found.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    rows = several.select("key").mapInArrow(places, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(FILTER_CELLS, np.uint64)
    filled[rows["cell"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filled


def window_prints(words: Words, sums: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Two fingerprints of the window at each of ``begins``, of 64 and 32 bits; the second weighs other numbers for the same words."""
    control = prefix_sums(mixed(words.prints))
    prints = [span_prints(values, begins, begins + WINDOW) for values in (sums, control)]
    return [prints[0].view(np.int64), (prints[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)]


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, starts): the first words of windows that also start in a document with a smaller doc_id.

    Windows are the same if two independent fingerprints of their words agree, 96 bits
    in all: 64 alone would meet by chance among the windows of a very large corpus.
    """
    shared = texts.sparkSession.sparkContext.broadcast(shared_keys(texts))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            sums = prefix_sums(words.prints)
            windows = Windows.of(words, sums)
            cell, bits = cells(windows.keys)
            kept = np.flatnonzero(shared.value[cell] & bits == bits)
            begins, text_of = windows.starts[kept], windows.text_of[kept]
            prints = window_prints(words, sums, begins)
            at = (begins - words.firsts[text_of]).astype(np.int32)
            owners = [batch[name].take(pa.array(text_of)) for name in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, prints), *owners, pa.array(at)], names)

    names = ["window", "control", "doc_id", "text_key", "start"]
    # Found twice rather than stored: a second pass over the texts takes less than the disk for all windows.
    windows = texts.mapInArrow(candidates, "window long, control int, doc_id long, text_key long, start int")
    same = ["window", "control"]
    firsts = windows.groupBy(same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = windows.join(firsts.select(*same, "first"), same).where("doc_id > first")
    return later.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"))


def remove_repeats(rows: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of each document.

    Each word goes that lies in a window of 50 words which also starts in a
    document with a smaller doc_id; the first document keeps its passage. Kept
    words are joined by one space. Null texts have no words; texts under 50 words
    stay whole. Rows that share a doc_id are judged one by one, and none is earlier
    than the other; rows without a doc_id stay whole and make no passage a repeat.
    """
    texts = rows.select(F.col("doc_id").cast("long"), as_bytes().alias("text"))
    # Tells rows of one doc_id apart; rows with equal texts have the same windows anyway.
    texts = texts.withColumn("text_key", F.xxhash64("text"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"])
            data = packed(batch["text"])[0].tobytes()
            removed, kept = [], []
            for i, starts in enumerate(batch["starts"]):
                own = slice(words.firsts[i], words.firsts[i + 1])
                edges = np.zeros(own.stop - own.start + 1, np.int64)
                if starts.is_valid:
                    begins = starts.values.to_numpy()
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + WINDOW, -1)
                stay = np.cumsum(edges)[:-1] == 0
                removed.append(len(stay) - int(stay.sum()))
                spans = zip(words.starts[own][stay].tolist(), words.ends[own][stay].tolist(), strict=True)
                kept.append(b" ".join([data[a:b] for a, b in spans]))
            columns = [batch["doc_id"], pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    marked = texts.join(repeated_windows(texts.where("doc_id is not null")), ["doc_id", "text_key"], "left")
    return marked.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")
