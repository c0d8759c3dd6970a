"""Benchmark decontamination: find test passages inside training documents.

The benchmark's windows of ten normalised words form a hash table that every
task holds. A document's words are looked up in the benchmark's vocabulary, and
only where enough known words follow each other is a window compared, word for
word, with the table. The hit words, or the document, can then be removed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import as_bytes, slices, stored

#: Digits, letters and all bytes of non-ASCII characters form words; A-Z are lower-cased.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if WORD.match(bytes([b])) else 32 for b in range(256))
WINDOW_WORDS = 10
#: Benchmark bytes in one hash table; a larger benchmark is scanned in several passes.
PASS_BYTES = 32 << 20


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISED).split()


class WindowTable:
    """The windows of some benchmark items; items shorter than a window are one window."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str | None]]] = defaultdict(dict)
        for item, text in items:
            words = normalised_words(text)
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            size = min(window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                self.windows[size].setdefault(ids[start : start + size].tobytes(), set()).add(item)

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Positions of the words inside any window, and the items these windows come from."""
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        unknown = np.cumsum(np.concatenate([[0], ids == 0]))
        hit, items = np.zeros(len(ids), bool), set()
        for size, windows in self.windows.items():
            for start in np.flatnonzero(unknown[size:] == unknown[: max(0, len(unknown) - size)]):
                if found := windows.get(ids[start : start + size].tobytes()):
                    hit[start : start + size] = True
                    items |= found
        return np.flatnonzero(hit), items


def benchmark_tables(benchmark: DataFrame, pass_bytes: int) -> Iterator[WindowTable]:
    """The benchmark as hash tables of about ``pass_bytes`` of text each, made one at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), as_bytes().alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + total // pass_bytes
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        yield WindowTable((row.item, bytes(row.text)) for row in part.toLocalIterator())


def find_benchmark_hits(rows: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add to each row: n_words, hit_words (positions, ascending) and hit_items (item ids, sorted).

    Null and empty texts have no words and no hits. An item without words has no
    window; one without an id marks words but is not listed. Equal items are all
    listed. An empty benchmark hits nothing.
    """
    found = {"n_words": "long", "hit_words": "array<int>", "hit_items": "array<string>"}
    rows = rows.drop(*found).select("*", *[F.lit(None).cast(t).alias(c) for c, t in found.items()])
    schema = rows.schema
    for number, table in enumerate(benchmark_tables(benchmark, pass_bytes)):
        if number:
            rows = stored(rows, "benchmark-pass")
        shared = rows.sparkSession.sparkContext.broadcast(table)

        def scan(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "_text"):
                counts, positions, items = [], [], []
                for text, before, listed in zip(*(batch[c].to_pylist() for c in ("_text", "hit_words", "hit_items")), strict=True):
                    words = normalised_words(text)
                    hit, names = shared.value.hits(words)
                    counts.append(len(words))
                    positions.append(np.union1d(hit, before).astype(np.int32) if before else hit.astype(np.int32))
                    items.append(sorted({*(listed or ()), *(names - {None})}))
                new = [pa.array(counts, pa.int64()), pa.array(positions, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *new], batch.schema.names[:-1])

        rows = rows.withColumn("_text", as_bytes()).mapInArrow(scan, schema)
    return rows


def cut_hits(rows: DataFrame) -> DataFrame:
    """Remove the hit words, with what stands between them, from each text.

    ``rows`` come from ``find_benchmark_hits``, whose columns are dropped. A
    document all of whose words are hit goes; all others stay.
    """
    schema = rows.drop("n_words", "hit_words", "hit_items").schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, hit in enumerate(batch["hit_words"].to_pylist()):
                if hit:
                    text = texts[i].encode()
                    spans = [m.span() for m in WORD.finditer(text)]
                    runs = np.split(np.array(hit), np.flatnonzero(np.diff(hit) > 1) + 1)
                    bounds = [0, *(b for run in runs for b in (spans[run[0]][0], spans[run[-1]][1])), len(text)]
                    texts[i] = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()
            columns = [pa.array(texts, f.type) if f.name == "text" else c for f, c in zip(batch.schema, batch.columns, strict=True)]
            whole = pa.RecordBatch.from_arrays(columns, batch.schema.names)
            yield whole.select([f.name for f in schema])

    clean = (F.size("hit_words") == 0) | (F.size("hit_words") < F.col("n_words"))
    return rows.where(clean).mapInArrow(cut, schema)
