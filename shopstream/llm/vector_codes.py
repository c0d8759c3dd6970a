"""Compression of vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are refined in rounds of assigning parts and averaging them. A vector
keeps, for each part, its entry, the distance to the second nearest, and the round
in which that distance was measured. All codebooks of earlier rounds are kept, so
a later round knows how far each entry really is from where it was then, which is
never more than the sum of its moves. If the nearest entry is still closer than any
other can have come, the part is settled without comparing the others.

Vectors become whole numbers first, so distances, ties and averages are exact and
don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import stored
from shopstream.llm.vectors import common_length, vector_blocks

#: A number c is kept as floor(STEPS * c).
STEPS = 256
#: Widens bounds by more than rounding can take off them.
MARGIN = 1e-5
#: What is kept per part between rounds, and how it is stored.
STATE = {"entries": np.uint8, "seconds": np.float32, "rounds": np.uint8}


def farthest_moves(history: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: how far at most any other entry of the part now is from where it was in that round."""
    moves = np.sqrt(((np.array(history) - history[-1]) ** 2).sum(axis=3).astype(np.float64))
    first = moves.argmax(axis=2)[:, :, None]
    most = np.repeat(np.take_along_axis(moves, first, 2), moves.shape[2], axis=2)
    np.put_along_axis(moves, first, 0, 2)
    np.put_along_axis(most, first, moves.max(axis=2, keepdims=True), 2)
    return most


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones, and the distance to the nearest of the others."""
    distances = (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)
    best = distances.argmin(axis=1)
    distances[np.arange(len(points)), best] = np.inf
    return best, np.sqrt(distances.min(axis=1))


def assign(points: np.ndarray, history: list[np.ndarray], moved: np.ndarray, state: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """The entry, second distance and round of each part of each vector, brought up to the last codebooks."""
    if state is None:
        shape = points.shape[:2]
        entries, seconds, rounds = np.zeros(shape, np.uint8), np.full(shape, -1, np.float32), np.zeros(shape, np.uint8)
    else:
        entries, seconds, rounds = (x.copy() for x in state)
    # Doubles hold these whole numbers exactly, and multiply faster than integers.
    for part, book in enumerate(history[-1].astype(np.float64)):
        own = np.sqrt(((points[:, part] - book[entries[:, part]]) ** 2).sum(axis=1))
        least = seconds[:, part] * (1 - MARGIN) - moved[rounds[:, part], part, entries[:, part]] * (1 + MARGIN)
        unsettled = np.flatnonzero(~(own * (1 + MARGIN) < least))
        entries[unsettled, part], seconds[unsettled, part] = nearest(points[unsettled, part], book)
        rounds[unsettled, part] = len(history) - 1
    return entries, seconds, rounds


def raw(values: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    size = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def unraw(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The rows, as (key, carried, vector), with their state after the last codebooks and their squared distance to them.

    Rows without a state yet have their vectors turned into whole numbers first.
    """
    parts, _, width = history[-1].shape
    fresh = "entries" not in rows.columns
    moved, places = farthest_moves(history), np.arange(parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, matrix in vector_blocks(batches, "vector", parts * width):
            points = (np.floor(STEPS * matrix) if fresh else matrix).reshape(-1, parts, width)
            state = None if fresh else tuple(unraw(block[c], kind, parts) for c, kind in STATE.items())
            state = assign(points, history, moved, state)
            errors = ((points - history[-1][places, state[0]]) ** 2).sum(axis=(1, 2)).astype(np.int64)
            bounds = pa.array(np.arange(len(block) + 1, dtype=np.int32) * parts * width)
            vectors = pa.ListArray.from_arrays(bounds, pa.array(points.ravel().astype(np.int32)))
            columns = [block["key"], block["carried"], vectors, *map(raw, state), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "carried", "vector", *STATE, "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    state = ", ".join(f"{c} binary" for c in STATE)
    return rows.mapInArrow(run, f"key {kinds['key']}, carried {kinds['carried']}, vector array<int>, {state}, error long")


def averaged(rows: DataFrame, last: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the floor of its parts' average; entries without parts stay."""
    parts, size, width = last.shape
    names = [f"sum_{i}" for i in range(width)] + ["n"]

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width + 1, parts * size), np.int64)
        for block, matrix in vector_blocks(batches, "vector", parts * width):
            entries = (unraw(block["entries"], np.uint8, parts) + np.arange(parts) * size).ravel()
            weights = [*matrix.reshape(-1, width).T, None]
            totals += np.array([np.bincount(entries, w, parts * size) for w in weights]).astype(np.int64)
        used = np.flatnonzero(totals[-1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])], ["place", *names])

    sums = rows.select("vector", "entries").mapInArrow(partial, ", ".join(f"{c} long" for c in ["place", *names]))
    new = last.reshape(-1, width).copy()
    for row in sums.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).collect():
        new[row["place"]] = [row[c] // row["n"] for c in names[:-1]]
    return new.reshape(last.shape)


def first_codebooks(rows: DataFrame, length: int, parts: int, size: int) -> np.ndarray:
    """The parts of the ``size`` vectors with the smallest keys, as whole numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS))
    usable = rows.where((F.size("vector") == length) & finite)
    found = usable.orderBy(F.col("key").asc_nulls_last(), "vector").limit(size).select(steps).collect()
    return np.array([r[0] for r in found], np.int64).reshape(len(found), parts, length // parts).transpose(1, 0, 2)


def compress(
    rows: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = 16, size: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """The rows without their vectors but with ``code`` and ``error``, and the codebooks that read the codes.

    ``code`` has two hexadecimal digits per part. ``error`` is the squared distance
    between a vector and what its code stands for, in whole-number steps. The
    codebooks start as the parts of the ``size`` vectors with the smallest keys (up
    to 256; all vectors if there are fewer).

    Vectors that are null, hold null or non-finite numbers, or have another length
    than most are left out; without any vectors the result is empty. Rows with
    repeated keys each count, and null keys come last. The length must be a multiple
    of ``parts``. Columns called code or error are replaced.
    """
    length = common_length(rows, column)
    if length % parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {parts} equal parts")
    others = [c for c in rows.columns if c not in (column, "code", "error")]
    table = rows.select(F.col(key).alias("key"), F.struct(*others).alias("carried"), F.col(column).alias("vector"))
    history = [first_codebooks(table, length, parts, size)]
    if not history[0].size:
        table, history = table.limit(0), [np.zeros((parts, 1, 1), np.int64)]
    else:
        for _ in range(rounds):
            table = stored(assigned(table, history), "vector-codes")
            history.append(averaged(table, history[-1]))
    coded = assigned(table, history)
    return coded.select("carried.*", F.lower(F.hex("entries")).alias("code"), "error"), history[-1]
