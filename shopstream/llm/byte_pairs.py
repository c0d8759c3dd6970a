"""Byte-level BPE encoding and decoding, by DuckDB queries inside each Spark task.

Spark cuts the texts into partitions; each task keeps a DuckDB connection with
the merge table. A text is split by the tokenizer's pattern, and the pieces not
met before become rows of token positions that a recursive query joins with the
merge table, contracting each piece's leftmost pair of lowest rank until none is
left. Decoding joins ids with the vocabulary and concatenates in position order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.texts import as_bytes, packed, slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANY_PATTERN = regex.compile(PATTERN)
#: The same for texts of Latin letters alone: the standard library splits them twice as fast,
#: but has no classes for the letters and numbers of all scripts.
LATIN_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile(r"[^\t-\r -~\u00C0-\u024F]")
#: Pieces of more bytes contract all occurrences of their lowest pair in one step.
LONG_PIECE = 64
#: Entries that make up one generation of a Recent, and pieces that one query contracts.
REMEMBERED, QUERY_PIECES = 200_000, 20_000

CONTRACT_SHORT = """
WITH RECURSIVE step(step_no, piece, ids) AS (
  SELECT 0, piece, ids FROM pieces
  UNION ALL
  SELECT s.step_no + 1, s.piece, list_concat(list_append(list_slice(s.ids, 1, hit - 1), merged), list_slice(s.ids, hit + 2, len(s.ids)))
  FROM step s JOIN (
    SELECT piece, (lowest // 1048576)::INTEGER AS merged, lowest % 1048576 AS hit
    FROM (
      SELECT p.piece, min(m.merged::BIGINT * 1048576 + p.pos) AS lowest
      FROM (
        SELECT piece, unnest(list_slice(ids, 1, len(ids) - 1)) AS l,
               unnest(list_slice(ids, 2, len(ids))) AS r, unnest(range(1, len(ids))) AS pos
        FROM step
      ) p JOIN merges m ON m.l = p.l AND m.r = p.r
      GROUP BY p.piece
    )
  ) h ON h.piece = s.piece
)
SELECT arg_max(ids, step_no) AS ids FROM step GROUP BY piece ORDER BY piece
"""

# After a pair is contracted, no pair of lower rank can appear beside it, so all
# its occurrences can go in one step; of overlapping ones, every other from the left.
CONTRACT_LONG = """
WITH RECURSIVE step(piece, ids) USING KEY (piece) AS (
  SELECT piece, ids FROM pieces
  UNION
  SELECT piece, list(CASE WHEN first THEN lowest ELSE id END ORDER BY pos) FILTER (NOT coalesce(second, false))
  FROM (
    SELECT *, lag(first) OVER (PARTITION BY piece ORDER BY pos) AS second FROM (
      SELECT *, hit AND row_number() OVER (PARTITION BY piece, hit, run ORDER BY pos) % 2 = 1 AS first FROM (
        SELECT *, pos - row_number() OVER (PARTITION BY piece, hit ORDER BY pos) AS run FROM (
          SELECT *, coalesce(merged = lowest, false) AS hit FROM (
            SELECT p.piece, p.pos, p.id, m.merged, min(m.merged) OVER (PARTITION BY p.piece) AS lowest
            FROM (
              SELECT piece, unnest(ids) AS id, unnest(list_append(list_slice(ids, 2, len(ids)), NULL)) AS r,
                     unnest(range(1, len(ids) + 1)) AS pos
              FROM step
            ) p LEFT JOIN merges m ON m.l = p.id AND m.r = p.r
          ) WHERE lowest IS NOT NULL))))
  GROUP BY piece
)
SELECT ids FROM step ORDER BY piece
"""

DECODE = "SELECT t.place, v.piece FROM tokens t JOIN vocabulary v ON v.id = t.id"


def bounds_of(lists: pa.Array) -> np.ndarray:
    """Where each list begins and ends in the flattened values."""
    return np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy()])


def cut_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of some data between neighbouring bounds, given in bytes."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def split_pieces(text: str) -> list[str]:
    """The pieces that a text is encoded by."""
    return (ANY_PATTERN if NOT_LATIN.search(text) else LATIN_PATTERN).findall(text)


class Recent(dict):
    """What was looked up of late: entries not used for a whole generation go."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        self[key] = found = self.older[key]
        return found

    def unknown(self, keys: set[str]) -> set[str]:
        return {key for key in keys if key not in self and key not in self.older}

    def age(self) -> None:
        """Begin a new generation if this one is full."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class PairCoder:
    """A rank file's tokenizer; each process that uses it opens its own database."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in pairs}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        """Tables ``merges`` (l, r, merged) and ``vocabulary`` (id, piece)."""
        database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        left, right, merged = self.merges
        self._fill(database, "merges", {"l": left, "r": right, "merged": merged})
        self._fill(database, "vocabulary", {"id": pa.array(self.ranks.values(), pa.int32()), "piece": pa.array(self.ranks, pa.binary())})
        return database

    def close(self) -> None:
        """Free the database and the pieces remembered; the next use begins anew."""
        self.__dict__.pop("pieces", None)
        if "database" in self.__dict__:
            self.__dict__.pop("database").close()
        pa.default_memory_pool().release_unused()

    @cached_property
    def merges(self) -> np.ndarray:
        """Left id, right id and merged id of each pair that makes an entry of the vocabulary."""
        merges = [
            (self.ranks[piece[:cut]], self.ranks[piece[cut:]], rank)
            for piece, rank in self.ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ranks and piece[cut:] in self.ranks
        ]
        return np.array(merges, np.int32).reshape(-1, 3).T

    @staticmethod
    def _fill(database: duckdb.DuckDBPyConnection, name: str, columns: dict) -> None:
        database.register("new_rows", pa.table(columns))
        database.execute(f"CREATE TABLE {name} AS SELECT * FROM new_rows")
        database.unregister("new_rows")

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def packed_ranks(self) -> dict[str, bytes]:
        """The ids of pieces that are entries of the vocabulary as they stand."""
        whole = ((piece.decode("utf-8", "ignore"), piece, rank) for piece, rank in self.ranks.items())
        return {text: np.int32(rank).tobytes() for text, piece, rank in whole if text.encode() == piece}

    @cached_property
    def pieces(self) -> Recent:
        return Recent()

    def _contract(self, pieces: list[bytes] | list[str]) -> list[bytes]:
        """Each piece's ids as packed 32-bit numbers."""
        column = pa.array(pieces).cast(pa.binary())
        long = np.diff(packed(column)[1]) > LONG_PIECE
        found = np.empty(len(pieces), object)
        for query, chosen in ((CONTRACT_SHORT, np.flatnonzero(~long)), (CONTRACT_LONG, np.flatnonzero(long))):
            if not len(chosen):
                continue
            data, bounds = packed(column.take(pa.array(chosen)))
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self.byte_ids[data]))
            self.database.register("pieces", pa.table({"piece": np.arange(len(chosen), dtype=np.int32), "ids": ids}))
            lists = self.database.sql(query).to_arrow_table()["ids"].combine_chunks()
            found[chosen] = cut_bytes(lists.flatten().to_numpy().astype(np.int32), 4 * bounds_of(lists)).to_pylist()
        return found.tolist()

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met of late."""
        rest = []
        for piece in pieces:
            if piece in self.packed_ranks:
                self.pieces[piece] = self.packed_ranks[piece]
            else:
                rest.append(piece)
        for start in range(0, len(rest), QUERY_PIECES):
            part = rest[start : start + QUERY_PIECES]
            self.pieces.update(zip(part, self._contract(part), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [split_pieces(text) for text in texts]
        self.pieces.age()
        self._learn(self.pieces.unknown(set().union(*split)))
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32) for pieces in split]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        flat = ids.flatten()
        self.database.register("tokens", pa.table({"place": np.arange(len(flat), dtype=np.int32), "id": flat}))
        found = self.database.sql(DECODE).to_arrow_table().combine_chunks()
        if not len(found):
            return pa.array([b""] * len(ids), pa.binary())
        places = found["place"].to_numpy()
        order = np.argsort(places)
        data, ends = packed(found["piece"].combine_chunks().take(pa.array(order)))
        return cut_bytes(data, ends[np.searchsorted(places[order], bounds_of(ids))])


def encode_texts(rows: DataFrame, rank_file: str, column: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the text's token ids (array<int>); all other columns stay.

    A null or empty text has no ids. Special tokens' strings are ordinary text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(PairCoder(rank_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(shared.value) as coder:
            for batch in slices(batches, "_text"):
                lists = coder.encode([text.decode("utf-8", "replace") for text in batch["_text"].to_pylist()])
                bounds = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                values = pa.array(np.concatenate(lists), pa.int32())
                columns = batch.columns[:-1] + [pa.ListArray.from_arrays(pa.array(bounds), values)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], ids])

    given = rows.drop(ids)
    schema = given.withColumn(ids, F.lit(None).cast("array<int>")).schema
    return given.withColumn("_text", as_bytes(column)).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, rank_file: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """Add ``column``, the bytes that the token ids stand for; null ids give none.

    Bytes, since a cut list of ids may end inside a character.
    """
    shared = rows.sparkSession.sparkContext.broadcast(PairCoder(rank_file))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(shared.value) as coder:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.slice(start, 500)
                    yield pa.RecordBatch.from_arrays([*part.columns, coder.decode(part[ids])], [*part.schema.names, column])

    given = rows.drop(column)
    schema = given.withColumn(column, F.lit(None).cast("binary")).schema
    return given.mapInArrow(decode, schema)
