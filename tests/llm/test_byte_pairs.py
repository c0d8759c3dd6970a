"""Encoding against the tokenizer library, and exact round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from shopstream.llm import byte_pairs
from shopstream.llm.byte_pairs import (
    ANY_PATTERN,
    LATIN_PATTERN,
    NOT_LATIN,
    PATTERN,
    PairCoder,
    decode_ids,
    encode_texts,
    split_pieces,
)
from shopstream.llm.jobs import rank_file

TEXTS = [
    "Hello world, it's 2024!  Two  spaces\n\n and lines \t end ",
    "",
    None,
    "   leading",
    "a" * 5000,
    "我们的中文" * 300 + "é" * 200 + "x\x00y\x1c z\x85 　w",
    "<|endoftext|> I'll we've ''s 12345678 ??!!",
    "Hello world, it's 2024!  Two  spaces\n\n and lines \t end ",
    " ",
    " \n \n x",
]


@pytest.fixture(scope="module")
def library():
    ranks = PairCoder(rank_file()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_tokenizer_library(spark, library):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumnRenamed("id", "token_no")
    coded = decode_ids(encode_texts(rows, rank_file()), rank_file())
    found = {r.token_no: r for r in coded.collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].token_ids == library.encode_ordinary(text or ""), i
        assert bytes(found[i].decoded) == (text or "").encode(), i
        assert found[i].text == text


def test_documents_round_trip(spark, small_dir, library):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").limit(300)
    for row in decode_ids(encode_texts(documents, rank_file()), rank_file()).collect():
        assert row.token_ids == library.encode_ordinary(row.text)
        assert bytes(row.decoded) == row.text.encode()


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert decode_ids(encode_texts(none, rank_file()), rank_file()).collect() == []


def test_every_vocabulary_entry_is_reached_by_merging():
    """Contracting all occurrences of a pair at once relies on this."""
    coder = PairCoder(rank_file())
    pieces = list(coder.ranks)
    ids = [int.from_bytes(x, "little") for x in coder._contract(pieces)]
    assert sum(a != b for a, b in zip(ids, coder.ranks.values(), strict=True)) == 0


def test_forgotten_words_are_encoded_anew(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 2)
    coder = PairCoder(rank_file())
    for text in ["one twothree, xqzt", "xqzt. fourfive", "one xqzt, twothree", "one twothree, xqzt"] * 2:
        assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)
    coder.close()
    assert not {"database", "pieces"} & set(vars(coder))
    assert coder.encode(["sixseven xqzt!"])[0].tolist() == library.encode_ordinary("sixseven xqzt!")


def test_latin_texts_are_cut_by_the_tokenizers_pattern():
    """The faster pattern for Latin texts gives the same pieces, whatever characters stand side by side."""
    draw = random.Random(3)
    latin = [chr(c) for c in range(0x250) if not NOT_LATIN.search(chr(c))]
    assert len(latin) > 480
    for _ in range(3000):
        text = "".join(draw.choices(latin, k=30) + draw.choices("' \n\t_aestrvmld1.", k=60))
        assert LATIN_PATTERN.findall(text) == ANY_PATTERN.findall(text)
    for other in ("x² ½", "a b", "x\x1c y", "Ⅷ 中文"):
        assert split_pieces(other) == ANY_PATTERN.findall(other)


def test_unknown_and_missing_ids_stand_for_no_bytes():
    coder = PairCoder(rank_file())
    a, b = coder.ranks[b"a"], coder.ranks[b"b"]
    lists = pa.array([[a, b], None, [], [10**6, b, None, a], [10**6]], pa.list_(pa.int32()))
    assert coder.decode(lists).to_pylist() == [b"ab", b"", b"", b"ba", b""]
    assert coder.decode(lists.slice(3)).to_pylist() == [b"ba", b""]
    assert coder.decode(lists.slice(1, 2)).to_pylist() == [b"", b""]
