"""Whitening and code compression of vectors, against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shopstream.llm import jobs
from shopstream.llm.vector_codes import compress
from shopstream.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def embeddings(count: int, length: int = 32, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    values = (rng.standard_normal((count, length)) * np.linspace(0.05, 0.5, length)).astype(np.float32)
    return [(i, v.tolist(), i % 3 if i % 7 else None, "old") for i, v in enumerate(values)]


def unusable(length: int = 32) -> list[tuple]:
    half = [0.5] * (length - 1)
    return [(900, None, 1, None), (901, [None, *half], 1, None), (902, [float("nan"), *half], 1, None), (903, [float("inf"), *half], 2, None), (904, [0.5, 0.5], 2, None)]


def write(spark, rows, folder) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def test_whitening_equals_a_plain_eigenvalue_solution(spark, tmp_path):
    rows = embeddings(300)
    found = jobs.whitened_embeddings(spark, write(spark, rows + unusable(), tmp_path)).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 300 * 8
    for row in found:
        centred = x[row.vec_id] - x.mean(axis=0)
        expected = centred @ vectors[:, -row.component] / values[-row.component] ** 0.5
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-6)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[row.vec_id], x.sum(axis=0)))
        assert row.n == 300 and row.identity_error < 1e-9


def test_eigenvectors_of_clustered_eigenvalues_are_right():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    wanted = np.array([5.0] * 4 + [3, 3 + 1e-9, 3 + 2e-12, 3 + 1e-5] + [0.5 + i / 10 for i in range(16)])
    matrix = (basis * wanted) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    assert np.abs(values - np.sort(wanted)[::-1]).max() < 1e-14 * 5
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13


def test_whitening_of_vectors_that_hardly_vary(spark):
    same = spark.createDataFrame([(i, [0.25, -1.0, 3.0], 0, "") for i in range(4)], SCHEMA)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 4
    line = spark.createDataFrame([(i % 2, [i * 0.5, i * 1.0, 0.0], 0, "") for i in range(4)], SCHEMA)
    model = fit_whitening(line)
    whitened = whiten(line, model)
    assert len(model.values) == 1 and whitened.count() == 4 and identity_error(whitened, 1) < 1e-12
    for rows in ([], unusable()[:1]):
        empty = spark.createDataFrame(rows, SCHEMA)
        assert whiten(empty, fit_whitening(empty)).collect() == []


def plain_codes(vectors: np.ndarray, parts: int, size: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every part compared with every entry, in every round."""
    points = vectors.reshape(len(vectors), parts, -1)
    books = points[:size].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distances = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if turn < rounds:
            for part in range(parts):
                for entry in set(codes[:, part]):
                    mine = points[codes[:, part] == entry, part]
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    return codes, distances.min(axis=2).sum(axis=1), books


def test_codes_equal_an_exhaustive_search(spark, tmp_path):
    rows = embeddings(700) + [(700 + i, r[1], 2, "copy") for i, r in enumerate(embeddings(40))]
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    codes, errors, books = plain_codes(whole, 16, 64, 2)
    found = {r.vec_id: r for r in jobs.compressed_embeddings(spark, write(spark, rows[::-1] + unusable(), tmp_path)).collect()}
    assert len(found) == len(rows)
    labels = [r[2] for r in rows]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    for i, label in enumerate(labels):
        assert found[i].code == "".join(f"{c:02x}" for c in codes[i])
        assert found[i].error == errors[i]
        assert found[i].label_error == sum(e for e, other in zip(errors, labels) if other == label)
        assert found[i].codebooks_sha256 == digest


def test_bounds_hold_over_many_rounds(spark):
    rows = embeddings(400, 8, seed=3)
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    codes, errors, books = plain_codes(whole, 4, 10, 6)
    coded, found = compress(spark.createDataFrame(rows, SCHEMA), parts=4, size=10, rounds=6)
    assert (found == books).all()
    assert {r.vec_id: r.code for r in coded.collect()} == {i: "".join(f"{c:02x}" for c in code) for i, code in enumerate(codes)}


def test_codes_of_few_null_and_repeated_rows(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0], 1, "a"), (5, [0.0, 1.0], 1, "b"), (5, [0.0, 1.0], 1, "b"), (6, None, 1, "c")], SCHEMA)
    coded, books = compress(few, parts=2)
    assert books.shape == (2, 3, 1)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "0202", 0), (5, "0000", 0), (5, "0000", 0)]
    coded, _ = compress(few.where("vec_id = 6"), parts=2)
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.collect() == []
