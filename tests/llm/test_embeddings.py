"""Whitening, vector codes and the eigensolver against plain NumPy versions."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from regtriage.llm import vector_codes, whitening
from regtriage.llm.jacobi_davidson import largest_eigenpairs
from regtriage.llm.vector_codes import compress_vectors, decode_vectors, dictionary_blocks, encode_vectors, first_codebooks, fit_codebooks
from regtriage.llm.vectors import integer_vectors
from regtriage.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, whitened int"
ODD = [None, [1.0, None], [math.nan] * 16, [math.inf, 0.0]]


@pytest.fixture(scope="module")
def rows() -> dict[int, list[float]]:
    """Random vectors, a third of them copies of one, and a shorter one."""
    draw = np.random.default_rng(4)
    scales = np.linspace(0.2, 3, 16)
    found = {k: (draw.normal(size=16) * scales).tolist() for k in range(400)}
    return found | {k: found[7] for k in range(400, 600)} | {600: [0.5] * 9}


@pytest.fixture(scope="module")
def embeddings(spark, rows):
    table = [(k, v, k % 3 or None, "clash", 1) for k, v in rows.items()] + [(1000 + k, v, 1, None, 1) for k, v in enumerate(ODD)]
    return spark.createDataFrame(table, SCHEMA).repartition(4)


def whole(rows: dict[int, list[float]], scale: int) -> np.ndarray:
    return np.array([np.floor(np.array(v + [0.0] * (16 - len(v))) * scale) for v in rows.values()]).astype(np.int64)


def test_eigenpairs_of_close_and_repeated_values():
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.normal(size=(80, 80)))[0]
    values = np.concatenate([[9.0, 5.0, 5.0, 4.999, 4.99], draw.uniform(0, 4.9, 75)])
    matrix = (turn * values) @ turn.T
    found, vectors = largest_eigenpairs(lambda x: matrix @ x, 80, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 and np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    # A matrix with two positive eigenvalues has two pairs.
    assert np.allclose(largest_eigenpairs(lambda x: x * np.array([[3.0], [0.0], [2.0], [0.0], [0.0]]), 5, 4)[0], [3, 2])


def test_whitening_equals_full_eigendecomposition(spark, embeddings, rows, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_SIZE", 16 * 50)  # several blocks
    vectors = integer_vectors(embeddings, 256)
    model = fit_whitening(vectors)
    every = whole(rows, 256)
    distinct = np.unique(every, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    components = components * np.sign((components * model.components).sum(axis=0))
    assert model.n == n and (model.sums == sums).all() and model.identity_error < 1e-12
    assert np.allclose(model.explained, values / np.cov(distinct.T, bias=True).trace(), rtol=1e-12)
    found = {r.vec_id: r for r in whiten(vectors, model).collect()}
    assert found.keys() == rows.keys()
    for vec_id, x in zip(rows, every):
        assert np.allclose(found[vec_id].whitened, (x - sums / n) @ components / np.sqrt(values), atol=1e-10)
        assert found[vec_id].deviation == int(((n * x - sums) ** 2).sum())


def test_whitening_of_tables_without_variance(spark, embeddings):
    for some in (embeddings.where("vec_id < 0"), embeddings.where("vec_id >= 400 and vec_id < 600")):
        vectors = integer_vectors(some, 256)
        assert all(r.whitened == [] for r in whiten(vectors, fit_whitening(vectors)).collect())
    huge = integer_vectors(spark.createDataFrame([(k, [k * 1e15]) for k in range(3)], "vec_id long, embedding array<double>"), 256)
    assert [r.deviation for r in whiten(huge, fit_whitening(huge)).collect()] == [None, 0, None]


def plain_codes(points: np.ndarray) -> tuple[list[str], list[int], str]:
    """The same compression with plain loops over parts, entries and rows."""
    codes, errors, books = [""] * len(points), [0] * len(points), []
    for part in np.split(points, 8, axis=1):
        book = part[:16].copy()
        for _ in range(7):
            distance = ((part[:, None, :] - book) ** 2).sum(axis=2)
            best, last = distance.argmin(axis=1), book.copy()
            for k in range(len(book)):
                if (best == k).any():
                    book[k] = part[best == k].sum(axis=0) // (best == k).sum()
        books += last.ravel().tolist()
        codes = [c + f"{b:02x}" for c, b in zip(codes, best)]
        errors = [e + int(d[b]) for e, d, b in zip(errors, distance, best)]
    return codes, errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("most", [1000, 5])
def test_vector_codes_equal_plain_version(embeddings, rows, monkeypatch, most):
    monkeypatch.setattr(vector_codes, "BLOCK_SIZE", 16 * 37)
    some = {k: v for k, v in rows.items() if k < most}
    codes, errors, digest = plain_codes(whole(some, 4096))
    by_label: dict = {}
    for vec_id, error in zip(some, errors):
        by_label[vec_id % 3] = by_label.get(vec_id % 3, 0) + error
    found = compress_vectors(integer_vectors(embeddings.where(f"vec_id < {most}"), 4096)).collect()
    assert {tuple(r) for r in found} == {(k, c, e, by_label[k % 3], digest) for k, c, e in zip(some, codes, errors)}
    assert len(found) == len(some)


def test_codes_of_odd_tables(spark, embeddings):
    assert compress_vectors(integer_vectors(embeddings.where("vec_id < 0"), 4096)).count() == 0
    values = [[1e30, 0.25], [], [-1e30]]  # too large, and without components
    vectors = integer_vectors(spark.createDataFrame([(k, v, 1) for k, v in enumerate(values)], "vec_id long, embedding array<double>, label int"), 4096, vector_codes.LARGEST)
    blocks = dictionary_blocks(vectors)
    books = fit_codebooks(blocks, first_codebooks(vectors))
    coded = encode_vectors(blocks, books).orderBy("vec_id").collect()
    assert [r.error for r in coded] == [0, 0, 0]
    assert decode_vectors(pa.array([r.code for r in coded]), books)[:, :2].tolist() == [[vector_codes.LARGEST, 1024], [0, 0], [-vector_codes.LARGEST, 0]]
