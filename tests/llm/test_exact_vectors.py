"""Vector codes and whitening against plain Python on small made-up vectors."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x int, code string, error int"
ODD = [None, [float("nan")] * 32, [None] * 32, [float("inf")] + [0.0] * 31]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """300 vectors with ties, repeats, short and far ones, and columns named like the operators' own."""
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(300, 32)) * 0.2, 1).astype(np.float32)
    x[50:60] = x[3]
    vectors = [v.tolist() for v in x] + ODD + [[], [0.5] * 7, [300_000.0] * 32]
    rows = [(900 - i, v, None if i % 5 == 0 else i % 3, 1, "c", 2) for i, v in enumerate(vectors)]
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def kept(spark, folder, steps, offset=0):
    """id -> (grid vector, label) by plain Python."""
    out = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        v = r.embedding
        if v is not None and all(c is not None and np.isfinite(c) for c in v):
            out[r.vec_id] = [int(np.floor(c * steps)) + offset for c in v] + [offset] * (32 - len(v)), r.label
    return out


def test_codes_equal_brute_force(spark, folder):
    rows = kept(spark, folder, 256)
    parts = {i: [tuple(x[p * 2:p * 2 + 2]) for p in range(16)] for i, (x, _) in rows.items()}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]
    distance = lambda a, b: sum((c - d) ** 2 for c, d in zip(a, b))
    nearest = lambda part, book: min((distance(part, e), k) for k, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            own = {}
            for v in parts.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(own[k]) for c in zip(*own[k])) if k in own else e for k, e in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(16)] for i, v in parts.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = {}
    for i, (_, label) in rows.items():
        by_label[label] = by_label.get(label, 0) + error[i]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    got = vector_codes.compress_embeddings(spark, folder)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(
        (i, "".join(f"{k:02x}" for _, k in found[i]), error[i], by_label[label], digest) for i, (_, label) in rows.items())


def test_large_tries_are_walked_node_by_node(monkeypatch):
    rng = np.random.default_rng(1)
    leaves = np.unique(rng.integers(-6, 6, (2000, 4)), axis=0)
    book = rng.integers(-6, 6, (64, 4))
    want = ((leaves[:, None] - book) ** 2).sum(2)
    for size in (1, 50, 5000):
        monkeypatch.setattr(vector_codes, "SUBTREE", size)
        entry, distance = vector_codes.nearest_entries(leaves, book)
        assert (entry == want.argmin(1)).all() and (distance == want.min(1)).all()


def test_codes_decode_to_their_entries(spark):
    vectors = spark.createDataFrame([(i, [i % 7, i % 5, 3, i % 2]) for i in range(40)], "id long, x array<long>")
    books = vector_codes.learn(vectors, 4, parts=2, entries=40)
    codes = vector_codes.encode(vectors.withColumn("error", F.lit("x")), books)
    got = vector_codes.decode(codes, books).collect()
    assert {r.error for r in got} == {0} and all(r.x == [r.id % 7, r.id % 5, 3, r.id % 2] for r in got)


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(0, 1 << b, 101) for b in (1, 9, 28, 3)])
    bits = np.array([int(v).bit_length() for v in x.max(0)])
    assert (whitening.scatter(x, bits) == x.T.astype(object) @ x.astype(object)).all()


def test_whitening_equals_exact_covariance(spark, folder):
    rows = {i: x for i, (x, _) in kept(spark, folder, 64, 1_000_000).items()}
    fit = sorted(set(map(tuple, rows.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    far = np.array([[n * c - s for c, s in zip(x, sums)] for x in fit], object)
    covariance = np.array([[float(Fraction(int(v), n ** 3)) for v in row] for row in far.T @ far])
    values = np.linalg.eigvalsh(covariance)[::-1][:16]
    got = whitening.whiten_embeddings(spark, folder).collect()
    assert len(got) == 16 * len(rows) and {r.n for r in got} == {n}
    assert {r.identity_error < 1e-4 for r in got} == {True} and len({r.identity_error for r in got}) == 1
    white = {}
    for r in got:
        white.setdefault(r.vec_id, {})[r.component] = r.whitened
        exact = sum((n * c - s) ** 2 for c, s in zip(rows[r.vec_id], sums))
        assert r.deviation == (exact if exact < 1 << 63 else None)
        assert abs(r.explained * np.trace(covariance) - values[r.component - 1]) <= 1e-4 * values[r.component - 1]
    one = {tuple(x): [white[i][k + 1] for k in range(16)] for i, x in rows.items()}
    w = np.array([one[x] for x in fit])
    assert np.abs(w.T @ w / n - np.eye(16)).max() < 1e-4


def test_components_without_spread_are_null(spark):
    vectors = spark.createDataFrame([(1, [5, 7, 7]), (2, [9, 7, 7])], "id long, x array<long>")
    found = whitening.fit(vectors, 3)
    assert found.explained.tolist() == [1, 0, 0] and whitening.identity_error(vectors, found) < 1e-9
    got = {r.id: (int(r.deviation), abs(r.whitened[0]), r.whitened[1:]) for r in whitening.whiten(vectors, found).collect()}
    assert got == {1: (16, 1.0, [None, None]), 2: (16, 1.0, [None, None])}


def test_empty_tables(spark, empty):
    assert vector_codes.compress_embeddings(spark, empty).count() == 0
    assert whitening.whiten_embeddings(spark, empty).count() == 0
