import numpy as np
import pandas as pd

from shoplens.llm import near_vectors, neighbours, vectors
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, node long, copies long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 1) for i, v in vectors], SCHEMA)


def family(n, copies, seed, width=16):
    """``n`` random vectors, each with some near copies."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, width))
    x = np.concatenate([base + 0.12 * rng.normal(size=base.shape) * (k > 0) for k in range(copies)])
    return x.astype(np.float32)


ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]


def test_near_vectors_equal_brute_force(spark):
    x = family(60, 4, 1)
    x = np.concatenate([x, x[:5]])
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)] + [(None, x[0].tolist())]
    got = near_vectors.similar_vectors(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.id is None or r.id >= 1000:
            assert r.n_links == 0 and r.component == r.id and r.kept
        else:
            assert (r.n_links, r.component, r.kept) == (near[r.id].sum() - 1, label[r.id], r.id == label[r.id])
    assert near_vectors.similar_vectors(table(spark, rows).limit(0)).count() == 0


def test_neighbours_with_few_and_odd_rows(spark):
    x = family(10, 3, 2)
    x = np.concatenate([x, x[:3], x[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    got = neighbours.nearest(table(spark, rows), F.col("id") % 5 == 0, k=6).collect()
    wide = {r.id: r for r in got if r.query == 1005}
    assert not wide  # no other vector of its length
    for q in range(0, len(x), 5):
        score = (x.astype(float) * x[q].astype(float)).sum(1)
        want = sorted((-s, i) for i, s in enumerate(score) if i != q)[:6]
        own = sorted((r.rank, r.id, r.score) for r in got if r.query == q)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]
    assert neighbours.nearest(table(spark, rows).limit(0), F.lit(True)).count() == 0


def test_index_finds_nine_of_ten_neighbours(spark):
    x = family(500, 4, 3)
    got = neighbours.nearest(table(spark, [(i, v.tolist()) for i, v in enumerate(x)]), F.col("id") % 20 == 0, parts=8)
    found = {}
    for r in got.collect():
        found.setdefault(r.query, set()).add(r.id)
    hits = [len(found[q] & set(np.argsort(-np.where(np.arange(len(x)) == q, -np.inf, x @ x[q]))[:20])) / 20
            for q in range(0, len(x), 20)]
    assert np.mean(hits) >= 0.9


def test_more_ties_than_places_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(6)
    ties = [[1.0, *rng.normal(size=7).astype(np.float32).tolist()] for _ in range(60)]  # all equally near to the query
    rows = [(0, [2.0] + [0.0] * 7)] + [(i + 1, v) for i, v in enumerate(ties)]
    got = neighbours.nearest(table(spark, rows), F.col("id") == 0, k=20).orderBy("rank").collect()
    assert [(r.id, r.score) for r in got] == [(i, 2.0) for i in range(1, 21)]


def test_pairing_blocks_stores_each_block_once(spark, monkeypatch):
    sizes = {0: 40, 1: 24}
    rows = [(p, p * 1000 + i, [1.0, float(i)], 1) for p, n in sizes.items() for i in range(n)]
    dealt = spark.createDataFrame(rows, "part int, node long, vector array<double>, copies long")
    packed = vectors.blocks(dealt, 1, 4, sizes).cache()
    pairs = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "left int, right int")
    joined = []
    plain = vectors.staged

    def watched(df, name):
        joined.append(df._jdf.queryExecution().executedPlan().toString())
        return plain(df, name)

    def visit(one, two):
        a, b = sorted([one[:2], two[:2]])
        return pd.DataFrame([(*a, *b)], columns=["lp", "lc", "rp", "rc"])

    monkeypatch.setattr(vectors, "staged", watched)
    got = vectors.block_products(packed, packed, pairs, True, visit, "lp int, lc int, rp int, rc int").collect()
    keys = sorted((r.part, r.chunk) for r in packed.collect())
    assert sorted(map(tuple, got)) == [(*a, *b) for i, a in enumerate(keys) for b in keys[i:]]
    after_pairing = joined[0][:joined[0].index("CartesianProduct")]
    assert "Exchange" not in after_pairing
