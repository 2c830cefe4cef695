"""Approximate nearest neighbours by inner product, over partitions learnt from a neighbour graph.

The index is fitted on at most ``sample`` distinct vectors, those whose hashes are
lowest: the graph of their nearest neighbours is cut into ``parts`` parts of
equal size, so that neighbours mostly lie together, and a small softmax
classifier learns to tell a vector's part. It then places every vector, and
sends each query to the parts that it finds most probable. How many parts a query
visits is read off the sample: the fewest that hold ``recall`` of the sample's own
neighbours. Candidates are ranked by exact inner products in double precision.

Equal vectors are folded together before the search and unfolded after it, so a
vector that stands in a third of all rows is one candidate. Only its ``k + 1``
smallest ids can be in a result, and they are kept.

Rows: vectors that are null, empty or zero, or hold null or non-finite
components, and rows without an id, are neither queries nor candidates. A
query's own id is never in its result. Vectors of different lengths aren't
compared.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import tables, vectors
from shoplens.sources.tables import read_table

K = 20
PARTS = 16
SAMPLE = 12_000
RECALL = 0.97
GRAPH_NEIGHBOURS = 10
BLOCK_SIZE = 8192
PASSES, EPOCHS = 15, 40


def nearest_rows(x: np.ndarray, k: int) -> np.ndarray:
    """Numbers of each row's ``k`` nearest other rows, in any order."""
    found = []
    for at in range(0, len(x), 256):
        near = x[at:at + 256] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(near, -k, axis=1)[:, -k:])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph into equal parts with few edges between them.

    Starts from equal slices along random directions. In each pass every row
    asks for the part that holds most of its neighbours, and a part takes the
    rows that gain most, as far as it has room.
    """
    rng = np.random.default_rng(11)
    part = np.zeros(len(x), int)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        halves = []
        for g in groups:
            order = g[np.argsort(x[g] @ rng.normal(size=x.shape[1]))]
            halves += [order[:len(g) // 2], order[len(g) // 2:]]
        groups = halves
    for p, g in enumerate(groups):
        part[g] = p
    room = int(1.05 * len(x) / len(groups)) + 1
    rows = np.arange(len(x))
    back = np.repeat(rows, graph.shape[1])
    for _ in range(PASSES):
        votes = np.zeros((len(x), len(groups)))
        np.add.at(votes, (back, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[back]), 1)
        gain = votes - votes[rows, part][:, None]
        wish = gain.argmax(1)
        size = np.bincount(part, minlength=len(groups))
        for i in np.argsort(-gain[rows, wish], kind="stable"):
            if gain[i, wish[i]] <= 0:
                break
            if size[wish[i]] < room:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i] = wish[i]
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Softmax regression from a vector to its part; the last row is the bias."""
    rng = np.random.default_rng(13)
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w, speed = np.zeros((x1.shape[1], parts)), np.zeros((x1.shape[1], parts))
    for epoch in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            p = probabilities(x1[rows], w)
            p[np.arange(len(rows)), part[rows]] -= 1
            speed = 0.9 * speed - (4.0 / (1 + epoch / 10)) * (x1[rows].T @ p / len(rows))
            w += speed
    return w


def probabilities(x1: np.ndarray, w: np.ndarray) -> np.ndarray:
    z = x1 @ w
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class Router:
    """The classifier, how many parts a query visits, and the sample's typical vector length."""

    def __init__(self, x: np.ndarray, parts: int, recall: float):
        self.width = x.shape[1]
        self.scale = float(np.linalg.norm(x, axis=1).mean())
        x = x / self.scale
        k = min(K, len(x) - 1)
        near = nearest_rows(x, k)
        cut = balanced_parts(x, near[:, :GRAPH_NEIGHBOURS], parts)
        self.w = fit_router(x, cut, int(cut.max()) + 1)
        order = self.ranked(x * self.scale)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(order.shape[1])[None], axis=1)
        visits = np.sort(place[np.repeat(np.arange(len(x)), k), order[near.ravel(), 0]])
        self.probes = int(visits[int(np.ceil(recall * len(visits))) - 1]) + 1

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts by falling probability for each vector."""
        x1 = np.hstack([x / self.scale, np.ones((len(x), 1))])
        return np.argsort(-(x1 @ self.w), axis=1, kind="stable")


def fit(units: DataFrame, parts: int, sample: int, recall: float) -> Router | None:
    """Fit the router in one task on a sample; None if that is too small for parts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn = [v for b in batches for v in b["vector"]]
        width = max(Counter(map(len, drawn)).items(), key=lambda x: x[::-1], default=(0, 0))[0]
        drawn = [v for v in drawn if len(v) == width]
        if len(drawn) >= 20 * parts:
            yield pd.DataFrame({"router": [pickle.dumps(Router(vectors.matrix(drawn), parts, recall))]})

    row = (units.orderBy("node").limit(sample).select("vector").coalesce(1)
           .mapInPandas(run, "router binary").first())
    return pickle.loads(row[0]) if row else None


def route(units: DataFrame, router: Router | None, probes: int) -> DataFrame:
    """Place each vector in its ``probes`` most probable parts, one row for each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for width, same in b.groupby(b["vector"].map(len)):
                if router is None or width != router.width:
                    yield same.assign(part=0)  # too few vectors for parts, or none of this length
                    continue
                order = router.ranked(vectors.matrix(same["vector"]))
                for rank in range(probes):
                    yield same.assign(part=order[:, rank])

    return units.mapInPandas(run, tables.with_fields(units.schema, "part int"))


def best_in_blocks(k: int):
    """The ``k`` best candidates of each query in a block, equal scores by the smaller id.

    Blocks carry each distinct vector's least id in place of a weight.
    """
    def run(queries, candidates) -> pd.DataFrame:
        a, _, x = vectors.unpacked(queries)
        b, least, y = vectors.unpacked(candidates)
        longest = np.linalg.norm(y, axis=1).max()
        out = []
        for at in range(0, len(x), 256):
            part = x[at:at + 256]
            near = part @ y.T
            last = len(b) - min(k, len(b))
            # Rounding may part equal products, so all that can tie with the last place go on.
            limit = np.partition(near, last, axis=1)[:, last] - 1e-12 * longest * np.linalg.norm(part, axis=1)
            rows, columns = np.nonzero(near >= limit[:, None])
            # Products by rows sum in one order wherever a vector stands in its block.
            score = (part[rows] * y[columns]).sum(1)
            order = np.lexsort((least[columns], -score, rows))
            starts = np.searchsorted(rows, np.arange(len(part)))  # rows are sorted already
            order = order[np.arange(len(order)) - starts[rows] < k]
            out.append(pd.DataFrame({"query": a[at + rows[order]], "node": b[columns[order]],
                                     "least": least[columns[order]], "score": score[order]}))
        return pd.concat(out)

    return run


def nearest(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = K, parts: int = PARTS, sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """(query, rank, id, score): up to ``k`` nearest rows found for each row for which ``is_query`` holds.

    ``is_query`` is an expression over the column ``id``.
    """
    marked = tables.staged(vectors.with_node(rows, key, vector).where("node is not null"), "vectors")
    by_id = Window.partitionBy("node").orderBy("id")
    members = (marked.select("node", "id").distinct().withColumn("place", F.row_number().over(by_id))
               .where(F.col("place") <= k + 1).groupBy("node")
               .agg(F.sort_array(F.collect_list("id")).alias("ids")))
    units = tables.staged(vectors.distinct_vectors(marked).drop("copies").withColumnRenamed("id", "copies"), "units")
    asking = marked.where(is_query).select("id", "node")

    router = fit(units, parts, sample, recall)
    probes = router.probes if router else 1

    placed = tables.staged(route(units, router, 1), "placed")
    asked = tables.staged(route(units.join(asking, "node", "left_semi"), router, probes), "asked")
    sizes = [{r[0]: r[1] for r in df.groupBy("part").count().collect()} for df in (asked, placed)]
    left = tables.staged(vectors.blocks(asked, 1, BLOCK_SIZE, sizes[0]), "blocks")
    right = tables.staged(vectors.blocks(placed, 2, BLOCK_SIZE, sizes[1]), "blocks")
    same = rows.sparkSession.createDataFrame([(p, p) for p in range(parts)], "left int, right int")
    found = vectors.block_products(left, right, same, False, best_in_blocks(k + 1),
                                   "query long, node long, least long, score double")

    # The k + 1 best ids of each distinct query vector, one of which may be the query itself.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "least", "node"))), 1, k + 1)
    lists = found.groupBy("query").agg(best.alias("best")).select("query", F.inline("best"))
    lists = (lists.join(members, "node").select("query", "far", F.explode("ids").alias("id"))
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("far", "id"))).alias("best"))
             .select(F.col("query").alias("node"), F.slice("best", 1, k + 1).alias("best")))
    own = F.filter("best", lambda c: c["id"] != F.col("id"))
    return (asking.distinct().join(lists, "node")
            .select(F.col("id").alias("query"), F.posexplode(F.slice(own, 1, k)))
            .select("query", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("id"),
                    (-F.col("col.far")).alias("score")))


def search_embeddings(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The nearest embeddings of each one whose id is divisible by ``every``, among all others."""
    found = nearest(read_table(spark, folder, "embeddings"), F.col("id") % every == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
