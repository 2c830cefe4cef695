"""Near-duplicate vectors: int8 tile products with error bounds, full precision only in doubt.

Vectors are scaled to unit length and equal ones are folded together. They are
dealt to the nearest of a few pivots and packed into blocks; two pivots whose
cells lie further apart than the threshold's angle are never compared. A tile is
the product of two blocks quantised to 8 bits. For each vector the length of
its own quantisation error is known, which bounds how far a product can be off:
pairs clear of the threshold by more than the bound are settled by the tile,
and only the others are computed again in double precision.

A tile returns sums, not pairs: the number of links of each vector, and for each
linked vector the smallest one that it reaches within the tile. The rows that
leave a tile thus grow with its side, even where all its vectors are near copies.

The comparison is complete. On vectors without any clusters, no cell can be
ruled out, and the work grows with the square of the distinct vectors.

Rows: vectors that are null, empty or zero, or hold null or non-finite
components, link with nothing, and neither do rows without an id. Vectors of
different lengths don't link. Repeated ids each have their own row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables, vectors
from shoplens.operators.components import components
from shoplens.sources.tables import read_table

THRESHOLD = 0.9
BLOCK_SIZE = 4096
MAX_PIVOTS = 256
STRIP = 512


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scale, and the lengths of the rounded vector and of its error."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None]).astype(np.int8)
    back = q * scale[:, None]
    return q, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of all pairs with a product of at least ``threshold``."""
    qx, sx, nx, ex = quantised(x)
    qy, sy, ny, ey = quantised(y)
    qy = qy.astype(np.float32).T  # sums of 8-bit products are exact in single precision
    rows, columns = [], []
    for at in range(0, len(x), STRIP):
        part = slice(at, at + STRIP)
        near = (qx[part].astype(np.float32) @ qy) * sx[part, None].astype(np.float32) * sy.astype(np.float32)
        widest = (nx[part].max() + ex[part].max()) * ey.max() + ny.max() * ex[part].max() + 1e-5
        i, j = np.nonzero(near >= threshold - widest)
        off = nx[part][i] * ey[j] + ny[j] * ex[part][i] + ex[part][i] * ey[j] + 1e-5
        found = near[i, j] >= threshold + off
        doubt = np.flatnonzero(~found & (near[i, j] >= threshold - off))
        for k in range(0, len(doubt), 1 << 16):
            d = doubt[k:k + (1 << 16)]
            found[d] = np.einsum("ij,ij->i", x[part][i[d]], y[j[d]]) >= threshold
        rows.append(i[found] + at)
        columns.append(j[found])
    return np.concatenate(rows), np.concatenate(columns)


def smallest_reached(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """For each node in the links (a, b), the smallest node that it reaches through them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return pd.DataFrame({"node": nodes, "links": 0, "reached": nodes[label]})
        label = new


def tile(threshold: float):
    def run(one, two) -> pd.DataFrame:
        a, wa, x = vectors.unpacked(one)
        b, wb, y = vectors.unpacked(two)
        i, j = tile_links(x, y, threshold)
        if one[:3] == two[:3]:
            i, j = i[i != j], j[i != j]  # both directions are in the tile
            counts = pd.DataFrame({"node": a, "links": np.bincount(i, wb[j], len(a))})
        else:
            counts = pd.DataFrame({"node": np.concatenate([a, b]), "links": np.concatenate(
                [np.bincount(i, wb[j], len(a)), np.bincount(j, wa[i], len(b))])})
        counts = counts[counts["links"] > 0].assign(reached=None)
        return pd.concat([counts, smallest_reached(a[i], b[j])]).astype(
            {"links": "int64", "reached": "Int64"}) if len(i) else \
            pd.DataFrame({"node": [], "links": [], "reached": []}, dtype="int64")

    return run


def cells(units: DataFrame, n: int, threshold: float) -> tuple[DataFrame, DataFrame, dict[int, int]]:
    """Deal the vectors to pivots; return them with ``part``, the pairs of parts to compare, and sizes.

    The pivots are the vectors whose hashes are lowest, at most MAX_PIVOTS.
    """
    spark = units.sparkSession
    count = min(MAX_PIVOTS, max(1, n // (4 * BLOCK_SIZE)))
    pivots = [np.array(r[0]) for r in units.orderBy("node").limit(count).select("vector").collect()]

    def nearest(batches):
        for b in batches:
            part, angle = np.zeros(len(b), int), np.full(len(b), -1.0)
            for k, p in enumerate(pivots):
                cos = np.array([v @ p if len(v) == len(p) else -1.0 for v in b["vector"]])
                part, angle = np.where(cos > angle, k, part), np.maximum(angle, cos)
            yield b.assign(part=part, angle=np.arccos(np.clip(angle, -1, 1)))

    dealt = units.mapInPandas(nearest, tables.with_fields(units.schema, "part int, angle double"))
    dealt = tables.staged(dealt, "cells")
    found = {r[0]: (r[1], r[2]) for r in
             dealt.groupBy("part").agg(F.count("*"), F.max("angle")).collect()}
    reach = np.arccos(threshold) + 1e-6
    apart = lambda i, j: np.arccos(np.clip(pivots[i] @ pivots[j], -1, 1)) \
        if len(pivots[i]) == len(pivots[j]) else 0.0
    pairs = [(i, j) for i in found for j in found
             if i <= j and (i == j or apart(i, j) - found[i][1] - found[j][1] <= reach)]
    return (dealt.drop("angle"), spark.createDataFrame(pairs, "left int, right int"),
            {p: n for p, (n, _) in found.items()})


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    threshold: float = THRESHOLD) -> DataFrame:
    """(id, n_links, component, kept) for every row of ``rows``."""
    marked = tables.staged(vectors.with_node(rows, key, vector), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    units = tables.staged(vectors.distinct_vectors(marked).withColumn(
        "vector", F.transform("vector", lambda x: x / length)), "units")
    dealt, pairs, sizes = cells(units.select("node", "vector", "copies"), units.count(), threshold)
    packed = tables.staged(vectors.blocks(dealt, 1, BLOCK_SIZE, sizes), "blocks")
    found = vectors.block_products(packed, packed, pairs, True, tile(threshold), "node long, links long, reached long")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("reached is not null"), "node", "reached")
    named = (units.select("node", "id", "copies").join(links, "node", "left").join(groups, "node", "left")
             .select("node", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("root")))
    least = named.groupBy("root").agg(F.min("id").alias("component"))
    named = named.join(least, "root").select("node", "n_links", "component")
    return (marked.select("id", "node").join(named, "node", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near duplicates, the smallest id of its group, and whether it stays."""
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
