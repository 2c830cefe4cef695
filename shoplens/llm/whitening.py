"""Whitening of vectors: uncorrelated components of unit variance, from an exact covariance.

The covariance is fitted on the distinct vectors of a grid (:mod:`shoplens.llm.grids`).
Each task shifts its columns by their minima and packs every bit of every dimension, over
``ROWS`` vectors, into 64-bit words. The number of ones in the AND of two such bit planes,
weighted by both bits' places, adds up to the exact sum of products of two dimensions.
One more plane of ones gives the plain sums and the number of vectors. These whole numbers
do not depend on how the rows were split, and they are centred as whole numbers too, so no
digit is lost before the eigenvectors are computed in double precision.

The driver holds one square matrix over the dimensions, whatever the number of vectors.

Rows: vectors that are null or hold a null or non-finite component are left out. Repeated
rows count once for the fit and have a result each. Along a component without any spread
(constant dimensions, fewer vectors than dimensions) the whitened value is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.grids import on_grid
from shoplens.sources.tables import read_table, staged

STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
ROWS = 1 << 14


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def bit_planes(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Every bit of each column of ``x``, lowest first, packed over the rows into 64-bit words."""
    planes = np.concatenate([(x[:, i] >> np.arange(n)[:, None]) & 1 for i, n in enumerate(bits)]).astype(np.uint8)
    packed = np.packbits(planes, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def scatter(x: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers.

    ``x`` has no negative entry, and its column i none of more than ``bits[i]`` bits.
    """
    planes = bit_planes(x, bits)
    ones = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        ones[i, i:] = ones[i:, i] = np.bitwise_count(planes[i:] & plane).sum(1)
    place = np.array([1 << int(p) for n in bits for p in range(n)], object)
    starts = np.concatenate([[0], np.cumsum(bits)[:-1]])
    weighted = ones.astype(object) * place * place[:, None]
    return np.add.reduceat(np.add.reduceat(weighted, starts, 0), starts, 1)


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted vectors, and each component's direction and share of the variance.

    Column k of ``directions`` is the unit eigenvector over the root of its eigenvalue,
    or all NaN without spread.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the difference from the mean, exact."""
        far = max(1, int(np.abs(x).max())) + max(map(abs, self.sums)) // self.n + 1
        kind = np.int64 if far * self.n < 1 << 62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(float) @ self.directions


def fit(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on rows (x), each vector once; None without any."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1), object)
        for b in batches:
            for at in range(0, len(b), ROWS):
                x = matrix(b["x"].iloc[at:at + ROWS])
                least = x.min(0)
                x = np.column_stack([x - least, np.ones(len(x), np.int64)])
                bits = np.array([max(1, int(top).bit_length()) for top in x.max(0)])
                part, back = scatter(x, bits), np.append(least, 0).astype(object)
                plain = part[-1]  # sums of the shifted columns, then the number of rows
                total += part + np.outer(back, plain) + np.outer(plain, back) + np.outer(back, back) * len(x)
        i, j = np.triu_indices(width + 1)
        yield pd.DataFrame({"i": i, "j": j, "total": [str(t) for t in total[i, j]]})

    cells = (distinct.select("x").mapInPandas(sums, "i int, j int, total string")
             .groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    total = np.zeros((width + 1, width + 1), object)
    for i, j, value in cells.collect():
        total[i, j] = total[j, i] = int(value)
    n, s = total[-1, -1], total[-1, :-1]
    if not n:
        return None
    covariance = ((n * total[:-1, :-1] - np.outer(s, s)) / (n * n)).astype(float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    spread = values > max(trace, 1e-300) * width * np.finfo(float).eps
    scale = np.where(spread, np.sqrt(np.where(spread, values, 1)), np.nan)
    return Whitening(n, [int(v) for v in s], directions / scale, np.where(spread, values, 0) / (trace or 1))


def identity_error(distinct: DataFrame, found: Whitening) -> float:
    """How far the covariance of the whitened fit rows is from the identity, measured on the rows."""
    live = np.flatnonzero(~np.isnan(found.directions[0]))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(live), len(live)))
        for b in batches:
            if len(b):
                w = found(matrix(b["x"]))[:, live]  # centred already: the exact mean was taken off
                total += w.T @ w
        yield pd.DataFrame({"cell": range(total.size), "total": total.ravel()})

    cells = distinct.select("x").mapInPandas(products, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    covariance = np.zeros(len(live) ** 2)
    for cell, value in cells.collect() if len(live) else ():
        covariance[cell] = value / found.n
    return float(np.abs(covariance.reshape(len(live), -1) - np.eye(len(live))).max(initial=0)) if len(live) else 0.0


def whiten(vectors: DataFrame, found: Whitening) -> DataFrame:
    """(id, deviation, whitened): squared distance of n x from the sums, and the whitened components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b):
                continue
            x = matrix(b["x"])
            far = found.centred(x)
            if int(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 63:
                far = far.astype(object)
            yield pd.DataFrame({"id": b["id"], "deviation": [str(d) for d in (far * far).sum(1)],
                                "whitened": [[None if np.isnan(v) else v for v in row] for row in found(x)]})

    rows = vectors.select("id", "x").mapInPandas(run, "id long, deviation string, whitened array<double>")
    return rows.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with the fit's measures.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors, width = on_grid(read_table(spark, folder, "embeddings"), "vec_id", "embedding", STEPS, OFFSET)
    vectors = staged(vectors, "grid")
    distinct = staged(vectors.select("x").distinct(), "fit-list")
    found = fit(distinct, width) or Whitening(0, [0] * width, np.empty((width, 0)), np.empty(0))
    shares = F.lit(found.explained.tolist()).cast("array<double>")
    error = identity_error(distinct, found) if found.n else 0.0
    return whiten(vectors, found).select("id", "deviation", F.posexplode("whitened")).select(
        F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), F.col("col").alias("whitened"),
        shares[F.col("pos")].alias("explained"), F.lit(error).alias("identity_error"))
