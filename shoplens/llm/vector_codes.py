"""Compression of vectors to one byte per part, with codebooks learnt in exact whole numbers.

Vectors on a grid (:mod:`shoplens.llm.grids`) are cut into ``PARTS`` equal consecutive
parts. Each position has a codebook, whose entries start as the parts of the smallest
ids. A round gives every part its nearest entry, then moves each entry to the mean of its
parts. At the end, all parts are given their nearest entries again.

The nearest entries of many parts are found in a trie. The distinct parts of a batch, in
lexicographic order, are the leaves of a tree whose levels are the dimensions. It is
walked depth first, and a node's squared distances to all entries, summed over the
dimensions so far, are shared by everything below it. Subtrees of at most ``SUBTREE``
leaves are finished level by level as arrays.

A round reads the vectors once and shuffles only each task's sums per entry. The driver
holds the codebooks, whose size depends on the parameters alone.

Rows: vectors that are null or hold a null or non-finite component have no code and no
row. Repeated rows have a row each. With fewer vectors than entries, codebooks are as
short; an empty table has none. Null labels are one label.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.grids import on_grid
from shoplens.llm.tables import with_fields
from shoplens.sources.tables import read_table, staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256
SUBTREE = 2048


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (the first of equals) and squared distance of each leaf.

    ``leaves`` are distinct parts in lexicographic order.
    """
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    dims = leaves.shape[1]
    stack = [(0, len(leaves), 0, np.zeros(len(codebook), np.int64))]  # a node: its leaves, depth and distances
    while stack:
        first, end, depth, shared = stack.pop()
        if end - first <= SUBTREE or depth == dims:
            rows = leaves[first:end]
            node = np.zeros(len(rows), np.int64)  # each leaf's node at the level reached
            below = shared[None, :]
            for d in range(depth, dims):
                opens = np.ones(len(rows), bool)
                opens[1:] = (node[1:] != node[:-1]) | (rows[1:, d] != rows[:-1, d])
                step = rows[opens, d, None] - codebook[:, d]
                below = below[node[opens]] + step * step
                node = np.cumsum(opens) - 1
            best = below.argmin(1)
            entry[first:end], distance[first:end] = best[node], below[np.arange(len(best)), best][node]
        else:
            values, starts = np.unique(leaves[first:end, depth], return_index=True)
            ends = [*starts[1:], end - first]
            for value, a, b in zip(values[::-1], starts[::-1], ends[::-1]):
                step = value - codebook[:, depth]
                stack.append((first + a, first + b, depth + 1, shared + step * step))
    return entry, distance


def assigned(x: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple]:
    """For each part position: distinct parts, their numbers of rows, entries, distances, and each row's part."""
    size = x.shape[1] // len(codebooks)
    for p, codebook in enumerate(codebooks):
        parts, row, count = np.unique(x[:, p * size:(p + 1) * size], axis=0, return_inverse=True, return_counts=True)
        yield parts, count, *nearest_entries(parts, codebook), row.ravel()


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the floor of its parts' mean, unused ones where they were."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.int64)
        for b in batches:
            for p, (parts, count, entry, _, _) in enumerate(assigned(matrix(b["x"]), codebooks) if len(b) else ()):
                np.add.at(total[p], entry, np.column_stack([parts, np.ones_like(count)]) * count[:, None])
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "total": total.ravel()[used]})

    total = np.zeros(shape, np.int64)
    for cell, value in vectors.select("x").mapInPandas(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        total.flat[cell] = value
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def learn(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position within the part) of the vectors (id, x)."""
    first = vectors.orderBy(F.asc_nulls_last("id"), "x").select("x").limit(entries).collect()
    start = np.array([r.x for r in first], np.int64).reshape(len(first), parts, width // parts)
    codebooks = np.ascontiguousarray(start.swapaxes(0, 1))
    for _ in range(rounds if first else 0):
        codebooks = moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (one byte per part) and ``error`` (squared distance to the coded vector), drop ``x``."""
    rest = vectors.drop("x", "code", "error")
    names = rest.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b):
                continue
            code, error = np.empty((len(b), len(codebooks)), np.uint8), np.zeros(len(b), np.int64)
            for p, (_, _, entry, distance, row) in enumerate(assigned(matrix(b["x"]), codebooks)):
                code[:, p] = entry[row]
                error += distance[row]
            yield b[names].assign(code=[c.tobytes() for c in code], error=error)

    return vectors.mapInPandas(run, with_fields(rest.schema, "code binary, error long"))


def decode(codes: DataFrame, codebooks: np.ndarray, code: str = "code", vector: str = "x") -> DataFrame:
    """Add the grid vector that each code stands for (null code: null)."""
    place = np.arange(len(codebooks))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(**{vector: [None if c is None else codebooks[place, np.frombuffer(c, np.uint8)].ravel()
                                       for c in b[code]]})

    rest = codes.drop(vector)
    return rest.mapInPandas(run, with_fields(rest.schema, f"{vector} array<long>"))


def digest(codebooks: np.ndarray) -> str:
    """Hash of all entries' components as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code and error, the error summed over its label, and the codebooks' hash.

    Errors are summed by label before they are joined back, so a label that most rows
    have is no hot key.
    """
    rows = read_table(spark, folder, "embeddings")
    vectors, width = on_grid(rows, "vec_id", "embedding", STEPS, multiple=PARTS, carry=("label",))
    vectors = staged(vectors, "grid")
    codebooks = learn(vectors, width)
    codes = staged(encode(vectors, codebooks), "codes")
    by_label = staged(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest(codebooks)).alias("codebooks_sha256"))
