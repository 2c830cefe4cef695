"""Shared steps of the vector operators: distinct vectors, and products of bounded blocks.

Vectors that are null, empty or zero, or that hold a null or a non-finite
component, take no part, and neither do rows without an id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import setting
from shoplens.sources.tables import staged

SHELF = 16
BLOCK = "part int, chunk int, side int, width int, nodes binary, weights binary, data binary"


def with_node(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector, node): every row, with a hash of its vector, or null if it takes no part."""
    v = F.transform(F.col(vector), lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    takes_part = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    return (rows.select(F.col(key).cast("long").alias("id"), v.alias("vector"))
            .withColumn("node", F.when(takes_part, F.xxhash64("vector"))))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """(node, vector, copies, id): one row per distinct vector, with its number of rows and least id."""
    return rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"),
                                    F.count("*").alias("copies"), F.min("id").alias("id"))


def matrix(column: Iterable) -> np.ndarray:
    return np.array([np.asarray(v, float) for v in column])


def blocks(rows: DataFrame, side: int, size: int, sizes: dict[int, int]) -> DataFrame:
    """Pack rows (part, node, vector, copies) into blocks of about ``size`` vectors each.

    ``sizes`` has the rows of each part. A part is dealt out by the node's hash
    to as many chunks as its size asks for, so no block grows with the input.
    """
    chunks = F.create_map(*[F.lit(x) for p, n in sizes.items() for x in (p, -(-n // size))]) \
        if sizes else F.lit(None).cast("map<int,int>")

    def pack(b: pd.DataFrame) -> pd.DataFrame:
        out = []
        for width, same in b.groupby(b["vector"].map(len)):  # only vectors of one length compare
            out.append((int(b["part"].iloc[0]), int(b["chunk"].iloc[0]), side, width,
                        same["node"].to_numpy(np.int64).tobytes(),
                        same["copies"].to_numpy(np.int64).tobytes(),
                        matrix(same["vector"]).tobytes()))
        return pd.DataFrame(out, columns=["part", "chunk", "side", "width", "nodes", "weights", "data"])

    chunk = F.pmod(F.xxhash64("node", F.lit(side)), chunks[F.col("part")]).cast("int")
    return (rows.select("part", "node", "vector", "copies", chunk.alias("chunk"))
            .groupBy("part", "chunk").applyInPandas(pack, BLOCK))


class Block(NamedTuple):
    part: int
    chunk: int
    width: int
    nodes: bytes
    weights: bytes
    data: bytes


def unpacked(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's nodes, copies and vectors."""
    nodes = np.frombuffer(block.nodes, np.int64)
    return (nodes, np.frombuffer(block.weights, np.int64),
            np.frombuffer(block.data, float).reshape(len(nodes), block.width))


def shelves(blocks: DataFrame, prefix: str) -> DataFrame:
    """``blocks`` spread evenly over partitions of at most about SHELF blocks, as columns with ``prefix``."""
    n = blocks.count()
    return (blocks.select(*[F.col(c).alias(prefix + c) for c in Block._fields])
            .repartition(max(1, min(n, SHELF), -(-n // SHELF))))


def block_products(left: DataFrame, right: DataFrame, pairs: DataFrame, symmetric: bool,
                   product: Callable, schema: str) -> DataFrame:
    """Call ``product(left block, right block)`` for every chunk pair of the parts in ``pairs``.

    ``pairs`` has columns (left, right) of parts that may hold results. With ``symmetric``,
    both sides are the same blocks, and each pair of them is visited once.

    A task reads one partition of either side and pairs their blocks there. Each block is
    thus stored once, not once for each block that it meets, so the disk that this takes grows
    with the blocks and not with their pairs.
    """
    spark = left.sparkSession
    if symmetric:
        pairs = pairs.union(pairs.select("right", "left"))
    partners = pairs.groupBy(F.col("left").alias("l_part")).agg(F.collect_set("right").alias("partners"))
    ones = shelves(left, "l_").join(F.broadcast(partners), "l_part")
    meet = F.expr("l_width = r_width AND array_contains(partners, r_part)")
    if symmetric:
        # Of the two orders of a pair, take the one that leaves all tasks with the same work.
        one, two = F.struct("l_part", "l_chunk"), F.struct("r_part", "r_chunk")
        even = F.expr("(l_part + l_chunk + r_part + r_chunk) % 2 = 0")
        meet = meet & ((one == two) | ((one < two) == even))
    visits = ones.hint("shuffle_replicate_nl").join(shelves(right, "r_"), meet).select(
        *[side + c for side in ("l_", "r_") for c in Block._fields])

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for b in batches:
            for row in b.itertuples(index=False):
                yield product(Block(*row[:6]), Block(*row[6:]))

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):  # two blocks are large enough
        return staged(visits.mapInPandas(run, schema), "products")
