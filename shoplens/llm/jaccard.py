"""Set-similarity join of documents on word shingles, in size-banded tiles with bitmap signatures.

A document is its set of distinct ``SHINGLE``-word shingles, hashed to 64 bits.
Two documents link when their sets' Jaccard similarity is at least
``threshold`` percent. The join works on distinct sets, so exact copies cost one
row each, in five steps:

1. Each set gets a bitmap in which every shingle flips one of ``BITMAP`` bits,
   and ``TILES`` tile keys, each made of ``ROWS`` minimum hashes. Sets that share
   a tile key and lie in the same or in adjacent size bands form a tile. At the
   threshold of 80 percent two linked sets miss each other in all tiles with a
   probability of 5e-8.
2. In every tile each set is paired with the tile's smallest one only.
3. Bit counts bound the overlap from above: two bitmaps that differ in d bits
   come from sets with at least d shingles in just one of them. What passes is
   settled exactly, by intersecting the sorted shingle arrays.
4. Linked sets become components. In the tiles that still hold several, each set
   outside the largest component is paired with one of its members, another one in
   each tile, ``TURNS`` times. Large groups of near copies collapse here after a
   number of comparisons in proportion to their size.
5. What stays outside is compared with all other sets of its tiles in the same way,
   each pair once, so every link between two components is found.

Rows: a null or empty text has no shingle and links with nothing; a text with
fewer words than a shingle is one shingle. Repeated keys are one node. Rows
with a null key are compared too, and have the smallest non-null key of their
component, if there is one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.operators.components import components

SHINGLE = 5
THRESHOLD = 80
TILES, ROWS = 32, 4
TURNS = 2
BITMAP = 1024
WORDS = BITMAP // 64
REMEMBERED_WORDS = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(7).integers(1, 2**63, (2, TILES * ROWS), np.uint64)
FACTORS, OFFSETS = _seeds[0] | np.uint64(1), _seeds[1]


class Hashed(dict):
    """Word -> 64-bit hash; starts over when it holds too many words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, hashed: Hashed, size: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes.

    Bytes split on ASCII white space and lower-case only A-Z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(hashed.__getitem__, words), np.uint64, len(words))
    size = min(size, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = mixed(h + w[i:len(w) - size + 1 + i])
    return np.unique(h)


def bitmap(s: np.ndarray) -> np.ndarray:
    """Signed 64-bit words of the parity bitmap."""
    ones = np.bincount((s % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP) & 1
    return np.packbits(ones.astype(np.uint8)).view(np.int64)


def tile_keys(s: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per tile, from groups of minimum hashes."""
    least = np.full(TILES * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(s), 256):  # blocks that stay in the processor's cache
        np.minimum(least, (s[at:at + 256, None] * FACTORS + OFFSETS).min(0), out=least)
    key = np.arange(TILES, dtype=np.uint64)
    for group in least.reshape(TILES, ROWS).T:
        key = mixed(key + group)
    return key.view(np.int64)


def profile(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc, n_shingles, set_id (a 128-bit hash of the set), bits, tiles; the last three null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = Hashed()
        for b in batches:
            out = []
            for k, t in zip(b["doc"], b["text"]):
                s = shingles(t, hashed)
                out.append((k, len(s), xxhash.xxh3_128_digest(s.tobytes()), bitmap(s), tile_keys(s))
                           if len(s) else (k, 0, None, None, None))
            frame = pd.DataFrame(out, columns=["doc", "n_shingles", "set_id", "bits", "tiles"])
            yield frame.astype({"doc": b["doc"].dtype})

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "doc long, n_shingles long, set_id binary, bits array<long>, "
                                 "tiles array<long>")


def possible(a: str, b: str, threshold: int):
    """Whether sizes and bit counts leave room for the threshold."""
    differing = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
                     for i in range(WORDS)), F.lit(0))
    n = F.col(f"{a}.n") + F.col(f"{b}.n")
    overlap = F.least(F.floor((n - differing) / 2), F.col(f"{a}.n"), F.col(f"{b}.n"))
    return 100 * overlap >= threshold * (n - overlap)


def linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the threshold, by exact intersection.

    Only the documents that stand for a set in some pair are hashed again.
    """
    pairs = tables.staged(pairs.distinct(), "pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    asked = sets.join(asked, "set_id", "left_semi").select(F.col("doc").alias("asked")).distinct()

    def arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = Hashed()
        for b in batches:
            items = [shingles(t, hashed).tobytes() for t in b["text"]]
            yield pd.DataFrame({"set_id": [xxhash.xxh3_128_digest(x) for x in items], "items": items})

    own = texts.join(asked, texts["doc"].eqNullSafe(asked["asked"]), "left_semi")
    sets = tables.staged(own.mapInPandas(arrays, "set_id binary, items binary"), "sets")

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keep = []
            for x, y in zip(b["x"], b["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= threshold * (len(both) - common))
            yield b.loc[keep, ["a", "b"]]

    one = sets.select(F.col("set_id").alias("a"), F.col("items").alias("x"))
    two = sets.select(F.col("set_id").alias("b"), F.col("items").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInPandas(
        settle, "a binary, b binary")


def in_open_tiles(placed: DataFrame) -> DataFrame:
    """The entries of tiles that hold more than one component."""
    open_tiles = (placed.groupBy("tile").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                  .where("lo < hi").select("tile"))
    return placed.join(open_tiles, "tile", "left_semi")


def beside_largest(placed: DataFrame, turn: int) -> DataFrame:
    """Add ``hub``, a member of the tile's largest component (another one per tile and turn), null inside that.

    ``into`` is that component.
    """
    members = placed.groupBy("tile", "component").agg(
        F.count("*").alias("size"), F.min_by("set_id", F.xxhash64("set_id", "tile", F.lit(turn))).alias("hub"))
    largest = members.groupBy("tile").agg(F.max(F.struct("size", "component", "hub")).alias("most"))
    hub = F.when(F.col("component") != F.col("most.component"), F.col("most.hub"))
    return placed.join(largest, "tile").withColumn("hub", hub).withColumn("into", F.col("most.component")).drop("most")


def merged(placed: DataFrame, found: DataFrame) -> DataFrame:
    """Entries whose components take the name of the one that a new link joins them to.

    Chains of such links are followed by one step only. Two names for one component cost
    comparisons later, but no link.
    """
    joined = placed.where("hub is not null").select(F.col("set_id").alias("a"), F.col("hub").alias("b"),
                                                    "component", "into")
    joined = joined.join(found, ["a", "b"], "left_semi").groupBy("component").agg(F.min("into").alias("into"))
    return (placed.drop("hub", "into").join(joined, "component", "left")
            .withColumn("component", F.coalesce("into", "component")).drop("into"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      threshold: int = THRESHOLD) -> DataFrame:
    """(doc, n_shingles, component): each document's set size and the smallest key reachable by links."""
    rows = tables.staged(profile(docs, key, text), "profile")
    members = rows.where("set_id is not null").groupBy("set_id")
    sets = members.agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n"),
                       F.first("bits").alias("bits"), F.first("tiles").alias("tiles"))
    sets = tables.staged(sets, "sets")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    # Sets within the threshold differ in size by one band at most.
    band = F.floor(F.log("n") / math.log(100 / threshold) + 1e-9)
    entries = sets.select("set_id", band.alias("band"), F.posexplode("tiles")) \
        .select("set_id", "band", "pos", F.xxhash64("pos", "col").alias("tile"))
    shared = entries.groupBy("tile").agg(F.count("*").alias("sets"), F.min("set_id").alias("hub")).where("sets > 1")
    entries = tables.staged(entries.join(shared.select("tile", "hub"), "tile"), "tiles")

    def compared(pairs: DataFrame) -> DataFrame:
        near = (pairs.where("set_id <> hub").distinct().join(sets.select("set_id", "n", "bits"), "set_id").alias("a")
                .join(sets.select(F.col("set_id").alias("hub"), "n", "bits").alias("b"), "hub"))
        near = near.where(possible("a", "b", threshold)).select(F.col("a.set_id").alias("a"), F.col("hub").alias("b"))
        return linked(near, sets, texts, threshold)

    links = tables.staged(compared(entries.select("set_id", "hub")), "links")
    groups = components(links).withColumnRenamed("node", "set_id")
    placed = in_open_tiles(entries.drop("hub").join(groups, "set_id", "left")
                           .withColumn("component", F.coalesce("component", "set_id")))
    for turn in range(TURNS):
        placed = tables.staged(beside_largest(placed, turn), "open")
        found = tables.staged(compared(placed.select("set_id", "hub")), "links")
        links = links.union(found)
        placed = in_open_tiles(tables.staged(merged(placed, found), "merged"))

    placed = beside_largest(placed, TURNS).withColumn("outside", F.col("hub").isNotNull())
    placed = tables.staged(placed.join(sets.select("set_id", "n", "bits", "tiles"), "set_id"), "open")
    outside = placed.where("outside").withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])))
    earlier = F.slice(F.zip_with("a.tiles", "b.tiles", lambda x, y: x == y), F.lit(1), F.col("a.pos"))
    across = (outside.alias("a").join(placed.alias("b"), ["tile", "band"])
              .where("a.component <> b.component and (not b.outside or a.set_id < b.set_id)")
              .where(possible("a", "b", threshold))
              .where(~F.exists(earlier, lambda same: same))  # a pair meets in its first shared tile only
              .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")))
    links = links.union(linked(across, sets, texts, threshold))
    groups = components(links)

    named = sets.select("set_id", "doc").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("set_id", "doc", F.coalesce("component", "set_id").alias("root"))
    least = named.groupBy("root").agg(F.min("doc").alias("component"))
    named = named.join(least, "root").select("set_id", "component")
    return (rows.join(named, "set_id", "left")
            .select("doc", "n_shingles", F.coalesce("component", "doc").alias("component")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among its near copies."""
    found = similar_documents(tables.documents(spark, folder))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"))
