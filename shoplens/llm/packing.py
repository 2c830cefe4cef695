"""Pack documents into training sequences: first-fit decreasing over randomised groups.

Each document's tokens, followed by an end token, are cut into full sequences and
one remaining piece. The remaining pieces are dealt at random into groups of about
``GROUP_SIZE``. In a group, the longest piece goes first, each into the first
sequence that still has room, which a tournament tree over the sequences' room
finds in logarithmic time. Then the last sequences are taken apart to fill the
gaps of the others, and the group's one remaining rest is cut into lengths that
are powers of two, which need no padding.

A group holds a bounded number of pieces whatever the input's size or skew, and
groups are packed independently. Sequence ids are the group's number and the
sequence's place in it, so they are the same when a task runs again.

Rows: a null or empty text is the end token alone. Repeated rows are packed each
on their own; the rows of a repeated key can be told apart by their pieces only.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.bpe import WORD, Codec

LENGTH = 1024
END = 0
GROUP_SIZE = 4096
# Each group numbers its sequences within a range of its own; full pieces are numbered above all groups.
GROUP_PLACES = 1 << 14
FULL_SEQUENCES = 1 << 62


class Rooms:
    """Tournament tree over the room left in each bin; a node holds the larger of its two children."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.tree = [room] * (2 * self.leaves)

    def first_with(self, size: int) -> int:
        """The first bin with room for ``size``; there always is one, as each piece may have its own."""
        tree, i = self.tree, 1
        while i < self.leaves:
            i *= 2
            if tree[i] < size:
                i += 1
        return i - self.leaves

    def take(self, at: int, size: int) -> None:
        """Use up room in a bin and replay the matches on its way to the root."""
        tree, i = self.tree, at + self.leaves
        tree[i] -= size
        while i > 1:
            i //= 2
            tree[i] = max(tree[2 * i], tree[2 * i + 1])


def move(source: list, target: list, most: int) -> int:
    """Move the last piece of a sequence, or as much of it as fits; return its size."""
    piece, start, size = source.pop()
    used = min(most, size)
    target.append((piece, start, used))
    if used < size:
        source.append((piece, start + used, size - used))
    return used


def pack(sizes: list[int], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``length`` tokens; return (piece, start in it, size, sequence, offset)."""
    rooms = Rooms(len(sizes), length)
    bins: list[list[tuple[int, int, int]]] = []  # (piece, start, size)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = rooms.first_with(sizes[piece])
        rooms.take(at, sizes[piece])
        if at == len(bins):
            bins.append([])
        bins[at].append((piece, 0, sizes[piece]))

    # Fill the gaps of the fullest sequences from the emptiest, cutting pieces where needed.
    filled = lambda b: sum(size for *_, size in b)
    bins.sort(key=filled, reverse=True)
    at = 0
    while at < len(bins) - 1:
        gap = length - filled(bins[at])
        while gap and at < len(bins) - 1:
            gap -= move(bins[-1], bins[at], gap)
            if not bins[-1]:
                bins.pop()
        at += 1

    # One sequence at most is unfinished now.
    last = bins.pop() if bins and filled(bins[-1]) < length else []
    while last:
        size = 1 << (filled(last).bit_length() - 1)
        bins.append([])
        while size:
            size -= move(last, bins[-1], size)

    out = []
    for sequence, pieces in enumerate(bins):
        offset = 0
        for piece, start, size in pieces:
            out.append((piece, start, size, sequence, offset))
            offset += size
    return out


class FastCodec(Codec):
    """The same ids, with unseen words encoded by tiktoken where the vocabulary allows it."""

    def _open(self) -> None:
        super()._open()
        self.native = None
        if self.merged == list(range(256, 256 + len(self.merged))):  # ids follow the merge order
            ranks = {b: i for i, b in enumerate(self.token_bytes[:256 + len(self.merged)])}
            self.native = tiktoken.Encoding("words", pat_str=WORD.pattern, mergeable_ranks=ranks,
                                            special_tokens={})

    def _words(self, text: str) -> bytes:
        if self.native is None:
            return super()._words(text)
        return np.array(self.native.encode_ordinary(text), "<u4").tobytes()


def cut(docs: DataFrame, codec: Codec, length: int, end: int, with_ids: bool) -> DataFrame:
    """Encode every text and cut it into pieces of at most ``length`` tokens.

    Full pieces are sequences of their own and leave their tokens behind unless
    they are asked for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            out = []
            for doc, text, place in zip(b["doc"], b["text"], b["place"]):
                ids = own.encode_bytes(text) + last
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    full = len(piece) == 4 * length
                    out.append((doc, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4, place,
                                None if full and not with_ids else piece))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                             "place", "ids"]).astype({"doc_id": b["doc"].dtype})

    return docs.mapInPandas(run, "doc_id long, start long, length long, ids_crc32 long, "
                                 "doc_tokens long, place long, ids binary")


def pack_documents(docs: DataFrame, codec: Codec, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH, end: int = END, with_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence and offset; ``with_ids`` adds the tokens as ``ids``."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"),
                       F.xxhash64(F.col(key).cast("string"), text).alias("place"))
    pieces = tables.staged(cut(rows, codec, length, end, with_ids), "pieces")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    names += ["ids"] * with_ids

    full = (pieces.where(F.col("length") == length)
            .withColumn("sequence_id", F.monotonically_increasing_id() + FULL_SEQUENCES)
            .withColumn("offset", F.lit(0).cast("long")).select(names))
    rest = pieces.where(F.col("length") < length)
    groups = -(-rest.count() // GROUP_SIZE) or 1

    def settle(b: pd.DataFrame) -> pd.DataFrame:
        b = b.sort_values(["place", "doc_id", "start"], kind="stable").reset_index(drop=True)
        first = int(b["group"].iloc[0]) * GROUP_PLACES
        moved = pd.DataFrame(pack(b["length"].tolist(), length),
                             columns=["piece", "cut", "length", "sequence_id", "offset"])
        out = b.iloc[moved["piece"]].drop(columns=["length"]).reset_index(drop=True).join(moved)
        out["ids"] = [ids[4 * at:4 * (at + n)]
                      for ids, at, n in zip(out["ids"], out["cut"], out["length"])]
        out["ids_crc32"] = out["ids"].map(crc32)
        return out.assign(start=out["start"] + out["cut"],
                          sequence_id=out["sequence_id"] + first)[names]

    packed = (rest.withColumn("group", F.pmod("place", F.lit(groups)))
              .groupBy("group").applyInPandas(settle, full.schema))
    return full.union(packed)


def pack_all(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens of the vocabulary.

    ``vocabulary`` is a byte-level BPE file, as for the byte-pair codec.
    """
    codec = FastCodec.read(spark, vocabulary or tables.default_vocabulary())
    return pack_documents(tables.documents(spark, folder), codec)
