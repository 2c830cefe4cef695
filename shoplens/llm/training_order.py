"""Write token sequences in a random, reproducible training order, as shards of fixed stride.

Texts are encoded and laid end to end, each followed by an end token, and cut into
sequences of ``LENGTH`` tokens; only the last of each input partition is filled up.
A keyed Feistel network permutes the sequence numbers 0..n-1 into slots: it is a
bijection on the next power of four, and numbers that fall outside 0..n-1 go through
it again until they fall inside. Every sequence thus knows its place without any
sort of random keys, and the same key gives the same order.

Range partitions write the slots in order. A shard holds ``SHARD_ROWS`` sequences of
equal width in one binary value, so slot s is found by arithmetic: shard
s // SHARD_ROWS, byte s % SHARD_ROWS * stride. A reader resumes at any slot.

Rows: a null or empty text is the end token alone. Repeated rows are written as often
as they occur. An empty table gives no shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.bpe import Codec
from shoplens.llm.packing import END, FastCodec
from shoplens.session import new_work_dir

LENGTH = 1024
SHARD_ROWS = 512
KEY = 20_260_501
ROUNDS = 6
SHARD = ("shard long, first_slot long, width int, stride int, data binary, lengths array<int>, "
         "doc_ids array<array<long>>")


def slots(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number below ``n``: a permutation of 0..n-1 chosen by ``key``."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    left = np.arange(len(out))
    while len(left):
        a, b = out[left] >> half, out[left] & mask
        for k in keys:
            h = (b + k) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            a, b = b, a ^ (h >> np.uint64(32) & mask)
        out[left] = a << half | b
        left = left[out[left] >= n]
    return out.astype(np.int64)


def sequences(docs: DataFrame, codec: Codec, length: int, end: int) -> DataFrame:
    """(part, place, ids, doc_ids): each input partition's tokens, cut into sequences."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    kind = "<u2" if len(codec.token_bytes) <= 1 << 16 else "<u4"
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, part, place = shared.value, TaskContext.get().partitionId(), 0
        held, ids_held = np.empty(0, kind), []
        for b in batches:
            out = []
            for doc, text in zip(b["doc"], b["text"]):
                new = np.frombuffer(own.encode_bytes(text) + last, "<u4").astype(kind)
                held = np.concatenate([held, new])
                ids_held.append(None if pd.isna(doc) else int(doc))
                while len(held) >= length:
                    out.append((part, place, held[:length].tobytes(), ids_held))
                    held, place = held[length:], place + 1
                    ids_held = ids_held[-1:] if len(held) else []
            yield pd.DataFrame(out, columns=["part", "place", "ids", "doc_ids"])
        if len(held):
            yield pd.DataFrame([(part, place, held.tobytes(), ids_held)],
                               columns=["part", "place", "ids", "doc_ids"])

    return docs.mapInPandas(run, "part int, place long, ids binary, doc_ids array<long>")


def write_training_order(docs: DataFrame, codec: Codec, path: str, key: str = "doc_id",
                         text: str = "text", length: int = LENGTH, end: int = END,
                         order_key: int = KEY, shard_rows: int = SHARD_ROWS) -> None:
    """Encode ``docs`` and write the shards to ``path``."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    cut = tables.staged(sequences(rows, codec, length, end), "sequences")
    width = 2 if len(codec.token_bytes) <= 1 << 16 else 4
    sizes = cut.groupBy("part").count().orderBy("part").toPandas()
    starts = dict(zip(sizes["part"], sizes["count"].cumsum() - sizes["count"]))
    n = int(sizes["count"].sum())
    shared = docs.sparkSession.sparkContext.broadcast(starts)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            numbers = b["part"].map(shared.value).to_numpy(np.int64) + b["place"].to_numpy(np.int64)
            slot = slots(numbers, n, order_key)
            yield b[["ids", "doc_ids"]].assign(slot=slot, shard=slot // shard_rows)

    stride = length * width

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for b in batches:
            held = b if held is None else pd.concat([held, b])
            done = held["shard"] != held["shard"].iloc[-1]  # the last shard may go on in the next batch
            yield from map(shard, held[done].groupby("shard"))
            held = held[~done]
        if held is not None:
            yield from map(shard, held.groupby("shard"))

    def shard(group: tuple[int, pd.DataFrame]) -> pd.DataFrame:
        number, b = group
        return pd.DataFrame({
            "shard": [number], "first_slot": [number * shard_rows], "width": [width],
            "stride": [stride], "data": [b"".join(x.ljust(stride, b"\0") for x in b["ids"])],
            "lengths": [[len(x) // width for x in b["ids"]]], "doc_ids": [list(map(list, b["doc_ids"]))]})

    (cut.mapInPandas(place, "ids binary, doc_ids array<long>, slot long, shard long")
     .repartitionByRange("shard").sortWithinPartitions("slot").mapInPandas(fill, SHARD)
     .write.option("compression", "zstd").parquet(path))


def read_training_order(spark: SparkSession, path: str, first_slot: int = 0,
                        shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(slot, shard, byte_offset, length, doc_ids, ids) from ``first_slot`` on, one row per sequence.

    ``ids`` are the tokens in little-endian order, without filling. Shards
    before the first slot are skipped by their statistics.
    """
    rows = (spark.read.schema(SHARD).parquet(path)
            .where(F.col("first_slot") > first_slot - shard_rows)
            .select("shard", "first_slot", "width", "stride", "data", F.posexplode(F.arrays_zip("lengths", "doc_ids"))))
    size, start = F.col("col.lengths"), F.col("pos") * F.col("stride")
    filled = F.substring("data", start + 1, F.col("stride"))
    return (rows.select((F.col("first_slot") + F.col("pos")).alias("slot"), "shard",
                        start.cast("long").alias("byte_offset"), size.alias("length"),
                        F.col("col.doc_ids").alias("doc_ids"), F.substring(filled, F.lit(1), size * F.col("width")).alias("ids"))
            .where(F.col("slot") >= first_slot))


def order_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents in training order to the shared folder; return where each sequence is.

    ``vocabulary`` is a byte-level BPE file, as for the byte-pair codec.
    """
    codec = FastCodec.read(spark, vocabulary or tables.default_vocabulary())
    path = new_work_dir(spark, "training-order")
    write_training_order(tables.documents(spark, folder), codec, path)
    return (read_training_order(spark, path)
            .select("slot", "shard", "byte_offset", "length", F.crc32("ids").alias("ids_crc32"), "doc_ids"))
