"""Byte-level byte-pair encoding and decoding, equal id for id to the vocabulary's own encoder.

A text is cut into words (a word takes the space before it), each word into
bytes, and adjacent parts merge in the order of the vocabulary's merge list.
Per word two short contiguous arrays are held: the parts and the ranks of
their adjacent pairs. The lowest rank is found by a scan, its boundary
deleted, and the two neighbouring ranks looked up again. Words longer than
``SCAN_LIMIT`` bytes keep their pairs in a heap instead, so that a text without
spaces does not take quadratic time.

Words repeat, so each Python worker remembers the ids of up to
``REMEMBERED_WORDS`` spellings and starts over when they are full.

Rows: a null or empty text has no ids and decodes to an empty text. Repeated
rows are encoded each on their own. The input's other columns are kept unless
they are named like an output column.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import tables

SCAN_LIMIT = 200
REMEMBERED_WORDS = 1_000_000
NO_MERGE = 1 << 30

# The split pattern of the vocabulary's pre-tokenizer.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file.

    Bytes that print in Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _CutInsideSpace(Exception):
    """A run of white space continues behind the end of a remembered word."""


class _Remembered(dict):
    """Spelling -> its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _CutInsideSpace
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.encode(self.before + word)
        return ids


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: dict):
        letters = byte_letters()
        ids = vocabulary["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [0] * 256
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for pair in vocabulary["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(ids[left] << 20 | ids[right], len(self.merged))
            self.merged.append(ids[left + right])
        self._open()

    def _open(self) -> None:
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                              if self.special else None)
        self.spaced, self.plain = _Remembered(self._words, " "), _Remembered(self._words, "")
        self.broken = _Remembered(self._words, "\n")

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k]
                for k in ("special", "token_bytes", "byte_ids", "ranks", "merged")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Codec:
        """Read a vocabulary file (JSON, byte-level BPE) from any path that the driver or Spark sees."""
        return cls(json.loads(tables.file_text(spark, path)))

    def merge(self, parts: list[int]) -> list[int]:
        """Merge a word's parts until no adjacent pair is in the merge list."""
        if len(parts) > SCAN_LIMIT:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            parts[i] = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 20 | parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank(parts[i] << 20 | parts[i + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n, rank = len(parts), self.ranks.get
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := rank(a << 20 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has merged with another part meanwhile
            parts[i], parts[j] = self.merged[r], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                if right >= 0 and (r := rank(parts[left] << 20 | parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def _words(self, text: str) -> bytes:
        byte_ids = self.byte_ids
        ids: list[int] = []
        for word in WORD.findall(text):
            ids += self.merge([byte_ids[b] for b in word.encode()])
        return np.array(ids, "<u4").tobytes()

    def _ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        White space never joins the word before it, so the text may be cut
        before each single space or line break. Where a run of white space
        would be cut, the text is encoded in one go instead.
        """
        if not text:
            return b""
        try:
            out: list[bytes] = []
            start = self.plain
            for line in text.split("\n"):
                first, *rest = line.split(" ")
                out.append(start[first])
                out += map(self.spaced.__getitem__, rest)
                start = self.broken
            return b"".join(out)
        except _CutInsideSpace:
            return self._words(text)

    def encode_bytes(self, text: str | None) -> bytes:
        """A text's ids, each as a little-endian unsigned 32-bit number."""
        if not text:
            return b""
        if self.split_special is None or not any(s in text for s in self.special):
            return self._ordinary(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else self._ordinary(part) for part in self.split_special.split(text))

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, codec: Codec, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with each text's token ids."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            yield b.assign(**{ids: [own.encode(t) for t in b[text]]})

    rest = docs.drop(ids)
    return rest.mapInPandas(run, tables.with_fields(rest.schema, f"{ids} array<int>"))


def decode_ids(rows: DataFrame, codec: Codec, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` with the text of each row's token ids (null ids: empty)."""
    shared = rows.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            yield b.assign(**{text: [own.decode([] if x is None else list(x)) for x in b[ids]]})

    rest = rows.drop(text)
    return rest.mapInPandas(run, tables.with_fields(rest.schema, f"{text} string"))


def round_trip_digests(docs: DataFrame, codec: Codec, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass; return counts and digests instead of the ids.

    ``ids_sha256`` covers the decimal ids joined by commas and
    ``decoded_sha256`` the decoded text in UTF-8, so two encoders can be
    compared without moving their output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        decimals = list(map(str, range(len(own.token_bytes))))
        for b in batches:
            out = []
            for k, t in zip(b[key], b[text]):
                ids = own.encode(t)
                joined = ",".join(map(decimals.__getitem__, ids))
                out.append((k, len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                            hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(out, columns=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(run, f"{key} {kind}, n_tokens long, ids_sha256 string, "
                                 "decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to.

    ``vocabulary`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    codec = Codec.read(spark, vocabulary or tables.default_vocabulary())
    return round_trip_digests(tables.documents(spark, folder), codec)
