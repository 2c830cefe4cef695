"""Byte-level byte-pair encoding by string matching, for rank files of many languages.

A vocabulary is a list of byte strings with ranks. A text is cut into words by the
split pattern; a word that is a token is that token. Every other word is encoded
without replaying its merges: an Aho-Corasick automaton over all tokens, whose bytes
stand as Latin-1 letters, finds the longest token that starts at each byte. The encoder
takes these from left to right. Two adjacent tokens are compatible if merging their
joined bytes gives just these two, which is remembered for each pair. A sequence whose
neighbours are all compatible is the one that merging would give. Where the longest
token does not fit, its longest prefix that is a token is tried, and where none fits the
encoder steps back and never comes to that position again, so the work grows with the
word's length.

Each Python worker remembers up to ``REMEMBERED`` words, pieces and pairs and starts over when
they are full.

Rows: a null or empty text has no ids and decodes to no bytes. Repeated rows are encoded
each on their own. The input's other columns are kept unless they are named like an
output column.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import tables

REMEMBERED = 500_000
# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class MatchCodec:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}")
        self.ranks, self.pattern = ranks, pattern
        # A token that merging its own bytes does not give can only stand for a whole word.
        self.unmerged = {i for token, i in ranks.items() if self.merged(token) != [token]}
        self._open()

    def _open(self) -> None:
        self.split = regex.compile(self.pattern)
        self.token_bytes = {i: token for token, i in self.ranks.items()}
        self.length = {i: len(token) for token, i in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            if i not in self.unmerged:
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[int, int | None] = {}

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern, self.unmerged

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern, self.unmerged = state
        self._open()

    @classmethod
    def read(cls, spark: SparkSession, path: str, pattern: str = PATTERN) -> MatchCodec:
        """Read a file of lines ``base64 token, rank`` from any path that the driver or Spark sees."""
        lines = map(str.split, tables.file_text(spark, path).splitlines())
        return cls({base64.b64decode(line[0]): int(line[1]) for line in lines if line}, pattern)

    def merged(self, data: bytes) -> list[bytes]:
        """The parts left after merging the adjacent pair of lowest rank, the first of equals, while there is one."""
        parts = [data[i:i + 1] for i in range(len(data))]
        rank, none = self.ranks.get, len(self.ranks) + (1 << 31)
        while len(parts) > 1:
            found = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(found)
            if least == none:
                break
            at = found.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they stand side by side."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        a, b = self.token_bytes[left], self.token_bytes[right]
        known = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return known

    def prefix(self, token: int) -> int | None:
        """The longest shorter token that ``token`` begins with."""
        data = self.token_bytes[token]
        shorter = (self.ranks.get(data[:n]) for n in range(len(data) - 1, 0, -1))
        found = self.prefixes[token] = next((i for i in shorter if i is not None and i not in self.unmerged), None)
        return found

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        length, pairs, prefixes, size = self.length, self.pairs, self.prefixes, len(word)
        longest = [0] * size
        for end, token in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - length[token]] = token  # a later end means a longer token
        tokens: list[int] = []
        passable = bytearray(b"\1") * (size + 1)
        at, token, last = 0, longest[0], None
        while True:
            end = at + length[token]
            if passable[end]:
                fits = last is None or pairs.get((last, token))
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    tokens.append(token)
                    if end == size:
                        return tokens
                    at, last, token = end, token, longest[end]
                    continue
            shorter = prefixes[token] if token in prefixes else self.prefix(token)
            if shorter is None:
                passable[at] = 0
                shorter = tokens.pop()  # ends where nothing passes, so its prefixes are next
                at -= length[shorter]
                last = tokens[-1] if tokens else None
            token = shorter

    def _words(self, text: str) -> bytes:
        words, out = self.words, []
        for word in self.split.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= REMEMBERED:
                    words.clear()
                ids = words[word] = np.array(self.encode_word(word.encode()), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def encode_bytes(self, text: str | None) -> bytes:
        """A text's ids, each as a little-endian unsigned 32-bit number.

        No word of the pattern goes on behind white space, so a text may be cut before
        every space that follows something else. The pieces repeat and are remembered too.
        """
        first, *rest = (text or "").split(" ")
        if not rest or first[-1:].isspace() or not all(rest):
            return self._words(text or "")
        pieces, out = self.pieces, [self._words(first)]
        for piece in rest:
            ids = pieces.get(piece)
            if ids is None:
                if piece[-1].isspace():
                    return self._words(text)
                ids = self._words(" " + piece)
                if len(pieces) >= REMEMBERED:
                    pieces.clear()
                if len(piece) < 50:
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def encode_texts(docs: DataFrame, codec: MatchCodec, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with each text's token ids."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            yield b.assign(**{ids: [np.frombuffer(own.encode_bytes(t), "<u4").tolist() for t in b[text]]})

    rest = docs.drop(ids)
    return rest.mapInPandas(run, tables.with_fields(rest.schema, f"{ids} array<int>"))


def decode_ids(rows: DataFrame, codec: MatchCodec, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add the column ``data`` with the bytes of each row's token ids (null ids: none).

    Ids may end inside a character, so bytes are returned, not text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            yield b.assign(**{data: [own.decode([] if x is None else x) for x in b[ids]]})

    rest = rows.drop(data)
    return rest.mapInPandas(run, tables.with_fields(rest.schema, f"{data} binary"))


def round_trip_digests(docs: DataFrame, codec: MatchCodec, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass; return counts and digests instead of ids.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit numbers and
    ``decoded_sha256`` the decoded bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for b in batches:
            out = []
            for t in b[text]:
                ids = own.encode_bytes(t)
                decoded = own.decode(np.frombuffer(ids, "<u4").tolist())
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.concat([b[[key]].reset_index(drop=True), pd.DataFrame(
                out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])], axis=1)

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInPandas(run, f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to.

    ``vocabulary`` is a rank file; by default ``byte_bpe_multi_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(tables.documents(spark, folder), MatchCodec.read(spark, path))
