"""The matching encoder against the vocabulary's own library."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import match_bpe
from shoplens.llm.match_bpe import PATTERN, MatchCodec


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def own(spark, path):
    return MatchCodec.read(spark, path)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


TEXTS = ["", " ", "  a", "a  b", "a \n b", "x\n\n\ty ", " lead", "don't we'll", "Über 東京 مرحبا 🙂 a b 　c", "a\x1c b",
         "1234567 89", "trail  ", "x" * 5000, " " * 3000, "ab" * 2000, "<|endoftext|>"]


def test_ids_equal_the_library(own, library):
    r = random.Random(3)
    letters = "aeinrst  \n'é東ح🙂1-"
    texts = TEXTS + ["".join(r.choices(letters, k=r.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode_bytes(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_tokens_side_by_side_are_merged_anew(own, library):
    r = random.Random(4)
    tokens = list(own.ranks)
    for _ in range(5000):
        word = b"".join(r.choices(tokens, k=r.randint(1, 5)))
        assert own.encode_word(word) == library._encode_single_piece(word)


def test_small_vocabularies_with_odd_ranks():
    """Tokens that merging never gives stand for whole words only."""
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"bc": 299, b"abcd": 301}
    codec = MatchCodec(ranks)
    assert codec.unmerged == {301} and codec.encode_word(b"abcd") == [301]
    assert codec.encode_word(b"abcda") == [97, 299, 100, 97]
    with pytest.raises(ValueError):
        MatchCodec({b"a": 0})


def test_rows_round_trip(spark, own, library, odd_docs):
    ids = match_bpe.encode_texts(odd_docs.withColumn("ids", F.lit(1)), own)
    back = match_bpe.decode_ids(ids, own).collect()
    assert len(back) == odd_docs.count() and all(bytes(r.data) == (r.text or "").encode() for r in back)
    got = match_bpe.round_trip_digests(odd_docs, own).collect()
    want = []
    for r in odd_docs.select("doc_id", "text").collect():
        known = np.array(library.encode_ordinary(r.text or ""), "<u4")
        want.append((r.doc_id, len(known), hashlib.sha256(known.tobytes()).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert match_bpe.round_trip_digests(odd_docs.limit(0), own).count() == 0
