"""Text quality classifier: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text's words and its runs of marks (such as ``***``) are hashed one by one
and in neighbouring pairs into ``2 ** BITS`` slots; a pair or skip pair that
repeats one word also counts in a slot for repetition. A slot's value is its share
of the text's n-grams, scaled to unit length, so long and short texts are
comparable. Training follows the regularised leader: per slot it keeps the sum
of gradients and of their squares, and the L1 term leaves rare slots at weight
zero. A text's score is the sigmoid of a sparse dot product.

The fit reads at most ``max_rows`` labelled texts, those whose key hashes lowest,
in one task; the slots bound the model's size (one float each), so it is
broadcast. Scoring runs over every text in its own partition, without a shuffle.

Rows: a null text is scored as an empty one, by the bias alone. Labelled rows
with a null label or without a document are left out of the fit; a key that is
labelled repeatedly counts as often. Without any labelled row all scores are 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.sources.tables import read_table

BITS = 18
MAX_ROWS = 12_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
REMEMBERED_WORDS = 500_000

REPETITION = np.uint64(1)
PART = re.compile(r"\w+|[^\w\s]+")


class Hashed(dict):
    """Word -> 32-bit hash; starts over when it holds too many words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        h = self[word] = crc32(word.encode())
        return h


def features(text: str | None, hashed: Hashed) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text; slot 0 is the bias, whose value is always 1."""
    words = PART.findall(text or "")
    one = np.fromiter(map(hashed.__getitem__, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B1) + one[1:]) * np.uint64(0x85EBCA6B) >> np.uint64(7)
    again = np.full((one[1:] == one[:-1]).sum() + (one[2:] == one[:-2]).sum(), REPETITION)
    slots, counts = np.unique(np.concatenate([one, two, again]) % np.uint64((1 << BITS) - 1),
                              return_counts=True)
    values = counts / np.sqrt(np.square(counts, dtype=float).sum()) if len(counts) else counts
    return np.append(0, slots.astype(np.int64) + 1), np.append(1.0, values)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(texts: list[str | None], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights by slot after ``epochs`` passes of FTRL-proximal over the texts."""
    hashed = Hashed()
    rows = [(*features(t, hashed), y) for t, y in zip(texts, labels)]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(slots):
        zs = z[slots]
        w = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, w)

    for _ in range(epochs):
        for slots, values, y in rows:
            w = weights(slots)
            g = (sigmoid(w @ values) - y) * values
            step = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA
            z[slots] += g - step * w
            n[slots] += g * g
    return weights(np.arange(1 << BITS)).astype(np.float32)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
          max_rows: int = MAX_ROWS) -> np.ndarray:
    """Fit the classifier on up to ``max_rows`` labelled texts, chosen by the key's hash."""
    sample = (labelled.where(F.col(label).isNotNull())
              .select(F.xxhash64(key).alias("place"), F.col(key).alias("key"),
                      F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
              .orderBy("place", "key", "text", "label").limit(max_rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        yield pd.DataFrame({"w": [fit(list(rows["text"]), list(rows["label"])).tobytes()]})

    w = sample.coalesce(1).mapInPandas(run, "w binary").first()
    return np.frombuffer(w[0], np.float32) if w else np.zeros(1 << BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text",
          name: str = "score") -> DataFrame:
    """Add each text's probability of label 1 as column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, hashed = shared.value, Hashed()
        for b in batches:
            out = []
            for t in b[text]:
                slots, values = features(t, hashed)
                out.append(sigmoid(w[slots] @ values))
            yield b.assign(**{name: out})

    rest = docs.drop(name)
    return rest.mapInPandas(run, tables.with_fields(rest.schema, f"{name} double"))


def held_out(key: str = "doc_id"):
    """True for the third of the keys whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def trained_on(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> np.ndarray:
    """The classifier for column ``quality`` of ``labels``, without the held-out documents.

    The sample is chosen by keys alone. Its ``max_rows`` keys are broadcast, so no
    text moves but those that are learnt from.
    """
    known = (labels.where(~held_out() & F.col("quality").isNotNull())
             .select("doc_id", F.col("quality").alias("label"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), max_rows=max_rows)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document, learnt from the labels outside the held-out third."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    weights = trained_on(docs, read_table(spark, folder, "labels"))
    return (score(docs, weights)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
