"""Probability of texts under a subword unigram model, summed over all segmentations.

A text is its words, lower-cased in A-Z, and one end. A word with the space before it
is a lattice: every vocabulary piece that matches somewhere in it is an edge,
weighted by the piece's score. A forward recursion in log space adds up all paths,
so the result is the word's marginal probability, not that of one segmentation. A
word of the corpus has one more edge from end to end, whose score is its discounted
share of the corpus; the discount is what the lattice of pieces may spend. Edges
never cross words, so a text's probability is the product over its words.

The pieces come from an existing vocabulary. Their scores start from its order and
are fitted to the corpus's distinct words by expectation maximisation; only sums by
piece, which the vocabulary bounds, reach the driver.

Texts fall into classes, such as languages, with scores of their own. A text's class
is not looked at when it is scored: its probability is the sum over the classes.

Scoring needs each distinct word once. The ``HEAD_WORDS`` most frequent words are
sent to every task, which adds up most of a text in place; the other words of a
text are joined with the word table. Which words are in the head changes nothing
but the speed.

Rows: a null or empty text is the end alone. Repeated rows count as often as they
occur and are scored each on their own. Rows with a null key are scored and learnt
from. Rows without a class, or of a class beyond the ``MAX_CLASSES`` largest, share one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.bpe import byte_letters

# Pieces up to this length are looked up everywhere, longer ones where their first bytes match.
SHORT_PIECE = 8
HEAD_WORDS = 200_000
PASSES = 2
MAX_CLASSES = 7
FLOOR = 0.01
SLICE = 4096
# Texts are split about this many bytes at a time, words scored about this many characters at a time.
TEXT_BYTES, WORD_CHARS = 1 << 25, 1 << 21
RADIX, MIX = np.uint64(1_000_003), np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Vocabulary pieces with natural-log probabilities.

    Pieces are found by rolling hashes of all their possible places in many words at once.
    """

    def __init__(self, vocabulary: dict):
        letters = byte_letters()
        found = dict.fromkeys(bytes([b]) for b in range(256))
        for token in sorted(vocabulary["model"]["vocab"], key=vocabulary["model"]["vocab"].get):
            piece = bytes(letters[c] for c in token).lower()
            if b" " not in piece[1:]:
                found.setdefault(piece)
        hashes, fronts = np.zeros(len(found), np.uint64), []
        for i, piece in enumerate(found):
            for k, byte in enumerate(piece):
                if k == SHORT_PIECE:
                    fronts.append(hashes[i])
                hashes[i:i + 1] = hashes[i:i + 1] * RADIX + np.uint64(byte + 1)
        self.fronts, self.longest = np.unique(np.array(fronts, np.uint64)), max(map(len, found))
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.filled = np.zeros(1 << 22, bool)
        self.filled[hashes * MIX >> np.uint64(42)] = True

    def scores(self, counts: np.ndarray | None = None) -> np.ndarray:
        """Natural-log probabilities by piece number; the one behind the last piece is minus infinity.

        Pieces that never occur keep a small share. Without counts, the
        vocabulary's order decides.
        """
        counts = 1 / (np.arange(len(self.hashes)) + 100.0) if counts is None else counts + FLOOR
        return np.append(np.log(counts / counts.sum()), -np.inf)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers; where no piece matches, the number behind the last."""
        out = np.full(hashes.shape, len(self.hashes))
        maybe = np.nonzero(self.filled[hashes * MIX >> np.uint64(42)])
        at = np.searchsorted(self.hashes, hashes[maybe]) % len(self.hashes)
        same = self.hashes[at] == hashes[maybe]
        out[tuple(m[same] for m in maybe)] = self.numbers[at[same]]
        return out

    def edges(self, words: list[bytes]) -> np.ndarray:
        """Numbers of short pieces by word and, for words of one length, by end and start."""
        n = len(words[0])
        letters = letters_of(words)
        hashes, found = np.zeros((len(words), n), np.uint64), []
        for i in range(1, n + 1):
            open_ = slice(max(0, i - SHORT_PIECE), i)
            hashes[:, open_] = hashes[:, open_] * RADIX + letters[:, i - 1:i] + np.uint64(1)
            found.append(self.find(hashes[:, open_]))
        return np.hstack(found)

    def long_edges(self, words: list[bytes]) -> dict[int, tuple]:
        """By the end of longer pieces: the words that they match in, their starts and numbers."""
        n, longer = len(words[0]), {}
        starts = max(0, n - SHORT_PIECE)
        letters, fronts = letters_of(words), np.zeros((len(words), starts), np.uint64)
        for k in range(SHORT_PIECE if starts else 0):
            fronts = fronts * RADIX + letters[:, k:k + starts] + np.uint64(1)
        row, start = np.nonzero(np.isin(fronts, self.fronts))
        value = fronts[row, start]
        for size in range(SHORT_PIECE + 1, min(self.longest, n) + 1):
            inside = start + size <= n
            row, start, value = row[inside], start[inside], value[inside]
            value = value * RADIX + letters[row, start + size - 1] + np.uint64(1)
            piece = self.find(value)
            known = piece < len(self.hashes)
            for end in np.unique(start[known] + size):
                at = known & (start + size == end)
                longer.setdefault(int(end), []).append((row[at], start[at], piece[at]))
        return {end: tuple(map(np.concatenate, zip(*parts))) for end, parts in longer.items()}

    def forward(self, logs: np.ndarray, edges: np.ndarray, longer: dict[int, tuple], n: int) -> np.ndarray:
        """Log probability of reaching each position, for every word."""
        scores = logs[edges]
        reached, k = np.zeros((len(scores), n + 1)), 0
        for i in range(1, n + 1):
            j = max(0, i - SHORT_PIECE)
            reached[:, i] = log_sum(reached[:, j:i] + scores[:, k:k + i - j])
            if i in longer:
                row, start, piece = longer[i]
                np.logaddexp.at(reached[:, i], row, reached[row, start] + logs[piece])
            k += i - j
        return reached

    def word_logs(self, words: list[str], classes: list[np.ndarray]) -> np.ndarray:
        """Natural-log marginal probability of each word under each class's scores."""
        out = np.empty((len(words), len(classes)))
        for at, same in by_length(words):
            edges, longer = self.edges(same), self.long_edges(same)
            for k, logs in enumerate(classes):
                out[at, k] = self.forward(logs, edges, longer, len(same[0]))[:, -1]
        return out

    def expected(self, words: list[str], logs: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of the words."""
        total = np.zeros(len(logs))
        for _, same in by_length(words):
            n, edges, longer = len(same[0]), self.edges(same), self.long_edges(same)
            scores = logs[edges]
            reached = self.forward(logs, edges, longer, n)
            left = np.full((len(same), n + 1), -np.inf)
            left[:, n] = 0
            k = edges.shape[1]
            for i in range(n, 0, -1):
                j = max(0, i - SHORT_PIECE)
                k -= i - j
                if i in longer:
                    row, start, piece = longer[i]
                    far = logs[piece] + left[row, i]
                    total += np.bincount(piece, np.exp(far + reached[row, start] - reached[row, n]), len(total))
                    np.logaddexp.at(left, (row, start), far)
                step = scores[:, k:k + i - j] + left[:, i:i + 1]
                use = np.exp(step + reached[:, j:i] - reached[:, n:])
                total += np.bincount(edges[:, k:k + i - j].ravel(), use.ravel(), len(total))
                left[:, j:i] = np.logaddexp(left[:, j:i], step)
        return total[:-1]


def letters_of(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1).astype(np.uint64)


def log_sum(x: np.ndarray) -> np.ndarray:
    most = x.max(1)
    return most + np.log(np.exp(x - most[:, None]).sum(1))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The words with a space before each, in slices of equal byte length, with their places."""
    spaced = [b" " + w.encode() for w in words]
    order = sorted(range(len(spaced)), key=lambda i: len(spaced[i]))
    start = 0
    for i in range(1, len(order) + 1):
        n = len(spaced[order[start]])
        if i == len(order) or len(spaced[order[i]]) != n or i - start >= max(1, SLICE * 16 // n):
            yield np.array(order[start:i]), [spaced[k] for k in order[start:i]]
            start = i


def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of words joined to larger ones: words of one length are scored at once, the more the faster."""
    held, size = [], 0
    for b in batches:
        held.append(b)
        size += sum(map(len, b["word"]))
        if size >= WORD_CHARS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where their texts get large; a text stays whole."""
    for b in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(), dtype=np.int64) // TEXT_BYTES
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), b.num_rows]):
            yield b.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, lower-cased in A-Z, and the number of each one's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    some = pc.not_equal(words, "")  # white space at either end leaves an empty one
    return words.filter(some), text.filter(some).to_numpy()


def count_words(docs: DataFrame, classes: int) -> DataFrame:
    """(word, uses, n0, n1, ...): all uses of each word, and those to learn from by class.

    ``docs`` has text, class, and learn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_parts(batches):
            words, text = words_of(b["text"])
            words = words.dictionary_encode()
            # Words not to learn from count as one more class.
            kind = np.where(b["learn"].to_numpy(zero_copy_only=False), b["class"].to_numpy(), classes)
            counts = np.bincount(words.indices.to_numpy().astype(np.int64) * (classes + 1) + kind[text])
            found = np.flatnonzero(counts)
            yield pa.record_batch({"word": words.dictionary.take(pa.array(found // (classes + 1))),
                                   "class": pa.array(found % (classes + 1), pa.int32()),
                                   "n": pa.array(counts[found], pa.int64())})

    of = lambda k: F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"n{k}")
    return (docs.mapInArrow(run, "word string, class int, n long").groupBy("word")
            .agg(F.sum("n").alias("uses"), *map(of, range(classes))))


def fit_pieces(words: DataFrame, pieces: Pieces, classes: int, passes: int = PASSES) -> list[np.ndarray]:
    """Piece scores by class, fitted to the distinct words of each."""
    context = words.sparkSession.sparkContext
    scores = [pieces.scores()] * classes
    for _ in range(passes):
        shared = context.broadcast((pieces, scores))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, logs = shared.value
            total = np.zeros((len(logs), len(own.hashes)))
            for b in together(batches):
                for k in range(len(logs)):
                    total[k] += own.expected(b["word"][b[f"n{k}"] > 0].tolist(), logs[k])
            k, piece = np.nonzero(total)
            yield pd.DataFrame({"class": k, "piece": piece, "n": total[k, piece]})

        sums = (words.mapInPandas(run, "class int, piece int, n double")
                .groupBy("class", "piece").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros((classes, len(pieces.hashes)))
        counts[sums["class"], sums["piece"]] = sums["n"]
        scores = [pieces.scores(c) for c in counts]
    return scores


class Model:
    """Corpus totals: per class the words, distinct words, discount and texts."""

    def __init__(self, words: DataFrame, texts: list[int]):
        sums = [F.count_if(F.col("uses") > F.col("fresh")), F.sum(F.col("uses") - F.col("fresh"))]
        for k in range(len(texts)):
            n = F.col(f"n{k}")
            sums += [F.sum(n), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)]
        learnt = sum((F.col(f"n{k}") for k in range(len(texts))), F.lit(0))
        distinct, tokens, *by_class = [x or 0 for x in
                                       words.withColumn("fresh", F.col("uses") - learnt).agg(
                                           *[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        self.tokens = tokens + sum(texts)
        self.distinct = distinct + (sum(texts) > 0)
        self.texts = np.array(texts, float)
        self.words, self.types, once, twice = np.array(by_class, float).reshape(-1, 4).T
        self.discount = np.where(once + twice > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        self.discount = np.clip(self.discount, 0.1, 0.9)
        self.end = (self.texts + 1) / (self.texts + self.words + 2)

    def base(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of tokens by their counts alone, with one added to each."""
        return np.log10((count + 1) / (self.tokens + self.distinct + 1))

    def word_scores(self, counts: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """Log10 probability of words by class: the edge for the whole word and the lattice of pieces."""
        n = np.maximum(self.words, 1)
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(counts - self.discount, 0) / n)
            spelt = np.log(np.where(self.words > 0, self.discount * self.types / n, 1.0)) + lattice
        return (np.logaddexp(whole, spelt) + np.log1p(-self.end)) / np.log(10)


def score_texts(docs: DataFrame, vocabulary: dict, learn: Column, key: str = "doc_id",
                text: str = "text", group: str = "lang") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``learn`` tells the rows whose words and classes are learnt from.
    """
    learn = F.coalesce(learn, F.lit(True))
    sizes = (docs.where(learn).groupBy(F.col(group).cast("string").alias("name")).count()
             .orderBy(F.desc("count"), "name").limit(MAX_CLASSES + 1).collect())
    total = docs.where(learn).count()
    named = [(r[0], r[1]) for r in sizes if r[0] is not None][:MAX_CLASSES]
    texts = [n for _, n in named] + [total - sum(n for _, n in named)]
    if len(texts) > 1 and not texts[-1]:
        texts.pop()
    number = F.lit(len(texts) - 1)
    for k, (name, _) in enumerate(named):
        number = F.when(F.col(group).cast("string") == name, k).otherwise(number)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       number.cast("int").alias("class"), learn.alias("learn"))

    classes, pieces = len(texts), Pieces(vocabulary)
    words = tables.staged(count_words(rows, classes), "words")
    model, scores = Model(words, texts), fit_pieces(words, pieces, classes)
    context = docs.sparkSession.sparkContext
    fitted = context.broadcast((pieces, scores, model))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, logs, m = fitted.value
        for b in together(batches):
            counts = b[[f"n{k}" for k in range(classes)]].to_numpy(float)
            p = m.word_scores(counts, own.word_logs(b["word"].tolist(), logs))
            yield pd.DataFrame({"word": b["word"], "uses": b["uses"], "known": counts.sum(1) > 0,
                                "base": m.base(counts.sum(1)), "scores": list(p)})

    weights = tables.staged(words.mapInPandas(
        weigh, "word string, uses long, known boolean, base double, scores array<double>"), "weights")
    distinct = weights.count()
    least = weights.agg(F.percentile_approx("uses", max(0.0, 1 - HEAD_WORDS / max(1, distinct)), 10_000)).first()[0]
    in_head = F.col("uses") > (least or 0) if distinct > HEAD_WORDS else F.lit(True)
    top = weights.where(in_head).toPandas()
    values = np.vstack([top["known"], top["base"], np.array(top["scores"].tolist()).reshape(-1, classes).T])
    head = context.broadcast((pa.array(top["word"], pa.string()), values.astype(float)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = head.value
        row = TaskContext.get().partitionId() << 33
        for b in text_parts(batches):
            size = b.num_rows
            words, text = words_of(b["text"])
            place = pc.fill_null(pc.index_in(words, value_set=frequent), -1).to_numpy()
            in_place = place >= 0
            sums = [np.bincount(text[in_place], value[place[in_place]], size) for value in known]
            rest = words.filter(pa.array(~in_place)).dictionary_encode()
            spread = max(1, len(rest.dictionary))
            pairs, counts = np.unique(text[~in_place] * spread + rest.indices.to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(size + 1) * spread), pa.int32())
            yield pa.record_batch({
                "row": pa.array(np.arange(row, row + size)), "key": b["key"],
                "n_tokens": pa.array(np.bincount(text, minlength=size) + 1),
                "sums": pa.ListArray.from_arrays(pa.array(np.arange(size + 1) * len(sums), pa.int32()),
                                                 pa.array(np.column_stack(sums).ravel(), pa.float64())),
                "words": pa.ListArray.from_arrays(ends, rest.dictionary.take(pa.array(pairs % spread))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts))})
            row += size

    kind = rows.schema["key"].dataType.simpleString()
    parts = tables.staged(rows.select("key", "text").mapInArrow(
        add_up, f"row long, key {kind}, n_tokens long, sums array<double>, words array<string>, "
                "counts array<long>"), "texts")
    rare = parts.select("row", F.inline(F.arrays_zip("words", "counts"))) \
        .withColumnsRenamed({"words": "word", "counts": "n"})
    value = [F.col("known").cast("double"), F.col("base"), *[F.col("scores")[k] for k in range(classes)]]
    rare = (rare.join(weights.where(~in_head), "word").groupBy("row")
            .agg(F.array(*[F.sum(F.col("n") * v) for v in value]).alias("rest")))
    both = F.when(F.col("rest").isNull(), F.col("sums")).otherwise(
        F.zip_with("sums", "rest", lambda a, b: a + b))
    share = np.log10(np.maximum(model.texts, 1e-300) / max(1.0, model.texts.sum())) + np.log10(model.end) \
        if total else np.log10(model.end)
    by_class = F.array(*[F.col("all")[k + 2] + float(share[k]) for k in range(classes)])
    most = F.array_max("by_class")
    return (parts.join(rare, "row", "left").withColumn("all", both).withColumn("by_class", by_class)
            .select(F.col("key").alias(key), "n_tokens",
                    (F.col("all")[0].cast("long") + int(total > 0)).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("all")[1] + float(model.base(np.array(float(total))))).alias("base_score"),
                    (most + F.log10(F.aggregate("by_class", F.lit(0.0),
                                                lambda s, x: s + F.pow(F.lit(10.0), x - most)))).alias("score")))


def held_out(key: str = "doc_id") -> Column:
    """True for the seventh of the keys that the model never learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, by a model learnt from those not held out.

    ``vocabulary`` is a byte-level BPE file, as for the byte-pair codec.
    """
    file = json.loads(tables.file_text(spark, vocabulary or tables.default_vocabulary()))
    scored = score_texts(tables.documents(spark, folder), file, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
