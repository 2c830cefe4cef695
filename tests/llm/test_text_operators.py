import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from texts import prose
from shoplens.llm import (boilerplate, bpe, jaccard, lattice, main_text, packing, quality, training_order)
from shoplens.session import new_work_dir


def test_codec_equals_the_vocabularys_own_encoder(codec, odd_docs):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text or "" for r in odd_docs.select("text").collect()]
    texts += ["a  b", " a ", "\n\nx y\n", "a\t \nb", "it's we'll", "é" * 700, "thea" * 900, "\x1c!\x1c   c", "\U0001f600"]
    fast = packing.FastCodec.__new__(packing.FastCodec)
    fast.__setstate__(codec.__getstate__())
    for t in texts:
        ids = own.encode(t, add_special_tokens=False).ids
        assert codec.encode(t) == fast.encode(t) == ids
        assert codec.decode(ids) == own.decode(ids, skip_special_tokens=False) == t


def test_encode_and_decode_keep_rows(codec, odd_docs):
    back = bpe.decode_ids(bpe.encode_texts(odd_docs, codec).drop("text"), codec)
    assert Counter(r.text for r in back.collect()) == Counter(r.text or "" for r in odd_docs.collect())
    assert bpe.encode_texts(odd_docs.limit(0), codec).count() == 0


def test_word_probability_sums_all_segmentations(vocabulary):
    pieces = lattice.Pieces(vocabulary)
    logs = pieces.scores()
    word = b" stones"
    letters = bpe.byte_letters()
    known = {bytes(letters[c] for c in t).lower() for t in vocabulary["model"]["vocab"]} | {bytes([b]) for b in word}
    number = lambda p: int(pieces.edges([p])[0][sum(range(len(p)))]) if len(p) > 1 else int(pieces.edges([p])[0][0])

    def total(rest):
        if not rest:
            return 1.0
        return sum(np.exp(logs[number(rest[:i])]) * total(rest[i:])
                   for i in range(1, len(rest) + 1) if rest[:i] in known and b" " not in rest[1:i])

    assert np.exp(pieces.word_logs(["stones"], [logs]))[0, 0] == pytest.approx(total(word))


def test_texts_are_scored_with_odd_rows(vocabulary, odd_docs):
    rows = lattice.score_texts(odd_docs, vocabulary, F.col("doc_id") != 6).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 and np.isfinite(r.score) for r in rows)
    empty = lattice.score_texts(odd_docs.limit(0), vocabulary, F.lit(True))
    assert empty.count() == 0


def test_classifier_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_classifier_with_odd_rows(odd_docs):
    weights = quality.train(odd_docs.withColumn("label", F.when(F.col("doc_id") < 8, F.col("doc_id") % 2)))
    scored = quality.score(odd_docs, weights)
    assert scored.count() == odd_docs.count() and all(0 < r.score < 1 for r in scored.collect())
    untrained = quality.train(odd_docs.withColumn("label", F.lit(None)))
    assert {r.score for r in quality.score(odd_docs, untrained).collect()} == {0.5}


def linked_by_brute_force(rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        if w:
            sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))}
    root = {i: i for i, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_equal_brute_force(spark):
    random.seed(3)
    rows = []
    for family in range(12):
        words = prose(family, random.choice([3, 5, 9, 60, 200])).split()
        for _ in range(6):
            changed = list(words)
            for _ in range(random.randint(0, max(1, len(words) // 30))):
                changed[random.randrange(len(words))] = random.choice(["new", "Words"])
            rows.append((len(rows), " ".join(changed + ["tail"] * random.randint(0, 3))))
    rows += [(len(rows), None), (len(rows) + 1, "")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc: r.component for r in got.collect()} == linked_by_brute_force(rows)


def test_near_copies_with_odd_rows(odd_docs):
    rows = jaccard.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc: r.component for r in rows if r.doc is not None} == {
        0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8}
    assert jaccard.similar_documents(odd_docs.limit(0)).count() == 0


def test_boilerplate_goes_and_copies_stay(spark, odd_docs):
    rows = [(i, f"site{i}", f"  All rights reserved \n{prose(i, 30)}\n\nend {i}") for i in range(12)]
    rows += [(100 + i, f"site{i}", "a poem that is\ncopied everywhere") for i in range(12)]
    rows += [(200 + i, "site1", f"same site only\n{prose(i, 9)}") for i in range(12)] + [(300, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs, removed="gone").collect()}
    for i, _, text in rows:
        want = text.split("\n", 1)[1] if i < 100 else text
        assert (got[i].text, got[i].gone) == (want, int(i < 100))
    cleaned = boilerplate.remove_boilerplate(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    assert boilerplate.remove_boilerplate(odd_docs.limit(0)).count() == 0


def test_short_pages_are_cleaned_and_edited_copies_stay_whole(spark):
    notice = "This notice stands below every page and is longer than most of them. " * 3
    rows = [(i, f"site{i}", f"{prose(i, 3)}\n{notice}\nsecond line of the notice") for i in range(1, 13)]
    article = [prose(40 + i, 30) for i in range(3)]
    for i in range(12):
        words = article[i % 3].split()
        words[15] = f"edited{i}"
        rows.append((100 + i, f"site{i}", "\n".join(" ".join(words) if k == i % 3 else a for k, a in enumerate(article))))
    rows += [(200 + i, f"site{i}", f"{prose(70 + i, 90)}\n{notice}\nsecond line of the notice") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(docs).collect()}
    assert got == {i: text if 100 <= i < 200 else text.split("\n")[0] for i, _, text in rows}


def test_spread_near_the_threshold_is_exact(spark):
    rows = [(f"s{i}", n) for n in (8, 9, 10, 11, 40) for i in range(n) for _ in range(3)]
    lines = spark.createDataFrame(rows, "site string, line long")
    assert sorted(r.line for r in boilerplate.widespread(lines, 10).collect()) == [10, 11, 40]


@pytest.mark.parametrize("n", [0, 1, 2, 50, 2000])
def test_packing_places_every_token_once(n):
    random.seed(n)
    sizes = [random.randint(1, 1023) for _ in range(n)]
    pieces, sequences = {}, {}
    for piece, start, size, sequence, offset in packing.pack(sizes):
        pieces.setdefault(piece, []).append((start, size))
        sequences.setdefault(sequence, []).append((offset, size))
    for whole in [*pieces.values(), *sequences.values()]:
        end = 0
        for start, size in sorted(whole):
            assert start == end
            end += size
    assert {p: sum(s for _, s in x) for p, x in pieces.items()} == dict(enumerate(sizes))
    filled = [sum(s for _, s in x) for x in sequences.values()]
    assert all(f <= 1024 and f & (f - 1) == 0 for f in filled)


def test_packed_tokens_give_back_the_texts(codec, odd_docs):
    rows = packing.pack_documents(odd_docs, codec, length=64, with_ids=True).collect()
    assert all(crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    by_doc = {}
    for r in sorted((r for r in rows if r.doc_id not in (None, 5)), key=lambda r: r.start):
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + r.ids
    for r in odd_docs.where("doc_id <> 5").collect():
        assert np.frombuffer(by_doc[r.doc_id], "<u4").tolist() == codec.encode(r.text) + [0]
    assert packing.pack_documents(odd_docs.limit(0), codec).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 1000, 4097])
def test_slots_are_a_permutation(n):
    slots = training_order.slots(np.arange(n), n)
    assert sorted(slots) == list(range(n))
    assert n < 1000 or (slots != training_order.slots(np.arange(n), n, key=5)).mean() > 0.9


def test_training_order_holds_all_tokens_and_resumes(spark, codec, odd_docs):
    path = new_work_dir(spark, "order")
    training_order.write_training_order(odd_docs, codec, path, length=32, shard_rows=8)
    rows = training_order.read_training_order(spark, path, shard_rows=8).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    tokens = Counter(t for r in rows for t in np.frombuffer(r.ids, "<u2").tolist())
    assert tokens == Counter(t for r in odd_docs.collect() for t in codec.encode(r.text) + [0])
    later = training_order.read_training_order(spark, path, 21, shard_rows=8).collect()
    assert {r.slot: r.ids for r in later} == {r.slot: r.ids for r in rows if r.slot >= 21}


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>%s<aside>More</aside>
<form><p>Search</form><div id="comments"><p>First!</p></div><script>x("</p>")</script><footer>&copy; us</footer></body></html>"""


def test_main_text_of_marked_pages():
    article = "<article><h1>A &amp; B</h1><p>one<br>two  <b>three</b><p>four<div class=ad>buy</div></article>"
    assert main_text.text_blocks(PAGE % article) == (["A & B", "one two three", "four"], True)
    assert main_text.text_blocks(PAGE % "<p>plain</p>") == (["plain"], False)
    assert main_text.text_blocks(None) == ([], False) == main_text.text_blocks("")


def test_unmarked_pages_lose_what_the_host_repeats_and_keep_copied_articles(spark):
    menu = " ".join(f"section{i}" for i in range(40))
    marked = [(i, f"https://a.example/{i}", f"<nav>{menu}</nav><article><p>{prose(i, 50)}</article>") for i in range(1, 5)]
    texts = {10: prose(10, 5), 11: prose(11, 60), 12: f"{prose(11, 59)} edited", 13: f"{prose(13, 30)} {prose(11, 12)}"}
    plain = [(i, f"https://a.example/{i}", f"<div>{menu}</div><p>{text}</p>") for i, text in texts.items()]
    got = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(marked + plain, "page_id long, url string, html string")).collect()}
    assert got == {i: prose(i, 50) for i in range(1, 5)} | texts


def test_repeated_passages_of_a_host_go(spark):
    shared = "subscribe to our letter and never miss any story again"
    rows = [(i, f"https://a.example/{i}", PAGE % f"<p>{prose(i, 60)}</p><p>{shared}</p>") for i in range(3)]
    rows += [(9, "https://b.example/", PAGE % f"<p>{shared}</p>"), (10, None, None)]
    got = {r.page_id: r.text for r in main_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: prose(0, 60), 1: prose(1, 60), 2: prose(2, 60), 9: shared, 10: ""}


def test_broken_and_deep_markup():
    for section in ("<![foo[x]]>", "<![ >", "<![if !IE]>", "<![CDATA[x]]>", "<!x>", "</>", "<![foo[x"):
        blocks, marked = main_text.text_blocks(f"<article><p>one</p>{section}</article>")
        assert blocks[0] == "one" and marked
    deep = "<article>" + "<b>" * 50_000 + "</i>" * 50_000 + "text" + "</b>" * 50_000 + "</article>"
    assert main_text.text_blocks(deep) == (["text"], True)


def test_lattice_uses_pieces_of_every_length():
    letters = {b: c for c, b in bpe.byte_letters().items()}
    spelt = [" understanding", "standing", "understand", "ing"]
    pieces = lattice.Pieces({"model": {"vocab": {"".join(letters[b] for b in p.encode()): i
                                                 for i, p in enumerate(spelt)}}})
    number = {bytes([b]): b for b in range(256)} | {p.encode(): 256 + i for i, p in enumerate(spelt)}
    logs, word = pieces.scores(), b" understanding"
    reached = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            if word[start:end] in number:
                reached[end] = np.logaddexp(reached[end], reached[start] + logs[number[word[start:end]]])
    assert np.isclose(pieces.word_logs(["understanding"], [logs])[0, 0], reached[-1])
    uses = pieces.expected(["understanding"], logs)
    assert np.isclose(sum(uses[k] * len(p) for p, k in number.items()), len(word))


def test_words_are_split_at_ascii_space_only():
    texts = [None, "", " \n\t ", "A b\x0b\x0cZ  ", "Über　uns\x1c \x85 É", "a\x00B\r\nc"]
    words, text = lattice.words_of(pa.array(texts))
    assert list(zip(text.tolist(), words.to_pylist())) == [
        (i, w.decode()) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]


def test_words_of_small_batches_are_scored_together():
    words = [f"w{i}" for i in range(1000)]
    small = [pd.DataFrame({"word": words[i:i + 10]}) for i in range(0, 1000, 10)]
    (joined,) = lattice.together(iter(small))
    assert joined["word"].tolist() == words


def test_large_texts_are_split_apart(monkeypatch):
    monkeypatch.setattr(lattice, "TEXT_BYTES", 10)
    texts = ["abc", None, "x" * 25, "", "de", "fghijklmn", "o"]
    parts = [p["text"].to_pylist() for p in lattice.text_parts([pa.record_batch({"text": pa.array(texts)})])]
    assert len(parts) > 2 and sum(parts, []) == texts
