"""Main text of web pages: structure where a page has it, repeated passages of its host where not.

Elements that are never an article's text (menus, footers, sidebars, forms, scripts,
adverts, notices, reader comments) go by their tag, role, class or id. If the page marks
its article, the rest inside it is the main text, whole.

Pages without such a mark lose the passages that their host repeats. All pages of the host
show these: all text outside marked articles, menus and notices included, and what is left of
unmarked pages. Every suffix of it is cut to its first ``PASSAGE`` words, and equal ones
beside at least ``MIN_PAGES`` different texts are a repeated passage, as neighbours in a
suffix array would show. Words that such passages cover are boilerplate; the runs between
them are kept. Texts are told apart by how the longest other block begins, so copies of an
article count once and keep their text. No host is gathered anywhere.

Character references are decoded. White space inside a block becomes one space, blocks
are trimmed and joined by a line feed, and empty ones left out.

Rows: null or empty html gives an empty text. Repeated rows are each extracted. Pages
without a url share one unnamed host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables
from shoplens.llm.jaccard import Hashed, mixed
from shoplens.sources.tables import read_table

PASSAGE = 10
MIN_PAGES = 3
EDGE = 32

# Elements whose text is never part of an article.
DROPPED = set("head title nav footer aside form script style noscript template iframe object svg "
              "math canvas button select option textarea label menu dialog audio video map".split())
# Elements that begin and end a block of text.
BLOCKS = set("html body main article section div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table "
             "caption thead tbody tfoot tr td th blockquote pre figure figcaption address hr center "
             "details summary fieldset legend hgroup search".split()) | DROPPED
# Elements whose text no reader sees.
SILENT = set("head title script style noscript template iframe object svg math canvas".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar "
            "toolbar form".split())
# Words in a class or id that mark an element as no part of the article.
NAMES = set("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion "
            "cookie cookies consent gdpr notice sidebar menu navbar nav navigation breadcrumb breadcrumbs "
            "footer comment comments replies disqus respond share sharing social related recommended "
            "newsletter subscribe signup login popup modal widget banner masthead pagination skip".split())
PART = re.compile(r"[a-z]+", re.I)


class Page(HTMLParser):
    """Collects the text blocks of a page, and apart those inside its article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # (tag, dropped, article)
        self.depth: Counter[str] = Counter()  # open elements by tag
        self.dropped = self.articles = 0
        self.blocks: list[str] = []
        self.inside: list[str] = []
        self.text: list[str] = []
        self.outside: list[str] = []  # what readers see outside the article
        self.aside: list[str] = []
        self.has_article = False

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        if block:
            self.blocks.append(block)
            (self.inside if self.articles else self.outside).append(block)
        aside = " ".join("".join(self.aside).split())
        self.aside = []
        if aside:
            self.outside.append(aside)

    def is_dropped(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in ("html", "body"):
            return False
        names = {w.lower() for k in ("class", "id") for w in PART.findall(given.get(k) or "")}
        style = (given.get("style") or "").replace(" ", "").lower()
        return (tag in DROPPED or tag == "header" and not self.articles
                or (given.get("role") or "").lower() in ROLES
                or "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style
                or bool(names & NAMES) and not (tag == "article" and not names & {"comment", "comments", "ad"}))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section like ``<![foo[x]]>``; one of an unknown kind is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return (self.rawdata.find(">", i) + 1) or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        given = dict(attrs)
        dropped = self.is_dropped(tag, given)
        article = not dropped and (tag in ("article", "main") or (given.get("role") or "").lower() == "main"
                                   or given.get("itemprop") == "articleBody")
        self.open.append((tag, dropped, article))
        self.depth[tag] += 1
        self.dropped += dropped
        self.articles += article
        self.has_article |= article and not self.dropped

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        closes = self.depth[tag] > 0
        while closes:
            last, dropped, article = self.open.pop()
            self.depth[last] -= 1
            self.dropped -= dropped
            self.articles -= article
            closes = last != tag

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.text.append(data)
        elif not any(self.depth[tag] for tag in SILENT):
            self.aside.append(data)


def read_page(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page


def text_blocks(html: str | None) -> tuple[list[str], bool]:
    """A page's text blocks, and whether they are those of a marked article."""
    page = read_page(html)
    return (page.inside, True) if page.has_article else (page.blocks, False)


def passages(words: list[str], hashed: Hashed) -> np.ndarray:
    """Hashes of the first ``PASSAGE`` words of each suffix that has as many."""
    w = np.fromiter((hashed[x.encode()] for x in words), np.uint64, len(words))
    h = np.zeros(max(0, len(w) - PASSAGE + 1), np.uint64)
    for i in range(PASSAGE if len(h) else 0):
        h = mixed(h + w[i:i + len(h)])
    return h.view(np.int64)


def edge(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def texts_beside(blocks: list[str], n: int) -> np.ndarray:
    """For each of the first ``n`` words, a hash that tells the text beside its block.

    That is how the longest other block begins; in a single block, its farther end.
    """
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))[:2]
    if not order:
        return np.zeros(n, np.int64)
    first = blocks[order[0]]
    if len(order) == 1:
        return np.where(np.arange(n) < n / 2, edge(first[-EDGE:]), edge(first[:EDGE]))
    block = np.repeat(np.arange(len(blocks)), [len(b.split()) for b in blocks])[:n]
    return np.where(block == order[0], edge(blocks[order[1]][:EDGE]), edge(first[:EDGE]))


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) for every page."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for b in batches:
            out = []
            for k, u, page in zip(b["key"], b["url"], b["html"]):
                read = read_page(page)
                marked = read.has_article
                out.append((row, k, u, read.inside if marked else read.blocks, marked, read.outside))
                row += 1
            yield pd.DataFrame(out, columns=["row", "key", "url", "blocks", "marked", "outside"]) \
                .astype({"key": b["key"].dtype})

    given = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = given.schema["key"].dataType.simpleString()
    parsed = tables.staged(given.mapInPandas(
        parse, f"row long, key {kind}, url string, blocks array<string>, marked boolean, "
               "outside array<string>"), "blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    shown = parsed.select("row", host.alias("host"), "blocks", "marked", "outside")

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = Hashed()
        for b in batches:
            parts = []
            for row, name, blocks, marked, outside in zip(b["row"], b["host"], b["blocks"], b["marked"], b["outside"]):
                blocks = list(blocks)
                found = passages(" ".join(outside if marked else blocks).split(), hashed)
                # Words of marked pages only show what the host repeats; they have no place to be cut at.
                at = np.full(len(found), -1) if marked else np.arange(len(found))
                beside = edge(max(blocks, key=len, default="")[:EDGE]) if marked else texts_beside(blocks, len(found))
                parts.append(pd.DataFrame({"row": row, "host": name, "beside": beside, "at": at, "passage": found}))
            if parts:
                yield pd.concat(parts)

    streams = shown.mapInPandas(suffixes, "row long, host string, beside long, at int, passage long")
    streams = tables.staged(streams, "suffixes")
    repeated = (streams.groupBy("host", "passage").agg(F.count_distinct("beside").alias("texts"))
                .where(F.col("texts") >= MIN_PAGES).select("host", "passage"))
    covered = (streams.where("at >= 0").join(repeated, ["host", "passage"]).groupBy("row")
               .agg(F.collect_list("at").alias("covered")))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [unique_runs(blocks, at) for blocks, at in zip(b["blocks"], b["covered"])]
            yield b[["key", "url"]].assign(text=texts)

    rest = (parsed.where(~F.col("marked")).join(covered, "row", "left")
            .mapInPandas(keep, f"key {kind}, url string, text string"))
    whole = parsed.where("marked").select("key", "url", F.array_join("blocks", "\n").alias("text"))
    return whole.union(rest).select(F.col("key").alias(key), F.col("url").alias(url), "text")


def unique_runs(blocks: list[str], covered: list[int] | None) -> str:
    """The blocks' text without the words that repeated passages cover."""
    blocks = list(blocks)
    if covered is None:
        return "\n".join(blocks)
    words = [b.split() for b in blocks]
    gone = np.zeros(sum(map(len, words)) + 1, int)
    at = np.asarray(covered)
    np.add.at(gone, at, 1)
    np.add.at(gone, at + PASSAGE, -1)
    gone = np.cumsum(gone)[:-1] > 0
    kept, start = [], 0
    for w in words:
        kept.append(" ".join(x for x, out in zip(w, gone[start:start + len(w)]) if not out))
        start += len(w)
    return "\n".join(k for k in kept if k)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return (main_texts(read_table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
