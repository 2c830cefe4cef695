"""Cross-site boilerplate: remove lines that many different sites carry.

Each distinct line gets a HyperLogLog sketch of the sites it stands on. The
sketches merge partition by partition before the shuffle, so a line that stands
in a third of all documents costs one small row per task. Lines whose estimate
lies near the threshold are counted exactly; the others are clear of it by more
than the sketch's error.

A text that is copied from site to site spreads its own lines too. So a line's
sites are counted again over the distinct texts around it: documents whose
longest other lines begin or end with the same ``EDGE`` characters are copies of
one text, even if edited, and count for one site together. A line that still has at least ``min_sites`` sites is
boilerplate and goes from every document, however much of it that is; a
document of nothing else becomes empty.

Rows: lines are compared without the white space around them; blank lines and
null texts are never boilerplate and stay. Rows without a site count for no
site but are cleaned like the others. Repeated rows are each cleaned. Other
columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import tables

MIN_SITES = 10
EDGE = 32
SKETCH_BITS = 12
# Four standard errors of a sketch with 2 ** SKETCH_BITS registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def bare(line: Column) -> Column:
    """The line without the white space around it."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def line_key(line: Column) -> Column:
    """A 64-bit hash of the line without the white space around it; null for a blank line."""
    return F.when(bare(line) != "", F.xxhash64(bare(line)))


def line_lists(docs: DataFrame, key: str, site: str, text: str) -> DataFrame:
    """One row per document: doc, site, lines (those not blank), longest (the two longest of them)."""
    lists = (docs.select(F.col(key).alias("doc"), F.col(site).alias("site"),
                         F.filter(F.transform(F.split(text, "\n"), bare), lambda line: line != "").alias("bare")))
    sized = F.transform("bare", lambda line: F.struct(
        F.length(line).alias("size"), F.xxhash64(line).alias("line"),
        F.xxhash64(F.substring(line, 1, EDGE)).alias("head"), F.xxhash64(F.substring(line, -EDGE, EDGE)).alias("tail")))
    longest = F.slice(F.sort_array(F.array_distinct(sized), asc=False), 1, 2)
    return lists.select("doc", "site", F.transform("bare", lambda line: F.xxhash64(line)).alias("lines"),
                        longest.alias("longest"))


def widespread(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines (column ``line``) that stand on at least ``min_sites`` distinct sites."""
    spread = (lines.groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")))
    possible = tables.staged(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "sites")
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (lines.join(possible.where(~clear), "line", "left_semi")
             .groupBy("line").agg(F.count_distinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return possible.where(clear).select("line").union(exact.select("line"))


def widespread_around(spots: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines of ``spots`` (site, line, longest) with ``min_sites`` sites over distinct texts around them.

    Of the documents whose longest other line has the same beginning or end, the first by hash
    stands for the text. One that is first for both counts, with its site.
    """
    other = F.get(F.filter("longest", lambda x: x.line != F.col("line")), F.lit(0))
    alone = F.lit(0).cast("long")
    around = F.array_distinct(F.array(F.coalesce(other["head"], alone), F.coalesce(other["tail"], alone)))
    text = F.struct(F.xxhash64("site", "around").alias("hash"), "site", F.size("around").alias("size"))
    firsts = (spots.where("site is not null").withColumn("around", around)
              .select("line", text.alias("text"), F.explode("around").alias("beside"))
              .groupBy("line", "beside").agg(F.min("text").alias("text")))
    return (firsts.groupBy("line", "text").agg(F.count("*").alias("first"))
            .where(F.col("first") == F.col("text.size"))
            .groupBy("line").agg(F.count_distinct("text.site").alias("sites"))
            .where(F.col("sites") >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", site: str = "source",
                       text: str = "text", min_sites: int = MIN_SITES,
                       removed: str | None = None) -> DataFrame:
    """``docs`` without boilerplate lines; ``removed`` names a column for their number, if wanted."""
    lists = tables.staged(line_lists(docs, key, site, text), "lines")
    lines = lists.select("site", F.explode("lines").alias("line"))
    spots = tables.staged(lists.select("doc", "site", "longest", F.explode("lines").alias("line"))
                          .join(widespread(lines, min_sites), "line"), "spots")
    found = (spots.join(widespread_around(spots, min_sites), "line")
             .groupBy("doc").agg(F.collect_set("line").alias("found")))
    doc, mark = tables.free_name(docs, "doc"), tables.free_name(docs, "found")
    found = found.select(F.col("doc").alias(doc), F.col("found").alias(mark))
    joined = docs.join(found, docs[key].eqNullSafe(found[doc]), "left")

    parts = F.split(text, "\n")
    is_found = lambda line: F.coalesce(F.array_contains(mark, line_key(line)), F.lit(False))
    rest = F.filter(parts, lambda line: ~is_found(line))
    cleaned = F.col(mark).isNotNull()
    columns = [F.when(cleaned, F.array_join(rest, "\n")).otherwise(F.col(text)).alias(text) if c == text else F.col(c)
               for c in docs.columns if c != removed]
    if removed:
        columns.append(F.when(cleaned, F.size(parts) - F.size(rest)).otherwise(0).alias(removed))
    return joined.select(columns)


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without cross-site boilerplate lines, with the number of lines removed."""
    docs = tables.documents(spark, folder).select("doc_id", "source", "text")
    return (remove_boilerplate(docs, removed="lines_removed")
            .select("doc_id", "text", "lines_removed"))
