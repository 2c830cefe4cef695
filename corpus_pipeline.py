"""Clean a document corpus and pack it for training.

Each stage takes all documents that the one before it kept. Its result is written as
Parquet in the shared folder and read again, so a failed stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import boilerplate, jaccard, packing, quality, tables
from shoplens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the folder's labels, finds good."""
    weights = quality.trained_on(docs, read_table(spark, sf_dir, "labels"))
    name = tables.free_name(docs, "score")
    return quality.score(docs, weights, name=name).where(F.col(name) >= 0.5).drop(name)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources carry."""
    cleaned = boilerplate.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once."""
    groups = jaccard.similar_documents(docs)
    gone = groups.where("doc <> component").select(F.col("doc").alias("doc_id")).distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    codec = packing.FastCodec.read(spark, tables.default_vocabulary())
    return packing.pack_documents(docs, codec)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line de-duplication", drop_boilerplate),
    ("near-copy join", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
