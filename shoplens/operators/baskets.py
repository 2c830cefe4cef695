"""Products that are bought in the same order.

A basket is the set of products of one order's lines, whether or not the order itself
was ever recorded; quantities and repeated lines do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.changes import blank
from shoplens.sources.tables import staged


def bought_together(lines: DataFrame) -> DataFrame:
    """One row per ordered pair of products that share a basket, ranked for the first product.

    ``share`` is the part of the first product's baskets that hold the other one too, ``lift``
    that share against the other one's share of all baskets. Pairs are counted in one
    direction and mirrored afterwards, so half of them are shuffled.
    """
    items = staged(lines.where(~blank(F.col("sku_id"))).select("order_id", "sku_id").distinct(), "baskets")
    totals = items.agg(F.countDistinct("order_id").alias("baskets"))
    sizes = items.groupBy("sku_id").agg(F.count("*").alias("n"))

    other = items.withColumnRenamed("sku_id", "other_sku_id")
    pairs = (items.join(other, "order_id").where("sku_id < other_sku_id")
             .groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("together")))
    pairs = (pairs.join(sizes, "sku_id")
             .join(sizes.select(F.col("sku_id").alias("other_sku_id"), F.col("n").alias("other_n")), "other_sku_id"))
    both = F.array(F.struct("sku_id", "other_sku_id", "n", "other_n"),
                   F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"),
                            F.col("other_n").alias("n"), F.col("n").alias("other_n")))
    best = Window.partitionBy("sku_id").orderBy(F.desc("together"), "other_n", "other_sku_id")
    return (pairs.select("together", F.inline(both)).crossJoin(F.broadcast(totals)).select(
        "sku_id", "other_sku_id", "together", (F.col("together") / F.col("n")).alias("share"),
        (F.col("together") * F.col("baskets") / (F.col("n").cast("double") * F.col("other_n"))).alias("lift"),
        F.row_number().over(best).cast("long").alias("rank")))
