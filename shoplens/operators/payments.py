"""Audit of payments against the orders and order lines that they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import text
from shoplens.operators.changes import blank

PAYMENTS = "payment_info"
MISSING_ORDER = "missing_order"


def payment_rows(shop_rows: DataFrame) -> DataFrame:
    """The current payments of the mirrored shop; ``reject`` marks those that name no order."""
    order_id = F.get_json_object("value", "$.order_id")
    return shop_rows.where(F.col("table_name") == PAYMENTS).select(
        "row_id", order_id.alias("order_id"), text.money(F.get_json_object("value", "$.total_amount")).alias("paid"),
        F.when(blank(order_id), F.lit(MISSING_ORDER)).alias("reject"))


def payment_audit(states: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id found in any input, with the first disagreement as ``finding``.

    The inputs are stacked and grouped once, so amounts are added up before the shuffle.
    """
    order = F.struct("order_status", "deleted", "amount", "paid_at").alias("o")
    rows = (states.select(F.col("id").alias("order_id"), order)
            .unionByName(lines.select("order_id", (F.col("price") * F.col("sku_num")).alias("line")), True)
            .unionByName(payments.select("order_id", "paid", F.lit(1).alias("payment")), True))
    sums = rows.groupBy("order_id").agg(F.max("o").alias("o"), F.sum("line").alias("lines_amount"),
                                        F.count("payment").alias("payments"), F.sum("paid").alias("paid_amount"))
    no_payment, not_marked = F.col("payments") == 0, F.col("o.paid_at").isNull()
    finding = (F.when(F.col("o").isNull(), "no_order")
               .when(no_payment & not_marked, "unpaid")
               .when(no_payment, "no_payment")
               .when(not_marked, "not_marked_paid")
               .when(F.coalesce(F.col("paid_amount") == F.col("o.amount"), F.lit(False)), "ok")
               .otherwise("amount_differs"))
    return sums.select("order_id", "o.order_status", "o.deleted", F.col("o.amount").cast("double").alias("total_amount"),
                       F.col("lines_amount").cast("double").alias("lines_amount"), "payments",
                       F.col("paid_amount").cast("double").alias("paid_amount"), finding.alias("finding"))
