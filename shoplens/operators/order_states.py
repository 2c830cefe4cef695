"""Current state of each order, from every insert, update and delete of the shop's orders.

A version is one row image of an order: after the change for inserts and updates,
before it for deletes. Versions follow each other by commit time, then feed
position. The state of an order is a maximum (its last version) and five minima
(when it first had each status), so partial states merge in any order and a
repeated version changes nothing. The stream and the batch job share ``merged``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import text
from shoplens.operators import changes

CANCELLED = "1005"
# Column that keeps the first time an order had each status.
STATUS_TIMES = {"created_at": "1001", "paid_at": "1002", "shipped_at": "1003", "done_at": "1004",
                "cancelled_at": CANCELLED}
VERSION_KEY = ["exec_ms", "seq", "row_pos"]
STATE_FIELDS = ["user_id", "order_status", "amount", "deleted"]


def is_order_change() -> Column:
    """Whether a feed entry inserts, updates or deletes orders."""
    return ((F.col("entry_type") == "ROWDATA") & (F.col("database") == changes.SHOP)
            & (F.col("table_name") == changes.ORDER_TOPIC) & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))


def order_versions(feed: DataFrame) -> DataFrame:
    """One row per order image in the feed; ``reject`` says why an image can't be used."""
    deleted = F.col("event_type") == "DELETE"
    kept = feed.where(is_order_change())
    images = F.when(deleted, F.col("before_rows")).otherwise(F.col("rows"))
    rows = (kept.select("seq", "exec_ms", deleted.alias("deleted"), F.posexplode(images).alias("row_pos", "image"))
            .withColumn("m", F.map_from_entries("image")))
    order_id, status = changes.field("id"), changes.field("order_status")
    return rows.select(
        order_id.alias("id"), *VERSION_KEY, changes.field("user_id").alias("user_id"),
        status.alias("order_status"), text.money(changes.field("total_amount")).alias("amount"), "deleted",
        *[F.when(~F.col("deleted") & (status == code), F.col("exec_ms")).alias(name)
          for name, code in STATUS_TIMES.items()],
        F.when(changes.blank(order_id), F.lit(changes.MISSING_KEY)).alias("reject"))


def merged(states: DataFrame) -> DataFrame:
    """One state per order id from versions or from earlier partial states."""
    last = F.max_by(F.struct(*VERSION_KEY, *STATE_FIELDS), F.struct(*VERSION_KEY)).alias("last")
    return (states.groupBy("id").agg(last, *[F.min(name).alias(name) for name in STATUS_TIMES])
            .select("id", "last.*", *STATUS_TIMES))


def state_table(states: DataFrame) -> DataFrame:
    """The served columns of merged states."""
    return states.select("id", "user_id", "order_status", F.col("amount").cast("double").alias("total_amount"),
                         "deleted", F.timestamp_millis("exec_ms").alias("changed_at"),
                         *[F.timestamp_millis(name).alias(name) for name in STATUS_TIMES])


def order_states(feed: DataFrame) -> DataFrame:
    """State of every order after the whole feed."""
    return state_table(merged(order_versions(feed).where("reject is null")))
