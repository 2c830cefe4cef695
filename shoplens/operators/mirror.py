"""Replica of the shop database: the current row of every table, from the change feed.

A version is one row image: after the change for inserts and updates, before it for
deletes. The version that was committed last decides, so entries may arrive in any order
and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import changes

COMMIT_ORDER = ["exec_ms", "seq", "row_pos"]


def named_values(image: Column) -> Column:
    """A row image as a map: entries without a name are left out, the last of repeated names is kept."""
    def is_last(entry: Column, i: Column) -> Column:
        later = F.slice(image, i + 2, F.size(image))
        return entry["name"].isNotNull() & ~F.exists(later, lambda x: F.coalesce(x["name"] == entry["name"], F.lit(False)))
    return F.map_from_entries(F.filter(image, is_last))


def is_row_change(database: str = changes.SHOP) -> Column:
    """Whether a feed entry inserts, updates or deletes rows of ``database``."""
    return ((F.col("entry_type") == "ROWDATA") & (F.col("database") == database)
            & F.col("table_name").isNotNull() & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))


def row_versions(feed: DataFrame, database: str = changes.SHOP) -> DataFrame:
    """Every row image of every table as JSON; ``reject`` says why one can't be used."""
    deleted = F.col("event_type") == "DELETE"
    kept = feed.where(is_row_change(database))
    images = F.when(deleted, F.coalesce("before_rows", "rows")).otherwise(F.col("rows"))
    rows = kept.select("table_name", "seq", "exec_ms", deleted.alias("deleted"),
                       F.posexplode(images).alias("row_pos", "image")).withColumn("m", named_values(F.col("image")))
    row_id = changes.field("id")
    return rows.select("table_name", row_id.alias("row_id"), *COMMIT_ORDER, "deleted", F.to_json("m").alias("value"),
                       F.when(changes.blank(row_id), F.lit(changes.MISSING_KEY)).alias("reject"))


def last_versions(versions: DataFrame) -> DataFrame:
    """The last committed version of each row, deleted rows included; partial results merge in any order."""
    last = F.max(F.struct(*COMMIT_ORDER, "deleted", "value")).alias("last")
    return versions.groupBy("table_name", "row_id").agg(last).select("table_name", "row_id", "last.*")


def current_rows(last: DataFrame) -> DataFrame:
    """The rows that exist now."""
    return last.where("not deleted").select("table_name", "row_id", "value",
                                            F.timestamp_millis("exec_ms").alias("changed_at"))
