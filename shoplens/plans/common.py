"""Shared inputs of the ready-to-run jobs: the DAU table, the order table, sale details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, changes, mirror, order_states, sales
from shoplens.session import use_utc
from shoplens.sources import tables

# Example parameters used when a job is run without its own.
EXAMPLE_DAY = "2026-05-15"
EXAMPLE_KEYWORD = "Brindo 剃须刀"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.log_lines(spark, folder)


def feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return changes.routed_rows(tables.db_changes(spark, folder))


def dau_table(spark: SparkSession, folder: str) -> DataFrame:
    """The DAU table's keys and first-launch hours, as the batch rebuild computes them."""
    return activity.dau_keys(lines(spark, folder))


def order_table(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_table(feed_rows(spark, folder))


def merged_order_states(spark: SparkSession, folder: str) -> DataFrame:
    """State of every order after all its updates and deletes."""
    use_utc(spark)
    versions = order_states.order_versions(tables.db_changes(spark, folder))
    return order_states.merged(versions.where("reject is null"))


def shop_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every table of the shop database, computed in batch."""
    use_utc(spark)
    versions = mirror.row_versions(tables.db_changes(spark, folder)).where("reject is null")
    return mirror.current_rows(mirror.last_versions(versions))


def sale_details(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sale_details(feed_rows(spark, folder))
