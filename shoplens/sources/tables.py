"""Batch readers of the raw input tables, and staged intermediate tables.

Every table lives as ``<folder>/<name>.parquet``. Readers only name the
table; column pruning and filters are left to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_work_dir

LOG_LINES = "log_lines"
DB_CHANGES = "db_changes"
SEARCH_REQUESTS = "search_requests"
PROVINCES = "provinces"
DICT_TERMS = "dict_terms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The app log."""
    return read_table(spark, folder, LOG_LINES)


def db_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed."""
    return read_table(spark, folder, DB_CHANGES)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files, which outlive the executor that wrote
    them, and the plan so far is not run again.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
