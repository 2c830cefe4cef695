"""Keyed serving tables built from micro-batches.

Each micro-batch writes its own folder ``<path>/batch_id=<n>`` (overwritten,
so a retried batch replaces its own output and never duplicates it), inside
partitioned by a date column so day reads prune folders. Readers resolve the
current row per key: the newest by an ordering (by default the batch id).
Rows with a NULL key are all kept.

A key may move to another day. The day that it leaves then gets a row that is marked as
``gone``, so each day's rows can be told from that day's folders alone.

Compaction writes the current rows as an ordinary Spark table, partitioned by day, and
then points a view at it. Readers take the view's table and the batches written after it,
so they see either the old content or the new, and files that they are reading stay in
place. Repairs overwrite the partitions of their days in that table. The view lives in
the session's catalog: with a persistent one, such as Hive's, all sessions share it.
"""

from __future__ import annotations

import re
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shoplens.session import setting
from shoplens.sources.tables import staged

BATCH = "batch_id"
GONE = "gone"


class BatchTable:
    """A table written one micro-batch folder at a time."""

    def __init__(self, path: str, partition_by: str | None = None):
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        w = by_folder(df, self.partition_by).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        w.parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All written rows plus their ``batch_id``.

        ``schema`` is the written rows' schema; giving it keeps the column
        types fixed (partition values are not re-inferred) and lets an empty
        table be read.
        """
        fields = list(schema.fields)
        if self.partition_by:
            part = [f for f in fields if f.name == self.partition_by]
            fields = [f for f in fields if f.name != self.partition_by] + part
        full = StructType(fields + [StructField(BATCH, LongType())])
        rows = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        compacted = self.compacted(spark)
        if compacted is None:
            return rows
        table, upto = compacted
        kept = spark.table(table).withColumn(BATCH, F.lit(upto).cast("bigint"))
        return rows.where(F.col(BATCH) > upto).unionByName(kept, allowMissingColumns=True)

    def current(self, spark: SparkSession, schema: StructType, keys: list[str], order: list[Column] | None = None,
                before: int | None = None) -> DataFrame:
        """The current row of each key that is not gone; with ``before``, as older batches left them.

        With the day among the keys, a filter on it reaches the files.
        """
        rows = self.read(spark, StructType([*schema.fields, StructField(GONE, BooleanType())]))
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        return newest_per_key(rows, keys, order).where(~F.coalesce(GONE, F.lit(False))).drop(GONE, BATCH)

    @property
    def view(self) -> str:
        """Catalog name under which the compacted rows can be queried."""
        name = re.sub(r"\W", "_", self.path.rsplit("/", 1)[-1])
        return f"{name}_{zlib.crc32(self.path.encode()):08x}"

    def compacted(self, spark: SparkSession) -> tuple[str, int] | None:
        """The table behind the view and the last batch that it holds, if there is one."""
        if not spark.catalog.tableExists(self.view):
            return None
        about = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.view}").collect()}
        return about["compacted.table"], int(about["compacted.upto"])

    def replace(self, rows: DataFrame, upto: int) -> None:
        """Make ``rows`` the table's content up to batch ``upto``; later batches stay on top."""
        table = f"{self.view}_{uuid.uuid4().hex}"
        w = by_folder(rows, self.partition_by).write.format("parquet").option("path", f"{self.path}__compacted/{table}")
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        w.saveAsTable(table)
        rows.sparkSession.sql(
            f"CREATE OR REPLACE VIEW {self.view} TBLPROPERTIES ('compacted.table' = '{table}', "
            f"'compacted.upto' = '{int(upto)}') AS SELECT * FROM {table}")

    def replace_days(self, current: DataFrame, fixed: DataFrame, in_days: Column, upto: int) -> None:
        """Put ``fixed`` in place of all rows of the days for which ``in_days`` holds.

        ``current`` holds the table's rows up to batch ``upto``, which are compacted first unless
        they are already. Then only the partitions of those days are written. Days without any
        fixed row become empty.
        """
        spark, day = current.sparkSession, self.partition_by
        compacted = self.compacted(spark)
        if compacted is None or compacted[1] < upto:
            self.replace(current, upto)
            compacted = self.compacted(spark)
        table = compacted[0]
        fixed = staged(fixed.select(spark.table(table).columns), "fixed")
        emptied = (spark.table(table).where(in_days).select(day).distinct()
                   .join(fixed.select(day).distinct(), day, "left_anti").collect())
        with dynamic_overwrite(spark):
            by_folder(fixed, day).write.insertInto(table, overwrite=True)
        for row in emptied:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({day} = '{row[0]}')")

    def last_batch(self, spark: SparkSession, schema: StructType) -> int:
        return self.read(spark, schema).agg(F.max(BATCH)).first()[0] or 0


def by_folder(rows: DataFrame, column: str | None) -> DataFrame:
    """``rows`` brought together by the column that names their folder, large folders in several parts.

    Otherwise each task would write a file of its own into every folder.
    """
    return rows.hint("rebalance", F.col(column)) if column else rows


def dynamic_overwrite(spark: SparkSession):
    """Inserts that overwrite a table replace only the partitions that they have rows for."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per non-NULL key: the first by ``order`` (default: newest batch)."""
    order = order or [F.desc(BATCH)]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    w = Window.partitionBy(*keys).orderBy(*order)
    best = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return best.unionByName(df.where(~has_key))


def with_marks(current: DataFrame, day: str, days: str) -> DataFrame:
    """Each row on its ``day``, and once more, marked as gone, on all other ``days`` that its key was ever on."""
    each = current.withColumn("_day", F.explode(days))
    return each.withColumn(GONE, F.col("_day") != F.col(day)).withColumn(day, F.col("_day")).drop("_day", days)


def newest_batch_per_group(df: DataFrame, group: list[str]) -> DataFrame:
    """All rows of the newest batch that wrote each group (group-level replace)."""
    w = Window.partitionBy(*group)
    return df.withColumn("_newest", F.max(BATCH).over(w)) \
        .where(F.col(BATCH) == F.col("_newest")).drop("_newest")


def archive_lines(rows: DataFrame, path: str, text_col: str = "line",
                  partition_by: str = "log_date") -> None:
    """Write one text line per row into day folders; rewriting a day replaces only that day."""
    (by_folder(rows.select(text_col, partition_by), partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).text(path))
