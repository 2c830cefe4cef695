"""Replay of a recorded table as a stream, in arrival order.

The recorded feeds are tables with an arrival timestamp. To run a streaming
job over them, the table is landed slice by slice (by arrival time) into a
landing folder that a file stream source watches; after each slice the job
runs once to completion (``availableNow``) and stops, so every slice is also
a restart from the job's checkpoint. Slices are written by Spark, so the
landing folder may live on any shared file system.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def arrival_slices(table: DataFrame, time_col: str, n_slices: int) -> list[DataFrame]:
    """Split ``table`` into ``n_slices`` consecutive arrival-time ranges."""
    lo, hi = table.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return [table]
    step = (hi - lo) / n_slices
    edges = [lo + step * i for i in range(1, n_slices)]
    t = F.col(time_col)
    out, prev = [], None
    for e in edges:
        cond = t < F.lit(e) if prev is None else (t >= F.lit(prev)) & (t < F.lit(e))
        out.append(table.where(cond))
        prev = e
    out.append(table.where(t >= F.lit(prev)) if prev is not None else table)
    return out


def land(rows: DataFrame, time_col: str, landing: str) -> None:
    """Add ``rows`` to the landing folder in one file per core.

    A recorded table is in order of time, so a slice of it lies in few of its files. Landed as
    it lies, it would be read and parsed by as few tasks in every stream.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows.repartition(cores, time_col).write.mode("append").parquet(landing)


def stream_of(spark: SparkSession, table: DataFrame, landing: str) -> DataFrame:
    """A streaming DataFrame over the landing folder, with the table's schema."""
    return spark.readStream.schema(table.schema).parquet(landing)


def replay(table: DataFrame, time_col: str, landing: str, n_slices: int,
           run_once: Callable[[], None],
           end_marker: DataFrame | None = None) -> None:
    """Land ``table`` slice by slice and call ``run_once`` after each slice.

    ``end_marker`` (rows with the table's schema) is landed last, followed by
    one more run: windowed jobs in append mode use it to move their watermark
    past the final windows, the way a live stream's later traffic would.
    """
    for part in arrival_slices(table, time_col, n_slices):
        land(part, time_col, landing)
        run_once()
    if end_marker is not None:
        end_marker.write.mode("append").parquet(landing)
        run_once()
