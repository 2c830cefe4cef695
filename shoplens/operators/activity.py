"""Daily active devices (DAU): first launch per device and UTC day, and counts over it.

The DAU table holds, per ``(log_date, mid)``, the launch with the smallest
``ts``; ties go to the smallest ``uid`` (NULL last), then the smallest
``line_id``. Because a redelivered line is an identical row, none of these
aggregates needs a separate de-duplication shuffle: minima and distinct
counts are insensitive to copies, and partial (map-side) aggregation folds a
busy device's launches before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import clock
from shoplens.operators import logs

DAU_KEY = ["log_date", "mid"]
FIRST_LAUNCH_COLUMNS = ["log_date", "mid", "line_id", "uid", "appid", "area", "os", "ch",
                        "vs", "log_hour", "ts"]
DAU_TABLE_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                     "log_hour", "ts", "line_id"]


def launch_order() -> Column:
    """Sort key of the launch that represents a device-day."""
    return F.struct(F.col("ts"), F.col("uid").isNull(), F.col("uid"), F.col("line_id"))


def earliest_launch(launches: DataFrame, columns: Iterable[str] = DAU_TABLE_COLUMNS) -> DataFrame:
    """One row per (log_date, mid): the earliest launch, as a grouped ``min_by``.

    Works on a whole log and on one micro-batch alike: the earliest of several
    results is the earliest launch of their inputs together.
    """
    cols = [c for c in columns if c not in DAU_KEY]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), launch_order()).alias("_best")
    return (launches.groupBy(*DAU_KEY).agg(best)
            .select(*DAU_KEY, *[F.col(f"_best.{c}").alias(c) for c in cols]))


def first_launches(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Batch rebuild of the DAU table from the whole log."""
    launches = logs.launch_records(lines, tz, dedupe=False)
    return earliest_launch(launches, FIRST_LAUNCH_COLUMNS).select(*FIRST_LAUNCH_COLUMNS)


def _device_days(lines: DataFrame, tz: str) -> DataFrame:
    return logs.launch_records(lines, tz, dedupe=False).select("log_date", "mid", "ts")


def dau_daily(lines: DataFrame, date: str | None = None, tz: str = "UTC") -> DataFrame:
    """Exact distinct devices per day; with ``date``, exactly one row (0 when idle)."""
    days = _device_days(lines, tz)
    if date is None:
        return (days.select(*DAU_KEY).distinct().groupBy("log_date")
                .agg(F.count(F.lit(1)).alias("dau")))
    day = F.lit(date).cast("date")
    return (days.where(F.col("log_date") == day).select("mid").distinct()
            .agg(F.count(F.lit(1)).alias("dau"))
            .select(day.alias("log_date"), "dau"))


def dau_keys(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """The DAU table's key and first-launch hour: (log_date, mid, ts, log_hour).

    The hour is a function of ``ts``, so the first launch's hour is the hour of
    the minimum ``ts``: a plain hash aggregate, no row-valued minimum needed.
    Counting queries use this instead of the full first-launch rows.
    """
    return (_device_days(lines, tz).groupBy(*DAU_KEY).agg(F.min("ts").alias("ts"))
            .withColumn("log_hour", clock.hour_of(F.col("ts"), tz)))


def dau_hourly(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices per day and hour of their first launch that day."""
    first = dau_keys(lines, tz)
    return first.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def new_devices(dau: DataFrame) -> DataFrame:
    """Devices per day whose first-ever day in ``dau`` (log_date, mid) is that day."""
    first = dau.groupBy("mid").agg(F.min("log_date").alias("log_date"))
    return first.groupBy("log_date").agg(F.count(F.lit(1)).alias("new_mid"))


def new_devices_daily(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    return new_devices(_device_days(lines, tz).select(*DAU_KEY))


def device_retention(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Devices active again ``days_after`` their first day, and their share of that day's new devices.

    A device's active days are gathered once, as a set no larger than the log has days.
    """
    devices = (_device_days(lines, tz).groupBy("mid")
               .agg(F.min("log_date").alias("first_date"), F.collect_set("log_date").alias("days")))
    active = devices.select("first_date", F.explode("days").alias("day"))
    counts = (active.groupBy("first_date", F.datediff("day", "first_date").alias("days_after"))
              .agg(F.count("*").alias("devices")))
    new = F.max(F.when(F.col("days_after") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("devices") / new)


def dau_as_known(lines: DataFrame) -> DataFrame:
    """Active devices per day: known when the day closed (dau_live) and in the end (dau_final)."""
    known = (logs.launch_records(lines, dedupe=False, carry=("arrival_ts",))
             .groupBy(*DAU_KEY).agg(F.min("arrival_ts").alias("known_at")))
    closed = clock.end_of_day(F.col("log_date"))
    return known.groupBy("log_date").agg(F.count_if(F.col("known_at") < closed).alias("dau_live"),
                                         F.count("*").alias("dau_final"))


def incremental_dau_load(lines: DataFrame, cutoff: str, tz: str = "UTC") -> DataFrame:
    """First launches of lines arriving at/after ``cutoff`` whose device-day is new.

    A device-day is known if any of its launches arrived before the cutoff. One grouped
    pass over the log tells that and the first launch together.
    """
    known = F.col("arrival_ts") < F.lit(cutoff).cast("timestamp")
    cols = ["line_id", "uid", "ts", "log_hour"]
    launches = logs.launch_records(lines, tz, dedupe=False, carry=("arrival_ts",))
    days = launches.groupBy(*DAU_KEY).agg(F.min_by(F.struct(*cols), launch_order()).alias("_first"),
                                          F.bool_or(known).alias("known"))
    return days.where("not known").select(*DAU_KEY, *[F.col(f"_first.{c}").alias(c) for c in cols])


def dau_approx_daily(lines: DataFrame, tz: str = "UTC", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative std. error ``rsd``).

    With the default 1 % the 5 % bound is five standard errors. Copies never change a sketch.
    """
    days = _device_days(lines, tz)
    return days.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("dau_est"))
