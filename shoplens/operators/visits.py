"""Visits: a device's launch with the actions that follow it, up to its next launch.

Actions before a device's first launch form a visit without one. Midnight, pauses and
changes of account do not end a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clock import MS_PER_DAY
from shoplens.operators import logs
from shoplens.operators.as_of import with_version_as_of
from shoplens.sources.tables import staged


def numbered(visits: DataFrame) -> DataFrame:
    """Add ``visit_no``, counting each device's visits from 1.

    Visits are numbered within each day, after the number of visits on the days before,
    so that a busy device is not sorted in one task.
    """
    visits = staged(visits.withColumn("day", F.floor(F.col("started") / MS_PER_DAY)), "visits")
    before = Window.partitionBy("mid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = visits.groupBy("mid", "day").agg(F.count("*").alias("n")).select(
        "mid", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_day = Window.partitionBy("mid", "day").orderBy("started", "launch_id")
    return (visits.withColumn("place", F.row_number().over(in_day)).join(days, ["mid", "day"])
            .withColumn("visit_no", F.col("earlier") + F.col("place")))


def device_visits(lines: DataFrame) -> DataFrame:
    """One row per visit: its launch, first and last time, number of actions and pages in order."""
    rows = staged(logs.device_steps(lines), "steps")
    launches = rows.where("launched").select("mid", "ts", "line_id", "ch")
    actions = rows.where("not launched").select("mid", "ts", "line_id", "pgid", "npgid")
    actions = with_version_as_of(actions, "mid", F.col("ts"), launches, "mid", F.col("ts"), ["line_id"], "launch")
    members = actions.select("mid", "ts", F.col("launch.line_id").alias("launch_id"), F.col("launch.ch").alias("ch"),
                             F.struct("ts", "line_id", "pgid", "npgid").alias("step"))
    members = members.unionByName(launches.select("mid", "ts", F.col("line_id").alias("launch_id"), "ch"),
                                  allowMissingColumns=True)
    visits = members.groupBy("mid", "launch_id").agg(
        F.max("ch").alias("ch"), F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count("step").alias("actions"), F.array_sort(F.collect_list("step")).alias("steps"))
    left_to = F.try_element_at("steps", F.lit(-1))["npgid"]
    pages = F.array_compact(F.concat(F.transform("steps", lambda s: s["pgid"]), F.array(left_to)))
    return numbered(visits.withColumn("pages", pages).drop("steps")).select(
        "mid", "visit_no", "launch_id", "ch", F.timestamp_millis("started").alias("started_at"),
        F.timestamp_millis("ended").alias("ended_at"), "actions", "pages")
