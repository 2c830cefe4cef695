"""As-of join: each fact with the last version of its key that is not later than the fact.

Facts and versions are sorted together and each fact takes the last version seen, so the
work is linear however many versions a key has. A key's history is cut into days, which
are sorted in separate tasks; a day without an earlier version of its own takes the last
one of the days before it. One busy key is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clock import MS_PER_DAY
from shoplens.sources.tables import staged


def with_version_as_of(facts: DataFrame, key: str, at: Column, versions: DataFrame, version_key: str,
                       version_at: Column, ties: list[str], name: str = "version") -> DataFrame:
    """``facts`` with the struct column ``name``, which holds the version's columns.

    ``at`` and ``version_at`` are epoch milliseconds. Of versions at the same time the one with
    the largest ``ties`` wins. The struct is null where no version is early enough and where
    the fact's key or time is null. Every fact stays, once.
    """
    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    rows = facts.select(F.col(key).alias("key"), at.alias("at"), F.struct("*").alias("fact")).unionByName(
        versions.select(F.col(version_key).alias("key"), version_at.alias("at"), F.struct(*ties).alias("place"),
                        F.struct("*").alias("found")).where(known), allowMissingColumns=True)
    # Facts that can't match are spread by their content.
    rows = staged(rows.withColumn("day", F.when(known, F.floor(F.col("at") / MS_PER_DAY))
                                  .otherwise(F.xxhash64("fact"))), "as-of")

    in_day = Window.partitionBy("key", "day").orderBy("at", F.col("fact").isNotNull(), "place")
    placed = rows.withColumn("found", F.last("found", ignorenulls=True).over(in_day)).where("fact is not null")

    latest = F.max_by("found", F.when(F.col("found").isNotNull(), F.struct("at", "place"))).alias("latest")
    days_before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.where(known).groupBy("key", "day").agg(latest)
               .select("key", "day", F.last("latest", ignorenulls=True).over(days_before).alias("earlier"))
               .where("earlier is not null"))
    return (placed.join(earlier, ["key", "day"], "left")
            .select("fact.*", F.coalesce("found", "earlier").alias(name)))
