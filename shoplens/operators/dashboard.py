"""Dashboard queries over the DAU table and the order table.

Cards, hourly curves against the previous day, the sparse hourly JSON series
and the all-days table. All of them aggregate first and join only day- or
hour-sized results, so no query moves more than the tables' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.alerts import CLICK

DAU = "dau"
NEW_MID = "new_mid"
ORDER_AMOUNT = "order_amount"
METRICS = (DAU, ORDER_AMOUNT)
ADD_TO_CART = "addCart"


def check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def _day(date: str):
    return F.lit(date).cast("date")


def kpi_cards(dau: DataFrame, orders: DataFrame, date: str) -> DataFrame:
    """Three cards for ``date``: active devices, new devices, order revenue."""
    d = _day(date)
    active = dau.where(F.col("log_date") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    first_day = dau.groupBy("mid").agg(F.min("log_date").alias("first"))
    new = first_day.where(F.col("first") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    amount = orders.where(F.col("create_date") == d).agg(
        F.sum("amount").cast("double").alias("value"))
    return (active.select(F.lit(DAU).alias("id"), "value")
            .unionByName(new.select(F.lit(NEW_MID).alias("id"), "value"))
            .unionByName(amount.select(F.lit(ORDER_AMOUNT).alias("id"), "value")))


def hours(spark) -> DataFrame:
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def _series(dau: DataFrame, orders: DataFrame, metric: str, day):
    """(day, hour, value) rows of the metric, filtered to the days in ``day``."""
    check_metric(metric)
    if metric == DAU:
        return (dau.where(day(F.col("log_date")))
                .groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
                .agg(F.count(F.lit(1)).alias("value")))
    return (orders.where(day(F.col("create_date")))
            .groupBy(F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
            .agg(F.sum("amount").alias("value")))


def hourly_comparison(dau: DataFrame, orders: DataFrame, metric: str, date: str) -> DataFrame:
    """24 rows: the metric per hour on ``date`` and on the day before (0 when absent)."""
    d = _day(date)
    s = _series(dau, orders, metric, lambda c: c.isin(d, F.date_sub(d, 1)))
    per_hour = s.groupBy("hour").agg(
        F.sum(F.when(F.col("day") == d, F.col("value"))).alias("today"),
        F.sum(F.when(F.col("day") == F.date_sub(d, 1), F.col("value"))).alias("yesterday"))
    spark = dau.sparkSession
    return hours(spark).join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today").cast("double"), F.lit(0.0)).alias("today"),
        F.coalesce(F.col("yesterday").cast("double"), F.lit(0.0)).alias("yesterday"))


def hourly_series_json(dau: DataFrame, orders: DataFrame, metric: str, date: str) -> DataFrame:
    """One row: a sparse JSON map from two-digit hour to the metric's value on ``date``."""
    d = _day(date)
    s = _series(dau, orders, metric, lambda c: c == d).where(F.col("value").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("hour", "value")))
    series = F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries))) \
        .otherwise(F.lit("{}"))
    return s.agg(series.alias("series")).select(
        F.lit(metric).alias("metric"), d.alias("log_date"), "series")


def daily_dashboard(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Every day from the first to the last day with data, with the previous day's values."""
    per_day_dau = dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))
    per_day_new = (dau.groupBy("mid").agg(F.min("log_date").alias("log_date"))
                   .groupBy("log_date").agg(F.count(F.lit(1)).alias("new_mid")))
    per_day_amount = orders.groupBy(F.col("create_date").alias("log_date")).agg(
        F.sum("amount").cast("double").alias("order_amount"))
    days = (per_day_dau.select("log_date").unionByName(per_day_amount.select("log_date"))
            .agg(F.min("log_date").alias("lo"), F.max("log_date").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("log_date")))
    metrics = (per_day_dau.join(per_day_new, "log_date", "full_outer")
               .join(per_day_amount, "log_date", "full_outer"))
    prev = metrics.select(F.date_add("log_date", 1).alias("log_date"),
                          F.col("dau").alias("prev_dau"),
                          F.col("order_amount").alias("prev_order_amount"))
    out = days.join(metrics, "log_date", "left").join(prev, "log_date", "left")
    return out.select(
        "log_date",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
        "order_amount",
        F.coalesce("prev_dau", F.lit(0)).cast("bigint").alias("prev_dau"),
        "prev_order_amount")


def conversion_daily(steps: DataFrame, orders: DataFrame, states: DataFrame) -> DataFrame:
    """How many of each day's launching accounts clicked, filled a cart, ordered and paid.

    ``steps`` come from :func:`shoplens.operators.logs.account_steps`. Logs and orders
    become flags of an account's day, which are combined before they are shuffled.
    """
    no, acted = F.lit(False), ~F.col("launched")
    from_log = steps.select("log_date", "uid", "launched", (acted & (F.col("evid") == CLICK)).alias("clicked"),
                            (acted & (F.col("evid") == ADD_TO_CART)).alias("carted"),
                            no.alias("ordered"), no.alias("paid"))
    paid = states.where("paid_at is not null").select("id", F.lit(True).alias("paid"))
    bought = orders.select("id", "create_date", "user_id").join(paid, "id", "left").select(
        F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"), no.alias("launched"),
        no.alias("clicked"), no.alias("carted"), F.lit(True).alias("ordered"), F.coalesce("paid", no).alias("paid"))
    flags = ["launched", "clicked", "carted", "ordered", "paid"]
    accounts = (from_log.unionByName(bought).where("uid <> ''").groupBy("log_date", "uid")
                .agg(*[F.bool_or(f).alias(f) for f in flags]).where("launched"))
    return accounts.groupBy("log_date").agg(*[F.count_if(f).alias(f) for f in flags])


def restatement(dau: DataFrame, amounts: DataFrame) -> DataFrame:
    """Each day's figures as known when the day closed beside the final ones.

    A day counts if it has active devices, or an order in the end.
    """
    days = (dau.join(amounts.withColumnRenamed("create_date", "log_date"), "log_date", "full")
            .where("dau_final > 0 or orders > 0"))
    return days.select("log_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("dau_live", "dau_final")],
                       "amount_live", "amount_final")
