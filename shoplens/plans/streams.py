"""Streaming and maintenance jobs run end to end over the recorded feeds.

Each job lands its input table slice by slice (in arrival order) into a fresh
folder under the session's shared checkpoint folder, runs its streaming
queries to the end of each slice (each run restarts from the checkpoint),
and returns the final state of its serving table. A live deployment starts
the same :mod:`shoplens.streaming.jobs` on a Kafka source instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from itertools import zip_longest

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions import clock
from shoplens.operators import activity, alerts, changes, dashboard, logs, sales
from shoplens.plans.common import EXAMPLE_DAY
from shoplens.session import new_work_dir, use_utc
from shoplens.sources import keyed, tables
from shoplens.sources.replay import arrival_slices, land, replay, stream_of
from shoplens.streaming import jobs

SLICES = 4
EXAMPLE_REPAIR_DAYS = ("2026-05-14", "2026-05-15")
EXAMPLE_BACKFILL = ("2026-05-10", "2026-05-16")


def _setup(spark: SparkSession, folder: str, name: str, table: str):
    use_utc(spark)
    root = new_work_dir(spark, name)
    return root, tables.read_table(spark, folder, table), f"{root}/_landing"


END_MARKER_BODY = '{"type":"event","mid":"end-of-replay"}'


def _log_end_marker(lines: DataFrame, lateness_hours: int = 72) -> DataFrame:
    """One action line far after the last one: it moves the event-time watermark
    past the final windows so that they close. Spark pushes filters below the
    watermark, so the marker must be a valid line; it has no coupon claim and
    can never alert."""
    return lines.agg(
        (F.max("line_id") + 1).alias("line_id"),
        (F.max("arrival_ts") + F.expr("INTERVAL 1 SECOND")).alias("arrival_ts"),
        (F.max("recv_ms") + lateness_hours * 3_600_000).alias("recv_ms"),
        F.lit("end-of-replay").alias("collector"),
        F.lit(END_MARKER_BODY).alias("body"),
    ).select(*lines.columns)


# --- log streams ---------------------------------------------------------------------------

def run_dau_job(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.DauJob:
    root, lines, landing = _setup(spark, folder, "dau_job", tables.LOG_LINES)
    job = jobs.DauJob(root)
    replay(lines, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, lines, landing))))
    return job


def dau_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final DAU table of the streaming job (one row per log_date and mid)."""
    job = run_dau_job(spark, folder)
    return job.table_rows(spark).select(
        "log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_hour", "ts")


def dau_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly active-device counts kept current by the DAU stream."""
    return run_dau_job(spark, folder).hourly_rows(spark)


def run_alert_job(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.AlertJob:
    root, lines, landing = _setup(spark, folder, "coupon_alert_job", tables.LOG_LINES)
    job = jobs.AlertJob(root)

    def once():
        job.run(job.starts(stream_of(spark, lines, landing)))

    replay(lines, "arrival_ts", landing, slices, once, end_marker=_log_end_marker(lines))
    once()
    return job


def coupon_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final alert table: one row per device and minute, closed windows only."""
    return run_alert_job(spark, folder).table_rows(spark).drop("day")


def run_log_router(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.LogRouter:
    root, lines, landing = _setup(spark, folder, "route_app_logs", tables.LOG_LINES)
    job = jobs.LogRouter(root)
    replay(lines, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, lines, landing))))
    return job


def collect_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped, routed log lines as the collector stream wrote them to the topic folders."""
    return run_log_router(spark, folder).routed(spark)


def route_app_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Record count of each topic folder after the router stream has read every line."""
    rows = run_log_router(spark, folder).routed(spark)
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


# --- change-feed streams --------------------------------------------------------------------

def relay_db_changes(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Routed row changes as the relay stream wrote them, once per (seq, row_pos)."""
    root, feed, landing = _setup(spark, folder, "relay_db_changes", tables.DB_CHANGES)
    job = jobs.ChangeRelay(root)
    replay(feed, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, feed, landing))))
    return job.relayed(spark)


def run_order_job(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.OrderJob:
    root, feed, landing = _setup(spark, folder, "order_job", tables.DB_CHANGES)
    job = jobs.OrderJob(root)
    replay(feed, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, feed, landing))))
    return job


def order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final order table of the streaming job, one row per id."""
    return run_order_job(spark, folder).table_rows(spark).select(*changes.ORDER_TABLE_COLUMNS)


def gmv_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly revenue kept current by the order stream."""
    return run_order_job(spark, folder).gmv_rows(spark)


def run_order_states(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.OrderStateJob:
    root, feed, landing = _setup(spark, folder, "order_lifecycle_job", tables.DB_CHANGES)
    job = jobs.OrderStateJob(root)
    replay(feed, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, feed, landing))))
    return job


def order_lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final order-state table of the streaming job, one row per id."""
    return run_order_states(spark, folder).table_rows(spark)


def run_mirror(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.MirrorJob:
    root, feed, landing = _setup(spark, folder, "mirror_shop_tables", tables.DB_CHANGES)
    job = jobs.MirrorJob(root)
    replay(feed, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, feed, landing))))
    return job


def mirror_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every shop table, as the streaming replica job keeps them."""
    return run_mirror(spark, folder).table_rows(spark)


def run_user_history(spark: SparkSession, folder: str, slices: int = SLICES) -> jobs.UserHistoryJob:
    root, feed, landing = _setup(spark, folder, "user_history_job", tables.DB_CHANGES)
    job = jobs.UserHistoryJob(root)
    replay(feed, "arrival_ts", landing, slices,
           lambda: job.run(job.starts(stream_of(spark, feed, landing))))
    return job


def user_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest version as served from the history table."""
    return run_user_history(spark, folder).latest(spark)


def run_sale_job(spark: SparkSession, folder: str, slices: int = SLICES,
                 preview_rows: int = 0) -> jobs.SaleDetailJob:
    """Users first, then sales, slice by slice (the user history feeds the enrichment)."""
    root, feed, landing = _setup(spark, folder, "sale_detail_job", tables.DB_CHANGES)
    users = jobs.UserHistoryJob(f"{root}/users")
    job = jobs.SaleDetailJob(root)
    job.preview_rows = preview_rows

    def once():
        users.run(users.starts(stream_of(spark, feed, landing)))
        job.run(job.starts(stream_of(spark, feed, landing), users))

    replay(feed, "arrival_ts", landing, slices, once)
    return job


def sale_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final sale-detail table of the streaming join, one row per sale id."""
    return run_sale_job(spark, folder).table_rows(spark)


def preview_micro_batches(spark: SparkSession, folder: str, rows: int = 100) -> DataFrame:
    """The first ``rows`` rows of every micro-batch of the sale stream (also printed)."""
    job = run_sale_job(spark, folder, preview_rows=rows)
    schema = jobs.schema_of(", ".join(
        [f"{f.name} {jobs.short_type(f.dataType)}" for f in jobs.SALE_SCHEMA.fields] + ["micro_batch int"]))
    return job.preview().read(spark, schema).drop("batch_id")


# --- maintenance ------------------------------------------------------------------------------

def dau_repair_days(spark: SparkSession, folder: str, dates=EXAMPLE_REPAIR_DAYS) -> DataFrame:
    """Rebuild ``dates`` of the served DAU table from the whole log; other days stay."""
    job = run_dau_job(spark, folder)
    repair_dau(spark, job, tables.log_lines(spark, folder), dates)
    days = [F.lit(d).cast("date") for d in dates]
    return (job.table_rows(spark).where(F.col("log_date").isin(*days))
            .select("log_date", "mid", "line_id", "uid", "ts", "log_hour"))


def repair_dau(spark: SparkSession, job: jobs.DauJob, lines: DataFrame, dates) -> None:
    """Replace the days ``dates`` of the job's DAU table by what ``lines`` hold for them."""
    in_days = F.col("log_date").isin(*[F.lit(d).cast("date") for d in dates])
    fixed = activity.earliest_launch(logs.launch_records(lines, dedupe=False).where(in_days))
    job.dau().replace_days(job.table_rows(spark), fixed, in_days, job.dau().last_batch(spark, jobs.DAU_SCHEMA))


def sale_detail_backfill(spark: SparkSession, folder: str, first: str = EXAMPLE_BACKFILL[0],
                         last: str = EXAMPLE_BACKFILL[1]) -> DataFrame:
    """Rebuild the served sale details from ``first`` to ``last`` over the whole feed."""
    job = run_sale_job(spark, folder)
    in_range = F.col("dt").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    backfill_sales(spark, job, changes.routed_rows(tables.db_changes(spark, folder)), in_range)
    return (job.table_rows(spark).where(in_range)
            .select("sale_id", "order_id", "order_detail_id", "dt", "user_found", "user_age",
                    "user_gender", "user_level", "sku_price"))


def backfill_sales(spark: SparkSession, job: jobs.SaleDetailJob, rows: DataFrame, in_range: Column) -> None:
    """Replace the days in range of the job's sale details by those of all ``rows``."""
    job.details().replace_days(job.table_rows(spark), sales.sale_details(rows).where(in_range), in_range,
                               job.details().last_batch(spark, jobs.SALE_SCHEMA))


@dataclass(frozen=True)
class Served:
    """A table that the dashboard reads: its job, files, columns, day column and key inside a day."""

    job: jobs.Job
    table: keyed.BatchTable
    schema: StructType
    day: str
    key: str

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.job.table_rows(spark).select(self.schema.names)


SERVING_TABLES = {
    "dau": lambda spark, folder: served_dau(run_dau_job(spark, folder)),
    "orders": lambda spark, folder: served_orders(run_order_job(spark, folder)),
    "alerts": lambda spark, folder: served_alerts(run_alert_job(spark, folder)),
    "sale_details": lambda spark, folder: served_sales(run_sale_job(spark, folder)),
}


def served_dau(job: jobs.DauJob) -> Served:
    return Served(job, job.dau(), jobs.DAU_SCHEMA, "log_date", "mid")


def served_orders(job: jobs.OrderJob) -> Served:
    return Served(job, job.orders(), jobs.ORDER_STORE_SCHEMA, "create_date", "id")


def served_alerts(job: jobs.AlertJob) -> Served:
    return Served(job, job.alerts(), jobs.ALERT_SCHEMA, "day", "alert_id")


def served_sales(job: jobs.SaleDetailJob) -> Served:
    return Served(job, job.details(), jobs.SALE_SCHEMA, "dt", "sale_id")


def run_served_jobs(spark: SparkSession, folder: str, slices: int = SLICES) -> dict[str, Served]:
    """The jobs of all served tables, side by side over one replay of the log and the feed."""
    use_utc(spark)
    root = new_work_dir(spark, "served_jobs")
    lines, feed = tables.log_lines(spark, folder), tables.db_changes(spark, folder)
    dau, alert, order = jobs.DauJob(f"{root}/dau"), jobs.AlertJob(f"{root}/alerts"), jobs.OrderJob(f"{root}/orders")
    users, sale = jobs.UserHistoryJob(f"{root}/users"), jobs.SaleDetailJob(f"{root}/sales")
    log_path, feed_path = f"{root}/_landing_logs", f"{root}/_landing_feed"
    for log_part, feed_part in zip_longest(arrival_slices(lines, "arrival_ts", slices),
                                           arrival_slices(feed, "arrival_ts", slices)):
        # An empty table has a single slice.
        for part, path in ((log_part, log_path), (feed_part, feed_path)):
            if part is not None:
                land(part, "arrival_ts", path)
        log, changed = stream_of(spark, lines, log_path), stream_of(spark, feed, feed_path)
        for job in (alert, dau):
            job.start(job.starts(log))
        users.start(users.starts(changed))
        order.start(order.starts(changed))
        users.wait()  # the user history feeds the sales
        sale.run(sale.starts(changed, users))
        for job in (alert, dau, order):
            job.wait()
    _log_end_marker(lines).write.mode("append").parquet(log_path)
    for _ in range(2):
        alert.run(alert.starts(stream_of(spark, lines, log_path)))
    return {"dau": served_dau(dau), "orders": served_orders(order), "alerts": served_alerts(alert),
            "sale_details": served_sales(sale)}


def compact_serving_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the four keyed serving tables, switch their readers over, report rows and keys."""
    out = None
    for name, served in run_served_jobs(spark, folder).items():
        served.table.replace(served.rows(spark), served.table.last_batch(spark, served.schema))
        keys = ["log_date", "mid"] if name == "dau" else [served.key]
        stat = (served.rows(spark)
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("keys"))
                .select(F.lit(name).alias("table_name"), "rows", "keys"))
        out = stat if out is None else out.unionByName(stat)
    return out


def final_rows(name: str, lines: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """What serving table ``name`` holds once every line and every feed entry has been read."""
    if name == "dau":
        return activity.earliest_launch(logs.launch_records(lines, dedupe=False))
    if name == "alerts":
        return final_alerts(logs.event_records(lines, dedupe=False))
    rows = changes.routed_rows(feed)
    if name == "orders":
        return changes.newest_insert(changes.order_rows(rows).where("reject is null"), jobs.ORDER_STORE_COLUMNS[1:])
    return sales.sale_details(rows)


def final_alerts(events: DataFrame) -> DataFrame:
    found = alerts.claimed_windows(events.select(*alerts.ALERT_EVENT_COLUMNS))
    return jobs.with_alert_day(alerts.throttle(alerts.coupon_alert_windows(alerts.device_activity(found))))


def publish(spark: SparkSession, served: Served, final: DataFrame) -> bool:
    """Make ``final`` the served table's content, one row per key; False if it is so already.

    The new version is written whole before readers switch to it. Micro-batches that
    arrive meanwhile stay on top. Comparing the old and new content takes two numbers.
    """
    compacted, upto = served.table.compacted(spark), served.table.last_batch(spark, served.schema)
    final = tables.staged(final.select(served.schema.names), "final")

    def content(rows: DataFrame) -> tuple:
        row_hash = F.xxhash64(*served.schema.names).cast("decimal(38,0)")
        return tuple(rows.agg(F.count("*"), F.sum(row_hash)).first())

    if compacted is not None and compacted[1] >= upto and content(served.rows(spark)) == content(final):
        return False
    served.table.replace(final, upto)
    return True


def nightly_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the served tables in line with the full input and count their rows by day."""
    lines, feed = tables.log_lines(spark, folder), tables.db_changes(spark, folder)
    tables_served = run_served_jobs(spark, folder)
    # The tables have nothing in common, so none waits for another's last tasks.
    with ThreadPoolExecutor(len(tables_served)) as pool:
        done = [pool.submit(inheritable_thread_target(spark)(publish), spark, served, final_rows(name, lines, feed))
                for name, served in tables_served.items()]
    for published in done:
        published.result()
    out = None
    for name, served in tables_served.items():
        counts = (served.rows(spark).groupBy(F.col(served.day).alias("day")).agg(F.count("*").alias("rows"))
                  .select(F.lit(name).alias("table_name"), "day", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def scan_serving_day(spark: SparkSession, folder: str, table: str = "dau",
                     date: str = EXAMPLE_DAY) -> DataFrame:
    """One day of a serving table, read with partition pruning on its day column."""
    if table not in SERVING_TABLES:
        raise ValueError(f"unknown serving table {table!r}; expected one of {sorted(SERVING_TABLES)}")
    served = SERVING_TABLES[table](spark, folder)
    return served.rows(spark).where(F.col(served.day) == F.lit(date).cast("date")).select(
        F.lit(table).alias("table_name"), F.col(served.key).alias("row_key"), F.col(served.day).alias("day"))


def live_kpi_refresh(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                     slices: int = SLICES) -> DataFrame:
    """Cards and hourly curves for ``date``, recomputed from the serving tables after every stream run.

    Returns one snapshot per refresh (``refresh_no``), as the dashboard would
    see them while the DAU and order streams are catching up. A card has no
    ``hour``; a curve has 24 rows with the day's value and the previous day's.
    """
    use_utc(spark)
    root = new_work_dir(spark, "live_kpi_refresh")
    lines = tables.log_lines(spark, folder)
    feed = tables.db_changes(spark, folder)
    dau, orders = jobs.DauJob(f"{root}/dau"), jobs.OrderJob(f"{root}/orders")
    snaps = jobs.Job(f"{root}/snapshots").table("cards")
    for i, (ls, fs) in enumerate(zip(arrival_slices(lines, "arrival_ts", slices),
                                     arrival_slices(feed, "arrival_ts", slices))):
        land(ls, "arrival_ts", f"{root}/_landing_logs")
        land(fs, "arrival_ts", f"{root}/_landing_feed")
        dau.start(dau.starts(stream_of(spark, lines, f"{root}/_landing_logs")))
        orders.run(orders.starts(stream_of(spark, feed, f"{root}/_landing_feed")))
        dau.wait()
        served = dau.table_rows(spark), orders.table_rows(spark)
        shown = dashboard.kpi_cards(*served, date)
        for metric in dashboard.METRICS:
            curve = dashboard.hourly_comparison(*served, metric, date)
            shown = shown.unionByName(curve.select(F.lit(metric).alias("id"), "hour", F.col("today").alias("value"),
                                                   F.col("yesterday").alias("previous")), allowMissingColumns=True)
        snaps.write(shown.withColumn("refresh_no", F.lit(i)), i)
    schema = jobs.schema_of("id string, value double, hour string, previous double, refresh_no int")
    return snaps.read(spark, schema).select("refresh_no", "id", "hour", "value", "previous")


def archive_app_logs(spark: SparkSession, folder: str, days: Sequence[date | str] | None = None,
                     path: str | None = None) -> DataFrame:
    """Archive stamped log lines as JSON text, one folder per UTC day, and read them back.

    ``path`` is the archive, which outlives the run; by default a new one in the
    shared folder. ``days`` limits the (re)write to those days; other day folders
    are left untouched. A line's file carries its id before a tab.
    """
    use_utc(spark)
    path = path or new_work_dir(spark, "archive_app_logs")
    lines = tables.log_lines(spark, folder)
    if days is not None:
        # Days are told by the receive time alone, so other days' bodies are not parsed.
        lines = lines.where(clock.day_of(F.col("recv_ms")).isin([F.lit(d).cast("date") for d in days]))
    rows = logs.stamp_and_route(lines).select("log_date", F.concat_ws("\t", "line_id", "value").alias("line"))
    keyed.archive_lines(rows, path)
    return read_archive(spark, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    kept = spark.read.schema("value string, log_date date").text(path)
    return kept.select(F.split_part("value", F.lit("\t"), F.lit(1)).cast("bigint").alias("line_id"),
                       "log_date", F.substring_index("value", "\t", -1).alias("line"))


def rebuild_from_archive(spark: SparkSession, folder: str, path: str | None = None, runs: int = 3) -> DataFrame:
    """Rebuild the device-day table and the coupon alerts from the daily log archive alone.

    The log is archived first, in ``runs`` runs that each add every ``runs``-th day
    to the archive at ``path``.
    """
    use_utc(spark)
    path = path or new_work_dir(spark, "log_archive")
    day = clock.day_of(F.col("recv_ms"))
    days = sorted(r[0] for r in tables.log_lines(spark, folder).select(day).distinct().collect())
    for i in range(runs):
        archive_app_logs(spark, folder, days[i::runs], path)
    return rebuilt_keys(spark, path)


def rebuilt_keys(spark: SparkSession, path: str) -> DataFrame:
    """Write both tables anew from the archive at ``path``; return their keys and times.

    Parsing is most of the work, so each line is parsed once for both tables.
    """
    lines = read_archive(spark, path).select("line_id", F.col("line").alias("body"))
    columns = dict.fromkeys(activity.DAU_TABLE_COLUMNS + alerts.ALERT_EVENT_COLUMNS)
    records = tables.staged(logs.stamped_records(lines).select(*columns, "launched"), "archived-records")
    root = new_work_dir(spark, "rebuilt")
    rebuilt = [("dau", served_dau(jobs.DauJob(root)), activity.earliest_launch(records.where("launched"))),
               ("alerts", served_alerts(jobs.AlertJob(root)), final_alerts(records.where("not launched")))]
    out = None
    for name, served, rows in rebuilt:
        served.table.write(rows.select(served.schema.names), 0)
        keys = served.rows(spark).select(F.lit(name).alias("table_name"), F.col(served.day).alias("day"),
                                         F.col(served.key).alias("row_key"), "ts")
        out = keys if out is None else out.unionByName(keys)
    return out
