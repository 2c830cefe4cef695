"""The continuous jobs: collector routing, change relay, DAU, orders, alerts, users, sales.

Every job reads a streaming DataFrame with the raw table's columns (from Kafka,
or from a replayed landing folder) and writes through ``foreachBatch`` into
:class:`~shoplens.sources.keyed.BatchTable` folders, so a retried micro-batch
overwrites its own output: with the checkpoint, output is exactly once.

What the jobs keep between micro-batches is bounded:

* DAU keeps no streaming state: each micro-batch writes its own earliest launch per
  day and device, and readers take the earliest of all, so no launch is too late.
* Alerts hold each device action once, in its 3 s slot, until the watermark has passed it;
  closed slots then wait for the rest of their windows, so a later click can still veto them.
* Orders, and the inserts that sales are made of, keep one row per id in streaming state,
  without a time limit, so a micro-batch looks up its own ids there and reads no history.
  Give large deployments the RocksDB state store, which holds state on disk.
* The sale job finds an entry's partners in the folders of the days on which they can have
  arrived, and takes back sales that an earlier insert of an id makes wrong.
* Replayed feed entries and redelivered log lines are dropped by their id within a
  window of reading time, so lagging rows are never lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shoplens.functions import clock
from shoplens.operators import activity, alerts, changes, logs, mirror, order_states, revenue, sales
from shoplens.session import setting
from shoplens.sources.keyed import GONE, BatchTable, newest_batch_per_group, newest_per_key, with_marks
from shoplens.sources.tables import staged

_TYPES: dict[str, DataType] = {
    "string": StringType(), "long": LongType(), "int": IntegerType(), "date": DateType(),
    "timestamp": TimestampType(), "double": DoubleType(), "boolean": BooleanType(),
    "money": DecimalType(38, 6), "strings": ArrayType(StringType()),
}


def short_type(t: DataType) -> str:
    return next(name for name, known in _TYPES.items() if known == t)


def schema_of(spec: str) -> StructType:
    """Schema from 'name type, ...' pairs using the short type names above."""
    pairs = [p.split() for p in spec.split(",")]
    return StructType([StructField(n, _TYPES[t]) for n, t in pairs])


DAU_LATENESS = "48 hours"
ALERT_LATENESS = "48 hours"
REPLAY_WINDOW = "7 days"
JOIN_LATENESS = "15 minutes"


@dataclass
class Job:
    """A set of streaming queries sharing a work folder."""

    root: str
    queries: list = field(default_factory=list)
    state_partitions: int | None = None  # of a new checkpoint; by default two per core
    closes_windows = False  # whether results wait for the watermark

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str, partition_by: str | None = None) -> BatchTable:
        return BatchTable(f"{self.root}/{name}", partition_by)

    def run(self, starts, available_now: bool = True, interval: str = "5 seconds") -> None:
        """Start every query; with ``available_now`` run them to the end of input."""
        self.start(starts, available_now, interval)
        if available_now:
            self.wait()

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def start(self, starts, available_now: bool = True, interval: str = "5 seconds") -> None:
        """As ``run``, without waiting for the end of input, so that other jobs can run beside this one."""
        running: list[StreamingQuery] = []
        for name, writer in starts:
            w = writer.option("checkpointLocation", self.checkpoint(name)).queryName(
                f"{name}_{abs(hash(self.root)) % 10**8}")
            w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
            spark = SparkSession.active()
            parts = self.state_partitions or min(2 * spark.sparkContext.defaultParallelism,
                                                 int(spark.conf.get("spark.sql.shuffle.partitions")))
            # Without windows to close, a micro-batch without input would only clean up state, as the next one does.
            with (setting(spark, "spark.sql.shuffle.partitions", parts),
                  setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", str(self.closes_windows).lower())):
                running.append(w.start())
        self.queries = running


def once(stream: DataFrame, *key: str) -> DataFrame:
    """Drop rows whose ``key`` was already read within REPLAY_WINDOW.

    Every key read is kept in state and every row is shuffled, so pass only the rows and columns
    that are wanted. The window runs on the time of reading, so no row is ever behind it, however
    late it arrives. Readers resolve older repeats by key.
    """
    return (stream.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", REPLAY_WINDOW)
            .dropDuplicatesWithinWatermark([*key]).drop("read_at"))


def days_in(batch: DataFrame, column: str) -> Column:
    """Whether ``column`` is one of the batch's few days, as literals that prune folders."""
    days = [r[0] for r in batch.select(column).where(F.col(column).isNotNull()).distinct().collect()]
    return F.col(column).isin(days) if days else F.lit(False)


def _foreach(df: DataFrame, fn):
    """Call ``fn`` with each micro-batch, with the adaptive execution that Spark turns off for streams.

    The batch itself is planned by then; ``fn``'s own joins and writes get as many tasks as they have data for.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            fn(batch, batch_id)

    return df.writeStream.foreachBatch(run)


# --- collector and relay -------------------------------------------------------------

class LogRouter(Job):
    """Stamp and route log lines into topic folders; quarantine non-JSON lines."""

    def topics(self) -> BatchTable:
        return self.table("topics", "topic")

    def quarantine(self) -> BatchTable:
        return self.table("quarantine")

    def starts(self, lines: DataFrame):
        deduped = once(lines, "line_id")
        topics, quarantine = self.topics(), self.quarantine()

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            topics.write(logs.stamp_and_route(batch, dedupe=False), batch_id)
            quarantine.write(logs.quarantine(batch, dedupe=False), batch_id)
            batch.unpersist()

        return [("route_logs", _foreach(deduped, write))]

    def routed(self, spark: SparkSession) -> DataFrame:
        schema = schema_of("line_id long, value string, ts long, log_date date, topic string")
        rows = newest_per_key(self.topics().read(spark, schema), ["line_id"])
        return rows.select("line_id", "topic", "value", "ts", "log_date")


class ChangeRelay(Job):
    """Keep the shop's routed row changes, once per seq, one JSON record per row."""

    def records(self) -> BatchTable:
        return self.table("records", "topic")

    def starts(self, feed: DataFrame):
        deduped = once(changes.routed_entries(feed), "seq")
        records = self.records()

        def write(batch: DataFrame, batch_id: int) -> None:
            records.write(changes.relay_records(changes.entry_rows(batch)), batch_id)

        return [("relay", _foreach(deduped, write))]

    def relayed(self, spark: SparkSession) -> DataFrame:
        schema = schema_of(
            "seq long, row_pos int, value string, arrival_ts timestamp, exec_ms long, topic string")
        rows = newest_per_key(self.records().read(spark, schema), ["seq", "row_pos"])
        return rows.select("seq", "row_pos", "topic", "value", "arrival_ts", "exec_ms")


# --- daily active devices ---------------------------------------------------------------

DAU_SCHEMA = schema_of(
    "mid string, uid string, appid string, area string, os string, ch string, type string, "
    "vs string, log_hour string, ts long, line_id long, log_date date")
HOURLY_SCHEMA = schema_of("log_hour string, dau long, log_date date")


class DauJob(Job):
    """Earliest launch per device and day, upserted by (log_date, mid), plus hourly counts."""

    tz: str = "UTC"
    lateness: str = DAU_LATENESS

    def dau(self) -> BatchTable:
        return self.table("dau", "log_date")

    def hourly(self) -> BatchTable:
        return self.table("dau_hourly", "log_date")

    def rejects(self) -> BatchTable:
        return self.table("log_rejects")

    def starts(self, lines: DataFrame):
        tz, dau, hourly = self.tz, self.dau(), self.hourly()

        def upsert(batch: DataFrame, batch_id: int) -> None:
            firsts = activity.earliest_launch(logs.launch_records(batch, tz, dedupe=False)).persist()
            dau.write(firsts.select(*[f.name for f in DAU_SCHEMA.fields]), batch_id)
            current = resolve_dau(dau.read(batch.sparkSession, DAU_SCHEMA)
                                  .where(days_in(firsts, "log_date")))
            counts = current.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))
            hourly.write(counts.select("log_hour", "dau", "log_date"), batch_id)
            firsts.unpersist()

        rejects = self.rejects()

        def quarantine(batch: DataFrame, batch_id: int) -> None:
            rejects.write(logs.log_rejects(batch), batch_id)

        # The watermark only reports how far the log has come; nothing is dropped behind it.
        return [("dau", _foreach(lines.withWatermark("arrival_ts", self.lateness), upsert)),
                ("dau_rejects", _foreach(lines, quarantine))]

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return resolve_dau(self.dau().read(spark, DAU_SCHEMA))

    def hourly_rows(self, spark: SparkSession) -> DataFrame:
        rows = newest_batch_per_group(self.hourly().read(spark, HOURLY_SCHEMA), ["log_date"])
        return rows.select("log_date", "log_hour", "dau")


def resolve_dau(rows: DataFrame) -> DataFrame:
    """Current DAU rows: per (log_date, mid) the earliest launch written so far."""
    order = [F.asc("ts"), F.asc_nulls_last("uid"), F.asc("line_id")]
    return newest_per_key(rows, activity.DAU_KEY, order).drop("batch_id")


# --- orders and revenue --------------------------------------------------------------------

ORDER_STORE_COLUMNS = [c for c in changes.ORDER_TEXT_FIELDS if c != "total_amount"] + [
    "amount", "create_hour", "arrival_ts", "seq", "row_pos", "create_date"]
GMV_SCHEMA = schema_of("create_hour string, gmv double, create_date date")


class OrderJob(Job):
    """Order inserts upserted by id (latest arrival wins), with hourly revenue per day."""

    def orders(self) -> BatchTable:
        return self.table("orders", "create_date")

    def gmv(self) -> BatchTable:
        return self.table("gmv_hourly", "create_date")

    def rejects(self) -> BatchTable:
        return self.table("change_rejects")

    def starts(self, feed: DataFrame):
        orders, gmv, rejects = self.orders(), self.gmv(), self.rejects()
        rows = changes.order_rows(changes.routed_rows(feed, dedupe=False))
        newest = changes.newest_insert(rows.where("reject is null"), [c for c in ORDER_STORE_COLUMNS if c != "id"])
        rejected = rows.where("reject is not null").select("seq", "row_pos", "topic", F.col("reject").alias("reason"))

        def upsert(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            rows = with_marks(batch, "create_date", "days").persist()
            orders.write(rows.select(*ORDER_STORE_COLUMNS, GONE), batch_id)
            hourly = revenue.gmv_hourly(self.table_rows(spark).where(days_in(rows, "create_date")))
            # A day that lost its last order has to say so, or its older total would stay.
            emptied = rows.select("create_date").distinct().join(hourly, "create_date", "left_anti").select(
                F.lit(None).cast("string").alias("create_hour"), F.lit(None).cast("double").alias("gmv"), "create_date")
            gmv.write(hourly.select("create_hour", "gmv", "create_date").union(emptied), batch_id)
            rows.unpersist()

        return [("orders", _foreach(newest, upsert).outputMode("update")),
                ("order_rejects", _foreach(once(rejected, "seq", "row_pos"), rejects.write))]

    def table_rows(self, spark: SparkSession) -> DataFrame:
        rows = self.orders().current(spark, ORDER_STORE_SCHEMA, ["create_date", "id"])
        return rows.withColumn("total_amount", F.col("amount").cast("double"))

    def gmv_rows(self, spark: SparkSession) -> DataFrame:
        rows = newest_batch_per_group(self.gmv().read(spark, GMV_SCHEMA), ["create_date"])
        return rows.where("create_hour is not null").select("create_date", "create_hour", "gmv")


ORDER_STORE_SCHEMA = schema_of(", ".join(
    [f"{c} string" for c in ORDER_STORE_COLUMNS[:-6]]
    + ["amount money", "create_hour string", "arrival_ts timestamp", "seq long",
       "row_pos int", "create_date date"]))


ORDER_STATE_SCHEMA = schema_of(
    "id string, exec_ms long, seq long, row_pos int, user_id string, order_status string, amount money, "
    "deleted boolean, " + ", ".join(f"{name} long" for name in order_states.STATUS_TIMES))


class OrderStateJob(Job):
    """Each order's current state and status times, from every insert, update and delete.

    A micro-batch writes what it adds to each order; the reader merges these parts,
    so a late old version can't replace a newer state.
    """

    def states(self) -> BatchTable:
        return self.table("order_states")

    def rejects(self) -> BatchTable:
        return self.table("order_state_rejects")

    def starts(self, feed: DataFrame):
        states, rejects = self.states(), self.rejects()

        def write(batch: DataFrame, batch_id: int) -> None:
            versions = order_states.order_versions(batch).persist()
            rejects.write(versions.where("reject is not null")
                          .select("seq", "row_pos", F.col("reject").alias("reason")), batch_id)
            states.write(order_states.merged(versions.where("reject is null")), batch_id)
            versions.unpersist()

        return [("order_states", _foreach(once(feed.where(order_states.is_order_change()), "seq"), write))]

    def merged_rows(self, spark: SparkSession) -> DataFrame:
        return order_states.merged(self.states().read(spark, ORDER_STATE_SCHEMA))

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return order_states.state_table(self.merged_rows(spark))


# --- replica of the shop database ---------------------------------------------------------------

MIRROR_SCHEMA = schema_of(
    "row_id string, exec_ms long, seq long, row_pos int, deleted boolean, value string, table_name string")


class MirrorJob(Job):
    """The current rows of every table of the shop database, also of tables that appear later.

    Each shop table has folders of its own. A micro-batch writes the last version that it
    holds of each row; the reader takes the last of all, so a late old version neither
    replaces a newer row nor brings a deleted one back.
    """

    def rows(self) -> BatchTable:
        return self.table("shop_rows", "table_name")

    def rejects(self) -> BatchTable:
        return self.table("shop_row_rejects")

    def starts(self, feed: DataFrame):
        rows, rejects = self.rows(), self.rejects()

        def write(batch: DataFrame, batch_id: int) -> None:
            versions = mirror.row_versions(batch).persist()
            rejects.write(versions.where("reject is not null")
                          .select("table_name", "seq", "row_pos", F.col("reject").alias("reason")), batch_id)
            rows.write(mirror.last_versions(versions.where("reject is null")), batch_id)
            versions.unpersist()

        return [("shop_rows", _foreach(once(feed.where(mirror.is_row_change()), "seq"), write))]

    def table_rows(self, spark: SparkSession, table: str | None = None) -> DataFrame:
        """Current rows of all shop tables, or of ``table``, whose folders alone are then read."""
        stored = self.rows().read(spark, MIRROR_SCHEMA)
        stored = stored.where(F.col("table_name") == table) if table else stored
        return mirror.current_rows(mirror.last_versions(stored))


# --- coupon alerts ----------------------------------------------------------------------------

ALERT_SCHEMA = schema_of(
    "alert_id string, mid string, ts long, uids strings, item_ids strings, "
    "events strings, day date")


def with_alert_day(found: DataFrame) -> DataFrame:
    """Alerts with the UTC day that the alert table is partitioned by."""
    return found.withColumn("day", clock.day_of(F.col("ts")))


class AlertJob(Job):
    """Closed sliding windows checked against the coupon rule, one alert per device-minute."""

    lateness: str = ALERT_LATENESS
    closes_windows = True

    def alerts(self) -> BatchTable:
        return self.table("alerts", "day")

    def starts(self, lines: DataFrame):
        timed = (lines.withColumn("event_time", F.timestamp_millis(F.col("recv_ms")))
                 .withWatermark("event_time", self.lateness))
        events = logs.event_records(timed, dedupe=False, carry=("event_time",))
        windows = alerts.window_events(events.select(*alerts.ALERT_EVENT_COLUMNS, "event_time"))
        table = self.alerts()

        def write(batch: DataFrame, batch_id: int) -> None:
            found = alerts.throttle(alerts.coupon_alert_windows(alerts.device_activity(batch)))
            table.write(with_alert_day(found), batch_id)

        return [("alerts", _foreach(windows, write))]

    def table_rows(self, spark: SparkSession) -> DataFrame:
        rows = newest_per_key(self.alerts().read(spark, ALERT_SCHEMA), ["day", "alert_id"], [F.desc("ts")])
        return rows.select("alert_id", "mid", "ts", "uids", "item_ids", "events", "day")


# --- users and sale details -----------------------------------------------------------------

USER_SCHEMA = schema_of(
    "seq long, row_pos int, id string, login_name string, user_level string, birthday string, "
    "birth_date date, gender string, event_type string, changed_at timestamp, arrival_ts timestamp")


class UserHistoryJob(Job):
    """Append every accepted user version to the history table, once per (seq, row_pos)."""

    def history(self) -> BatchTable:
        return self.table("user_history")

    def starts(self, feed: DataFrame):
        deduped = once(changes.routed_entries(feed).where(F.col("topic") == changes.USER_TOPIC), "seq")
        table = self.history()

        def write(batch: DataFrame, batch_id: int) -> None:
            table.write(changes.user_change_records(changes.entry_rows(batch))
                        .select(*[f.name for f in USER_SCHEMA.fields]), batch_id)

        return [("users", _foreach(deduped, write))]

    def versions(self, spark: SparkSession, ids: DataFrame | None = None) -> DataFrame:
        """Every stored version once, with ``ids`` of these users only.

        A replay beyond the dedup window is dropped here, after the users are picked.
        """
        rows = self.history().read(spark, USER_SCHEMA).drop("batch_id")
        rows = rows if ids is None else rows.join(ids, "id", "left_semi")
        return rows.dropDuplicates(["seq", "row_pos"])

    def latest(self, spark: SparkSession) -> DataFrame:
        v = self.versions(spark)
        cols = ["login_name", "user_level", "birthday", "gender", "changed_at", "seq"]
        last = F.max_by(F.struct(*cols), F.struct("changed_at", "seq", "row_pos")).alias("_u")
        return v.groupBy("id").agg(last).select("id", *[F.col(f"_u.{c}").alias(c) for c in cols])


SALE_SCHEMA = schema_of(
    "sale_id string, order_detail_id string, order_id string, order_status string, "
    "create_time string, user_id string, sku_id string, sku_name string, sku_price double, "
    "user_gender string, user_age int, user_level string, user_found boolean, dt date")


SALE_ORDER_SCHEMA = schema_of(
    "id string, seq long, row_pos int, arrival_ts timestamp, user_id string, order_status string, "
    "create_time string, create_ts timestamp, create_date date, arrived date")
SALE_LINE_SCHEMA = schema_of(
    "id string, seq long, row_pos int, arrival_ts timestamp, order_id string, sku_id string, "
    "sku_name string, price money, arrived date")


class SaleDetailJob(Job):
    """Match of order and line inserts, as-of user enrichment, upsert by sale id.

    Streaming state knows the earliest insert of every order and line id, however long ago
    it arrived. Each micro-batch stores the ids that it touches by arrival day and matches
    them with partners that arrived within ``ttl_seconds``, which are on the same or on
    adjacent days. When an id was inserted more than once, sales that its earliest insert
    does not support are taken back.
    """

    ttl_seconds: int = sales.TTL_SECONDS
    preview_rows: int = 0

    def details(self) -> BatchTable:
        return self.table("sale_details", "dt")

    def preview(self) -> BatchTable:
        return self.table("preview")

    def starts(self, feed: DataFrame, users: UserHistoryJob):
        stored_orders, stored_lines = self.table("orders", "arrived"), self.table("lines", "arrived")
        table, preview, n_preview = self.details(), self.preview(), self.preview_rows

        def known(stored: BatchTable, schema: StructType, spark: SparkSession, days: Column, key: str, ids: DataFrame):
            rows = stored.current(spark, schema, ["arrived", "id"]).where(days)
            return rows.join(ids.withColumnRenamed("order_id", key), key, "left_semi")

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            # Joins below use the batch several times; only as files is it never computed again with its state.
            batch = staged(batch, "inserts")
            orders, lines = (batch.where(F.col("kind") == kind) for kind in (sales.ORDER, sales.LINE))
            stored_orders.write(with_marks(orders, "arrived", "days").select(*SALE_ORDER_SCHEMA.names, GONE), batch_id)
            stored_lines.write(with_marks(lines, "arrived", "days").select(*SALE_LINE_SCHEMA.names, GONE), batch_id)
            ids = orders.select(F.col("id").alias("order_id")).union(lines.select("order_id")).distinct().persist()
            ttl = F.expr(f"INTERVAL {int(self.ttl_seconds)} SECONDS")
            near = batch.select(F.explode(F.array(*[F.to_date(t) for t in (
                F.col("arrival_ts") - ttl, F.col("arrival_ts") + ttl)])).alias("arrived"))
            days = days_in(near, "arrived")
            pairs = sales.match_within(known(stored_orders, SALE_ORDER_SCHEMA, spark, days, "id", ids),
                                       known(stored_lines, SALE_LINE_SCHEMA, spark, days, "order_id", ids),
                                       self.ttl_seconds).drop("delta_ms").persist()
            buyers = pairs.select(F.col("user_id").alias("id")).distinct()
            versions = users.versions(spark, buyers)
            out = sales.sale_rows(sales.enrich(pairs, versions)).select(SALE_SCHEMA.names).persist()
            written = out.withColumn(GONE, F.lit(False))
            again = batch.where("repeated").select("kind", "id")
            if not again.isEmpty():
                older = table.current(spark, SALE_SCHEMA, ["dt", "sale_id"], before=batch_id)
                wrong = sales.sales_of(older, again).join(out, ["dt", "sale_id"], "left_anti")
                written = written.unionByName(wrong.withColumn(GONE, F.lit(True)))
            table.write(written, batch_id)
            if n_preview:
                shown = out.limit(n_preview).persist()
                shown.show(n_preview)
                preview.write(shown.withColumn("micro_batch", F.lit(batch_id)), batch_id)
                shown.unpersist()
            for kept in (out, pairs, ids):
                kept.unpersist()

        # The watermark only reports how far the feed has come; nothing is dropped behind it.
        rows = changes.routed_rows(feed.withWatermark("arrival_ts", JOIN_LATENESS), dedupe=False)
        return [("sales", _foreach(sales.first_inserts(rows), write).outputMode("update"))]

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return self.details().current(spark, SALE_SCHEMA, ["dt", "sale_id"]).select(*sales.SALE_COLUMNS)
