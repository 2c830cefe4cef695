"""Streams equal the batch jobs after a replay with restarts, and replays change nothing."""

import compare
from folders import data_dir
from shoplens.plans import activity, alerts, revenue, sales, streams
from shoplens.sources.keyed import BatchTable


def _same(df, sql, folder):
    n1, n2, missing, extra = compare.diff(df, sql, folder)
    assert not missing and not extra, f"missing {missing} extra {extra}"
    assert n1 == n2 and n1 > 0


def test_dau_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    job = streams.run_dau_job(spark, folder, slices=3)
    _same(job.table_rows(spark).select("log_date", "mid", "uid", "appid", "area", "os", "ch", "type",
                                        "vs", "log_hour", "ts"), activity.DAU_JOB_SQL, folder)
    _same(job.hourly_rows(spark), activity.DAU_HOURLY_SQL, folder)


def test_order_and_alert_streams_equal_batch(spark):
    folder = data_dir("sf0.001")
    _same(streams.order_job(spark, folder), revenue.ORDERS_SQL, folder)
    _same(streams.gmv_hourly_stream(spark, folder), revenue.GMV_HOURLY_SQL, folder)
    _same(streams.order_lifecycle_job(spark, folder), revenue.ORDER_STATES_SQL, folder)
    _same(streams.coupon_alert_job(spark, folder), alerts.THROTTLED_ALERTS_SQL, folder)


def test_sale_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    _same(streams.sale_detail_job(spark, folder), sales.SALE_DETAILS_SQL, folder)
    _same(streams.user_history_job(spark, folder), sales.CURRENT_USERS_SQL, folder)


def test_replica_equals_batch(spark):
    folder = data_dir("sf0.001")
    job = streams.run_mirror(spark, folder, slices=3)
    _same(job.table_rows(spark), revenue.SHOP_ROWS_SQL, folder)
    users = job.table_rows(spark, "user_info")
    assert {r.table_name for r in users.select("table_name").distinct().collect()} == {"user_info"}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"), "day")
    df = spark.createDataFrame([(1, "2026-05-01")], "k int, day string").selectExpr("k", "to_date(day) day")
    table.write(df, 7)
    table.write(df, 7)
    from shoplens.streaming.jobs import schema_of
    assert table.read(spark, schema_of("k int, day date")).count() == 1
