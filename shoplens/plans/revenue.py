"""Batch jobs on order revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import changes, logs, order_states as states, payments, revenue, sales
from shoplens.plans.common import feed_rows, lines, merged_order_states, order_table, shop_rows
from shoplens.session import new_work_dir
from shoplens.sources import tables


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order table (final state of the streaming order job), computed in batch."""
    return order_table(spark, folder).select(*changes.ORDER_TABLE_COLUMNS)


def gmv_daily(spark: SparkSession, folder: str, date: str | None = None) -> DataFrame:
    return revenue.gmv_daily(order_table(spark, folder), date)


def gmv_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_hourly(order_table(spark, folder))


def order_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current state and the time of each status, computed in batch."""
    return states.state_table(merged_order_states(spark, folder))


def net_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue before and after cancelled and deleted orders."""
    return revenue.net_revenue_daily(order_table(spark, folder), merged_order_states(spark, folder))


def channel_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and revenue by day and by the app channel of the buyer's last launch before the order."""
    launches = logs.launch_records(lines(spark, folder), dedupe=False)
    return revenue.channel_revenue_daily(order_table(spark, folder), launches)


def payment_audit(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Every order's payments against its status, amount and lines, with the first disagreement.

    Payments that name no order are written to ``rejects_path`` (by default a new folder in the
    shared one) with the reason.
    """
    paid = tables.staged(payments.payment_rows(shop_rows(spark, folder)), "payments")
    (paid.where("reject is not null").select("row_id", F.col("reject").alias("reason"))
     .write.parquet(rejects_path or new_work_dir(spark, "payment-rejects")))
    return payments.payment_audit(merged_order_states(spark, folder), sales.lines_once(feed_rows(spark, folder)),
                                  paid.where("reject is null"))


def province_sales(spark: SparkSession, folder: str, date: str | None = None, band: int = 100) -> DataFrame:
    provinces = tables.read_table(spark, folder, tables.PROVINCES)
    return revenue.province_sales(order_table(spark, folder), provinces, date, band)


# Reference SQL (DuckDB) stating what the jobs above return.

def _orders_cte() -> str:
    from shoplens.plans.intake import FEED_ROWS_CTE
    return FEED_ROWS_CTE + """,
order_table AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts DESC, seq DESC, row_pos DESC) AS rn
    FROM orders_ok) WHERE rn = 1)"""


ORDER_TABLE_CTE = _orders_cte()

ORDERS_SQL = "WITH " + ORDER_TABLE_CTE + """
SELECT id, province_id, m['consignee'] AS consignee, m['order_comment'] AS order_comment, consignee_tel,
       order_status, m['payment_way'] AS payment_way, user_id, m['img_url'] AS img_url,
       CAST(amount AS DOUBLE) AS total_amount, m['expire_time'] AS expire_time,
       m['delivery_address'] AS delivery_address, create_time_text AS create_time,
       m['operate_time'] AS operate_time, m['tracking_no'] AS tracking_no,
       m['parent_order_id'] AS parent_order_id, m['out_trade_no'] AS out_trade_no,
       m['trade_body'] AS trade_body, create_date, create_hour
FROM order_table"""

GMV_DAILY_SQL = "WITH " + ORDER_TABLE_CTE + """
SELECT create_date, CAST(sum(amount) AS DOUBLE) AS gmv, count(*) AS orders
FROM order_table GROUP BY create_date"""

GMV_HOURLY_SQL = "WITH " + ORDER_TABLE_CTE + """
SELECT create_date, create_hour, CAST(sum(amount) AS DOUBLE) AS gmv
FROM order_table GROUP BY create_date, create_hour"""

PROVINCE_SALES_SQL = "WITH " + ORDER_TABLE_CTE + """,
per_id AS (
  SELECT TRY_CAST(trim(province_id) AS INTEGER) AS pid, count(*) AS orders,
         CAST(sum(amount) AS DOUBLE) AS gmv
  FROM order_table GROUP BY 1)
SELECT p.province_id, p.name, coalesce(o.orders, 0) AS orders, o.gmv,
       CAST(floor(coalesce(o.orders, 0) / 100) AS BIGINT) AS band
FROM provinces p LEFT JOIN per_id o ON o.pid = p.province_id"""


ORDER_STATES_CTE = """
changed AS (
  SELECT DISTINCT seq, exec_ms, event_type = 'DELETE' AS deleted,
         CASE WHEN event_type = 'DELETE' THEN before_rows ELSE rows END AS images
  FROM db_changes
  WHERE database = 'shop' AND table_name = 'order_info' AND entry_type = 'ROWDATA'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
images AS (
  SELECT seq, exec_ms, deleted, pos, map_from_entries(image) AS m
  FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS pos FROM changed)),
versions AS (
  SELECT *, m['id'] AS id, m['order_status'] AS order_status,
         row_number() OVER (PARTITION BY m['id'] ORDER BY exec_ms DESC, seq DESC, pos DESC) AS age
  FROM images WHERE regexp_matches(m['id'], '\\S')),
times AS (
  SELECT id, min(exec_ms) FILTER (WHERE order_status = '1001') AS created_ms,
         min(exec_ms) FILTER (WHERE order_status = '1002') AS paid_ms,
         min(exec_ms) FILTER (WHERE order_status = '1003') AS shipped_ms,
         min(exec_ms) FILTER (WHERE order_status = '1004') AS done_ms,
         min(exec_ms) FILTER (WHERE order_status = '1005') AS cancelled_ms
  FROM (SELECT id, exec_ms, CASE WHEN NOT deleted THEN order_status END AS order_status FROM versions) GROUP BY id),
order_states AS (
  SELECT id, m['user_id'] AS user_id, order_status,
         CAST(TRY_CAST(trim(m['total_amount']) AS DECIMAL(38,6)) AS DOUBLE) AS total_amount, deleted,
         epoch_ms(exec_ms) AS changed_at, epoch_ms(created_ms) AS created_at, epoch_ms(paid_ms) AS paid_at,
         epoch_ms(shipped_ms) AS shipped_at, epoch_ms(done_ms) AS done_at, epoch_ms(cancelled_ms) AS cancelled_at
  FROM versions JOIN times USING (id) WHERE age = 1)"""

ORDER_STATES_SQL = "WITH " + ORDER_STATES_CTE + "\nSELECT * FROM order_states"

NET_REVENUE_DAILY_SQL = "WITH " + ORDER_TABLE_CTE + "," + ORDER_STATES_CTE + """
SELECT create_date, count(*) AS orders, count(*) FILTER (WHERE lost) AS lost_orders,
       CAST(sum(amount) AS DOUBLE) AS gross, CAST(sum(amount) FILTER (WHERE NOT lost) AS DOUBLE) AS net
FROM (SELECT o.*, coalesce(s.deleted OR s.order_status = '1005', false) AS lost
      FROM order_table o LEFT JOIN order_states s ON s.id = o.id)
GROUP BY create_date"""


def _channel_revenue_sql() -> str:
    from shoplens.plans.intake import LAUNCHES_CTE
    return "WITH " + LAUNCHES_CTE + "," + ORDER_TABLE_CTE + """,
came_in AS (
  SELECT o.id, arg_max(l.ch, (l.ts, l.line_id)) FILTER (WHERE l.ch IS NOT NULL) AS named,
         max((l.ts, l.line_id)) AS latest,
         max((l.ts, l.line_id)) FILTER (WHERE l.ch IS NOT NULL) AS latest_named
  FROM order_table o JOIN launches l ON l.uid = o.user_id AND l.uid <> '' AND l.ts <= epoch_ms(o.create_ts)
  GROUP BY o.id)
SELECT create_date, CASE WHEN latest = latest_named THEN named END AS ch, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(sum(amount) AS DOUBLE) AS gmv
FROM order_table LEFT JOIN came_in USING (id) GROUP BY ALL"""


CHANNEL_REVENUE_DAILY_SQL = _channel_revenue_sql()

SHOP_ROWS_CTE = """
row_changes AS (
  SELECT DISTINCT seq, exec_ms, table_name, event_type = 'DELETE' AS deleted,
         CASE WHEN event_type = 'DELETE' THEN coalesce(before_rows, rows) ELSE rows END AS images
  FROM db_changes
  WHERE database = 'shop' AND table_name IS NOT NULL AND entry_type = 'ROWDATA'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
row_images AS (
  SELECT * EXCLUDE (image), map_from_entries(list_filter(image, lambda x: x.name IS NOT NULL)) AS m
  FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS pos FROM row_changes)),
shop_rows AS (
  SELECT table_name, m['id'] AS row_id, m, exec_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, m['id'] ORDER BY exec_ms DESC, seq DESC, pos DESC) AS age
    FROM row_images WHERE regexp_matches(m['id'], '\\S'))
  WHERE age = 1 AND NOT deleted)"""

SHOP_ROWS_SQL = "WITH " + SHOP_ROWS_CTE + """
SELECT table_name, row_id, CAST(to_json(m) AS VARCHAR) AS value, epoch_ms(exec_ms) AS changed_at FROM shop_rows"""

PAYMENT_AUDIT_SQL = "WITH " + ORDER_TABLE_CTE + "," + ORDER_STATES_CTE + "," + SHOP_ROWS_CTE + """,
bought AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(24,6)) * sku_num) AS lines_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, seq, row_pos) AS rn
    FROM line_rows WHERE reject IS NULL)
  WHERE rn = 1 GROUP BY order_id),
paid AS (
  SELECT m['order_id'] AS order_id, count(*) AS payments,
         sum(TRY_CAST(trim(m['total_amount']) AS DECIMAL(38,6))) AS paid_amount
  FROM shop_rows WHERE table_name = 'payment_info' AND regexp_matches(m['order_id'], '\\S') GROUP BY 1),
ids AS (SELECT id AS order_id FROM order_states UNION SELECT order_id FROM bought UNION SELECT order_id FROM paid)
SELECT order_id, order_status, deleted, total_amount, CAST(lines_amount AS DOUBLE) AS lines_amount,
       coalesce(payments, 0) AS payments, CAST(paid_amount AS DOUBLE) AS paid_amount,
       CASE WHEN s.id IS NULL THEN 'no_order'
            WHEN payments IS NULL AND paid_at IS NULL THEN 'unpaid'
            WHEN payments IS NULL THEN 'no_payment'
            WHEN paid_at IS NULL THEN 'not_marked_paid'
            WHEN CAST(paid_amount AS DOUBLE) = total_amount THEN 'ok' ELSE 'amount_differs' END AS finding
FROM ids LEFT JOIN order_states s ON s.id = ids.order_id LEFT JOIN bought USING (order_id) LEFT JOIN paid USING (order_id)"""
