"""Batch jobs on order matching, user history and sale details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import baskets, changes, sales
from shoplens.plans.common import feed_rows


def _sides(spark, folder):
    rows = feed_rows(spark, folder)
    return sales.orders_once(rows), sales.lines_once(rows)


def match_orders_outer(spark: SparkSession, folder: str) -> DataFrame:
    return sales.match_outer(*_sides(spark, folder))


def match_orders_within(spark: SparkSession, folder: str, ttl_seconds: int = sales.TTL_SECONDS) -> DataFrame:
    return sales.match_within(*_sides(spark, folder), ttl_seconds).select(
        "order_id", "order_detail_id", "order_arrival_ts", "line_arrival_ts", "delta_ms")


def unmatched_sale_lines(spark: SparkSession, folder: str, ttl_seconds: int = sales.TTL_SECONDS) -> DataFrame:
    return sales.unmatched(*_sides(spark, folder), ttl_seconds)


def user_versions(spark: SparkSession, folder: str) -> DataFrame:
    return sales.user_versions(feed_rows(spark, folder))


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    return sales.current_users(feed_rows(spark, folder))


def enrich_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    rows = feed_rows(spark, folder)
    pairs = sales.match_within(sales.orders_once(rows), sales.lines_once(rows))
    e = sales.enrich(pairs, changes.user_change_records(rows))
    return e.select("order_id", "order_detail_id", "user_id", F.col("create_date").alias("dt"),
                    "user_found", "user_age", "user_gender", "user_level")


def sale_details(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sale_details(feed_rows(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought in the same order, how often, and how far above chance."""
    return baskets.bought_together(sales.lines_once(feed_rows(spark, folder)))


# Reference SQL (DuckDB) stating what the jobs above return.

def _sales_cte() -> str:
    from shoplens.plans.intake import FEED_ROWS_CTE
    return FEED_ROWS_CTE + """,
orders1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, seq, row_pos) AS rn
                 FROM orders_ok) WHERE rn = 1),
lines1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, seq, row_pos) AS rn
                 FROM line_rows WHERE reject IS NULL) WHERE rn = 1),
outer_match AS (
  SELECT o.id AS o_id, l.id AS order_detail_id, l.order_id AS l_order_id,
         o.arrival_ts AS order_arrival_ts, l.arrival_ts AS line_arrival_ts,
         epoch_ms(l.arrival_ts) - epoch_ms(o.arrival_ts) AS delta_ms
  FROM orders1 o FULL OUTER JOIN lines1 l ON o.id = l.order_id),
pairs AS (
  SELECT o.id AS order_id, l.id AS order_detail_id, o.arrival_ts AS order_arrival_ts,
         l.arrival_ts AS line_arrival_ts, epoch_ms(l.arrival_ts) - epoch_ms(o.arrival_ts) AS delta_ms,
         o.user_id, o.order_status, o.create_time_text, o.create_ts, o.create_date,
         l.sku_id, l.sku_name, l.price
  FROM orders1 o JOIN lines1 l ON o.id = l.order_id
  WHERE abs(epoch_ms(l.arrival_ts) - epoch_ms(o.arrival_ts)) <= 300000),
versions AS (
  SELECT id, seq, row_pos, login_name, user_level, gender, birth_date, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, seq, row_pos) AS valid_to
  FROM user_rows WHERE reject IS NULL),
enriched AS (
  SELECT p.*, v.id IS NOT NULL AS user_found,
         CASE WHEN v.id IS NULL THEN 0
              ELSE CAST(trunc(date_diff('day', v.birth_date, p.create_date) / 365.0) AS INTEGER)
         END AS user_age,
         v.gender AS user_gender, v.user_level AS user_level
  FROM pairs p LEFT JOIN versions v
    ON p.user_id = v.id AND v.valid_from <= p.create_ts
       AND (v.valid_to IS NULL OR p.create_ts < v.valid_to)),
sale_details AS (
  SELECT coalesce(user_id, 'null') || '-' || coalesce(order_id, 'null') || '-'
           || coalesce(order_detail_id, 'null') AS sale_id,
         order_detail_id, order_id, order_status, create_time_text AS create_time, user_id, sku_id,
         sku_name, CAST(price AS DOUBLE) AS sku_price, create_date AS dt, user_gender, user_age,
         user_level, user_found
  FROM enriched)"""


SALES_CTE = _sales_cte()

MATCH_ORDERS_OUTER_SQL = "WITH " + SALES_CTE + """
SELECT coalesce(o_id, l_order_id) AS order_id, order_detail_id,
       CASE WHEN o_id IS NULL THEN 'line_only' WHEN order_detail_id IS NULL THEN 'order_only'
            ELSE 'matched' END AS match_state,
       order_arrival_ts, line_arrival_ts
FROM outer_match"""

MATCH_ORDERS_WITHIN_SQL = "WITH " + SALES_CTE + """
SELECT order_id, order_detail_id, order_arrival_ts, line_arrival_ts, delta_ms FROM pairs"""

UNMATCHED_SALE_LINES_SQL = "WITH " + SALES_CTE + """
SELECT l_order_id AS order_id, order_detail_id,
       CASE WHEN o_id IS NULL THEN 'no_order' ELSE 'too_far' END AS reason
FROM outer_match
WHERE order_detail_id IS NOT NULL AND NOT coalesce(abs(delta_ms) <= 300000, false)
UNION ALL
SELECT o_id, NULL, CASE WHEN count(order_detail_id) = 0 THEN 'no_lines' ELSE 'too_far' END
FROM outer_match WHERE o_id IS NOT NULL
GROUP BY o_id HAVING NOT coalesce(bool_or(abs(delta_ms) <= 300000), false)"""

USER_VERSIONS_SQL = "WITH " + SALES_CTE + "\nSELECT * FROM versions"

CURRENT_USERS_SQL = "WITH " + SALES_CTE + """
SELECT id, login_name, user_level, birthday, gender, changed_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, seq DESC, row_pos DESC) AS rn
  FROM user_rows WHERE reject IS NULL) WHERE rn = 1"""

ENRICH_SALE_LINES_SQL = "WITH " + SALES_CTE + """
SELECT order_id, order_detail_id, user_id, create_date AS dt, user_found, user_age, user_gender,
       user_level
FROM enriched"""

SALE_DETAILS_SQL = "WITH " + SALES_CTE + "\nSELECT * FROM sale_details"

BOUGHT_TOGETHER_SQL = "WITH " + SALES_CTE + """,
items AS (SELECT DISTINCT order_id, sku_id FROM lines1 WHERE regexp_matches(sku_id, '\\S')),
sizes AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id),
couples AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY 1, 2)
SELECT p.sku_id, other_sku_id, together, together / s.n AS share,
       (together / s.n) / (o.n / (SELECT count(DISTINCT order_id) FROM items)) AS lift,
       row_number() OVER (PARTITION BY p.sku_id ORDER BY together DESC, o.n, other_sku_id) AS rank
FROM couples p JOIN sizes s ON s.sku_id = p.sku_id JOIN sizes o ON o.sku_id = p.other_sku_id"""
