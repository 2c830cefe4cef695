"""Batch jobs behind the dashboard: cards, hourly curves and the all-days table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, changes, dashboard, logs, revenue
from shoplens.plans.common import EXAMPLE_DAY, dau_table, feed_rows, lines, merged_order_states, order_table


def kpi_cards(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY) -> DataFrame:
    return dashboard.kpi_cards(dau_table(spark, folder), order_table(spark, folder), date)


def hourly_comparison(spark: SparkSession, folder: str, metric: str = dashboard.DAU,
                      date: str = EXAMPLE_DAY) -> DataFrame:
    return dashboard.hourly_comparison(dau_table(spark, folder), order_table(spark, folder), metric, date)


def hourly_series_json(spark: SparkSession, folder: str, metric: str = dashboard.DAU,
                       date: str = EXAMPLE_DAY) -> DataFrame:
    return dashboard.hourly_series_json(dau_table(spark, folder), order_table(spark, folder), metric, date)


def daily_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_dashboard(dau_table(spark, folder), order_table(spark, folder))


def conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's active accounts clicked, filled a cart, ordered and paid."""
    return dashboard.conversion_daily(logs.account_steps(lines(spark, folder)), order_table(spark, folder),
                                      merged_order_states(spark, folder))


def dashboard_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's figures were off when the day closed, before late data."""
    inserts = changes.order_rows(feed_rows(spark, folder)).where("reject is null")
    return dashboard.restatement(activity.dau_as_known(lines(spark, folder)), revenue.amount_as_known(inserts))


# Reference SQL (DuckDB) stating what the jobs above return for the example day.

def _dash_cte() -> str:
    from shoplens.plans.intake import LAUNCHES_CTE
    from shoplens.plans.revenue import ORDER_TABLE_CTE
    return LAUNCHES_CTE + ",\n" + ORDER_TABLE_CTE + """,
dau AS (
  SELECT log_date, mid, lpad(CAST((min(ts) // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour
  FROM launches GROUP BY log_date, mid),
firsts AS (SELECT mid, min(log_date) AS first_day FROM dau GROUP BY mid),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"""


DASH_CTE = _dash_cte()
_D = f"DATE '{EXAMPLE_DAY}'"

KPI_CARDS_SQL = "WITH " + DASH_CTE + f"""
SELECT 'dau' AS id, CAST(count(*) AS DOUBLE) AS value FROM dau WHERE log_date = {_D}
UNION ALL SELECT 'new_mid', CAST(count(*) AS DOUBLE) FROM firsts WHERE first_day = {_D}
UNION ALL SELECT 'order_amount', CAST(sum(amount) AS DOUBLE) FROM order_table WHERE create_date = {_D}"""

HOURLY_COMPARISON_SQL = "WITH " + DASH_CTE + f""",
per_hour AS (
  SELECT log_hour AS hour, count(*) FILTER (WHERE log_date = {_D}) AS today,
         count(*) FILTER (WHERE log_date = {_D} - 1) AS yesterday
  FROM dau GROUP BY log_hour)
SELECT h.hour, CAST(coalesce(p.today, 0) AS DOUBLE) AS today,
       CAST(coalesce(p.yesterday, 0) AS DOUBLE) AS yesterday
FROM hours h LEFT JOIN per_hour p USING (hour)"""

HOURLY_SERIES_JSON_SQL = "WITH " + DASH_CTE + f""",
per_hour AS (SELECT log_hour, count(*) AS n FROM dau WHERE log_date = {_D} GROUP BY log_hour)
SELECT 'dau' AS metric, {_D} AS log_date,
       coalesce(CAST((SELECT json_group_object(log_hour, n) FROM per_hour) AS VARCHAR), '{{}}') AS series"""

DAILY_DASHBOARD_SQL = "WITH " + DASH_CTE + """,
per_day AS (
  SELECT d AS log_date,
         (SELECT count(*) FROM dau WHERE dau.log_date = d) AS dau,
         (SELECT count(*) FROM firsts WHERE first_day = d) AS new_mid,
         (SELECT CAST(sum(amount) AS DOUBLE) FROM order_table WHERE create_date = d) AS order_amount
  FROM (SELECT CAST(unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS DATE) AS d
        FROM (SELECT log_date AS x FROM dau UNION ALL SELECT create_date FROM order_table)))
SELECT c.log_date, c.dau, c.new_mid, c.order_amount,
       coalesce(p.dau, (SELECT count(*) FROM dau WHERE dau.log_date = c.log_date - 1)) AS prev_dau,
       p.order_amount AS prev_order_amount
FROM per_day c LEFT JOIN per_day p ON p.log_date = c.log_date - 1"""


def _conversion_sql() -> str:
    from shoplens.plans.intake import EVENTS_CTE, LAUNCHES_CTE, LOG_PARSE_CTE
    from shoplens.plans.revenue import ORDER_STATES_CTE, ORDER_TABLE_CTE
    return ("WITH " + LAUNCHES_CTE + EVENTS_CTE.removeprefix(LOG_PARSE_CTE) + "," + ORDER_TABLE_CTE + ","
            + ORDER_STATES_CTE + """,
accounts AS (SELECT DISTINCT log_date, uid FROM launches WHERE uid <> ''),
bought AS (SELECT create_date, user_id, bool_or(paid_at IS NOT NULL) AS paid
           FROM (SELECT o.create_date, o.user_id, s.paid_at FROM order_table o LEFT JOIN order_states s ON s.id = o.id)
           GROUP BY ALL)
SELECT a.log_date, count(*) AS launched,
       count(*) FILTER (WHERE (a.log_date, a.uid) IN (SELECT (log_date, uid) FROM events WHERE evid = 'clickItem' AND uid IS NOT NULL)) AS clicked,
       count(*) FILTER (WHERE (a.log_date, a.uid) IN (SELECT (log_date, uid) FROM events WHERE evid = 'addCart' AND uid IS NOT NULL)) AS carted,
       count(b.user_id) AS ordered, count(*) FILTER (WHERE b.paid) AS paid
FROM accounts a LEFT JOIN bought b ON b.create_date = a.log_date AND b.user_id = a.uid
GROUP BY a.log_date""")


CONVERSION_DAILY_SQL = _conversion_sql()

DASHBOARD_RESTATEMENT_SQL = "WITH " + _dash_cte() + """,
days AS (SELECT log_date AS day FROM dau UNION SELECT create_date FROM order_table),
live_dau AS (SELECT log_date AS day, count(DISTINCT mid) AS n FROM launches
             WHERE arrival_ts < CAST(log_date + 1 AS TIMESTAMPTZ) GROUP BY 1),
final_dau AS (SELECT log_date AS day, count(*) AS n FROM dau GROUP BY 1),
known AS (SELECT d.day, o.id, arg_max(o.create_date, (o.arrival_ts, o.seq, o.row_pos)) AS create_date,
                 arg_max(struct_pack(v := o.amount), (o.arrival_ts, o.seq, o.row_pos)).v AS amount
          FROM days d JOIN orders_ok o ON o.arrival_ts < CAST(d.day + 1 AS TIMESTAMPTZ) GROUP BY ALL),
live_amount AS (SELECT day, CAST(sum(amount) AS DOUBLE) AS v FROM known WHERE create_date = day GROUP BY day),
final_amount AS (SELECT create_date AS day, CAST(sum(amount) AS DOUBLE) AS v FROM order_table GROUP BY 1)
SELECT day AS log_date, coalesce(l.n, 0) AS dau_live, coalesce(f.n, 0) AS dau_final,
       la.v AS amount_live, fa.v AS amount_final
FROM days LEFT JOIN live_dau l USING (day) LEFT JOIN final_dau f USING (day)
LEFT JOIN live_amount la USING (day) LEFT JOIN final_amount fa USING (day)"""
