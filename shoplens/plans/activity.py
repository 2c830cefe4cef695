"""Batch jobs on daily active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, visits
from shoplens.plans.common import lines

SHOP_ZONE = "Asia/Shanghai"
EXAMPLE_CUTOFF = "2026-05-20 00:00:00"


def first_launches(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return activity.first_launches(lines(spark, folder), tz)


def dau_daily(spark: SparkSession, folder: str, date: str | None = None) -> DataFrame:
    return activity.dau_daily(lines(spark, folder), date)


def dau_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau_hourly(lines(spark, folder))


def dau_hourly_tz(spark: SparkSession, folder: str, tz: str = SHOP_ZONE) -> DataFrame:
    """Active devices by the local day and hour of zone ``tz``; each counts once per local day."""
    return activity.dau_hourly(lines(spark, folder), tz)


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices first seen on a day are active again each number of days later."""
    return activity.device_retention(lines(spark, folder))


def device_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's visits: a launch and the actions up to the next one, with the pages seen."""
    return visits.device_visits(lines(spark, folder))


def new_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.new_devices_daily(lines(spark, folder))


def incremental_dau_load(spark: SparkSession, folder: str, cutoff: str = EXAMPLE_CUTOFF) -> DataFrame:
    return activity.incremental_dau_load(lines(spark, folder), cutoff)


def dau_approx_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.dau_approx_daily(lines(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above return.

FIRST_LAUNCHES_SQL = """
WITH {launches},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS LAST, line_id) AS rn
  FROM launches)
SELECT log_date, mid, line_id, uid, appid, area, os, ch, vs, log_hour, ts FROM ranked WHERE rn = 1"""

DAU_DAILY_SQL = """
WITH {launches}
SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date"""

DAU_HOURLY_SQL = """
WITH {launches},
firsts AS (SELECT log_date, mid, min(ts) AS ts FROM launches GROUP BY log_date, mid)
SELECT log_date, lpad(CAST((ts // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour, count(*) AS dau
FROM firsts GROUP BY ALL"""

NEW_DEVICES_DAILY_SQL = """
WITH {launches},
firsts AS (SELECT mid, min(log_date) AS log_date FROM launches GROUP BY mid)
SELECT log_date, count(*) AS new_mid FROM firsts GROUP BY log_date"""

INCREMENTAL_DAU_LOAD_SQL = """
WITH {launches},
ranked AS (
  SELECT *, arrival_ts < TIMESTAMPTZ '{cutoff}+00' AS stored,
         row_number() OVER (PARTITION BY arrival_ts < TIMESTAMPTZ '{cutoff}+00', log_date, mid
                            ORDER BY ts, uid NULLS LAST, line_id) AS rn
  FROM launches),
firsts AS (SELECT * FROM ranked WHERE rn = 1)
SELECT b.log_date, b.mid, b.line_id, b.uid, b.ts, b.log_hour
FROM firsts b
WHERE NOT b.stored AND NOT EXISTS (
  SELECT 1 FROM firsts s WHERE s.stored AND s.log_date = b.log_date AND s.mid = b.mid)"""


def _with_launches(sql: str) -> str:
    from shoplens.plans.intake import LAUNCHES_CTE
    return sql.replace("{launches}", LAUNCHES_CTE).replace("{cutoff}", EXAMPLE_CUTOFF)


FIRST_LAUNCHES_SQL = _with_launches(FIRST_LAUNCHES_SQL)
DAU_DAILY_SQL = _with_launches(DAU_DAILY_SQL)
DAU_HOURLY_SQL = _with_launches(DAU_HOURLY_SQL)
NEW_DEVICES_DAILY_SQL = _with_launches(NEW_DEVICES_DAILY_SQL)
INCREMENTAL_DAU_LOAD_SQL = _with_launches(INCREMENTAL_DAU_LOAD_SQL)

DAU_JOB_SQL = _with_launches("""
WITH {launches},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS LAST, line_id) AS rn
  FROM launches)
SELECT log_date, mid, uid, appid, area, os, ch, type, vs, log_hour, ts FROM ranked WHERE rn = 1""")


# The shop's zone has been eight hours ahead of UTC, without summer time, since 1992.
DAU_HOURLY_TZ_SQL = _with_launches("""
WITH {launches},
local AS (SELECT mid, ts + 8 * 3600000 AS ts FROM launches),
firsts AS (SELECT mid, ts // 86400000 AS day, min(ts) AS ts FROM local GROUP BY ALL)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS log_date,
       lpad(CAST((ts // 3600000) % 24 AS VARCHAR), 2, '0') AS log_hour, count(*) AS dau
FROM firsts GROUP BY ALL""")

DEVICE_RETENTION_SQL = _with_launches("""
WITH {launches},
days AS (SELECT DISTINCT mid, log_date FROM launches),
firsts AS (SELECT mid, min(log_date) AS first_date FROM days GROUP BY mid),
sizes AS (SELECT first_date, count(*) AS n FROM firsts GROUP BY first_date)
SELECT first_date, CAST(log_date - first_date AS INTEGER) AS days_after, count(*) AS devices, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (mid) JOIN sizes USING (first_date) GROUP BY ALL""")


def _device_visits_sql() -> str:
    from shoplens.plans.intake import EVENTS_CTE, LAUNCHES_CTE, LOG_PARSE_CTE
    return "WITH " + LAUNCHES_CTE + EVENTS_CTE.removeprefix(LOG_PARSE_CTE) + """,
steps AS (
  SELECT mid, ts, line_id, true AS launched, ch, NULL AS pgid, NULL AS npgid FROM launches
  UNION ALL SELECT mid, ts, line_id, false, NULL, pgid, npgid FROM events),
placed AS (
  SELECT *, count(*) FILTER (WHERE launched) OVER (
    PARTITION BY mid ORDER BY ts, launched DESC, line_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM steps),
grouped AS (
  SELECT mid, visit, max(line_id) FILTER (WHERE launched) AS launch_id, max(ch) AS ch, min(ts) AS started,
         max(ts) AS ended, count(*) FILTER (WHERE NOT launched) AS actions,
         coalesce(list(pgid ORDER BY ts, line_id) FILTER (WHERE NOT launched AND pgid IS NOT NULL), []) AS seen,
         (list(npgid ORDER BY ts, line_id) FILTER (WHERE NOT launched))[-1] AS left_to
  FROM placed GROUP BY mid, visit)
SELECT mid, row_number() OVER (PARTITION BY mid ORDER BY visit) AS visit_no, launch_id, ch,
       epoch_ms(started) AS started_at, epoch_ms(ended) AS ended_at, actions,
       CASE WHEN left_to IS NULL THEN seen ELSE list_append(seen, left_to) END AS pages
FROM grouped"""


DEVICE_VISITS_SQL = _device_visits_sql()
