"""Batch jobs on coupon-abuse alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import alerts, logs
from shoplens.plans.common import lines, order_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return logs.event_records(lines(spark, folder), dedupe=False).select(*alerts.ALERT_EVENT_COLUMNS)


def sliding_event_windows(spark: SparkSession, folder: str, size: str = alerts.WINDOW_SIZE,
                          slide: str = alerts.WINDOW_SLIDE) -> DataFrame:
    """Actions and coupon claims per device and sliding window."""
    return alerts.sliding_counts(_events(spark, folder), size, slide)


def device_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon accounts and items, actions and clicks of every device window."""
    return alerts.device_activity(alerts.window_events(_events(spark, folder)))


def coupon_alert_windows(spark: SparkSession, folder: str, min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    """All device windows that break the coupon rule."""
    claimed = alerts.claimed_windows(_events(spark, folder), min_accounts)
    return alerts.coupon_alert_windows(alerts.device_activity(claimed), min_accounts)


def throttled_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The coupon alerts, at most one per device and minute."""
    return alerts.throttle(coupon_alert_windows(spark, folder))


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """All coupon alerts of each device over time, with the accounts that each one adds."""
    return alerts.alert_history(coupon_alert_windows(spark, folder))


def coupon_ring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rings of accounts and devices that coupon alerts link, and what each ring ordered."""
    return alerts.coupon_rings(coupon_alert_windows(spark, folder), order_table(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above return.

def _windows_cte() -> str:
    from shoplens.plans.intake import EVENTS_CTE
    return EVENTS_CTE + """,
slots AS (
  SELECT e.*, (ts // 3000) * 3000 - k * 3000 AS start_ms
  FROM events e, (SELECT unnest(range(0, 10)) AS k)),
windows AS (
  SELECT mid, make_timestamp(start_ms * 1000) AS window_start,
         make_timestamp((start_ms + 30000) * 1000) AS window_end,
         count(*) AS n_events, count(*) FILTER (WHERE evid = 'coupon') AS n_coupon,
         coalesce(list_sort(list_distinct(list(uid) FILTER (
             WHERE evid = 'coupon' AND uid IS NOT NULL AND uid <> ''))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (
             WHERE evid = 'coupon' AND itemid IS NOT NULL))), []) AS item_ids,
         coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM slots GROUP BY mid, start_ms),
alert_windows AS (
  SELECT mid, window_start, window_end, uids, CAST(len(uids) AS INTEGER) AS n_uids, item_ids, events
  FROM windows WHERE len(uids) >= 3 AND NOT clicked)"""


WINDOWS_CTE = _windows_cte()

SLIDING_EVENT_WINDOWS_SQL = "WITH " + WINDOWS_CTE + """
SELECT mid, window_start, window_end, n_events, n_coupon FROM windows"""

DEVICE_WINDOW_ACTIVITY_SQL = "WITH " + WINDOWS_CTE + """
SELECT mid, window_start, window_end, uids, CAST(len(uids) AS INTEGER) AS n_uids, item_ids, events,
       clicked
FROM windows"""

COUPON_ALERT_WINDOWS_SQL = "WITH " + WINDOWS_CTE + "\nSELECT * FROM alert_windows"

THROTTLED_ALERTS_SQL = "WITH " + WINDOWS_CTE + """,
keyed AS (
  SELECT *, epoch_ms(window_end) AS ts,
         mid || '_' || CAST(epoch_ms(window_end) // 60000 AS VARCHAR) AS alert_id
  FROM alert_windows),
ranked AS (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM keyed)
SELECT alert_id, mid, ts, uids, item_ids, events FROM ranked WHERE rn = 1"""


ALERT_HISTORY_SQL = "WITH " + WINDOWS_CTE + """,
firsts AS (
  SELECT mid, uid, min(window_end) AS window_end
  FROM (SELECT mid, window_end, unnest(uids) AS uid FROM alert_windows) GROUP BY mid, uid),
news AS (SELECT mid, window_end, list(uid ORDER BY uid) AS new_uids FROM firsts GROUP BY mid, window_end),
keyed AS (SELECT *, mid || '_' || CAST(epoch_ms(window_end) // 60000 AS VARCHAR) AS alert_id FROM alert_windows)
SELECT k.mid, k.window_end, alert_id, row_number() OVER (PARTITION BY k.mid ORDER BY k.window_end) AS alert_no,
       uids, item_ids, events, coalesce(new_uids, []) AS new_uids,
       k.window_end = max(k.window_end) OVER (PARTITION BY alert_id) AS latest
FROM keyed k LEFT JOIN news n ON n.mid = k.mid AND n.window_end = k.window_end"""
