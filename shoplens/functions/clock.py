"""Clock fields derived from epoch milliseconds and from date-time text.

Day and hour are computed with integer arithmetic on the (zone-shifted) epoch
milliseconds, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# The one date-time layout the shop database writes.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = "yyyy-MM-dd"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def local_millis(ms: Column, tz: str = "UTC") -> Column:
    """Epoch ms shifted so that UTC arithmetic yields ``tz`` wall-clock fields."""
    if tz in ("UTC", "Z", "+00:00"):
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), tz))


def day_of(ms: Column, tz: str = "UTC") -> Column:
    """Calendar date of an epoch-ms instant in ``tz``."""
    return F.date_from_unix_date(F.floor(local_millis(ms, tz) / MS_PER_DAY).cast("int"))


def hour_of(ms: Column, tz: str = "UTC") -> Column:
    """Two-digit hour '00'..'23' of an epoch-ms instant in ``tz``."""
    hour = F.pmod(F.floor(local_millis(ms, tz) / MS_PER_HOUR), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def end_of_day(day: Column) -> Column:
    """The midnight that ends a date, as an instant; the session runs in UTC."""
    return F.date_add(day, 1).cast("timestamp")


def parse_datetime(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as a UTC instant; NULL unless well formed and real."""
    return F.when(is_datetime(text), F.make_timestamp(
        F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"), F.substring(text, 12, 2).cast("int"),
        F.substring(text, 15, 2).cast("int"), F.substring(text, 18, 2).cast("decimal(8,6)"),
        F.lit("UTC")))


def is_datetime(text: Column) -> Column:
    """True when ``text`` is a real date-time written as 'yyyy-MM-dd HH:mm:ss'."""
    return F.coalesce(
        text.rlike(DATETIME_SHAPE)
        & F.try_to_timestamp(text, F.lit(DATETIME_PATTERN)).isNotNull(), F.lit(False))


def parse_date(text: Column) -> Column:
    """'yyyy-MM-dd' as a date; NULL when empty, malformed or not a real day."""
    ok = text.rlike(DATE_SHAPE) & F.try_to_timestamp(text, F.lit(DATE_PATTERN)).isNotNull()
    return F.when(ok, F.to_date(text, DATE_PATTERN))


def datetime_day(text: Column) -> Column:
    """Date part of a well-formed 'yyyy-MM-dd HH:mm:ss' text (no zone change)."""
    return F.to_date(F.substring(text, 1, 10), DATE_PATTERN)


def datetime_hour(text: Column) -> Column:
    """Two-digit hour of a well-formed 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(text, 12, 2)
