"""Text helpers: money parsing, phone masks and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is read into this exact decimal type and summed in it; results are
# cast to double only at the end, so partitioning never changes a total.
MONEY = "decimal(38,6)"

# Search tokens: after lower-casing, each Han character is a token, and so is
# each maximal run of ASCII letters and digits. Everything else separates.
TOKEN_PATTERN = r"(\p{IsHan}|[a-z0-9]+)"


def money(text: Column) -> Column:
    """Trimmed text read as an exact decimal; NULL when empty or not a number."""
    return F.trim(text).try_cast(MONEY)


def whole_number(text: Column) -> Column:
    """Trimmed text read as an integer; NULL otherwise."""
    return F.trim(text).try_cast("int")


def mask_phone(tel: Column) -> Column:
    """First four characters followed by exactly seven asterisks; NULL stays NULL."""
    return F.when(tel.isNotNull(), F.concat(F.substring(tel, 1, 4), F.lit("*******")))


def tokens(text: Column) -> Column:
    """Search tokens of a text, in order and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)


def distinct_tokens(text: Column) -> Column:
    """The distinct search tokens of a text (empty for NULL text)."""
    return F.array_distinct(F.coalesce(tokens(text), F.array().cast("array<string>")))
