"""Change-feed intake: keep the shop's row changes, route them, and type them.

A feed entry carries ``rows``, the after-image of each changed row as a list of
(name, value) text pairs. Replayed entries repeat a whole row with the same
``seq`` and are taken once. The default routes pass order inserts, order-line
inserts and user inserts or updates; everything else (markers, heartbeats,
other schemas and tables, order updates, deletes, DDL) is dropped.

Parsing never fails a batch: a row without its key, or an order without a
valid creation time, goes to the rejects with a reason; a bad optional field
(amount, price, birthday) just becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import clock, text

SHOP = "shop"
ORDER_TOPIC = "order_info"
LINE_TOPIC = "order_detail"
USER_TOPIC = "user_info"

# (table_name, event types) -> topic; the relay's default routing rules.
DEFAULT_ROUTES = [
    ("order_info", ("INSERT",), ORDER_TOPIC),
    ("order_detail", ("INSERT",), LINE_TOPIC),
    ("user_info", ("INSERT", "UPDATE"), USER_TOPIC),
]

ORDER_TEXT_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                     "order_status", "payment_way", "user_id", "img_url", "total_amount",
                     "expire_time", "delivery_address", "create_time", "operate_time",
                     "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]

MISSING_KEY = "missing_key"
BAD_TIME = "bad_time"


def route_topic(routes=DEFAULT_ROUTES) -> Column:
    """Topic of a feed entry under ``routes``; NULL when the entry is dropped."""
    topic = None
    for table, events, name in routes:
        cond = (F.col("table_name") == table) & F.col("event_type").isin(*events)
        topic = F.when(cond, F.lit(name)) if topic is None else topic.when(cond, F.lit(name))
    return topic


def routed_rows(changes: DataFrame, database: str = SHOP, routes=DEFAULT_ROUTES,
                dedupe: bool = True) -> DataFrame:
    """One row per routed (seq, row_pos) with the row image as ``m`` (name -> value).

    Entries are filtered and de-duplicated by ``seq`` before the explode, so
    the shuffle moves whole entries once and never the exploded rows.
    """
    kept = routed_entries(changes, database, routes)
    return entry_rows(kept.dropDuplicates(["seq"]) if dedupe else kept)


def routed_entries(changes: DataFrame, database: str = SHOP, routes=DEFAULT_ROUTES) -> DataFrame:
    """The feed entries that a route takes, with their ``topic``."""
    return (changes
            .where((F.col("entry_type") == "ROWDATA") & (F.col("database") == database))
            .withColumn("topic", route_topic(routes))
            .where(F.col("topic").isNotNull())
            .select("seq", "topic", "event_type", "arrival_ts", "exec_ms", "rows"))


def entry_rows(entries: DataFrame) -> DataFrame:
    """One row per changed row of routed entries.

    The maps are made inside the generator. Filters on them cannot move below it, where each
    predicate would build the map of its row anew.
    """
    return entries.select(
        "seq", "topic", "event_type", "arrival_ts", "exec_ms",
        F.posexplode(F.transform("rows", lambda row: F.map_from_entries(row))).alias("row_pos", "m"),
    ).select("seq", "row_pos", "topic", "event_type", "arrival_ts", "exec_ms", "m")


def relay_records(rows: DataFrame) -> DataFrame:
    """One JSON object per changed row: each name -> its text value or null."""
    return rows.select("seq", "row_pos", "topic", F.to_json("m").alias("value"),
                       "arrival_ts", "exec_ms")


def relay_db_changes(changes: DataFrame, database: str = SHOP, routes=DEFAULT_ROUTES) -> DataFrame:
    return relay_records(routed_rows(changes, database, routes))


def field(name: str) -> Column:
    """Value of column ``name`` in the row image (NULL when absent)."""
    return F.try_element_at(F.col("m"), F.lit(name))


def blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def order_reject() -> Column:
    """Why an order insert is rejected (NULL if accepted)."""
    return (F.when(blank(field("id")), F.lit(MISSING_KEY))
            .when(~clock.is_datetime(field("create_time")), F.lit(BAD_TIME)))


def line_reject() -> Column:
    """Why an order-line insert is rejected (NULL if accepted)."""
    return F.when(blank(field("id")) | blank(field("order_id")), F.lit(MISSING_KEY))


def order_rows(rows: DataFrame) -> DataFrame:
    """All order-insert rows with parsed fields and a ``reject`` reason (NULL if accepted)."""
    o = rows.where(F.col("topic") == ORDER_TOPIC)
    ct = field("create_time")
    return o.select(
        "seq", "row_pos", "topic", "arrival_ts",
        *[field(n).alias(n) for n in ORDER_TEXT_FIELDS if n not in ("consignee_tel", "total_amount")],
        text.mask_phone(field("consignee_tel")).alias("consignee_tel"),
        text.money(field("total_amount")).alias("amount"),
        clock.parse_datetime(ct).alias("create_ts"),
        F.when(clock.is_datetime(ct), clock.datetime_day(ct)).alias("create_date"),
        F.when(clock.is_datetime(ct), clock.datetime_hour(ct)).alias("create_hour"),
        order_reject().alias("reject"),
    )


def newest_insert(accepted: DataFrame, columns: list[str]) -> DataFrame:
    """Each order's latest insert, with all ``days`` that its inserts ever put it on.

    Works on a table and, as a stream in update mode, on everything read so far.
    """
    order = ["arrival_ts", "seq", "row_pos"]
    rest = [c for c in columns if c not in order]
    return (accepted.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("_r"), F.collect_set("create_date").alias("days"))
            .select("id", "days", *[F.col(f"_r.{c}").alias(c) for c in columns]))


def order_records(rows: DataFrame) -> DataFrame:
    """Accepted order inserts: masked phone, double amount, creation date and hour."""
    return order_rows(rows).where(F.col("reject").isNull()).select(
        "seq", "row_pos", "id", "user_id", "province_id", "order_status", "consignee_tel",
        F.col("amount").cast("double").alias("total_amount"),
        F.col("create_ts").alias("create_time"), "create_date", "create_hour", "arrival_ts")


def line_rows(rows: DataFrame) -> DataFrame:
    o = rows.where(F.col("topic") == LINE_TOPIC)
    return o.select(
        "seq", "row_pos", "topic",
        field("id").alias("id"), field("order_id").alias("order_id"),
        field("sku_id").alias("sku_id"), field("sku_name").alias("sku_name"),
        text.money(field("order_price")).alias("price"),
        text.whole_number(field("sku_num")).alias("sku_num"),
        "arrival_ts", line_reject().alias("reject"))


def order_line_records(rows: DataFrame) -> DataFrame:
    """Accepted order-line inserts, carrying the entry's arrival time."""
    return line_rows(rows).where(F.col("reject").isNull()).select(
        "seq", "row_pos", "id", "order_id", "sku_id", "sku_name",
        F.col("price").cast("double").alias("order_price"), "sku_num", "arrival_ts")


def user_rows(rows: DataFrame) -> DataFrame:
    o = rows.where(F.col("topic") == USER_TOPIC)
    reject = F.when(blank(field("id")), F.lit(MISSING_KEY))
    birthday = field("birthday")
    return o.select(
        "seq", "row_pos", "topic",
        field("id").alias("id"), field("login_name").alias("login_name"),
        field("user_level").alias("user_level"), birthday.alias("birthday"),
        clock.parse_date(birthday).alias("birth_date"), field("gender").alias("gender"),
        "event_type", F.timestamp_millis(F.col("exec_ms")).alias("changed_at"),
        "arrival_ts", reject.alias("reject"))


def user_change_records(rows: DataFrame) -> DataFrame:
    """Accepted user inserts and updates as versions with their commit time."""
    return user_rows(rows).where(F.col("reject").isNull()).drop("topic", "reject")


def change_rejects(rows: DataFrame) -> DataFrame:
    """Routed rows that cannot be typed, with the first reason that applies."""
    cols = ["seq", "row_pos", "topic", F.col("reject").alias("reason")]
    parts = [order_rows(rows), line_rows(rows), user_rows(rows)]
    out = None
    for p in parts:
        sel = p.where(F.col("reject").isNotNull()).select(*cols)
        out = sel if out is None else out.unionByName(sel)
    return out


def order_table(rows: DataFrame) -> DataFrame:
    """The order table: accepted inserts, one row per id (latest arrival, then seq, row_pos).

    Keeps the exact decimal ``amount`` beside the double ``total_amount`` so
    that revenue sums stay exact.
    """
    o = order_rows(rows).where(F.col("reject").isNull())
    payload = [n for n in ORDER_TEXT_FIELDS if n != "total_amount"] + [
        "amount", "create_date", "create_hour"]
    latest = F.max_by(F.struct(*[F.col(c) for c in payload if c != "id"]),
                      F.struct("arrival_ts", "seq", "row_pos")).alias("_r")
    t = o.groupBy("id").agg(latest)
    return t.select("id", *[F.col(f"_r.{c}").alias(c) for c in payload if c != "id"]) \
        .withColumn("total_amount", F.col("amount").cast("double"))


ORDER_TABLE_COLUMNS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                       "order_status", "payment_way", "user_id", "img_url", "total_amount",
                       "expire_time", "delivery_address", "create_time", "operate_time",
                       "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
                       "create_date", "create_hour"]
