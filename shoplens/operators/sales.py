"""Sale details: orders matched with their lines, enriched with the user at order time.

* Orders and lines are each taken once per id: the earliest arrival, then the
  smallest ``seq`` and ``row_pos``.
* The live match pairs an order with a line of the same order id when their
  arrival times differ by at most ``ttl`` (300 s), inclusive.
* The user version is chosen as of the order's ``create_time`` from the
  version history (by commit time), not as of processing time, so a batch rerun gives the same rows as the stream.
* Age is whole 365-day years from birth date to sale date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import clock, text
from shoplens.operators import changes as ch
from shoplens.operators.as_of import with_version_as_of

TTL_SECONDS = 300
ORDER, LINE = "order", "line"

SALE_COLUMNS = ["sale_id", "order_detail_id", "order_id", "order_status", "create_time",
                "user_id", "sku_id", "sku_name", "sku_price", "dt", "user_gender",
                "user_age", "user_level", "user_found"]


def once_per_id(df: DataFrame, cols: list[str]) -> DataFrame:
    """The earliest arrival of each id."""
    first = F.min_by(F.struct(*[F.col(c) for c in cols]),
                     F.struct("arrival_ts", "seq", "row_pos")).alias("_r")
    return df.groupBy("id").agg(first).select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def orders_once(rows: DataFrame) -> DataFrame:
    """Accepted orders, one per id (earliest arrival)."""
    o = ch.order_rows(rows).where(F.col("reject").isNull())
    return once_per_id(o, ["seq", "row_pos", "arrival_ts", "user_id", "order_status",
                            "create_time", "create_ts", "create_date"])


def lines_once(rows: DataFrame) -> DataFrame:
    """Accepted order lines, one per line id (earliest arrival)."""
    ln = ch.line_rows(rows).where(F.col("reject").isNull())
    return once_per_id(ln, ["seq", "row_pos", "arrival_ts", "order_id", "sku_id",
                             "sku_name", "price", "sku_num"])


def first_inserts(rows: DataFrame) -> DataFrame:
    """The earliest accepted insert of every order and every line, in one table.

    ``kind`` tells them apart; ``arrived`` is the day it arrived, ``days`` are those of all
    inserts of the id, and ``repeated`` says that there were several. Works on a table and,
    as a stream in update mode, on everything read so far.
    """
    # Orders and lines are told apart in the row, so the feed is read once for both.
    is_order, is_line = (F.col("topic") == topic for topic in (ch.ORDER_TOPIC, ch.LINE_TOPIC))
    created = ch.field("create_time")
    of_order = {"user_id": ch.field("user_id"), "order_status": ch.field("order_status"), "create_time": created,
                "create_ts": clock.parse_datetime(created), "create_date": clock.datetime_day(created)}
    of_line = {"order_id": ch.field("order_id"), "sku_id": ch.field("sku_id"), "sku_name": ch.field("sku_name"),
               "price": text.money(ch.field("order_price"))}
    accepted = (is_order & ch.order_reject().isNull()) | (is_line & ch.line_reject().isNull())
    inserts = rows.where(accepted).select(
        F.when(is_order, F.lit(ORDER)).otherwise(F.lit(LINE)).alias("kind"), ch.field("id").alias("id"),
        "arrival_ts", "seq", "row_pos",
        *[F.when(is_order, value).alias(name) for name, value in of_order.items()],
        *[F.when(is_line, value).alias(name) for name, value in of_line.items()])
    fields = [c for c in inserts.columns if c not in ("kind", "id")]  # begin with the order of arrival
    place = F.struct("arrival_ts", "seq", "row_pos")
    firsts = inserts.groupBy("kind", "id").agg(
        F.min(F.struct(*fields)).alias("_r"), F.collect_set(F.to_date("arrival_ts")).alias("days"),
        (F.max(place) != F.min(place)).alias("repeated"))
    return firsts.select("kind", "id", "days", "repeated", *[F.col(f"_r.{c}").alias(c) for c in fields],
                         F.to_date("_r.arrival_ts").alias("arrived"))


def sales_of(details: DataFrame, ids: DataFrame) -> DataFrame:
    """The sales of the orders and lines in ``ids`` (kind, id), each once."""
    found = [details.join(ids.where(F.col("kind") == kind).select(F.col("id").alias(key)), key, "left_semi")
             .select(details.columns) for kind, key in ((ORDER, "order_id"), (LINE, "order_detail_id"))]
    return found[0].union(found[1]).dropDuplicates(["dt", "sale_id"])


def _sides(orders: DataFrame, lines: DataFrame):
    o = orders.select(F.col("id").alias("order_id"), F.col("arrival_ts").alias("order_arrival_ts"),
                      "user_id", "order_status", "create_time", "create_ts", "create_date")
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("line_order_id"),
                      F.col("arrival_ts").alias("line_arrival_ts"), "sku_id", "sku_name", "price")
    return o, ln


def delta_ms():
    return F.unix_millis("line_arrival_ts") - F.unix_millis("order_arrival_ts")


def match_outer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match on order id with ``match_state`` and both arrival times."""
    o, ln = _sides(orders, lines)
    j = o.join(ln, o.order_id == ln.line_order_id, "full_outer")
    state = (F.when(F.col("order_id").isNull(), F.lit("line_only"))
             .when(F.col("order_detail_id").isNull(), F.lit("order_only"))
             .otherwise(F.lit("matched")))
    return j.select(F.coalesce("order_id", "line_order_id").alias("order_id"), "order_detail_id",
                    state.alias("match_state"), "order_arrival_ts", "line_arrival_ts")


def match_within(orders: DataFrame, lines: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Pairs whose arrival times differ by at most ``ttl_seconds`` (equi join plus range)."""
    o, ln = _sides(orders, lines)
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    cond = ((o.order_id == ln.line_order_id)
            & (ln.line_arrival_ts >= o.order_arrival_ts - ttl)
            & (ln.line_arrival_ts <= o.order_arrival_ts + ttl))
    return o.join(ln, cond, "inner").drop("line_order_id").withColumn("delta_ms", delta_ms())


def unmatched(orders: DataFrame, lines: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Lines and orders that the ``ttl`` match loses, with the reason.

    One full outer join; each line has at most one order, and each order's
    lines are folded by one aggregate.
    """
    o, ln = _sides(orders, lines)
    j = o.join(ln, o.order_id == ln.line_order_id, "full_outer")
    within = F.coalesce(F.abs(delta_ms()) <= ttl_seconds * 1000, F.lit(False))
    j = j.withColumn("within", within)
    lost_lines = j.where(F.col("order_detail_id").isNotNull() & ~F.col("within")).select(
        F.col("line_order_id").alias("order_id"), "order_detail_id",
        F.when(F.col("order_id").isNull(), F.lit("no_order")).otherwise(F.lit("too_far"))
        .alias("reason"))
    per_order = (j.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count("order_detail_id").alias("n_lines"),
                      F.bool_or("within").alias("any_within")))
    lost_orders = per_order.where(~F.col("any_within")).select(
        "order_id", F.lit(None).cast("string").alias("order_detail_id"),
        F.when(F.col("n_lines") == 0, F.lit("no_lines")).otherwise(F.lit("too_far"))
        .alias("reason"))
    return lost_lines.unionByName(lost_orders)


def with_validity(versions: DataFrame) -> DataFrame:
    """User versions with the interval [valid_from, valid_to) in which each holds."""
    w = Window.partitionBy("id").orderBy("changed_at", "seq", "row_pos")
    return versions.select("id", "seq", "row_pos", "login_name", "user_level", "gender", "birth_date",
                           F.col("changed_at").alias("valid_from"),
                           F.lead("changed_at").over(w).alias("valid_to"))


def user_versions(rows: DataFrame) -> DataFrame:
    """Every user version with its validity interval."""
    return with_validity(ch.user_change_records(rows))


def current_users(rows: DataFrame) -> DataFrame:
    """Each user's latest version (greatest changed_at, then seq, then row_pos)."""
    u = ch.user_change_records(rows)
    cols = ["login_name", "user_level", "birthday", "gender", "changed_at", "seq"]
    last = F.max_by(F.struct(*cols), F.struct("changed_at", "seq", "row_pos")).alias("_u")
    return u.groupBy("id").agg(last).select("id", *[F.col(f"_u.{c}").alias(c) for c in cols])


def enrich(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    """Each pair with its buyer's version as of the order's create time, plus age at that date.

    ``versions`` are user changes. Pairs without a version stay, with ``user_found`` false.
    """
    versions = versions.select("id", "changed_at", "seq", "row_pos", "gender", "user_level", "birth_date")
    j = with_version_as_of(pairs, "user_id", F.unix_millis("create_ts"), versions, "id",
                           F.unix_millis("changed_at"), ["seq", "row_pos"], "user")
    found = F.col("user").isNotNull()
    age = F.when(found, F.expr("datediff(create_date, user.birth_date) div 365")).otherwise(F.lit(0))
    return j.select(
        *pairs.columns,
        found.alias("user_found"),
        age.cast("int").alias("user_age"),
        F.col("user.gender").alias("user_gender"),
        F.col("user.user_level").alias("user_level"))


def sale_rows(enriched: DataFrame) -> DataFrame:
    """The sale-detail table's columns from enriched pairs."""
    sale_id = F.format_string("%s-%s-%s", F.col("user_id"), F.col("order_id"), F.col("order_detail_id"))
    return enriched.select(
        sale_id.alias("sale_id"), "order_detail_id", "order_id", "order_status", "create_time",
        "user_id", "sku_id", "sku_name", F.col("price").cast("double").alias("sku_price"),
        F.col("create_date").alias("dt"), "user_gender", "user_age", "user_level", "user_found")


def sale_details(rows: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The sale-detail table (batch form of the streaming sale job)."""
    pairs = match_within(orders_once(rows), lines_once(rows), ttl_seconds)
    return sale_rows(enrich(pairs, ch.user_change_records(rows)))
