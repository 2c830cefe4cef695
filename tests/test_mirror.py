"""The shop replica and the payment audit on changes that are made up for the test."""

import json

from pyspark.sql import functions as F

from shoplens.operators import mirror, payments

FEED = ("seq long, exec_ms long, database string, table_name string, entry_type string, event_type string, "
        "rows array<array<struct<name:string,value:string>>>, before_rows array<array<struct<name:string,value:string>>>")


def change(seq, ms, kind, rows, before=None, table="t"):
    return (seq, ms, "shop", table, "ROWDATA", kind, rows, before)


def test_last_commit_decides(spark):
    a1 = [("id", "a"), ("x", "1")]
    feed = spark.createDataFrame([
        change(9, 300, "DELETE", [[]], [a1]),                       # deleted last, though read first
        change(1, 100, "INSERT", [a1]),
        change(2, 200, "UPDATE", [[("id", "a"), ("x", "2")]]),
        change(3, 100, "INSERT", [[("id", "b"), ("x", "1"), (None, "?"), ("x", None)], [("id", " ")], [("x", "1")]]),
        change(4, 100, "INSERT", None),
        change(5, 100, "INSERT", [[("id", "c")], [("id", "c"), ("x", "later row")]], table="u"),
    ], FEED)
    versions = mirror.row_versions(feed)
    assert versions.where("reject is not null").count() == 2
    last = mirror.last_versions(versions.where("reject is null"))
    rows = {(r.table_name, r.row_id): json.loads(r.value) for r in mirror.current_rows(last).collect()}
    assert rows == {("t", "b"): {"id": "b", "x": None}, ("u", "c"): {"id": "c", "x": "later row"}}


def test_first_disagreement_is_named(spark):
    states = spark.createDataFrame(
        [(i, "1002", False, amount, paid) for i, amount, paid in
         [("fine", 5, 1), ("other", 5, 1), ("unpaid", 5, None), ("lost", 5, 1), ("unmarked", 5, None), ("free", None, 1)]],
        "id string, order_status string, deleted boolean, amount int, paid_at long")
    lines = spark.createDataFrame([("fine", 2, 2), ("fine", 1, 1), ("stray", None, 3)],
                                  "order_id string, price int, sku_num int")
    paid = spark.createDataFrame([("fine", 2), ("fine", 3), ("other", 4), ("unmarked", 5), ("free", 1), ("ghost", None)],
                                 "order_id string, paid int")
    states, lines, paid = (df.withColumn(c, F.col(c).cast("decimal(38,6)"))
                           for df, c in ((states, "amount"), (lines, "price"), (paid, "paid")))
    rows = {r.order_id: r for r in payments.payment_audit(states, lines, paid).collect()}
    assert {k: r.finding for k, r in rows.items()} == {
        "fine": "ok", "other": "amount_differs", "unpaid": "unpaid", "lost": "no_payment",
        "unmarked": "not_marked_paid", "free": "amount_differs", "stray": "no_order", "ghost": "no_order"}
    assert (rows["fine"].lines_amount, rows["fine"].payments, rows["fine"].paid_amount) == (5.0, 2, 5.0)
    assert (rows["stray"].lines_amount, rows["stray"].payments, rows["ghost"].payments) == (None, 0, 1)
