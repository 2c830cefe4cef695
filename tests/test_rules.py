"""Hand-made inputs for the rules the jobs must keep (parsing, DAU, alerts, matching, search).

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import activity, changes, logs, sales, search

T0 = 1_779_000_000_000 - 1_779_000_000_000 % 60_000  # a whole minute, epoch ms
LINE_SCHEMA = "line_id long, arrival_ts timestamp, recv_ms long, collector string, body string"


def lines_df(spark, bodies):
    rows = [(i, dt.datetime(2026, 5, 1), ms, "c1", b) for i, (ms, b) in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_validity_and_routing(spark):
    bodies = [
        (T0, '{"type":"startup","mid":"a","uid":"1"}'),
        (T0, '﻿{"type":"startup","mid":"a"}'),
        (T0, '{"type":"startup","mid":"a"'),
        (T0, ' {"type":"event","mid":"b","pgid":7,"itemid":null}\n'),
        (T0, '{"type":"Startup","mid":"c"}'),
        (T0, '{"mid":"d"}'),
        (T0, '{"type":"startup","mid":""}'),
        (T0, '{"type":"startup","mid":5}'),
        (T0, '[1,2]'),
    ]
    df = lines_df(spark, bodies)
    launches = {r.line_id for r in logs.launch_records(df).collect()}
    events = {r.line_id: r for r in logs.event_records(df).collect()}
    rejects = {r.line_id: r.reason for r in logs.log_rejects(df).collect()}
    assert launches == {1}
    assert set(events) == {4, 5, 6}
    assert events[4].pgid == "7" and events[4].itemid is None
    assert rejects == {2: "bad_json", 3: "bad_json", 7: "missing_mid", 8: "missing_mid", 9: "bad_json"}
    routed = {r.line_id: r.topic for r in logs.stamp_and_route(df).collect()}
    assert routed == {1: "startup", 4: "event", 5: "event", 6: "event", 7: "startup", 8: "startup"}


def test_stamp_replaces_client_ts(spark):
    import json
    df = lines_df(spark, [(T0, '{"type":"event","mid":"x","ts":1,"n":1.5,"s":"7"}')])
    value = json.loads(logs.stamp_and_route(df).first().value)
    assert value == {"type": "event", "mid": "x", "ts": T0, "n": 1.5, "s": "7"}


def test_first_launch_ties_and_day_edges(spark):
    day_end = T0 - T0 % 86_400_000 + 86_400_000 - 1000
    bodies = [
        (T0 + 5, '{"type":"startup","mid":"a","uid":"2"}'),
        (T0 + 5, '{"type":"startup","mid":"a","uid":"1"}'),
        (T0 + 5, '{"type":"startup","mid":"a"}'),
        (T0 + 9, '{"type":"startup","mid":"a","uid":"0"}'),
        (day_end, '{"type":"startup","mid":"b","uid":"1"}'),
        (day_end + 2000, '{"type":"startup","mid":"b","uid":"1"}'),
    ]
    df = lines_df(spark, bodies).unionByName(lines_df(spark, bodies))  # redelivered copies
    rows = activity.first_launches(df).orderBy("mid", "log_date").collect()
    assert [(r.mid, r.uid, r.line_id) for r in rows] == [("a", "1", 2), ("b", "1", 5), ("b", "1", 6)]
    assert activity.dau_daily(df, "2000-01-01").first().dau == 0


def _claims(spark, spec):
    """Events (mid, uid, evid, itemid, ts, line_id) for one device at given seconds."""
    rows = [("m", uid, evid, str(i), T0 + int(sec * 1000), i) for i, (sec, uid, evid) in enumerate(spec)]
    return spark.createDataFrame(rows, "mid string, uid string, evid string, itemid string, ts long, line_id long")


def _feed(spark, entries):
    rows = []
    for seq, table, event, arrival_s, image in entries:
        rows.append((seq, dt.datetime(2026, 5, 1) + dt.timedelta(seconds=arrival_s), 0, "shop", table,
                     "ROWDATA", event, [[{"name": k, "value": v} for k, v in image.items()]], None))
    schema = ("seq long, arrival_ts timestamp, exec_ms long, database string, table_name string, "
              "entry_type string, event_type string, rows array<array<struct<name:string,value:string>>>, "
              "before_rows array<array<struct<name:string,value:string>>>")
    return changes.routed_rows(spark.createDataFrame(rows, schema))


def test_order_parsing_and_rejects(spark):
    rows = _feed(spark, [
        (1, "order_info", "INSERT", 0, {"id": "1", "consignee_tel": "12", "total_amount": " 12.50",
                                        "create_time": "2026-05-01 07:08:09"}),
        (2, "order_info", "INSERT", 0, {"id": "2", "total_amount": "", "create_time": "2026/05/01 07:08:09"}),
        (3, "order_info", "INSERT", 0, {"id": " ", "create_time": "2026-05-01 07:08:09"}),
        (4, "order_info", "UPDATE", 0, {"id": "1"}),
    ])
    o = changes.order_records(rows).collect()
    assert len(o) == 1 and o[0].consignee_tel == "12*******" and o[0].total_amount == 12.5
    assert o[0].create_hour == "07"
    rej = {(r.seq, r.reason) for r in changes.change_rejects(rows).collect()}
    assert rej == {(2, "bad_time"), (3, "missing_key")}


def test_match_within_is_inclusive(spark):
    order = {"id": "9", "user_id": "u", "create_time": "2026-05-01 00:00:00"}
    rows = _feed(spark, [
        (1, "order_info", "INSERT", 1000, order),
        (2, "order_detail", "INSERT", 700, {"id": "a", "order_id": "9"}),
        (3, "order_detail", "INSERT", 1300, {"id": "b", "order_id": "9"}),
        (4, "order_detail", "INSERT", 1301, {"id": "c", "order_id": "9"}),
        (5, "order_detail", "INSERT", 5, {"id": "d", "order_id": "404"}),
    ])
    pairs = sales.match_within(sales.orders_once(rows), sales.lines_once(rows))
    assert sorted(r.order_detail_id for r in pairs.collect()) == ["a", "b"]
    lost = {(r.order_detail_id, r.reason) for r in sales.unmatched(sales.orders_once(rows), sales.lines_once(rows)).collect()}
    assert lost == {("c", "too_far"), ("d", "no_order")}


def _details(spark, rows):
    return spark.createDataFrame(
        [(f"s{i:02d}", dt.date(2026, 5, 1), name, age, g, 1.0) for i, (name, age, g) in enumerate(rows)],
        "sale_id string, dt date, sku_name string, user_age int, user_gender string, sku_price double")


def test_token_search(spark):
    d = _details(spark, [("小米Play 手机", 10, "F"), ("Cold brew", 20, "M"), ("old lamp", 30, None)])
    def hits(kw):
        return sorted(r.sale_id for r in search.search_sales(d, "2026-05-01", kw).collect())
    assert hits("小米手机") == ["s00"] and hits("PLAY") == ["s00"] and hits("小米电视") == []
    assert hits("old") == ["s02"] and hits("") == [] and hits(None) == [] and hits("!!") == []


def test_shares_and_paging(spark):
    d = _details(spark, [("lamp", 19, "F"), ("lamp", 20, "M"), ("lamp", 30, None)])
    ages = {r.band: r.pct for r in search.age_shares(d, "2026-05-01", "lamp").collect()}
    assert ages == {"under_20": 33.3, "20_to_29": 33.3, "30_plus": 33.4}
    d6 = _details(spark, [("lamp", 1, g) for g in ["F", "M", "f", "", None, "M"]])
    genders = {r.gender: r.pct for r in search.gender_shares(d6, "2026-05-01", "lamp").collect()}
    assert genders == {"female": 16.6, "male": 83.4}
    none = {r.gender: r.pct for r in search.gender_shares(d6, "2026-05-01", "sofa").collect()}
    assert none == {"female": None, "male": None}
    d12 = _details(spark, [("lamp", 1, "M")] * 12)
    assert search.paginate_hits(d12, "2026-05-01", "lamp", 3, 5).count() == 2
    assert search.paginate_hits(d12, "2026-05-01", "lamp", 4, 5).count() == 0
    with pytest.raises(ValueError):
        search.paginate_hits(d12, "2026-05-01", "lamp", 0, 5)
