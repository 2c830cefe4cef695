"""Late, repeated and moved rows in the streams, and repairs as readers see them.

All feed entries and log lines here are made up for the tests.
"""

import datetime as dt
import json

from folders import data_dir
from shoplens.functions import jsonbody
from shoplens.operators import changes, logs
from shoplens.operators import sales as sale_rules
from shoplens.plans import activity, alerts, dashboard, revenue, sales, streams
from shoplens.session import new_work_dir, use_utc
from shoplens.sources.replay import land, stream_of
from shoplens.streaming import jobs
from pyspark.sql import functions as F

LINES = "line_id long, arrival_ts timestamp, recv_ms long, collector string, body string"
FEED = ("seq long, arrival_ts timestamp, exec_ms long, database string, table_name string, "
        "entry_type string, event_type string, rows array<array<struct<name:string,value:string>>>, "
        "before_rows array<array<struct<name:string,value:string>>>")
NOON = dt.datetime(2026, 5, 10, 12)


def line(number, hours, mid="a", kind="startup"):
    at = NOON + dt.timedelta(hours=hours)
    ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (number, at, ms, "c", json.dumps({"type": kind, "mid": mid}))


def entry(seq, hours, table, **values):
    at = NOON + dt.timedelta(hours=hours)
    return (seq, at, 0, "shop", table, "ROWDATA", "INSERT", [list(values.items())], None)


def run(spark, schema, batches, start):
    """Feed the batches one by one, each from the checkpoint."""
    use_utc(spark)
    landing = new_work_dir(spark, "landing")
    for rows in batches:
        table = spark.createDataFrame(rows, schema)
        table.write.mode("append").parquet(landing)
        start(stream_of(spark, table, landing))


def test_router_keeps_lines_that_lag_and_drops_repeats(spark):
    job = jobs.LogRouter(new_work_dir(spark, "router"))
    run(spark, LINES, [[line(1, 0)], [line(2, 5)], [line(3, -9), line(1, 0), line(4, 5)]],
        lambda s: job.run(job.starts(s)))
    assert sorted(r.line_id for r in job.topics().read(
        spark, jobs.schema_of("line_id long, value string, ts long, log_date date, topic string")).collect()) == [1, 2, 3, 4]


def test_launches_count_however_far_they_lag(spark):
    job = jobs.DauJob(new_work_dir(spark, "dau"))
    run(spark, LINES, [[line(1, 0)], [line(2, 200)], [line(3, 201)], [line(4, -1), line(5, 1, "b")]],
        lambda s: job.run(job.starts(s)))
    found = sorted((str(r.log_date), r.mid, r.line_id) for r in job.table_rows(spark).collect())
    assert found == [("2026-05-10", "a", 4), ("2026-05-10", "b", 5), ("2026-05-18", "a", 2)]
    assert {(str(r.log_date), r.log_hour, r.dau) for r in job.hourly_rows(spark).collect()} == {
        ("2026-05-10", "11", 1), ("2026-05-10", "13", 1), ("2026-05-18", "20", 1)}


def test_order_inserted_again_on_another_day_counts_once(spark):
    job = jobs.OrderJob(new_work_dir(spark, "orders"))
    dated = lambda seq, hours, day, amount: entry(seq, hours, "order_info", id="7", total_amount=amount,
                                                  create_time=f"2026-05-{day} 10:00:00")
    run(spark, FEED, [[dated(1, 0, "10", "100")], [dated(2, 1, "11", "100")],
                      [dated(3, 2, "12", "5"), dated(4, 3, "13", "6")]], lambda s: job.run(job.starts(s)))
    assert [(str(r.create_date), r.gmv) for r in job.gmv_rows(spark).collect()] == [("2026-05-13", 6.0)]


def order(seq, hours, number="7"):
    return entry(seq, hours, "order_info", id=number, user_id="u", total_amount="1", create_time="2026-05-10 10:00:00")


def item(seq, hours, name, number="7"):
    return entry(seq, hours, "order_detail", id=name, order_id=number, order_price="1", sku_num="1")


# Batches of made-up inserts, each with the lines that are sold in the end.
SALES = [
    # A later insert of the order, within two days or after many, does not count.
    ([[order(1, 0)], [item(2, 0.05, "x")], [order(3, 40), item(4, 40, "y")]], ["x"]),
    ([[order(1, 0)], [item(2, 0.05, "x")], [order(3, 216), item(4, 216, "y")]], ["x"]),
    # An earlier insert that is read later takes the match back.
    ([[order(3, 40), item(4, 40, "y")], [order(1, 0)], []], []),
    ([[order(3, 40), item(4, 40, "y")], [order(1, 0)], [item(2, 0.05, "x")]], ["x"]),
    ([[order(3, 1), item(4, 1, "y")], [order(1, 0), item(2, 0, "x")], []], ["x"]),
    # A line that belonged to another order first.
    ([[order(1, 0), order(2, 0, "8"), item(4, 0.06, "x")], [item(3, 0.05, "x", "8")], []], ["x"]),
    ([[order(1, 0), item(4, 0.06, "x")], [item(3, 0.05, "x", "8")], []], []),
]


def own_ids(row, case):
    """The entry with ids that no other case has."""
    values = [(name, f"{value}.{case}" if name in ("id", "order_id") else value) for name, value in row[7][0]]
    return (row[0] + 10 * case, *row[1:7], [values], row[8])


def test_sales_count_the_first_insert_of_each_id(spark):
    root = new_work_dir(spark, "sales")
    users, job = jobs.UserHistoryJob(f"{root}/users"), jobs.SaleDetailJob(root)

    def start(s):
        users.run(users.starts(s))
        job.run(job.starts(s, users))

    batches = [[own_ids(row, i) for i, (case, _) in enumerate(SALES) for row in case[turn]] for turn in range(3)]
    run(spark, FEED, batches, start)
    found = sorted((r.sale_id, r.order_detail_id) for r in job.table_rows(spark).collect())
    feed = spark.createDataFrame([row for batch in batches for row in batch], FEED)
    batch = sale_rules.sale_details(changes.routed_rows(feed)).collect()
    assert found == sorted((r.sale_id, r.order_detail_id) for r in batch)
    assert sorted(f[1] for f in found) == sorted(f"{name}.{i}" for i, (_, names) in enumerate(SALES) for name in names)


def test_repair_reaches_readers_and_empties_days(spark):
    job = jobs.DauJob(new_work_dir(spark, "dau"))
    rows = [line(1, 0), line(2, 24, "b"), line(3, 48, "c")]
    run(spark, LINES, [rows], lambda s: job.run(job.starts(s)))
    log = spark.createDataFrame([line(9, -1, "new"), line(3, 48, "z")], LINES)
    for _ in range(2):
        streams.repair_dau(spark, job, log, ["2026-05-10", "2026-05-11"])
        found = job.table_rows(spark).collect()
        assert sorted((str(r.log_date), r.mid, r.type) for r in found) == [
            ("2026-05-10", "new", "startup"), ("2026-05-12", "c", "startup")]


def test_repair_writes_only_its_days_and_later_batches_stay_on_top(spark):
    job = jobs.DauJob(new_work_dir(spark, "dau"))
    run(spark, LINES, [[line(1, 0), line(2, 24, "b")]], lambda s: job.run(job.starts(s)))
    log = spark.createDataFrame([line(1, 0), line(9, 1, "new")], LINES)
    streams.repair_dau(spark, job, log, ["2026-05-10"])
    files = lambda: {f for f in spark.table(job.dau().view).inputFiles() if "2026-05-11" in f}
    untouched = files()
    streams.repair_dau(spark, job, log, ["2026-05-10"])
    assert untouched and files() == untouched
    job.dau().write(job.table_rows(spark).where("mid = 'b'").withColumn("mid", F.lit("later")), 70)
    assert sorted((str(r.log_date), r.mid) for r in job.table_rows(spark).collect()) == [
        ("2026-05-10", "a"), ("2026-05-10", "new"), ("2026-05-11", "b"), ("2026-05-11", "later")]


def test_one_day_of_a_served_table_is_read_from_its_own_partitions(spark, capsys):
    use_utc(spark)
    root = new_work_dir(spark, "served")
    for served in (streams.served_dau(jobs.DauJob(root)), streams.served_orders(jobs.OrderJob(root)),
                   streams.served_alerts(jobs.AlertJob(root)), streams.served_sales(jobs.SaleDetailJob(root))):
        days = [dt.date(2026, 5, 10), dt.date(2026, 5, 11), None]
        rows = spark.createDataFrame([{served.day: day, served.key: "k"} for day in days], served.schema)
        served.table.write(rows, 0)
        served.table.replace(served.rows(spark), 0)
        served.table.write(rows.where(F.col(served.day) == days[1]).withColumn(served.key, F.lit("later")), 1)
        one_day = served.rows(spark).where(F.col(served.day) == days[1])
        assert sorted(r[served.key] for r in one_day.collect()) == ["k", "later"]
        assert served.rows(spark).count() == 4
        one_day.explain()
        filters = [part for part in capsys.readouterr().out.split("PartitionFilters: ")[1:]]
        assert filters and all(f"{served.day}#" in f[:f.index("PushedFilters")] for f in filters)


def test_backfilled_sales_equal_the_batch_result(spark):
    folder, days = data_dir("sf0.001"), F.col("dt").between("2026-05-10", "2026-05-16")
    shown = streams.sale_detail_backfill(spark, folder)
    final = sales.sale_details(spark, folder).where(days).select(shown.columns)
    assert sorted(shown.collect(), key=str) == sorted(final.collect(), key=str) != []


def test_publishing_mends_served_rows_once(spark):
    job = jobs.DauJob(new_work_dir(spark, "dau"))
    lines = [line(1, 0), line(2, 24, "b"), line(3, 48, "c")]
    run(spark, LINES, [lines], lambda s: job.run(job.starts(s)))
    served = streams.served_dau(job)
    surplus = served.rows(spark).where("mid = 'c'").withColumn("mid", F.lit("surplus"))
    served.table.write(surplus, 50)
    log = spark.createDataFrame([line(9, -1), *lines[:2], line(5, 25, "late")], LINES)
    final = streams.final_rows("dau", log)
    assert streams.publish(spark, served, final)
    found = sorted((str(r.log_date), r.mid, r.line_id) for r in served.rows(spark).collect())
    assert found == [("2026-05-10", "a", 9), ("2026-05-11", "b", 2), ("2026-05-11", "late", 5)]
    assert not streams.publish(spark, served, final)


def test_published_tables_count_like_the_batch_jobs(spark):
    folder = data_dir("sf0.001")
    shown = streams.nightly_publish(spark, folder).collect()
    days = lambda name: {r.day: r.rows for r in shown if r.table_name == name}
    assert days("dau") == {r.log_date: r.dau for r in activity.dau_daily(spark, folder).collect()}
    assert days("orders") == {r.create_date: r.orders for r in revenue.gmv_daily(spark, folder).collect()}
    assert sum(days("sale_details").values()) == sales.sale_details(spark, folder).count() > 0
    assert sum(days("alerts").values()) == alerts.throttled_alerts(spark, folder).count()


def test_archive_alone_rebuilds_both_tables(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "archive")
    rebuilt = streams.rebuild_from_archive(spark, folder, path).collect()
    streams.archive_app_logs(spark, folder, [min(r.day for r in rebuilt)], path)
    assert sorted(rebuilt) == sorted(streams.rebuilt_keys(spark, path).collect())
    got = {name: sorted((r.row_key, r.ts) for r in rebuilt if r.table_name == name) for name in ("dau", "alerts")}
    assert got["dau"] == sorted((r.mid, r.ts) for r in activity.first_launches(spark, folder).collect())
    assert got["alerts"] == sorted((r.alert_id, r.ts) for r in alerts.throttled_alerts(spark, folder).collect())


def test_order_states_take_versions_in_any_order(spark):
    job = jobs.OrderStateJob(new_work_dir(spark, "states"))

    def change(seq, at, kind, status, order="7"):
        image = [[("id", order), ("order_status", status), ("total_amount", "5")]]
        rows, before = (None, image) if kind == "DELETE" else (image, None)
        return (seq, NOON, at, "shop", "order_info", "ROWDATA", kind, rows, before)

    run(spark, FEED, [[change(3, 3000, "UPDATE", "1002"), change(9, 1, "UPDATE", "1001", " ")],
                      [change(1, 1000, "INSERT", "1001"), change(2, 2000, "UPDATE", "1002")],
                      [change(4, 4000, "DELETE", "1005"), change(3, 3000, "UPDATE", "1002")]],
        lambda s: job.run(job.starts(s)))
    (state,) = job.merged_rows(spark).collect()
    assert (state.id, state.deleted, state.exec_ms, state.created_at, state.paid_at, state.cancelled_at) == (
        "7", True, 4000, 1000, 2000, None)
    assert [r.reason for r in job.rejects().read(
        spark, jobs.schema_of("seq long, row_pos int, reason string")).collect()] == [changes.MISSING_KEY]


def test_bodies_end_behind_their_object(spark):
    good = ['{"mid":"a"}', ' {"mid":"a"}\n', '{"mid":"b","mid":"a"}']
    bad = ['{"mid":"a"} xyz', '{"mid":"a"}],0]', '{"mid":"a"}],0],[[1', '{"mid":"a"}]', '{"mid":"a"}}', '{"mid":"a"}{"mid":"b"}', '{"mid":"a"},1',
           '﻿{"mid":"a"}', "[1]", "", None]
    use_utc(spark)
    df = logs.with_value(spark.createDataFrame([(b,) for b in good + bad], "body string"))
    v = F.col("_v")
    got = df.select(jsonbody.is_object_text(F.col("body"), v), jsonbody.text_field(v, "mid")).collect()
    assert [r[0] for r in got] == [True] * len(good) + [False] * len(bad)
    assert [r[1] for r in got[:len(good)]] == ["a"] * len(good)
    fields = logs.with_parsed_body(df.select("body")).select("is_object", F.col("_f.mid").cast("string")).collect()
    assert fields == got


def test_archive_rewrites_only_the_given_days(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([line(1, 0), line(2, 24)], LINES).write.parquet(f"{folder}/log_lines.parquet")
    path = f"{folder}/archive"
    first = streams.archive_app_logs(spark, folder, path=path).collect()
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "archive/log_date=2026-05-11").iterdir()}
    before = files()
    again = streams.archive_app_logs(spark, folder, ("2026-05-10",), path).collect()
    assert before == files() and sorted(first) == sorted(again) and len(first) == 2


def test_tab_is_no_key(spark):
    feed = spark.createDataFrame([entry(1, 0, "order_info", id="\t", create_time="2026-05-10 10:00:00")], FEED)
    assert changes.order_rows(changes.routed_rows(feed)).first().reject == changes.MISSING_KEY


def test_live_refresh_ends_with_the_final_cards_and_curves(spark):
    folder = data_dir("sf0.001")
    shown = streams.live_kpi_refresh(spark, folder, slices=2).where("refresh_no = 1").collect()
    cards = {r.id: r.value for r in shown if r.hour is None}
    assert cards == {r.id: r.value for r in dashboard.kpi_cards(spark, folder).collect()}
    curve = sorted((r.hour, r.value, r.previous) for r in shown if r.id == "dau" and r.hour)
    assert curve == sorted(map(tuple, dashboard.hourly_comparison(spark, folder).collect()))


def state_of(job):
    """The state figures of the job's first stateful query in its last run, by micro-batch."""
    return [p["stateOperators"][0] for p in job.queries[0].recentProgress if p["stateOperators"]]


def test_sale_batches_update_their_state_once(spark):
    root = new_work_dir(spark, "sales")
    users, job = jobs.UserHistoryJob(f"{root}/users"), jobs.SaleDetailJob(root)

    def start(s):
        users.run(users.starts(s))
        job.run(job.starts(s, users))

    run(spark, FEED, [[order(1, 0), item(2, 0.05, "x"), item(3, 0.05, "y")]], start)
    assert sum(figures["numRowsUpdated"] for figures in state_of(job)) == 3


def test_relay_remembers_only_entries_that_it_keeps(spark):
    job = jobs.ChangeRelay(new_work_dir(spark, "relay"))
    marker = (8, NOON, 0, None, None, "TRANSACTIONBEGIN", None, None, None)
    run(spark, FEED, [[order(1, 0), item(2, 0, "x"), entry(3, 0, "cart_info", id="1"), marker]],
        lambda s: job.run(job.starts(s)))
    assert state_of(job)[-1]["numRowsTotal"] == 2
    assert sorted(r.seq for r in job.relayed(spark).collect()) == [1, 2]


def test_repeated_order_rejects_are_kept_once(spark):
    job = jobs.OrderJob(new_work_dir(spark, "orders"))
    bad = entry(1, 0, "order_info", id="7", create_time="soon")
    run(spark, FEED, [[bad, order(2, 0)], [bad]], lambda s: job.run(job.starts(s)))
    found = job.rejects().read(spark, jobs.schema_of("seq long, row_pos int, topic string, reason string")).collect()
    assert [(r.seq, r.row_pos, r.reason) for r in found] == [(1, 0, changes.BAD_TIME)]


def test_landed_slices_are_spread_over_the_cores(spark):
    landing = new_work_dir(spark, "landing")
    rows = spark.createDataFrame([line(i, i) for i in range(200)], LINES).coalesce(1)
    land(rows, "arrival_ts", landing)
    landed = spark.read.parquet(landing)
    assert len(landed.inputFiles()) == spark.sparkContext.defaultParallelism and landed.count() == 200


def test_served_jobs_share_a_replay_with_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([line(1, 0), line(2, 1, "b"), line(3, 30)], LINES).write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.createDataFrame([], FEED).write.parquet(f"{tmp_path}/db_changes.parquet")
    served = streams.run_served_jobs(spark, str(tmp_path), slices=2)
    assert {name: table.rows(spark).count() for name, table in served.items()} == {
        "dau": 3, "orders": 0, "alerts": 0, "sale_details": 0}


def test_streams_without_windows_run_no_batch_without_input(spark):
    users = jobs.UserHistoryJob(new_work_dir(spark, "users"))
    run(spark, FEED, [[entry(1, 0, "user_info", id="1")], [entry(2, 300, "user_info", id="1")]],
        lambda s: users.run(users.starts(s)))
    assert [r[0] for r in users.versions(spark).select("seq").orderBy("seq").collect()] == [1, 2]
    assert users.queries[0].lastProgress["batchId"] == 1


def test_sale_inserts_are_read_and_mapped_once(spark, tmp_path):
    spark.createDataFrame([entry(1, 0, "order_info", id="1")], FEED).write.parquet(str(tmp_path / "feed"))
    inserts = sale_rules.first_inserts(changes.routed_rows(spark.read.parquet(str(tmp_path / "feed")), dedupe=False))
    plan = inserts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("map_from_entries") == 1


def test_rebuild_parses_each_archived_line_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "archive")
    rows = [line(1, 1), line(2, 0), line(3, 2, kind="event")]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "log_lines.parquet"))
    streams.archive_app_logs(spark, str(tmp_path), path=path)
    parse, parsed = logs.with_parsed_body, []
    monkeypatch.setattr(logs, "with_parsed_body", lambda *args: parsed.append(args) or parse(*args))
    assert [(r.table_name, r.row_key, r.ts) for r in streams.rebuilt_keys(spark, path).collect()] == [
        ("dau", "a", rows[1][2])]
    assert len(parsed) == 1
