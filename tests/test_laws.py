"""Laws between jobs: partitions of the input, sums and bounds."""

from pyspark.sql import functions as F

from folders import data_dir
from shoplens.operators import activity, logs
from shoplens.plans import activity as activity_jobs
from shoplens.plans import dashboard, search
from shoplens.plans.common import EXAMPLE_DAY
from shoplens.sources import tables


def test_hours_add_up_and_estimates_are_close(spark):
    folder = data_dir("sf0.01")
    daily = {r.log_date: r.dau for r in activity_jobs.dau_daily(spark, folder).collect()}
    hourly = activity_jobs.dau_hourly(spark, folder).groupBy("log_date").agg(F.sum("dau").alias("s"))
    assert {r.log_date: r.s for r in hourly.collect()} == daily
    for r in activity_jobs.dau_approx_daily(spark, folder).collect():
        exact = daily[r.log_date]
        assert abs(r.dau_est - exact) <= max(0.05 * exact, 1 if exact < 20 else 0)
    new = activity_jobs.new_devices_daily(spark, folder).agg(F.sum("new_mid")).first()[0]
    lines = tables.log_lines(spark, folder)
    assert new == logs.launch_records(lines).select("mid").distinct().count()


def test_dashboard_consistency(spark):
    folder = data_dir("sf0.01")
    cards = {r.id: r.value for r in dashboard.kpi_cards(spark, folder).collect()}
    curve = dashboard.hourly_comparison(spark, folder).agg(F.sum("today")).first()[0]
    assert curve == cards["dau"]
    answers = search.search_request_answers(spark, folder)
    ok = answers.where("status = 'ok' AND total > 0")
    tenths = "round(pct_under_20 * 10) + round(pct_20_to_29 * 10) + round(pct_30_plus * 10)"
    assert ok.where(f"{tenths} <> 1000 OR round(pct_female * 10) + round(pct_male * 10) <> 1000").count() == 0
    assert ok.count() > 0
