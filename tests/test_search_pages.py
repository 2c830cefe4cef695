"""Search answers against scoring and sorting every sale in Python. All rows are made up."""

import datetime as dt
import math
import random
import re

from shoplens.operators import search

DAYS = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
# "red lamp" and "lamp red" have equal scores, so their sales take turns.
NAMES = ["red lamp", "lamp red", "lamp lamp", "red lamp old wood", "红 灯 lamp", "sofa", "!!", None]


def brute_force(sales, day, keyword, page, size):
    words = lambda s: re.findall(r"[一-鿿]|[a-z0-9]+", (s or "").lower())
    docs = [(r, words(r[2])) for r in sales]
    mean = sum(len(w) for _, w in docs) / len(docs)
    asked = set(words(keyword))
    holding = {t: sum(t in w for _, w in docs) for t in asked}
    idf = {t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t, n in holding.items()}
    hits = []
    for r, w in docs:
        if asked and r[1] == day and asked <= set(w):
            norm = 1.2 * (1 - 0.75 + 0.75 * len(w) / mean)
            hits.append((-round(sum(idf[t] * w.count(t) * 2.2 / (w.count(t) + norm) for t in asked), 6), r[0]))
    return len(hits), [sale_id for _, sale_id in sorted(hits)][(page - 1) * size:page * size]


def test_pages_equal_a_full_sort(spark):
    rng = random.Random(5)
    sales = [(f"s{i:04d}", rng.choice(DAYS), rng.choice(NAMES[:2] * 8 + NAMES), rng.randrange(60), "F", 1.0)
             for i in range(1200)]
    details = spark.createDataFrame(
        sales, "sale_id string, dt date, sku_name string, user_age int, user_gender string, sku_price double")
    asked = [(day, keyword, page, size) for day in DAYS + [dt.date(2026, 6, 1)]
             for keyword in ["lamp", "Red LAMP", "lamp red", "灯", "wood lamp", "lamp chair", "sofa", "!", ""]
             for page, size in [(1, 10), (1, 10), (2, 7), (40, 9), (1, 5000), (10 ** 6, 10 ** 6)]]
    requests = spark.createDataFrame([(i, *r) for i, r in enumerate(asked)],
                                     "request_id long, dt date, keyword string, page_no int, page_size int")
    got = {r.request_id: (r.total, [x.sale_id for x in r.page])
           for r in search.answer(details, requests).collect()}
    assert got == {i: brute_force(sales, *r) for i, r in enumerate(asked)}


def test_no_sales(spark):
    details = spark.createDataFrame(
        [], "sale_id string, dt date, sku_name string, user_age int, user_gender string, sku_price double")
    report = search.sale_report(details, "2026-05-01", "lamp", 1, 10).collect()
    assert [(r.total, r.pct_female, r.page) for r in report] == [(0, None, [])]
    assert search.rank_hits(details, "2026-05-01", "lamp").count() == 0
