"""Batch jobs of the sale search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import changes, search
from shoplens.plans.common import EXAMPLE_DAY, EXAMPLE_KEYWORD, feed_rows, sale_details
from shoplens.sources import tables


def _kept_details(spark: SparkSession, folder: str) -> DataFrame:
    """Sale details written once, for the searches that read them several times."""
    return tables.staged(sale_details(spark, folder).select(*search.HIT_COLUMNS), "sale-details")


def search_sales(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                 keyword: str | None = EXAMPLE_KEYWORD) -> DataFrame:
    return search.search_sales(sale_details(spark, folder), date, keyword)


def rank_hits(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
              keyword: str | None = EXAMPLE_KEYWORD) -> DataFrame:
    return search.rank_hits(_kept_details(spark, folder), date, keyword)


def paginate_hits(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                  keyword: str | None = EXAMPLE_KEYWORD, page: int = 1, size: int = 5) -> DataFrame:
    return search.paginate_hits(_kept_details(spark, folder), date, keyword, page, size)


def hit_count(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
              keyword: str | None = EXAMPLE_KEYWORD) -> DataFrame:
    return search.hit_count(sale_details(spark, folder), date, keyword)


def age_terms(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
              keyword: str | None = EXAMPLE_KEYWORD, size: int = search.AGE_TERMS) -> DataFrame:
    return search.age_terms(sale_details(spark, folder), date, keyword, size)


def gender_terms(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                 keyword: str | None = EXAMPLE_KEYWORD, size: int = search.GENDER_TERMS) -> DataFrame:
    return search.gender_terms(sale_details(spark, folder), date, keyword, size)


def age_shares(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
               keyword: str | None = EXAMPLE_KEYWORD) -> DataFrame:
    return search.age_shares(sale_details(spark, folder), date, keyword)


def gender_shares(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                  keyword: str | None = EXAMPLE_KEYWORD) -> DataFrame:
    return search.gender_shares(sale_details(spark, folder), date, keyword)


def sale_report(spark: SparkSession, folder: str, date: str = EXAMPLE_DAY,
                keyword: str | None = EXAMPLE_KEYWORD, page: int = 1, size: int = 10) -> DataFrame:
    return search.sale_report(_kept_details(spark, folder), date, keyword, page, size)


def search_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    requests = tables.read_table(spark, folder, tables.SEARCH_REQUESTS)
    return search.search_request_answers(_kept_details(spark, folder), requests)


def tokenize_products(spark: SparkSession, folder: str) -> DataFrame:
    terms = tables.read_table(spark, folder, tables.DICT_TERMS)
    return search.tokenize_products(changes.order_line_records(feed_rows(spark, folder)), terms)


# Reference SQL (DuckDB) stating what the jobs above return, for the example
# day and keyword.

def _search_cte(day: str, keyword: str) -> str:
    from shoplens.plans.sales import SALES_CTE
    kw = keyword.replace("'", "''")
    return SALES_CTE + f""",
docs AS (
  SELECT *, coalesce(regexp_extract_all(lower(sku_name), '(\\p{{Han}}|[a-z0-9]+)', 1), []) AS toks
  FROM sale_details),
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM docs),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('{kw}'), '(\\p{{Han}}|[a-z0-9]+)', 1)) AS token),
qlist AS (SELECT list(token) AS toks, count(*) AS n FROM q),
hits AS (
  SELECT d.* FROM docs d, qlist
  WHERE d.dt = DATE '{day}' AND qlist.n > 0 AND list_has_all(d.toks, qlist.toks)),
doc_freq AS (
  SELECT q.token, count(*) AS n_t FROM q JOIN docs d ON list_contains(d.toks, q.token) GROUP BY q.token),
scored AS (
  SELECT h.sale_id,
         round(sum(ln(1 + (s.n_docs - f.n_t + 0.5) / (f.n_t + 0.5))
                   * len(list_filter(h.toks, lambda x: x = f.token)) * 2.2
                   / (len(list_filter(h.toks, lambda x: x = f.token))
                      + 1.2 * (1 - 0.75 + 0.75 * len(h.toks) / s.avgdl))), 6) AS score
  FROM hits h, doc_freq f, stats s GROUP BY h.sale_id),
ranked AS (
  SELECT h.*, s.score, row_number() OVER (ORDER BY s.score DESC, h.sale_id) AS rank
  FROM hits h JOIN scored s USING (sale_id)),
shares AS (
  SELECT count(*) AS total,
         CASE WHEN count(*) > 0 THEN floor(count(*) FILTER (WHERE user_age < 20) * 1000 / count(*)) END AS u,
         CASE WHEN count(*) > 0 THEN floor(count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) * 1000
                                         / count(*)) END AS m,
         CASE WHEN count(*) > 0 THEN floor(count(*) FILTER (WHERE user_gender = 'F') * 1000 / count(*)) END AS f
  FROM hits)"""


SEARCH_CTE = _search_cte(EXAMPLE_DAY, EXAMPLE_KEYWORD)

SEARCH_SALES_SQL = "WITH " + SEARCH_CTE + """
SELECT sale_id, dt, sku_name, user_age, user_gender, sku_price FROM hits"""

RANK_HITS_SQL = "WITH " + SEARCH_CTE + "\nSELECT sale_id, score, rank FROM ranked"

PAGINATE_HITS_SQL = "WITH " + SEARCH_CTE + """
SELECT sale_id, rank, score, sku_name, sku_price, user_age, user_gender
FROM ranked WHERE rank BETWEEN 1 AND 5"""

HIT_COUNT_SQL = "WITH " + SEARCH_CTE + "\nSELECT count(*) AS total FROM hits"

AGE_TERMS_SQL = "WITH " + SEARCH_CTE + """
SELECT user_age, count(*) AS hits FROM hits WHERE user_age IS NOT NULL
GROUP BY user_age ORDER BY hits DESC, user_age LIMIT 100"""

GENDER_TERMS_SQL = "WITH " + SEARCH_CTE + """
SELECT user_gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL
GROUP BY user_gender ORDER BY hits DESC, user_gender LIMIT 2"""

AGE_SHARES_SQL = "WITH " + SEARCH_CTE + """
SELECT 'under_20' AS band, u / 10 AS pct FROM shares
UNION ALL SELECT '20_to_29', m / 10 FROM shares
UNION ALL SELECT '30_plus', (1000 - u - m) / 10 FROM shares"""

GENDER_SHARES_SQL = "WITH " + SEARCH_CTE + """
SELECT 'female' AS gender, f / 10 AS pct FROM shares
UNION ALL SELECT 'male', (1000 - f) / 10 FROM shares"""

SALE_REPORT_SQL = "WITH " + SEARCH_CTE + """
SELECT s.total, u / 10 AS pct_under_20, m / 10 AS pct_20_to_29, (1000 - u - m) / 10 AS pct_30_plus,
       f / 10 AS pct_female, (1000 - f) / 10 AS pct_male,
       coalesce((SELECT list(struct_pack(sale_id, sku_name, sku_price, user_age, user_gender, score)
                             ORDER BY rank)
                 FROM ranked WHERE rank BETWEEN 1 AND 10), []) AS page
FROM shares s"""


def _answers_sql() -> str:
    from shoplens.plans.sales import SALES_CTE
    return "WITH " + SALES_CTE + """,
docs AS (
  SELECT *, coalesce(regexp_extract_all(lower(sku_name), '(\\p{Han}|[a-z0-9]+)', 1), []) AS toks
  FROM sale_details),
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM docs),
req AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2}')
              THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS day,
         coalesce(keyword, '') AS keyword, page_no, page_size
  FROM search_requests),
req_ok AS (
  SELECT *, list_distinct(regexp_extract_all(lower(keyword), '(\\p{Han}|[a-z0-9]+)', 1)) AS qtoks
  FROM req WHERE day IS NOT NULL AND page_no >= 1 AND page_size >= 1),
q AS (SELECT DISTINCT unnest(qtoks) AS token FROM req_ok),
doc_freq AS (
  SELECT q.token, count(*) AS n_t FROM q JOIN docs d ON list_contains(d.toks, q.token) GROUP BY q.token),
hits AS (
  SELECT r.request_id, r.page_no, r.page_size, d.* FROM req_ok r JOIN docs d ON d.dt = r.day
  WHERE len(r.qtoks) > 0 AND list_has_all(d.toks, r.qtoks)),
scored AS (
  SELECT h.request_id, h.sale_id,
         round(sum(ln(1 + (s.n_docs - f.n_t + 0.5) / (f.n_t + 0.5))
                   * len(list_filter(h.toks, lambda x: x = f.token)) * 2.2
                   / (len(list_filter(h.toks, lambda x: x = f.token))
                      + 1.2 * (1 - 0.75 + 0.75 * len(h.toks) / s.avgdl))), 6) AS score
  FROM hits h JOIN req_ok r USING (request_id)
  JOIN doc_freq f ON list_contains(r.qtoks, f.token), stats s
  GROUP BY h.request_id, h.sale_id),
ranked AS (
  SELECT h.*, s.score,
         row_number() OVER (PARTITION BY h.request_id ORDER BY s.score DESC, h.sale_id) AS rank
  FROM hits h JOIN scored s USING (request_id, sale_id)),
per_req AS (
  SELECT request_id, count(*) AS total,
         floor(count(*) FILTER (WHERE user_age < 20) * 1000 / count(*)) AS u,
         floor(count(*) FILTER (WHERE user_age >= 20 AND user_age < 30) * 1000 / count(*)) AS m,
         floor(count(*) FILTER (WHERE user_gender = 'F') * 1000 / count(*)) AS f,
         list(sale_id ORDER BY rank) FILTER (
           WHERE rank BETWEEN (page_no - 1) * page_size + 1 AND page_no * page_size) AS ids
  FROM ranked GROUP BY request_id)
SELECT r.request_id,
       CASE WHEN o.request_id IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN o.request_id IS NOT NULL THEN coalesce(p.total, 0) END AS total,
       p.u / 10 AS pct_under_20, p.m / 10 AS pct_20_to_29, (1000 - p.u - p.m) / 10 AS pct_30_plus,
       p.f / 10 AS pct_female, (1000 - p.f) / 10 AS pct_male,
       CASE WHEN o.request_id IS NOT NULL THEN coalesce(p.ids, []) END AS sale_ids
FROM search_requests r LEFT JOIN req_ok o USING (request_id) LEFT JOIN per_req p USING (request_id)"""


SEARCH_REQUEST_ANSWERS_SQL = _answers_sql()
