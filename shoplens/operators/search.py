"""Keyword search of the sale-detail table, BM25 ranking, paging and facet shares.

Tokens (see :mod:`shoplens.functions.text`): lower-cased text split into single
Han characters and runs of ``[a-z0-9]``. A line is a hit when its ``sku_name``
holds every distinct token of the keyword; a keyword with no tokens finds
nothing. This is token matching, not substring matching.

Sales of one product name share its tokens, and so their score. Searches therefore run
over the names sold on each day, which are few, and touch single sales last:

1. sales are counted by day and name, with the counts that totals and shares need;
2. a search meets the names that hold its rarest token, and its other tokens are checked
   in the row, so the rows joined stay near the number of names found;
3. sales with equal scores form a band, and the bands' sizes tell which places each one
   takes, so a page reads and orders only the sales of the bands that it cuts.

Many requests are answered in one plan, equal ones once; a single search is a table of
one request.

Scores use k1 = 1.2, b = 0.75 and idf = ln(1 + (N - n + 0.5) / (n + 0.5)),
rounded to six places; ranks order by score descending, then sale_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import text
from shoplens.sources.tables import staged

K1 = 1.2
B = 0.75
AGE_TERMS = 100
GENDER_TERMS = 2
FEMALE = "F"

# Parts into which the sales of one score are split to find its first ones.
SLICES = 64

SHARE_COUNTS = ["total", "n_under_20", "n_20_to_29", "n_female"]
PAGE_KEY = ["dt", "query", "page_no", "page_size"]
HIT_COLUMNS = ["sale_id", "dt", "sku_name", "user_age", "user_gender", "sku_price"]


def _doc_tokens() -> Column:
    return F.coalesce(text.tokens(F.col("sku_name")), F.array().cast("array<string>"))


def one_request(spark: SparkSession, date: str | None, keyword: str | None,
                page: int = 1, size: int = 1) -> DataFrame:
    """A single search as a one-row request table."""
    return spark.createDataFrame([(0, date, keyword, page, size)],
                                 "request_id long, dt string, keyword string, page_no int, page_size int") \
        .withColumn("dt", F.to_date("dt"))


def with_query(requests: DataFrame) -> DataFrame:
    """Requests with ``query``: the keyword's distinct tokens, sorted and separated by spaces."""
    return requests.withColumn("query", F.array_join(F.array_sort(text.distinct_tokens(F.col("keyword"))), " "))


def product_scores(details: DataFrame, requests: DataFrame, k1: float = K1, b: float = B) -> DataFrame:
    """Every search (dt, query) with the product names that it finds, their score and share counts."""
    products = details.groupBy("dt", "sku_name").agg(*share_counts()).withColumn("toks", _doc_tokens())
    corpus = products.agg(F.sum("total").alias("n_docs"),
                          (F.sum(F.col("total") * F.size("toks")) / F.sum("total")).alias("avgdl"))
    postings = products.withColumn("token", F.explode(F.array_distinct("toks")))

    searches = requests.select("dt", "query").where("query <> ''").distinct()
    asked = searches.select("query").distinct().withColumn("token", F.explode(F.split("query", " ")))
    frequencies = (postings.join(asked.select("token").distinct(), "token", "left_semi")
                   .groupBy("token").agg(F.sum("total").alias("n_t")))
    # Rarest token first. A query with a token that no sale has finds nothing.
    terms = (asked.join(frequencies, "token").groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct("n_t", "token"))).alias("terms"))
             .where(F.size("terms") == F.size(F.split("query", " "))))
    found = (searches.join(terms, "query").withColumn("token", F.col("terms")[0]["token"])
             .join(postings, ["dt", "token"])
             .where(F.forall("terms", lambda t: F.array_contains("toks", t["token"])))
             .crossJoin(F.broadcast(corpus)))

    norm = F.lit(k1) * (1 - b + b * F.size("toks") / F.col("avgdl"))

    def weight(term: Column) -> Column:
        idf = F.log(1 + (F.col("n_docs") - term["n_t"] + 0.5) / (term["n_t"] + 0.5))
        tf = F.size(F.filter("toks", lambda x: x == term["token"]))
        return idf * tf * (k1 + 1) / (tf + norm)

    score = F.aggregate("terms", F.lit(0.0), lambda total, term: total + weight(term))
    return found.select("dt", "query", "sku_name", F.round(score, 6).alias("score"), *SHARE_COUNTS)


def score_bands(scores: DataFrame) -> DataFrame:
    """Each search's distinct scores with ``n`` sales and the number of sales ranked ``before`` them."""
    better = Window.partitionBy("dt", "query").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    return (scores.groupBy("dt", "query", "score").agg(F.sum("total").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(better), F.lit(0))))


def _sales_in(bands: DataFrame, scores: DataFrame, details: DataFrame) -> DataFrame:
    return (bands.join(scores.select("dt", "query", "score", "sku_name"), ["dt", "query", "score"])
            .join(details.select(*HIT_COLUMNS), ["dt", "sku_name"]))


def _with_rank(hits: DataFrame) -> DataFrame:
    in_band = Window.partitionBy("dt", "query", "score").orderBy("sale_id")
    return hits.withColumn("rank", F.col("before") + F.row_number().over(in_band))


def page_hits(details: DataFrame, scores: DataFrame, requests: DataFrame) -> DataFrame:
    """The ranked sales on each distinct page (dt, query, page_no, page_size) that is asked for."""
    last = F.col("page_no").cast("bigint") * F.col("page_size")
    pages = (requests.select(*PAGE_KEY).distinct()
             .withColumn("last", last).withColumn("skipped", last - F.col("page_size")))
    cut = (score_bands(scores).join(pages, ["dt", "query"])
           .where("last > before AND skipped < before + n")
           .groupBy("dt", "query", "score", "before").agg((F.max("last") - F.col("before")).alias("wanted")))
    # The first sales of a band are among the first of its slices, so no task orders a whole band.
    in_slice = Window.partitionBy("dt", "query", "score", F.pmod(F.xxhash64("sale_id"), F.lit(SLICES))) \
        .orderBy("sale_id")
    front = (_sales_in(cut, scores, details).withColumn("place", F.row_number().over(in_slice))
             .where("place <= wanted"))
    return (_with_rank(front).join(pages, ["dt", "query"])
            .where("rank > skipped AND rank <= last"))


def search_sales(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Lines of day ``date`` whose name holds every token of ``keyword``.

    A filter on the day and the name alone: neither scores nor postings are needed.
    """
    asked = text.distinct_tokens(F.lit(keyword).cast("string"))
    in_name = F.forall(asked, lambda t: F.array_contains(_doc_tokens(), t))
    return (details.where(F.col("dt") == F.to_date(F.lit(date).cast("string")))
            .where((F.size(asked) > 0) & in_name).select(*HIT_COLUMNS))


def rank_hits(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Score and rank of every hit."""
    scores = product_scores(details, with_query(one_request(details.sparkSession, date, keyword)))
    return _with_rank(_sales_in(score_bands(scores), scores, details)).select("sale_id", "score", "rank")


def check_page(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError(f"page and size start at 1 (got page={page}, size={size})")


def paginate_hits(details: DataFrame, date: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """Hits ranked ``(page - 1) * size + 1`` to ``page * size``."""
    check_page(page, size)
    request = with_query(one_request(details.sparkSession, date, keyword, page, size))
    return page_hits(details, product_scores(details, request), request).select(
        "sale_id", "rank", "score", "sku_name", "sku_price", "user_age", "user_gender")


def hit_count(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    return search_sales(details, date, keyword).agg(F.count(F.lit(1)).alias("total"))


def _top_terms(hits: DataFrame, col: str, out: str, size: int) -> DataFrame:
    counts = hits.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.desc("hits"), F.asc(col)).limit(size).select(F.col(col).alias(out), "hits")


def age_terms(details: DataFrame, date: str, keyword: str | None, size: int = AGE_TERMS) -> DataFrame:
    """Hit counts of the ``size`` most frequent ages (ties: smaller age first)."""
    return _top_terms(search_sales(details, date, keyword), "user_age", "user_age", size)


def gender_terms(details: DataFrame, date: str, keyword: str | None, size: int = GENDER_TERMS) -> DataFrame:
    """Hit counts of the ``size`` most frequent gender values (exact text)."""
    return _top_terms(search_sales(details, date, keyword), "user_gender", "user_gender", size)


def share_counts() -> list[Column]:
    """Aggregates in integer tenths: totals, then truncated shares and remainders."""
    age = F.col("user_age")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(age < 20).alias("n_under_20"),
        F.count_if((age >= 20) & (age < 30)).alias("n_20_to_29"),
        F.count_if(F.col("user_gender") == FEMALE).alias("n_female"),
    ]


def share_columns(total: Column) -> list[Column]:
    """Percent shares from the count columns; NULL when there are no hits."""
    def tenths(n):
        return F.when(total > 0, F.floor(F.col(n) * 1000 / total))
    u, m, f = tenths("n_under_20"), tenths("n_20_to_29"), tenths("n_female")
    return [(u / 10).alias("pct_under_20"), (m / 10).alias("pct_20_to_29"),
            ((1000 - u - m) / 10).alias("pct_30_plus"),
            (f / 10).alias("pct_female"), ((1000 - f) / 10).alias("pct_male")]


def _shares(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    return (search_sales(details, date, keyword).agg(*share_counts())
            .select("total", *share_columns(F.col("total"))))


def age_shares(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Three rows: under_20, 20_to_29, 30_plus; they add up to 100.0."""
    s = _shares(details, date, keyword)
    return s.select(F.expr("stack(3, 'under_20', pct_under_20, '20_to_29', pct_20_to_29, "
                           "'30_plus', pct_30_plus) as (band, pct)"))


def gender_shares(details: DataFrame, date: str, keyword: str | None) -> DataFrame:
    """Two rows: female (truncated) and male (the remainder, unknowns included)."""
    s = _shares(details, date, keyword)
    return s.select(F.expr("stack(2, 'female', pct_female, 'male', pct_male) as (gender, pct)"))


PAGE_FIELDS = ["sale_id", "sku_name", "sku_price", "user_age", "user_gender", "score"]


def answer(details: DataFrame, requests: DataFrame, page_fields: list[str] = PAGE_FIELDS) -> DataFrame:
    """Totals, shares and the requested page for every request in one plan.

    ``requests`` has request_id, dt (date), keyword, page_no, page_size. The
    page is an array of structs in rank order (empty past the end).
    """
    requests = with_query(requests)
    scores = staged(product_scores(details, requests), "search-scores")
    counts = scores.groupBy("dt", "query").agg(*[F.sum(c).alias(c) for c in SHARE_COUNTS])
    pages = page_hits(details, scores, requests).groupBy(*PAGE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("rank", *page_fields))).alias("_page"))
    full = requests.join(counts, ["dt", "query"], "left").join(pages, PAGE_KEY, "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    page = F.transform(F.coalesce("_page", F.array()), lambda x: F.struct(*[x[c].alias(c) for c in page_fields]))
    return full.select("request_id", total.alias("total"), *share_columns(total), page.alias("page"))


def sale_report(details: DataFrame, date: str, keyword: str | None, page: int, size: int) -> DataFrame:
    """One row: total, age and gender shares, and one page of ranked hits."""
    check_page(page, size)
    return answer(details, one_request(details.sparkSession, date, keyword, page, size)).drop("request_id")


def search_request_answers(details: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every logged dashboard search; malformed requests are 'rejected'."""
    from shoplens.functions import clock
    dt = clock.parse_date(F.col("dt"))
    ok = dt.isNotNull() & (F.col("page_no") >= 1) & (F.col("page_size") >= 1)
    req = requests.select("request_id", dt.alias("dt"), F.coalesce("keyword", F.lit("")).alias("keyword"),
                          "page_no", "page_size", F.coalesce(ok, F.lit(False)).alias("ok"))
    good = req.where("ok")
    ans = answer(details, good, ["sale_id"])
    ans = ans.select("request_id", "total", "pct_under_20", "pct_20_to_29", "pct_30_plus",
                     "pct_female", "pct_male",
                     F.transform("page", lambda x: x["sale_id"]).alias("sale_ids"))
    out = req.select("request_id", "ok").join(ans, "request_id", "left")
    status = F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("rejected"))
    return out.select("request_id", status.alias("status"), "total", "pct_under_20",
                      "pct_20_to_29", "pct_30_plus", "pct_female", "pct_male", "sale_ids")


def dictionary_matches(names: DataFrame, terms: DataFrame) -> DataFrame:
    """Names with ``found``: where dictionary terms occur in them, by start, longest first.

    Every part of a name that is as long as some term is looked up by a join, so the work for
    a name depends on the number of term lengths, not on the number of terms.
    """
    lengths = terms.agg(F.collect_set(F.length("term")).alias("lengths"))
    parts = (names.crossJoin(F.broadcast(lengths)).withColumn("size", F.explode("lengths"))
             .where(F.col("size") <= F.length("name"))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("size") + 1)))
             .withColumn("term", F.substring("name", F.col("start"), F.col("size"))))
    place = F.struct("start", (-F.col("size")).alias("neg_size"), "term")
    return (parts.join(terms, "term").groupBy("name")
            .agg(F.array_sort(F.collect_list(place)).alias("found")))


def tokenize_products(line_records: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (sku_id, sku_name) with a dictionary-aware token list.

    From left to right the longest dictionary term at a place is kept whole; the text between
    terms is split like a search keyword. Terms are trimmed and lower-cased, empty ones ignored.
    """
    products = line_records.select("sku_id", "sku_name").distinct().withColumn("name", F.lower("sku_name"))
    terms = terms.select(F.lower(F.trim("term")).alias("term")).where("term <> ''").distinct()
    matches = dictionary_matches(products.select("name").where("name is not null").distinct(), terms)

    no_tokens = F.array().cast("array<string>")

    def between(start: Column, end: Column) -> Column:
        return text.tokens(F.substring("name", start, end - start))

    def take(done: Column, place: Column) -> Column:
        start = place["start"]
        taken = F.struct((start - place["neg_size"]).alias("next"),
                         F.concat(done["tokens"], between(done["next"], start), F.array(place["term"])).alias("tokens"))
        return F.when(start >= done["next"], taken).otherwise(done)

    tokens = F.aggregate(
        F.coalesce("found", F.array()), F.struct(F.lit(1).alias("next"), no_tokens.alias("tokens")), take,
        lambda done: F.concat(done["tokens"], between(done["next"], F.length("name") + 1)))
    return (products.join(matches, "name", "left")
            .select("sku_id", "sku_name", F.coalesce(tokens, no_tokens).alias("tokens")))
