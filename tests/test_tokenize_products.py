"""Dictionary-aware tokens checked against a plain left-to-right scan written in Python."""

import regex

from folders import data_dir
from shoplens.operators import search
from shoplens.plans import search as search_jobs
from shoplens.sources import tables


def scan(name: str, terms: list[str]) -> list[str]:
    """At each position take the longest matching term, else split by the search rule."""
    text, out, i, run = name.lower(), [], 0, ""
    ordered = sorted(terms, key=len, reverse=True)
    while i < len(text):
        term = next((t for t in ordered if text.startswith(t, i)), None)
        if term is not None:
            if run:
                out.append(run)
                run = ""
            out.append(term)
            i += len(term)
            continue
        ch = text[i]
        if regex.match(r"\p{Han}", ch):
            if run:
                out.append(run)
                run = ""
            out.append(ch)
        elif "a" <= ch <= "z" or "0" <= ch <= "9":
            run += ch
        elif run:
            out.append(run)
            run = ""
        i += 1
    if run:
        out.append(run)
    return out


def test_tokens_match_scan(spark):
    folder = data_dir("sf0.01")
    got = search_jobs.tokenize_products(spark, folder).collect()
    terms = sorted({t.strip().lower() for (t,) in
                    tables.read_table(spark, folder, tables.DICT_TERMS).select("term").collect()} - {""})
    assert got
    for r in got:
        assert list(r.tokens) == scan(r.sku_name or "", terms), r.sku_name


def test_odd_terms_and_names(spark):
    # Made-up terms that overlap, hold spaces and pattern characters, or repeat.
    terms = ["Air", "air fryer", "fryer max", "a+b", "手机", "手机壳", " 手机 ", "", "  ", "x"]
    names = ["Air Fryer Max 手机壳手机", "chair a+b aab", "xx手x机", "air", "", "!?", None, "Fryer 手 max2"]
    lines = spark.createDataFrame([(str(i), n) for i, n in enumerate(names * 2)], "sku_id string, sku_name string")
    table = spark.createDataFrame([(t,) for t in terms] + [(None,)], "term string")
    kept = {t.strip().lower() for t in terms} - {""}
    for dictionary, known in [(table, kept), (table.where("false"), set())]:
        got = search.tokenize_products(lines, dictionary).collect()
        assert len(got) == len(names) * 2
        for r in got:
            assert list(r.tokens) == scan(r.sku_name or "", sorted(known)), r.sku_name
