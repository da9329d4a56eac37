"""Column functions for cleaning extracted fields and resolving links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from pagelake.functions import text as T
from pagelake.functions.urls import drop_fragment, resolve_url


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_text_removes_unicode_space_only_at_the_ends(spark):
    got = one_column(spark, ["  a  b \n", "\xa0x　", "", None, "\t\n"], T.strip_text)
    assert got == ["a  b", "x", "", None, ""]


def test_parse_price(spark):
    values = ["£12.50", "Â£12.50", " £3 ", "free", "nan", "", None, "1e400", "£-2.5", "12,50", "Infinity"]
    got = one_column(spark, values, T.parse_price)
    assert got == [12.5, 12.5, 3.0, None, None, None, None, None, -2.5, None, None]


def test_parse_rating(spark):
    values = ["star-rating Three", "star-rating three", "star-rating", " star-rating Five", "star-rating Zero",
              "star-rating  One extra", None, ""]
    got = one_column(spark, values, T.parse_rating)
    assert got == [3, 0, None, 5, 0, 1, None, None]


def test_stock_numbers(spark):
    values = ["In stock (22 available)", "2 of 15 left", "Out of stock", None]
    assert one_column(spark, values, T.stock_first_number) == [22, 2, 0, None]
    assert one_column(spark, values, T.stock_all_digits) == [22, 215, 0, None]


def test_standardize_date(spark):
    values = ["2026-03-04", "Posted on 2026-03-04 at noon", "2026-13-45", "yesterday", "March 3", "", None]
    got = one_column(spark, values, T.standardize_date)
    assert got == ["2026-03-04", "2026-03-04", "2026-13-45", None, None, None, None]


def test_classify_contract(spark):
    values = ["A FULL-TIME role", "part-time, or contract", "Contract work", "", None, "full time"]
    got = one_column(spark, values, T.classify_contract)
    assert got == ["Full-Time", "Part-Time", "Contract", "Unknown", "Unknown", "Unknown"]


def test_validate_url(spark):
    values = ["https://jobs.x.example/apply/1", "https://jobs.x.example/a b", "mailto:hr@x.example",
              "/apply/1", "http://", "", None]
    got = one_column(spark, values, T.validate_url)
    assert got == ["https://jobs.x.example/apply/1", "https://jobs.x.example/a b", None, None, None, None, None]


def test_regex_search_is_case_insensitive_and_unicode_aware(spark):
    values = ["Hofheim", "WÜRZBERG", "Paris", "ÉVRY", None]
    assert one_column(spark, values, lambda c: T.regex_search(c, "berg|hof")) == [True, True, False, False, False]
    assert one_column(spark, values, lambda c: T.regex_search(c, "évry"))[3] is True


BASE = "http://a/b/c/d;p?q"
# Reference resolution examples of RFC 3986 section 5.4, normal and abnormal.
RFC_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/",
    "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x", "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g",
}


@pytest.mark.parametrize("ref", sorted(RFC_EXAMPLES))
def test_resolve_url_rfc_examples(spark, ref):
    got = one_column(spark, [ref], lambda c: resolve_url(F.lit(BASE), c))[0]
    assert got == RFC_EXAMPLES[ref]
    assert bf.resolve(BASE, ref) == RFC_EXAMPLES[ref]


def test_resolve_url_on_crawl_links(spark):
    page = "https://books.x.example/catalogue/page-2.html"
    refs = ["page-3.html", "../index.html", "/catalogue/page-3.html", "https://other.example/p",
            "mailto:a@b.example", "a b.html", "?q=1", "#top", None]
    got = one_column(spark, refs, lambda c: resolve_url(F.lit(page), c))
    assert got == [bf.resolve(page, r) for r in refs]
    assert got[-1] is None


def test_drop_fragment(spark):
    assert one_column(spark, ["http://a/b#c#d", "http://a/b", None], drop_fragment) == ["http://a/b", "http://a/b", None]


def test_resolve_url_splits_each_url_once_per_part(spark):
    urls = spark.range(1).selectExpr("string(id) base", "string(id) ref").select(resolve_url("base", "ref").alias("url"))
    # Nine parts of the two URLs, and the folder of the base's path.
    assert urls._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") <= 10
