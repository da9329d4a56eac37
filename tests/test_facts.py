"""The lasting facts of a page store: kept over runs, and read by page queries with unchanged results."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import bruteforce as bf
from conftest import data_dir
from helpers import norm, rows_of
from pagelake.functions import dom
from pagelake.plans import books, pages, totals
from pagelake.sources.facts import refresh_facts, use_facts

SUMMARY = [
    "fetch_id", "url", "status", "fetched_at", "ok", "next_url", "n_links", "n_categories", "n_books", "n_jobs", "n_quotes",
    "book_details", "author_details",
]


def plain_summary(folder):
    p = pd.read_parquet(f"{folder}/crawl_pages.parquet").drop_duplicates("fetch_id")
    out = []
    for r in p.itertuples(index=False):
        ok = r.status == 200 and r.html is not None
        row = [r.fetch_id, r.url, None if pd.isna(r.status) else int(r.status), r.fetched_at, ok]
        if ok:
            d = dom.parse_html(r.html)
            li = d.find(0, "li.next")
            a = None if li is None else d.find(li, "a")
            row.append(None if a is None else bf.resolve(r.url, d.attrs[a].get("href")))
            row.append(sum("href" in d.attrs[a] for a in d.descendants(0, "a")))
            row += [len(d.find_all(0, s)) for s in ("ul.nav-list ul li a", "article.product_pod", "div.card-content", "div.quote")]
            row.append(d.find(0, "ul.breadcrumb") is not None)
            row.append(any(d.find(0, s) is not None for s in ("div.author-description", "span.author-born-date")))
        else:
            row += [None, 0, 0, 0, 0, 0, False, False]
        out.append(tuple(norm(v) for v in row))
    return sorted(out, key=repr)


def files_of(folder):
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_facts_grow_to_the_same_table(spark, tmp_path, scale):
    whole = data_dir(scale)
    rows = spark.read.parquet(f"{whole}/crawl_pages.parquet")
    # Later fetches first, so that ids seen and unseen interleave.
    part, facts = str(tmp_path / "part"), str(tmp_path / "facts")
    rows.filter("fetch_id % 3 != 0").write.parquet(f"{part}/crawl_pages.parquet")
    pages.page_facts_refresh(spark, part, facts)
    first = files_of(facts)
    out = pages.page_facts_refresh(spark, whole, facts)
    assert rows_of(out, SUMMARY) == plain_summary(whole)
    then = files_of(facts)
    assert first < then
    assert rows_of(pages.page_facts_refresh(spark, whole, facts), SUMMARY) == plain_summary(whole)
    assert files_of(facts) == then


@pytest.mark.parametrize("query", [
    pages.extract_page_links, pages.unreachable_pages, books.book_detail_enrichment, books.extract_book_prices, books.extract_book_details,
    books.listing_details_export, books.price_change_events, books.stock_change_events, totals.crawl_totals,
])
def test_queries_read_facts_with_unchanged_results(spark, tmp_path_factory, query):
    folder = data_dir("odd")
    parsed = rows_of(query(spark, folder))
    facts = str(tmp_path_factory.getbasetemp() / "facts-odd")
    use_facts(spark, folder, facts)
    try:
        assert rows_of(query(spark, folder)) == parsed
    finally:
        use_facts(spark, folder, None)
    assert files_of(facts)


def test_empty_store(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/crawl_pages.parquet").limit(0).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    assert refresh_facts(spark, str(tmp_path), str(tmp_path / "facts")).count() == 0
