"""Crawl and extraction queries compared with plain-Python versions of them.

The plain versions walk every chain page by page and keep results in
dicts, so agreement checks the Spark plans: pointer-doubling chains, the
latest-fetch choice, explodes, joins, keep-first dedups and aggregates.
"""

from __future__ import annotations

import pytest

import bruteforce as bf
from conftest import data_dir
from helpers import norm, rows_of
from pagelake.plans import books, categories, jobs, pages

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def store(request):
    return request.param, bf.Store(data_dir(request.param))


def same(df, expected, columns=None):
    got = rows_of(df, columns)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert got == want


def test_follow_pagination(spark, store):
    scale, s = store
    same(pages.follow_pagination(spark, data_dir(scale)), bf.follow_pagination(s))


def test_pagination_chain_health(spark, store):
    scale, s = store
    same(pages.pagination_chain_health(spark, data_dir(scale)), bf.pagination_chain_health(s))


def test_extract_next_links(spark, store):
    scale, s = store
    same(pages.extract_next_links(spark, data_dir(scale)), [(u, s.next_url(u)) for u in s.ok_urls()])


def test_unreachable_pages(spark, store):
    scale, s = store
    same(pages.unreachable_pages(spark, data_dir(scale)), bf.unreachable_pages(s))


def test_catalogue_market_crawl(spark, store):
    scale, s = store
    cols = ["start_id", "page_no", "pos", "page_url", "title", "price", "rating", "stock", "category", "detail_url"]
    same(books.catalogue_market_crawl(spark, data_dir(scale)), [tuple(b[c] for c in cols) for b in bf.catalogue_books(s)], cols)


def test_avg_price_by_rating(spark, store):
    scale, s = store
    same(books.avg_price_by_rating(spark, data_dir(scale)), bf.avg_price_by_rating(s))


def test_book_detail_enrichment(spark, store):
    scale, s = store
    same(books.book_detail_enrichment(spark, data_dir(scale)), bf.book_detail_enrichment(s))


def test_books_by_category(spark, store):
    scale, s = store
    same(categories.books_by_category(spark, data_dir(scale)), bf.books_by_category(s))


def test_category_ranking_crawl(spark, store):
    scale, s = store
    same(categories.category_ranking_crawl(spark, data_dir(scale)), bf.category_ranking(s))


def test_extract_categories(spark, store):
    scale, s = store
    same(categories.extract_categories(spark, data_dir(scale)), bf.extract_categories(s))


def test_listing_positional_pairs(spark, store):
    scale, s = store
    same(books.listing_positional_pairs(spark, data_dir(scale)), bf.listing_positional_pairs(s))


def test_job_postings_clean(spark, store):
    scale, s = store
    same(jobs.job_postings_clean(spark, data_dir(scale)), bf.job_postings_clean(s))


def test_price_change_events(spark, store):
    scale, _ = store
    same(books.price_change_events(spark, data_dir(scale)), bf.price_change_events(data_dir(scale)))


def test_extract_next_links_against_a_fixed_base(spark, store):
    scale, s = store
    base = "https://root.example/catalogue/"
    want = []
    for u in s.ok_urls():
        d = s.doc(u)
        li = d.find(0, "li.next")
        a = d.find(li, "a") if li is not None else None
        want.append((u, bf.resolve(base, s.attr(d, a, "href"))))
    same(pages.extract_next_links(spark, data_dir(scale), base=base), want)
