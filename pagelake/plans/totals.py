"""Headline totals of every crawl in one row.

All four crawls (category menus, catalogues, job boards, quote sites) share
one pass over the page bodies and one pointer-doubling run over the union
of their start URLs; each total is then a count over that shared result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.plans.books import PRICE_ALERT_THRESHOLD, _catalogue_rows
from pagelake.plans.categories import category_books, category_roots, menu_categories
from pagelake.plans.common import crawl, page_facts, starts_of_kind
from pagelake.plans.jobs import postings
from pagelake.plans.quotes import _crawl as quote_crawl
from pagelake.session import materialize


def crawl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = page_facts(spark, data_dir, ["next_href", "categories", "cards", "jobs", "quotes", "author"])
    roots = category_roots(spark, data_dir)
    cats = materialize(menu_categories(facts, roots), "menu")
    seeds = (
        cats.filter(F.col("url").isNotNull()).select(F.col("url").alias("start_url"))
        .unionByName(starts_of_kind(spark, data_dir, "catalogue").select("start_url"))
        .unionByName(starts_of_kind(spark, data_dir, "job_board").select("start_url"))
        .unionByName(starts_of_kind(spark, data_dir, "quote_site").select("start_url"))
    )
    chains = materialize(crawl(facts, seeds), "all-chains")
    catalogue = materialize(_catalogue_rows(facts, starts_of_kind(spark, data_dir, "catalogue"), chains), "catalogue")
    quotes, _ = quote_crawl(spark, data_dir, facts, chains)
    parts = {
        "n_categories": cats,
        "n_category_books": category_books(facts, roots, chains),
        "n_catalogue_books": catalogue,
        "n_out_of_stock": catalogue.filter(F.col("stock") == 0),
        "n_alerts": catalogue.filter(F.col("price") > F.lit(PRICE_ALERT_THRESHOLD)),
        "n_python_jobs": postings(spark, data_dir, facts, chains),
        "n_quotes": quotes,
    }
    # One (name, n) row per total, then a single global aggregate turns the
    # rows into columns: no join between the parts.
    counted = None
    for name, rows in parts.items():
        one = rows.agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in parts])
