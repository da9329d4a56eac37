"""Book-shop jobs: listing extraction, catalogue market statistics, detail enrichment.

Every public function here is a query: it takes ``(spark, data_dir)`` where
``data_dir`` holds the crawl store tables, and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.text import parse_price, parse_rating, stock_first_number, strip_text
from pagelake.functions.urls import resolve_url
from pagelake.operators import stats
from pagelake.operators.similarity import similar_texts
from pagelake.plans.common import (
    card_columns,
    chain_pages,
    detail_columns,
    page_facts,
    starts_of_kind,
    usable_fetches,
)
from pagelake.session import materialize, output_path
from pagelake.sinks.files import write_csv
from pagelake.sources.store import read_start_urls, url_host

PRICE_ALERT_THRESHOLD = 50.0
#: Logarithmic width of the steps in which times between two prices are summed up.
RATE_TIME_STEP = 2e-4


# -- extraction over every stored listing page ---------------------------------


def extract_book_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product card on every current listing page, with its parsed fields."""
    facts = page_facts(spark, data_dir, ["cards"])
    return facts.filter("ok").select(
        F.col("url").alias("page_url"), F.posexplode("cards").alias("pos", "c")
    ).select("page_url", F.col("pos").cast("int"), *card_columns(F.col("page_url"), F.col("c")))


def _listing_facts(spark, data_dir, kind):
    facts = page_facts(spark, data_dir, ["is_listing", kind], words=["product_pod"])
    return facts.filter(F.col("ok") & F.coalesce(F.col("is_listing"), F.lit(False)))


def extract_book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every h3 heading link on listing pages: stripped title and absolute URL."""
    f = _listing_facts(spark, data_dir, "headings")
    return f.select(F.col("url").alias("page_url"), F.posexplode("headings").alias("pos", "h")).select(
        "page_url",
        F.col("pos").cast("int"),
        strip_text(F.col("h.title")).alias("title"),
        resolve_url(F.col("page_url"), F.col("h.href")).alias("url"),
    )


def extract_book_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every displayed price on listing pages, as text and as a number."""
    f = _listing_facts(spark, data_dir, "prices")
    return f.select(F.col("url").alias("page_url"), F.posexplode("prices").alias("pos", "price_text")).select(
        "page_url", F.col("pos").cast("int"), "price_text", parse_price("price_text").alias("price")
    )


def extract_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every star rating on listing pages as 0..5 (null when the class has no word)."""
    f = _listing_facts(spark, data_dir, "ratings")
    return f.select(F.col("url").alias("page_url"), F.posexplode("ratings").alias("pos", "cls")).select(
        "page_url", F.col("pos").cast("int"), parse_rating("cls").alias("rating")
    )


def extract_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories, description, stock and image of every detail page (one with a breadcrumb)."""
    facts = page_facts(spark, data_dir, ["detail"], words=["breadcrumb"])
    d = facts.filter(F.col("ok") & F.col("detail.crumbs").isNotNull())
    return d.select("url", *detail_columns(F.col("url"), F.col("detail")))


# -- catalogue crawl ----------------------------------------------------------------

CATALOGUE_COLUMNS = [
    "start_id", "page_no", "pos", "page_url", "title", "price", "rating", "stock", "category", "detail_url",
]


def _catalogue_rows(facts: DataFrame, starts: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    pages = chain_pages(facts, starts, "cards", chains)
    return pages.select(
        "start_id", "page_no", "page_url", F.posexplode("cards").alias("pos", "c")
    ).select(
        "start_id",
        "page_no",
        F.col("pos").cast("int"),
        "page_url",
        *card_columns(F.col("page_url"), F.col("c")),
        F.lit(None).cast("string").alias("category"),
    ).select(*CATALOGUE_COLUMNS)


def catalogue_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows of every shop's paginated catalogue (materialized once per call)."""
    facts = page_facts(spark, data_dir, ["next_href", "cards"])
    return materialize(_catalogue_rows(facts, starts_of_kind(spark, data_dir, "catalogue")), "catalogue")


def catalogue_market_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Crawl each catalogue and write the book table plus the market statistics as CSV.

    Listings name no category, so the returned column is null; the files by
    category take it from the books' detail pages.
    """
    books, facts = catalogue_with_facts(spark, data_dir)
    detailed = enrich_with_details(books.drop("category"), facts, "detail_url")
    categorised = materialize(detailed.select("price", F.col("main_category").alias("category")), "market-categories")
    write_csv(books, output_path(spark, "catalogue_books", out_dir))
    write_csv(stats.avg_price_by("rating", books), output_path(spark, "avg_price_by_rating", out_dir))
    write_csv(stats.avg_price_by("category", categorised), output_path(spark, "avg_price_by_category", out_dir))
    write_csv(stats.price_stats_by("category", categorised), output_path(spark, "price_stats_by_category", out_dir))
    write_csv(stats.out_of_stock(books), output_path(spark, "out_of_stock_books", out_dir))
    write_csv(stats.price_alerts(books, PRICE_ALERT_THRESHOLD), output_path(spark, "price_alerts", out_dir))
    return books


def avg_price_by_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = stats.avg_price_by("rating", catalogue_books(spark, data_dir))
    write_csv(out, output_path(spark, "avg_price_by_rating", out_dir))
    return out


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    books = catalogue_books(spark, data_dir)
    return books.filter(F.col("rating").isNotNull()).groupBy("rating").agg(F.count("*").alias("n_books"))


def rating_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pearson(catalogue_books(spark, data_dir), "rating", "price").select(
        F.col("n").alias("n_pairs"), "corr"
    )


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return stats.histogram(catalogue_books(spark, data_dir), "price", bins)


BOOK_KEY = ["start_id", "page_no", "pos"]


def out_of_stock_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = stats.out_of_stock(catalogue_books(spark, data_dir)).select(
        *BOOK_KEY, "title", "price", "rating", "stock", "detail_url"
    )
    write_csv(out, output_path(spark, "out_of_stock_books", out_dir))
    return out


def price_alerts(spark: SparkSession, data_dir: str, threshold: float = PRICE_ALERT_THRESHOLD) -> DataFrame:
    return stats.price_alerts(catalogue_books(spark, data_dir), threshold).select(
        *BOOK_KEY, "title", "price", "rating"
    )


def price_alert_preview(spark: SparkSession, data_dir: str, threshold: float = PRICE_ALERT_THRESHOLD) -> DataFrame:
    """First ten alerts in crawl order (not the dearest ten)."""
    alerts = price_alerts(spark, data_dir, threshold)
    first = alerts.orderBy(*BOOK_KEY).limit(10)
    return first.select(
        F.row_number().over(Window.orderBy(*BOOK_KEY)).cast("int").alias("rank"), *BOOK_KEY, "title", "price", "rating"
    )


def book_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books that several shops sell, with the range of their prices and the cheapest offer.

    Each catalogue start is a shop, and offers are the same book when their
    titles agree but for letter case and outer white space.  A shop counts
    with its lowest price; of equal lowest prices the first in crawl order
    is named.
    """
    title = F.lower(strip_text("title"))
    offers = catalogue_books(spark, data_dir).select(
        title.alias("title"), "start_id", F.struct("price", *BOOK_KEY, "detail_url").alias("offer")
    ).filter((F.col("title") != "") & F.col("offer.price").isNotNull())
    shops = offers.groupBy("title", "start_id").agg(F.min("offer").alias("offer"))
    compared = shops.groupBy("title").agg(
        F.count("*").alias("n_shops"),
        F.min("offer").alias("best"),
        F.max("offer.price").alias("max_price"),
        F.avg("offer.price").alias("mean_price"),
    )
    return compared.filter("n_shops > 1").select(
        "title", "n_shops", F.col("best.price").alias("min_price"), "max_price", "mean_price",
        F.col("best.start_id").alias("cheapest_start_id"), F.col("best.detail_url").alias("cheapest_url"),
    )


def similar_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every book the ``k`` others whose descriptions are most alike, to recommend them."""
    books = materialize(extract_book_details(spark, data_dir).filter("description != ''"), "described-books")
    found = similar_texts(books.select(F.col("url").alias("id"), F.col("description").alias("text")), k)
    return found.select(F.col("id").alias("url"), F.col("similar_id").alias("similar_url"), "similarity")


# -- detail enrichment -------------------------------------------------------------


def detail_facts(spark: SparkSession, data_dir: str, rows: DataFrame, url_col: str) -> DataFrame:
    """Parsed detail facts of just the pages ``rows[url_col]`` points to."""
    urls = rows.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull())
    return page_facts(spark, data_dir, ["detail"], urls=urls)


def enrich_with_details(books: DataFrame, facts: DataFrame, url_col: str) -> DataFrame:
    """Left-join each book to its detail page; the five fields are null unless the page is usable.

    ``facts`` may cover the whole store: it is first cut to the pages the
    books point to by a semi-join, whose small side is the books' links.
    """
    linked = books.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull())
    pages = facts.filter("ok").join(linked, "url", "left_semi").select(
        F.col("url").alias("_durl"), F.col("detail").alias("_detail"), F.lit(True).alias("_ok")
    )
    j = books.join(pages, books[url_col] == pages["_durl"], "left")
    cols = detail_columns(F.col("_durl"), F.col("_detail"))
    names = ["main_category", "sub_category", "description", "detail_stock", "img_url"]
    return j.select(
        *books.columns, *[F.when(F.col("_ok"), c).alias(n) for c, n in zip(cols, names)]
    )


def catalogue_with_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalogue book rows and the page facts they came from, detail pages included.

    One page pass extracts next links, cards and detail-page fields together,
    so enriching the catalogue costs no second parse of the store.
    """
    facts = page_facts(spark, data_dir, ["next_href", "cards", "detail"])
    books = materialize(_catalogue_rows(facts, starts_of_kind(spark, data_dir, "catalogue")), "catalogue")
    return books, facts


def book_detail_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue book with the categories, description, stock and image of its detail page."""
    books, facts = catalogue_with_facts(spark, data_dir)
    out = enrich_with_details(books, facts, "detail_url")
    return out.select(
        *BOOK_KEY, "title", "price", "detail_url", "main_category", "sub_category", "description", "detail_stock", "img_url"
    )


def _enriched(spark, data_dir):
    return materialize(book_detail_enrichment(spark, data_dir), "enriched").withColumn(
        "category", F.col("main_category")
    )


def avg_price_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = stats.avg_price_by("category", _enriched(spark, data_dir))
    write_csv(out, output_path(spark, "avg_price_by_category", out_dir))
    return out


def price_stats_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = stats.price_stats_by("category", _enriched(spark, data_dir))
    write_csv(out, output_path(spark, "price_stats_by_category", out_dir))
    return out


def rating_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: rating and price of each catalogue book, coloured by detail-page category."""
    books, facts = catalogue_with_facts(spark, data_dir)
    out = enrich_with_details(books, facts, "detail_url")
    return out.select(*BOOK_KEY, "rating", "price", F.col("main_category").alias("category"), "title")


def stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _enriched(spark, data_dir).filter(F.col("category").isNotNull())
    return e.groupBy("category").agg(
        F.count("*").alias("n_books"),
        F.count_if(F.col("detail_stock") == 0).alias("n_out_of_stock"),
        F.coalesce(F.sum("detail_stock"), F.lit(0)).cast("bigint").alias("units"),
    )


def approx_distinct_titles_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: card rows (exact) and distinct titles (HyperLogLog++, 1% relative error)."""
    from pagelake.sources.store import url_host

    cards = extract_book_cards(spark, data_dir)
    return cards.groupBy(url_host("page_url").alias("host")).agg(
        F.count("*").alias("exact_cards"),
        F.approx_count_distinct("title", rsd=0.01).cast("double").alias("est_titles"),
    )


# -- single listing page per shop ------------------------------------------------------


def listing_positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th heading link, price and rating on each shop's listing start page."""
    return _pairs(spark, data_dir)


def _listing_starts(spark, data_dir):
    return read_start_urls(spark, data_dir).filter(F.col("kind") == "listing").select("url")


def _pairs(spark, data_dir):
    """Positional pairs on the listing start pages."""
    # rows come from h3 elements, so a page without one yields nothing
    facts = page_facts(spark, data_dir, ["headings", "prices", "ratings"], words=["<h3"], urls=_listing_starts(spark, data_dir))
    return facts.filter("ok").select(
        F.col("url").alias("page_url"), "prices", "ratings", F.posexplode("headings").alias("pos", "h")
    ).select(
        "page_url",
        F.col("pos").cast("int"),
        strip_text(F.col("h.title")).alias("title"),
        resolve_url(F.col("page_url"), F.col("h.href")).alias("url"),
        parse_price(F.get(F.col("prices"), F.col("pos"))).alias("price"),
        parse_rating(F.get(F.col("ratings"), F.col("pos"))).alias("rating"),
    )


def listing_details_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listing pairs enriched from their detail pages, written as CSV."""
    pairs = materialize(_pairs(spark, data_dir), "listing-pairs")
    # Only the pages that the pairs link to are parsed.
    pages = detail_facts(spark, data_dir, pairs, "url").filter("ok").select(F.col("url").alias("_durl"), F.col("detail").alias("_d"))
    j = pairs.join(pages, pairs["url"] == pages["_durl"], "left")
    main, sub, desc, stock, img = detail_columns(F.col("_durl"), F.col("_d"))
    found = F.col("_durl").isNotNull()
    out = j.select(
        *pairs.columns,
        F.when(found, main).alias("main_category"),
        F.when(found, sub).alias("sub_category"),
        F.when(found, desc).alias("description"),
        F.when(found, F.coalesce(stock, F.lit(0).cast("bigint"))).alias("stock"),
        F.when(found, F.coalesce(img, F.lit(""))).alias("img_url"),
    )
    out = materialize(out, "listing-details")
    write_csv(out, output_path(spark, "listing_details", out_dir))
    return out


# -- price changes between successive fetches -------------------------------------------


def compared_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's price in successive successful fetches of the same listing page, where both have one.

    Every usable fetch holding a product card is parsed where it is scanned
    (not only the latest one per URL).  Fetches of one URL are numbered by
    (fetched_at, fetch_id) with ``dense_rank``, so stored copies of a fetch
    share a number; a card then compares with the same detail link in the
    URL's previous fetch.  All three windows are keyed by url first, so the
    plan shuffles the extracted cards once, on url.
    """
    listings = usable_fetches(spark, data_dir, ["cards"]).filter(F.size("cards") > 0)
    by_url = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    cards = (
        listings.withColumn("k", F.dense_rank().over(by_url))
        .select("url", "k", "fetch_id", "fetched_at", F.posexplode("cards").alias("pos", "c"))
        .select(
            "url",
            "k",
            "fetch_id",
            "fetched_at",
            "pos",
            resolve_url(F.col("url"), F.col("c.href")).alias("detail_url"),
            F.col("c.title").alias("title"),
            parse_price(F.col("c.price_text")).alias("price"),
        )
        .filter(F.col("detail_url").isNotNull())
    )
    first = Window.partitionBy("url", "k", "detail_url").orderBy("pos")
    cards = cards.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1)
    prev = Window.partitionBy("url", "detail_url").orderBy("k")
    paired = cards.select(
        "*",
        F.lag("k").over(prev).alias("prev_k"),
        F.lag("fetch_id").over(prev).alias("old_fetch_id"),
        F.lag("price").over(prev).alias("old_price"),
        F.lag("fetched_at").over(prev).alias("old_fetched_at"),
    )
    return paired.filter((F.col("prev_k") == F.col("k") - 1) & F.col("price").isNotNull() & F.col("old_price").isNotNull())


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book price changes between successive successful fetches of the same listing page."""
    changed = compared_prices(spark, data_dir).filter(F.col("price") != F.col("old_price"))
    return changed.select(
        "url",
        "detail_url",
        "title",
        "old_fetch_id",
        F.col("fetch_id").alias("new_fetch_id"),
        "old_price",
        F.col("price").alias("new_price"),
        F.col("fetched_at").alias("changed_at"),
    )


def price_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each host's book prices change a day, to plan its next fetches.

    A price that changes at rate r differs after t days with probability
    1 - exp(-r * t); r is the value that makes the host's comparisons most
    likely.  It is 0 where no price differs and null where all do.  Times
    enter as their means in steps of 0.02 %, so a host has a bounded number
    of them however many pages it has, and r is exact to 0.04 %.
    """
    days = (F.unix_micros("fetched_at") - F.unix_micros("old_fetched_at")) / F.lit(86400e6)
    compared = compared_prices(spark, data_dir).select(
        url_host("url").alias("host"), (F.col("price") != F.col("old_price")).alias("changed"), days.alias("days")
    ).filter("days > 0")
    step = F.when(F.col("changed"), F.floor(F.log("days") / RATE_TIME_STEP))
    times = compared.groupBy("host", "changed", step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    return times.groupBy("host").applyInPandas(
        _change_rate, "host string, n_comparisons long, n_changed long, changes_per_day double"
    )


def _change_rate(times: pd.DataFrame) -> pd.DataFrame:
    """The likeliest rate of one host, from numbers and total days of its changed and unchanged comparisons."""
    changed = times[times["changed"]]
    n, days = changed["n"].to_numpy(), (changed["days"] / changed["n"]).to_numpy()
    steady = times.loc[~times["changed"], "days"].sum()
    if not len(n):
        rate = 0.0
    elif not steady:
        rate = None
    else:
        # At the likeliest rate the sum of t / (exp(r * t) - 1) over changed prices equals the
        # unchanged ones' days.  Each term is below 1 / r, which bounds r from above.
        low, high = 0.0, n.sum() / steady
        while high - low > 1e-6 * high:
            rate = (low + high) / 2
            waited = (n * days / np.expm1(np.minimum(rate * days, 700))).sum()
            low, high = (rate, high) if waited > steady else (low, rate)
        rate = high
    return pd.DataFrame(
        {"host": [times["host"].iloc[0]], "n_comparisons": [times["n"].sum()], "n_changed": [n.sum()], "changes_per_day": pd.array([rate], "Float64")}
    )


def category_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes per book category: how many, on how many books, up or down, and by how much.

    Each change between successive listing fetches (``price_change_events``)
    takes its book's category from the book's detail page (null when that
    page is missing or failed).  The mean change is relative to the old
    price, in percent, over changes from a non-zero price.
    """
    events = materialize(price_change_events(spark, data_dir), "price-changes")
    facts = detail_facts(spark, data_dir, events, "detail_url")
    cats = facts.filter("ok").select(
        F.col("url").alias("detail_url"), detail_columns(F.col("url"), F.col("detail"))[0]
    )
    j = events.join(cats, "detail_url", "left")
    change = F.try_divide(F.col("new_price") - F.col("old_price"), F.col("old_price")) * 100.0
    return j.groupBy(F.col("main_category").alias("category")).agg(
        F.count("*").alias("n_changes"),
        F.countDistinct("detail_url").alias("n_books"),
        F.count_if(F.col("new_price") > F.col("old_price")).alias("n_up"),
        F.count_if(F.col("new_price") < F.col("old_price")).alias("n_down"),
        F.avg(change).alias("avg_change_pct"),
    )


def stock_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock changes between successive successful fetches of the same book detail page.

    Every usable fetch of a page with a stock line is parsed where it is
    scanned; fetches of one URL are numbered by (fetched_at, fetch_id) with
    ``dense_rank`` (stored copies share a number), and each fetch's stock
    (first run of digits in the stock line, 0 when it shows none) is
    compared with the previous one.  One row per change, with the kind of
    change: sold_out (to 0), restocked (from 0), or changed.
    """
    stocked = usable_fetches(spark, data_dir, ["detail"]).select(
        "url", "fetched_at", "fetch_id", stock_first_number(F.col("detail.stock_text")).alias("stock")
    ).filter(F.col("stock").isNotNull())
    by_url = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    ranked = stocked.withColumn("k", F.dense_rank().over(by_url))
    firsts = ranked.withColumn("_rn", F.row_number().over(Window.partitionBy("url", "k").orderBy("fetch_id"))).filter(
        F.col("_rn") == 1
    )
    prev = Window.partitionBy("url").orderBy("k")
    paired = firsts.select(
        "*",
        F.lag("fetch_id").over(prev).alias("old_fetch_id"),
        F.lag("stock").over(prev).alias("old_stock"),
    ).filter(F.col("old_stock").isNotNull() & (F.col("stock") != F.col("old_stock")))
    kind = (
        F.when(F.col("stock") == 0, F.lit("sold_out"))
        .when(F.col("old_stock") == 0, F.lit("restocked"))
        .otherwise(F.lit("changed"))
    )
    return paired.select(
        "url",
        "old_fetch_id",
        F.col("fetch_id").alias("new_fetch_id"),
        "old_stock",
        F.col("stock").alias("new_stock"),
        kind.alias("change"),
        F.col("fetched_at").alias("changed_at"),
    )
