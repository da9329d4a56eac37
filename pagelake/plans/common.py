"""Building blocks shared by the query plans.

``page_facts`` is the one pass over page bodies a query makes: it parses
the usable pages that may hold the requested elements where they are
scanned, picks the current version of every URL from the compact parsed
facts (one shuffle on url), and writes them under the checkpoint folder.
Every later step -- chains, joins, aggregates -- reads that small table,
never html.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import (
    parse_price,
    parse_rating,
    stock_all_digits,
    stock_first_number,
    strip_text,
)
from pagelake.functions.urls import drop_fragment, resolve_url
from pagelake.operators.crawl import follow_chains
from pagelake.operators.extract import KIND_TYPES, may_contain, parse_pages, write_parsed
from pagelake.session import materialize
from pagelake.sources.facts import facts_in_use, refresh_facts
from pagelake.sources.store import is_ok, latest_pages, read_crawl_pages, read_start_urls


def page_facts(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    words: Sequence[str] | None | bool = True,
    urls: DataFrame | None = None,
    parse_tasks: int | None = None,
) -> DataFrame:
    """(url, ok, <kinds>) for every stored URL, judged on its latest fetch.

    Pages are parsed where they are scanned, before any shuffle: every
    usable fetch that may hold the requested elements is parsed in the
    scan's own tasks, and only the compact extracted facts travel through
    the one shuffle that picks each URL's latest fetch.  Page bodies never
    cross the network; the price is parsing the few superseded versions of
    re-fetched URLs as well.

    Kinds are null for unusable pages and for pages that cannot hold them
    (see ``parse_pages``).  ``words`` overrides the prefilter: a list of
    words, ``None``/``False`` to parse every usable page, ``True`` for the
    kinds' own words.  ``urls`` (a one-column ``url`` DataFrame) limits the
    result, and the pages parsed, to those URLs.  ``parse_tasks`` deals the
    pages out to so many tasks before the parse.

    Where the session keeps lasting facts of this store (``use_facts``), they
    are brought up to date and read instead, and no page is parsed twice.
    """
    facts_dir = facts_in_use(spark, data_dir)
    if facts_dir is not None:
        known = refresh_facts(spark, data_dir, facts_dir)
        if urls is not None:
            known = known.join(urls.select("url").distinct(), "url", "left_semi")
        return materialize(latest_pages(known, ("url", "ok", *dict.fromkeys(kinds))), "page-facts")
    pages = read_crawl_pages(spark, data_dir)
    if urls is not None:
        pages = pages.join(urls.select("url").distinct(), "url", "left_semi")
    if words is True:
        lists = [KIND_TYPES[k][1] for k in kinds]
        words = None if any(w is None for w in lists) else [w for ws in lists for w in ws]
    ok = is_ok()
    wanted = ok & may_contain(F.col("html"), words) if words else ok
    src = spread_for_parsing(pages.select("url", "fetched_at", "fetch_id", "status", "html"), parse_tasks).select(
        "url", "fetched_at", "fetch_id", ok.alias("ok"), F.when(wanted, F.col("html")).alias("html")
    )
    parsed = parse_pages(
        src, kinds, keep=("url", "fetched_at", "fetch_id", "ok"), prefilter=False, copies_of="fetch_id"
    )
    facts = latest_pages(parsed, ("url", "ok", *kinds))
    return write_parsed(facts, "page-facts")


def usable_fetches(spark: SparkSession, data_dir: str, kinds: Sequence[str]) -> DataFrame:
    """(url, fetch_id, fetched_at, <kinds>) for every usable fetch that may hold one of the kinds, not only a URL's latest.

    A fetch stored several times may come back several times.
    """
    columns = ("url", "fetch_id", "fetched_at")
    facts_dir = facts_in_use(spark, data_dir)
    if facts_dir is not None:
        return refresh_facts(spark, data_dir, facts_dir).filter("ok").select(*columns, *kinds)
    pages = read_crawl_pages(spark, data_dir).select(*columns, "status", "html").filter(is_ok())
    return write_parsed(parse_pages(pages, kinds, keep=columns, copies_of="fetch_id"), "usable-fetches")


def spread_for_parsing(df: DataFrame, parse_tasks: int | None = None) -> DataFrame:
    """The pages as they lie, or dealt out to ``parse_tasks`` tasks.

    Pages are parsed where they are scanned.  A store of a few large row
    groups gives few scan tasks; then a number here is worth the shuffle.
    """
    return df if parse_tasks is None else df.repartition(parse_tasks)


def ok_urls(facts: DataFrame) -> DataFrame:
    return facts.filter("ok").select("url")


def next_links(facts: DataFrame, base: str | None = None) -> DataFrame:
    """(url, next_url) for every usable page; next_url null without a next link.

    Links resolve against their own page; ``base`` resolves every one of them
    against that fixed URL instead (a site root, say).
    """
    against = F.col("url") if base is None else F.lit(base)
    return facts.filter("ok").select("url", resolve_url(against, F.col("next_href")).alias("next_url"))


def starts_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Distinct start URLs of one kind, each under its least start_id: (start_id, start_url)."""
    s = read_start_urls(spark, data_dir).filter(F.col("kind") == kind)
    return s.groupBy(F.col("url").alias("start_url")).agg(F.min("start_id").alias("start_id"))


def crawl(facts: DataFrame, starts: DataFrame) -> DataFrame:
    """Chains from ``starts`` (start_url, ...): (start_url, url, page_no)."""
    return follow_chains(
        starts.select(F.col("start_url").alias("url")),
        next_links(facts).filter(F.col("next_url").isNotNull()),
        ok_urls(facts),
    )


def outgoing_links(facts: DataFrame) -> DataFrame:
    """(url, link) for every link on a usable page, resolved and without its fragment."""
    hrefs = facts.filter("ok").select("url", F.explode("links.href").alias("href"))
    return hrefs.select("url", drop_fragment(resolve_url("url", "href")).alias("link"))


def chain_pages(facts: DataFrame, starts: DataFrame, kind: str, chains: DataFrame | None = None) -> DataFrame:
    """Each chain page with one extracted kind: start columns, page_no, page_url, <kind>.

    ``chains`` may be given when the starts were already crawled together
    with other seeds (one doubling run for several crawls).
    """
    if chains is None:
        chains = crawl(facts, starts)
    return (
        chains.join(starts, "start_url")
        .join(facts.select(F.col("url"), F.col(kind)), "url")
        .withColumnRenamed("url", "page_url")
    )


# -- field cleaning shared by several queries ------------------------------


def card_columns(page_url: Column, c: Column) -> list[Column]:
    """Book card fields from a raw ``cards`` element."""
    return [
        c["title"].alias("title"),
        parse_price(c["price_text"]).alias("price"),
        parse_rating(c["rating_class"]).alias("rating"),
        stock_all_digits(c["stock_text"]).alias("stock"),
        resolve_url(page_url, c["href"]).alias("detail_url"),
    ]


def detail_columns(url: Column, d: Column) -> list[Column]:
    """Detail-page fields from a raw ``detail`` struct (null struct: a page without them)."""
    crumbs = d["crumbs"]
    img = d["img_src"]
    return [
        F.coalesce(strip_text(F.get(crumbs, 2)), F.lit("")).alias("main_category"),
        F.coalesce(strip_text(F.get(crumbs, 3)), F.lit("")).alias("sub_category"),
        F.coalesce(strip_text(d["description"]), F.lit("")).alias("description"),
        stock_first_number(d["stock_text"]).alias("stock"),
        F.when(d["has_gallery"], F.when(img == "", F.lit("")).otherwise(resolve_url(url, img))).alias("img_url"),
    ]


def job_columns(page_url: Column, j: Column) -> list[Column]:
    """Job card fields from a raw ``jobs`` element: stripped, '' when missing."""
    def txt(name):
        return F.coalesce(strip_text(j[name]), F.lit(""))

    return [
        txt("title").alias("title"),
        txt("company").alias("company"),
        txt("location").alias("location"),
        txt("date_text").alias("date_posted"),
        F.coalesce(resolve_url(page_url, j["apply_href"]), F.lit("")).alias("apply_url"),
        txt("description").alias("description"),
    ]


def quote_columns(page_url: Column, q: Column) -> list[Column]:
    """Quote fields from a raw ``quotes`` element."""
    return [
        strip_text(q["text"]).alias("text"),
        F.coalesce(strip_text(q["author"]), F.lit("")).alias("author_name"),
        F.coalesce(resolve_url(page_url, q["author_href"]), F.lit("")).alias("author_url"),
        F.transform(F.coalesce(q["tags"], F.array().cast("array<string>")), lambda t: strip_text(t)).alias("tags"),
    ]


AUTHOR_FIELDS = ("bio", "born_date", "born_location", "death_date")


def author_details(a: Column) -> Column:
    """The nested author_details struct; '' for each field the page lacks."""
    return F.struct(*[F.coalesce(strip_text(a[f]), F.lit("")).alias(f) for f in AUTHOR_FIELDS])
