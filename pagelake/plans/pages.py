"""Page-store jobs: ingest, current snapshot, crawl health, link structure.

Every public function here is a query taking ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import strip_text
from pagelake.functions.urls import drop_fragment, resolve_url
from pagelake.operators.crawl import chain_health, follow_chains, reachable_urls
from pagelake.operators.linkrank import link_rank
from pagelake.plans.common import card_columns, job_columns, next_links, ok_urls, outgoing_links, page_facts, quote_columns, usable_fetches
from pagelake.session import materialize, output_path, work_path
from pagelake.sinks.tables import KeyedTable
from pagelake.sources.facts import refresh_facts
from pagelake.sources.store import (
    distinct_fetches,
    is_ok,
    latest_pages,
    read_crawl_pages,
    read_start_urls,
    url_host,
)


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def scan_ok_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per URL, kept only when that latest fetch succeeded."""
    latest = latest_pages(read_crawl_pages(spark, data_dir), ("url", "status", "html"))
    return latest.filter(is_ok())


def page_store_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated fetch table, one row per fetch_id, written partitioned by fetch date.

    Rows without a host (no '://' or an empty authority) are quarantined to
    their own folder and left out of the table.
    """
    raw = read_crawl_pages(spark, data_dir)
    fetches = distinct_fetches(raw.select(
        "fetch_id", "url", "status", F.col("html").isNotNull().alias("has_html"), "fetched_at", "stored_at"
    ))
    shaped = fetches.select(
        "fetch_id",
        "url",
        url_host("url").alias("host"),
        "status",
        F.coalesce((F.col("status") == 200) & F.col("has_html"), F.lit(False)).alias("ok"),
        "fetched_at",
        utc_date(F.col("fetched_at")).alias("fetch_date"),
        F.floor((F.unix_micros("stored_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint").alias("lateness_s"),
    )
    staged = materialize(shaped, "ingest-staged")
    good = staged.filter(F.col("host") != "")
    staged.filter(F.col("host") == "").write.mode("errorifexists").parquet(output_path(spark, "ingest_quarantine", out_dir))
    path = output_path(spark, "fetches", out_dir)
    # Range-partitioning on (fetch_date, fetch_id) gives every task one or two
    # date folders to write, and splits a busy date over several tasks.
    good.repartitionByRange("fetch_date", "fetch_id").write.mode("errorifexists").partitionBy("fetch_date").parquet(path)
    return spark.read.parquet(path).select(
        "fetch_id", "url", "host", "status", "ok", "fetched_at", "fetch_date", "lateness_s"
    )


def fetch_status_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, distinct URLs and last fetch time per (host, status)."""
    f = distinct_fetches(read_crawl_pages(spark, data_dir).select("fetch_id", "url", "status", "fetched_at"))
    return f.groupBy(url_host("url").alias("host"), "status").agg(
        F.count("*").alias("fetches"),
        F.countDistinct("url").alias("urls"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def extract_next_links(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The pagination edge list: each usable page and its absolute next-page URL.

    Next links resolve against their page, or against ``base`` when given.
    """
    return next_links(page_facts(spark, data_dir, ["next_href"]), base)


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every usable page: raw href, absolute link, anchor text."""
    facts = page_facts(spark, data_dir, ["links"], words=None)
    return facts.filter("ok").select(F.col("url").alias("page_url"), F.posexplode("links").alias("pos", "a")).select(
        "page_url",
        F.col("pos").cast("int"),
        F.col("a.href").alias("href"),
        resolve_url(F.col("page_url"), F.col("a.href")).alias("link"),
        strip_text(F.col("a.text")).alias("text"),
    )


def page_facts_refresh(spark: SparkSession, data_dir: str, facts_dir: str | None = None) -> DataFrame:
    """Parse the fetches not yet in the facts folder, and summarise what every stored fetch holds.

    ``facts_dir`` is a lasting folder for this store (see
    ``pagelake.sources.facts``); without it all fetches are parsed into a new one.
    """
    facts = refresh_facts(spark, data_dir, facts_dir or work_path(spark, "facts"))

    def found(kind: str) -> F.Column:
        return F.coalesce(F.array_size(kind), F.lit(0)).cast("long")

    return facts.select(
        "fetch_id", "url", "status", "fetched_at", "ok",
        resolve_url("url", "next_href").alias("next_url"),
        found("links").alias("n_links"),
        found("categories").alias("n_categories"),
        found("cards").alias("n_books"),
        found("jobs").alias("n_jobs"),
        found("quotes").alias("n_quotes"),
        F.col("detail.crumbs").isNotNull().alias("book_details"),
        F.col("author").isNotNull().alias("author_details"),
    )


def _all_chains(spark, data_dir):
    facts = page_facts(spark, data_dir, ["next_href"])
    starts = read_start_urls(spark, data_dir)
    chains = follow_chains(
        starts.select("url"), next_links(facts).filter(F.col("next_url").isNotNull()), ok_urls(facts)
    )
    return facts, starts, chains


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages reached from every start URL by next links, numbered from 1.

    Chains are walked once per distinct start URL and then shared by every
    start_id that names it.
    """
    _, starts, chains = _all_chains(spark, data_dir)
    s = starts.select("start_id", F.col("url").alias("start_url"))
    return s.join(chains, "start_url").select("start_id", "page_no", "url")


def pagination_chain_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each start URL: pages reached, the last one, and why the chain ended."""
    facts, starts, chains = _all_chains(spark, data_dir)
    s = starts.select("start_id", "kind", F.col("url").alias("start_url"))
    out = chain_health(s, chains, next_links(facts), facts.select("url", "ok"))
    return out.select("start_id", "kind", "pages", "last_url", "end_reason")


def unreachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored URLs that no start URL reaches through links (orphaned, stale or renamed pages)."""
    facts = page_facts(spark, data_dir, ["links", "next_href"], words=None)
    chain_edges = facts.filter("ok").select("url", drop_fragment(resolve_url("url", "next_href")).alias("next_url"))
    reached = reachable_urls(
        read_start_urls(spark, data_dir).select("url"), outgoing_links(facts), chain_edges, facts.select("url", "ok")
    )
    latest = latest_pages(
        read_crawl_pages(spark, data_dir).select("url", "status", "fetched_at", "fetch_id"),
        ("url", "status", "fetched_at"),
    )
    return latest.join(reached, "url", "left_anti").select(
        "url", url_host("url").alias("host"), "status", "fetched_at"
    )


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable pages ranked by the pages that link to them, each rank within 0.1 % of the exact one."""
    facts = page_facts(spark, data_dir, ["links"], words=None)
    return link_rank(ok_urls(facts), outgoing_links(facts))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to fetch next: start URLs and links within a site that are absent or failed last time.

    Counts the usable pages that link to each, and how often it has failed
    since it was last fetched successfully.
    """
    links = outgoing_links(page_facts(spark, data_dir, ["links"], words=None))
    internal = links.filter(F.col("link").contains("://") & (url_host("link") == url_host("url"))).distinct()
    starts = read_start_urls(spark, data_dir).select("url", F.lit(True).alias("is_start"), F.lit(0).alias("n")).distinct()
    wanted = starts.unionByName(internal.select(F.col("link").alias("url"), F.lit(False).alias("is_start"), F.lit(1).alias("n")))
    wanted = wanted.groupBy("url").agg(F.max("is_start").alias("is_start"), F.sum("n").alias("n_pages"))

    stored = read_crawl_pages(spark, data_dir).select("url", "fetch_id", "status", "fetched_at", is_ok().alias("ok")).distinct()
    at = F.struct("fetched_at", "fetch_id")
    known = stored.groupBy("url").agg(
        F.max_by(F.struct("ok", "status", "fetched_at"), at).alias("last"), F.max(F.when(F.col("ok"), at)).alias("last_ok")
    )
    failing = known.filter("not last.ok")
    since = stored.join(failing.select("url", "last_ok"), "url").filter(F.col("last_ok").isNull() | (at > F.col("last_ok")))
    failures = since.groupBy("url").agg(F.count("*").alias("n_failures"))
    return (
        wanted.join(known, "url", "left").filter("last is null or not last.ok").join(failures, "url", "left").select(
            "url", F.when(F.col("last").isNull(), "absent").otherwise("failed").alias("reason"), "is_start", "n_pages",
            F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"),
            F.coalesce("n_failures", F.lit(0)).alias("n_failures"),
        )
    )


#: Record names, where they are found, and how their fields are read.
HEALTH_RECORDS = {"book": ("cards", card_columns), "job": ("jobs", job_columns), "quote": ("quotes", quote_columns)}


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each site and day lack each field, so that changed markup is noticed.

    Every usable fetch counts, once.  A field is missing when it is null,
    white space or an empty list; fields that no record lacks are listed too.
    """
    kinds = [kind for kind, _ in HEALTH_RECORDS.values()]
    fetches = materialize(usable_fetches(spark, data_dir, kinds).dropDuplicates(["fetch_id"]), "fetched-records")
    out = None
    for record, (kind, columns) in HEALTH_RECORDS.items():
        found = fetches.select("url", url_host("url").alias("host"), utc_date("fetched_at").alias("fetch_date"), F.explode(kind).alias("r"))
        rows = found.select("host", "fetch_date", *columns(F.col("url"), F.col("r")))
        fields = [f for f in rows.schema.fields if f.name not in ("host", "fetch_date")]
        missing = [F.struct(F.lit(f.name).alias("field"), F.count_if(_is_missing(f)).alias("n_missing")) for f in fields]
        counted = rows.groupBy("host", "fetch_date").agg(F.count("*").alias("n_records"), F.array(*missing).alias("m"))
        listed = counted.select("host", "fetch_date", F.lit(record).alias("record"), "n_records", F.inline("m")).select(
            "host", "fetch_date", "record", "field", "n_records", "n_missing"
        )
        out = listed if out is None else out.unionByName(listed)
    return out


def _is_missing(field) -> F.Column:
    value = F.col(field.name)
    if field.dataType.typeName() == "array":
        return value.isNull() | (F.array_size(value) == 0)
    if field.dataType.typeName() == "string":
        return value.isNull() | (strip_text(value) == "")
    return value.isNull()


SNAPSHOT_COLUMNS = ["url", "fetch_id", "status", "html", "fetched_at", "first_fetched_at", "n_fetches"]


def merge_snapshot(snapshot: DataFrame | None, ledger: DataFrame | None, fetches: DataFrame):
    """Fold new fetches into the current page table; returns (snapshot, ledger).

    The winner per URL is the fetch latest by (fetched_at, fetch_id), so a
    row stored late but fetched earlier never replaces a newer one.  The
    ledger (url, fetch_id) remembers every fetch already merged, which makes
    n_fetches exact and a repeated merge a no-op.  Every step is an
    associative, commutative fold, so any split of the input, merged in any
    order, gives the same table.
    """
    new = distinct_fetches(fetches.select("fetch_id", "url", "status", "html", "fetched_at"))
    ids = new.select("url", "fetch_id")
    ledger = ids if ledger is None else ledger.unionByName(ids).distinct()
    order = F.struct("fetched_at", "fetch_id")
    cand = new.select(
        "url", "fetch_id", "status", "html", "fetched_at", F.col("fetched_at").alias("first_fetched_at")
    )
    if snapshot is not None:
        cand = cand.unionByName(snapshot.drop("n_fetches"))
    merged = cand.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "status", "html", "fetched_at"), order).alias("w"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    counts = ledger.groupBy("url").agg(F.count("*").alias("n_fetches"))
    snap = merged.join(counts, "url").select(
        "url", "w.fetch_id", "w.status", "w.html", "w.fetched_at", "first_fetched_at", "n_fetches"
    )
    return snap, ledger


def page_snapshot_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge the stored fetches into a persistent current-page table keyed by url.

    The table and its fetch ledger lie under ``table_dir``, dealt into buckets
    by url; a merge rewrites only the buckets that its fetches fall into.  The
    ledger goes first: should the run stop between the two, the next merge of
    the same fetches completes it.
    """
    root = table_dir or work_path(spark, "page-snapshot")
    pages, ledger = (KeyedTable(spark, f"{root}/{name}", "url", buckets) for name in ("pages", "ledger"))
    fetches = read_crawl_pages(spark, data_dir)
    touched = ledger.merge(
        fetches.select("url", "fetch_id").distinct(), lambda old, new: new if old is None else old.select(*new.columns).unionByName(new).distinct()
    )
    pages.merge(fetches, lambda old, new: merge_snapshot(old, ledger.read(touched), new)[0])
    current = pages.read()
    return merge_snapshot(None, None, fetches)[0] if current is None else current.select(*SNAPSHOT_COLUMNS)


def extract_records_generic(
    spark: SparkSession,
    data_dir: str,
    container: str = "article.product_pod",
    fields: dict | None = None,
) -> DataFrame:
    """Generic extraction: one row per ``container`` element on every usable current page.

    ``fields`` maps output names to specs (see ``extract_records``); the
    default pulls each product card's title, link, price text and rating class.
    """
    from pagelake.operators.extract import extract_records, write_parsed
    from pagelake.plans.common import spread_for_parsing

    fields = fields or {
        "title": ("attr", "h3 a", "title"),
        "href": ("attr", "h3 a", "href"),
        "price_text": ("text", "p.price_color"),
        "rating_class": ("attr", "p.star-rating", "class"),
        "classes": ("attrs", "p", "class"),
    }
    raw = read_crawl_pages(spark, data_dir)
    # Which fetch is each URL's current one (no page body moves), then parse
    # every usable fetch where it is scanned and keep the current ones' records.
    current = latest_pages(
        raw.select("url", "fetched_at", "fetch_id", "status", F.col("html").isNotNull().alias("has_html")),
        ("url", "fetch_id", "status", "has_html"),
    ).filter(F.coalesce((F.col("status") == 200) & F.col("has_html"), F.lit(False)))
    usable = spread_for_parsing(raw.select("url", "fetch_id", "status", "html")).filter(is_ok())
    recs = write_parsed(extract_records(usable, container, fields, keep=["fetch_id"]), "records")
    winners = current.select(F.col("url").alias("page_url"), "fetch_id")
    # stored copies of a fetch parse to identical records: keep one
    current_recs = recs.join(winners, ["page_url", "fetch_id"], "left_semi")
    return current_recs.dropDuplicates(["page_url", "fetch_id", "pos"]).drop("fetch_id")


# Reference SQL (DuckDB dialect) over the raw tables, stating what the
# page-store queries return; tests compare the Spark jobs with it.

SCAN_OK_PAGES_SQL = """
SELECT url, status, html FROM (
  SELECT url, status, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM crawl_pages)
WHERE rn = 1 AND status = 200 AND html IS NOT NULL
"""

FETCH_STATUS_BY_HOST_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, fetched_at FROM crawl_pages)
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, status,
       count(*) AS fetches, count(DISTINCT url) AS urls, CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at
FROM f GROUP BY 1, 2
"""

PAGE_STORE_INGEST_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, html IS NOT NULL AS has_html, fetched_at, stored_at
           FROM crawl_pages)
SELECT fetch_id, url, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, status,
       coalesce(status = 200 AND has_html, false) AS ok, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
       CAST(floor((epoch_us(stored_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lateness_s
FROM f WHERE regexp_extract(url, '://([^/?#]*)', 1) <> ''
"""

PAGE_SNAPSHOT_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, html, fetched_at FROM crawl_pages),
w AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             min(fetched_at) OVER (PARTITION BY url) AS first_fetched_at,
             count(*) OVER (PARTITION BY url) AS n_fetches
      FROM f)
SELECT url, fetch_id, status, html, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
       CAST(first_fetched_at AS TIMESTAMP) AS first_fetched_at, n_fetches
FROM w WHERE rn = 1
"""

CURRENT_FETCH_PER_URL_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, status, fetched_at FROM crawl_pages),
w AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY url) AS n_fetches
      FROM f)
SELECT url, fetch_id, status, CAST(fetched_at AS TIMESTAMP) AS fetched_at, n_fetches FROM w WHERE rn = 1
"""

FETCH_STATUS_HOURLY_SQL = """
WITH f AS (SELECT fetch_id, any_value(url) AS url, any_value(status) AS status,
                  any_value(fetched_at) AS fetched_at, any_value(strlen(html)) AS bytes
           FROM crawl_pages GROUP BY fetch_id)
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
       date_trunc('hour', timezone('UTC', fetched_at)) AS hour,
       CASE WHEN status IS NULL THEN 'none'
            WHEN status BETWEEN 200 AND 299 THEN '2xx' WHEN status BETWEEN 300 AND 399 THEN '3xx'
            WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx'
            ELSE 'other' END AS status_class,
       count(*) AS fetches, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM f GROUP BY 1, 2, 3
"""
