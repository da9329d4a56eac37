"""Job-board jobs: card extraction, keyword crawl, cleaning, dedup, counts, user filters.

Every public function here is a query taking ``(spark, data_dir)``.
Steps keep the order the cleaning depends on: the keyword filter runs on
raw cards, dedup after cleaning, and user filters last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.text import (
    classify_contract,
    keyword_match,
    regex_search,
    standardize_date,
    validate_url,
)
from pagelake.plans.common import chain_pages, job_columns, page_facts, starts_of_kind
from pagelake.session import materialize, output_path
from pagelake.sinks.files import run_stamp, write_csv, write_json, write_snapshot

KEYWORD = "python"
ORDER = ["start_id", "page_no", "pos"]
POSTING_KEY = ["title", "company", "location"]


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job card on every usable current page, fields stripped, '' when missing."""
    facts = page_facts(spark, data_dir, ["jobs"])
    return facts.filter("ok").select(F.col("url").alias("page_url"), F.posexplode("jobs").alias("pos", "j")).select(
        "page_url", F.col("pos").cast("int"), *job_columns(F.col("page_url"), F.col("j"))
    )


def clean_cards(cards: DataFrame) -> DataFrame:
    """Standard date, contract type and validated apply link."""
    return (
        cards.withColumn("date_posted", standardize_date("date_posted"))
        .withColumn("contract_type", classify_contract("description"))
        .withColumn("apply_url", validate_url("apply_url"))
    )


def clean_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = clean_cards(extract_job_cards(spark, data_dir))
    return cards.select(
        "page_url", "pos", "title", "company", "location", "date_posted", "contract_type", "apply_url"
    )


def crawled_cards(spark: SparkSession, data_dir: str, facts: DataFrame | None = None, chains: DataFrame | None = None) -> DataFrame:
    """Cards of every job board's paginated listing, in crawl order keys."""
    if facts is None:
        facts = page_facts(spark, data_dir, ["next_href", "jobs"])
    pages = chain_pages(facts, starts_of_kind(spark, data_dir, "job_board"), "jobs", chains)
    return pages.select("start_id", "page_no", "page_url", F.posexplode("jobs").alias("pos", "j")).select(
        "start_id", "page_no", F.col("pos").cast("int"), *job_columns(F.col("page_url"), F.col("j"))
    )


def keyword_matches(spark: SparkSession, data_dir: str, keyword: str = KEYWORD, facts=None, chains=None) -> DataFrame:
    """Raw crawled cards whose title or description mentions ``keyword`` (literal, any case)."""
    cards = crawled_cards(spark, data_dir, facts, chains)
    return materialize(cards.filter(keyword_match(keyword, "title", "description")), "job-matches")


def job_keyword_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None, keyword: str = KEYWORD) -> DataFrame:
    out = keyword_matches(spark, data_dir, keyword).select(
        *ORDER, "title", "company", "location", "date_posted", "apply_url", "description"
    )
    write_json(out, output_path(spark, "python_jobs", out_dir))
    return out


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per exact key by ``order``.

    ``row_number() == 1`` over a window partitioned by the key; Spark plans
    it with a per-group limit, so a hot key streams through one sorted group
    without being collected.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def postings(spark: SparkSession, data_dir: str, facts=None, chains=None, keyword: str = KEYWORD) -> DataFrame:
    cleaned = clean_cards(keyword_matches(spark, data_dir, keyword, facts, chains))
    return materialize(first_per_key(cleaned, POSTING_KEY, ORDER), "job-postings")


def job_postings_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None, keyword: str = KEYWORD) -> DataFrame:
    """Cleaned, deduplicated postings that mention ``keyword``; written as CSV under a run stamp, with counts."""
    out = postings(spark, data_dir, keyword=keyword).select(
        *ORDER, "title", "company", "location", "date_posted", "apply_url", "description", "contract_type"
    )
    stamp = run_stamp()
    write_snapshot(out, output_path(spark, "python_jobs_clean", out_dir), stamp)
    write_csv(jobs_by(out, "location"), output_path(spark, f"jobs_by_location_{stamp}", out_dir))
    write_csv(jobs_by(out, "contract_type"), output_path(spark, f"jobs_by_contract_{stamp}", out_dir))
    return out


def job_postings_by_keyword(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("python", "java", "machine learning"), out_dir: str | None = None
) -> DataFrame:
    """The cleaned, deduplicated postings of several searches, from one crawl of the boards.

    A card stands under every keyword it mentions, and repeated postings are
    dropped within each keyword, so no search depends on the others.  Written
    as CSV under a run stamp, with counts per keyword.
    """
    cards = crawled_cards(spark, data_dir)
    # An array of no keywords would lack a type.
    mentioned = F.array(F.lit(None).cast("string"), *[F.when(keyword_match(k, "title", "description"), F.lit(k)) for k in dict.fromkeys(keywords)])
    hits = cards.withColumn("keyword", F.explode(F.array_compact(mentioned)))
    found = first_per_key(clean_cards(materialize(hits, "keyword-matches")), ["keyword", *POSTING_KEY], ORDER)
    out = materialize(found, "keyword-postings").select(
        "keyword", *ORDER, "title", "company", "location", "date_posted", "apply_url", "description", "contract_type"
    )
    stamp = run_stamp()
    write_snapshot(out, output_path(spark, "jobs_by_keyword", out_dir), stamp)
    write_csv(jobs_by(out, "keyword", "location"), output_path(spark, f"keyword_jobs_by_location_{stamp}", out_dir))
    write_csv(jobs_by(out, "keyword", "contract_type"), output_path(spark, f"keyword_jobs_by_contract_{stamp}", out_dir))
    return out


def jobs_by(postings_df: DataFrame, *key: str) -> DataFrame:
    return postings_df.groupBy(*key).agg(F.count("*").alias("n_jobs"))


def jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_by(postings(spark, data_dir), "location")


def jobs_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_by(postings(spark, data_dir), "contract_type")


def filter_postings(rows: DataFrame, city: str | None = None, contract: str | None = None) -> DataFrame:
    """Optional case-insensitive, Unicode-aware regex searches on location and contract type."""
    if city:
        rows = rows.filter(regex_search("location", city))
    if contract:
        rows = rows.filter(regex_search("contract_type", contract))
    return rows


def job_postings_user_filter(
    spark: SparkSession, data_dir: str, city: str | None = "berg|hof", contract: str | None = "time"
) -> DataFrame:
    """Postings matching the user's city and contract patterns; prints the count and a preview."""
    hits = materialize(filter_postings(postings(spark, data_dir), city, contract), "job-filter")
    preview = hits.orderBy(*ORDER).limit(10).select(*POSTING_KEY, "contract_type", "date_posted").collect()
    print(f"{hits.count()} postings match city={city!r} contract={contract!r}")
    for row in preview:
        print(" | ".join("" if v is None else str(v) for v in row))
    return hits.select(*POSTING_KEY, "contract_type", "date_posted")


def job_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Python postings seen more than once under the same title, company and location."""
    m = keyword_matches(spark, data_dir)
    g = m.groupBy(*POSTING_KEY).agg(
        F.count("*").alias("copies"),
        F.countDistinct("description").alias("descriptions"),
        F.min(F.struct(*ORDER)).alias("first"),
    )
    return g.filter(F.col("copies") >= 2).select(
        *POSTING_KEY,
        "copies",
        "descriptions",
        F.col("first.start_id").alias("first_start_id"),
        F.col("first.page_no").alias("first_page_no"),
        F.col("first.pos").alias("first_pos"),
    )


def company_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards, distinct (title, location) postings and pages per hiring company.

    Distinct counts are exact: one pre-aggregation per (company, title,
    location) and per (company, page), each combined map-side, so a company
    holding a large share of the cards never gathers its rows in one task.
    """
    cards = materialize(extract_job_cards(spark, data_dir), "job-cards")
    n_cards = cards.groupBy("company").agg(F.count("*").alias("n_cards"))
    n_post = cards.select("company", "title", "location").distinct().groupBy("company").agg(
        F.count("*").alias("n_postings")
    )
    n_pages = cards.select("company", "page_url").distinct().groupBy("company").agg(F.count("*").alias("n_pages"))
    return n_cards.join(n_post, "company").join(n_pages, "company")


def job_posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each posting stayed up: its first and last sighting over every board fetch.

    Every usable fetch holding a job card is parsed where it is scanned (not
    only the latest version of each page); a posting is an exact (title,
    company, location).  n_fetches counts the distinct fetches that showed
    it, and days_listed the whole days between its first and last sighting.
    """
    from pagelake.operators.extract import may_contain, parse_pages, write_parsed
    from pagelake.plans.common import spread_for_parsing
    from pagelake.sources.store import is_ok, read_crawl_pages

    pages = read_crawl_pages(spark, data_dir).select("url", "fetched_at", "fetch_id", "status", "html")
    src = spread_for_parsing(pages).filter(is_ok() & may_contain(F.col("html"), ["card-content"]))
    parsed = parse_pages(src, ["jobs"], keep=("url", "fetched_at", "fetch_id"), prefilter=False, copies_of="fetch_id")
    parsed = write_parsed(parsed, "job-fetches")
    cards = parsed.select("fetched_at", "fetch_id", F.explode("jobs").alias("j")).select(
        *job_columns(F.lit(""), F.col("j"))[:3], "fetched_at", "fetch_id"
    )
    span = cards.groupBy(*POSTING_KEY).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.countDistinct("fetch_id").alias("n_fetches"),
    )
    seconds = F.unix_seconds("last_seen_at") - F.unix_seconds("first_seen_at")
    return span.select("*", F.floor(seconds / F.lit(86400)).cast("int").alias("days_listed"))
