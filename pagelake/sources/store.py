"""Readers for the crawl store: fetched pages, start URLs, search-API responses.

Every reader declares its schema, so a drifting file fails loudly instead of
being re-inferred, and Catalyst can prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRAWL_PAGES_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("html", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("stored_at", TimestampType()),
    ]
)

START_URLS_SCHEMA = StructType(
    [
        StructField("start_id", LongType()),
        StructField("kind", StringType()),
        StructField("url", StringType()),
        StructField("added_at", TimestampType()),
    ]
)

API_RESPONSES_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("query", StringType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

START_KINDS = ("catalogue", "category_index", "listing", "job_board", "quote_site")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CRAWL_PAGES_SCHEMA).parquet(table_path(data_dir, "crawl_pages"))


def read_start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(START_URLS_SCHEMA).parquet(table_path(data_dir, "start_urls"))


def read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(API_RESPONSES_SCHEMA).parquet(table_path(data_dir, "api_responses"))


def is_ok(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A usable fetch: HTTP 200 with a body (an empty body still counts)."""
    status = F.col(status) if isinstance(status, str) else status
    html = F.col(html) if isinstance(html, str) else html
    return F.coalesce((status == 200) & html.isNotNull(), F.lit(False))


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch_id.  Rows sharing a fetch_id are identical copies.

    ``dropDuplicates`` on the id alone keeps an arbitrary copy, which is
    exact here because the copies are equal in every column.
    """
    return pages.dropDuplicates(["fetch_id"])


def latest_pages(pages: DataFrame, columns=("url", "status", "html", "fetched_at", "fetch_id")) -> DataFrame:
    """The current version of every URL: its row latest by (fetched_at, fetch_id).

    One shuffle on ``url``.  Only the listed columns travel through it, and
    ``row_number() == 1`` lets Spark cut each URL's group to one row as the
    sorted partition streams by.  Copies of a fetch are identical, so which
    copy wins does not matter.
    """
    cols = list(dict.fromkeys(list(columns) + ["url", "fetched_at", "fetch_id"]))
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        pages.select(*cols)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
        .select(*columns)
    )


def latest_ok_pages(pages: DataFrame) -> DataFrame:
    """Latest version of each URL, kept only when that fetch succeeded: (url, html)."""
    latest = latest_pages(pages, ("url", "status", "html"))
    return latest.filter(is_ok()).select("url", "html")


def url_host(url: Column | str) -> Column:
    """Lower-cased authority: after the first '://', up to '/', '?' or '#'.  '' if none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
