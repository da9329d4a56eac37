"""A lasting table of what the stored pages hold, so that each fetch is parsed once.

``refresh_facts`` parses the fetches that a folder doesn't hold yet and adds
them to it.  ``use_facts`` makes the page queries of a session read that
folder instead of page bodies; each query first adds the fetches that have
come in since, so its result is the one it gives without the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.operators.extract import KIND_TYPES, few_pages_at_a_time, parse_pages
from pagelake.session import materialize_observed
from pagelake.sinks.tables import folder_exists
from pagelake.sources.store import CRAWL_PAGES_SCHEMA, is_ok, read_crawl_pages

_FETCH = ["fetch_id", "url", "status", "fetched_at", "ok"]


def facts_schema() -> StructType:
    """fetch_id, url, status, fetched_at, ok, and a column for each kind of record found on the page."""
    schema = StructType([CRAWL_PAGES_SCHEMA[c] for c in _FETCH[:-1]]).add("ok", "boolean")
    for kind, (dtype, _) in KIND_TYPES.items():
        schema.add(kind, dtype)
    return schema


def read_facts(spark: SparkSession, facts_dir: str) -> DataFrame:
    """One row for each fetch in the folder; record columns are null for fetches that failed."""
    if not folder_exists(spark, facts_dir):
        return spark.createDataFrame([], facts_schema())
    return spark.read.schema(facts_schema()).parquet(facts_dir)


def refresh_facts(spark: SparkSession, data_dir: str, facts_dir: str) -> DataFrame:
    """Add the store's unseen fetches to the facts in ``facts_dir`` and return the whole table.

    A folder belongs to one store.  Which fetches are new is told from their
    ids alone, without page bodies.  Their least id limits what is read of
    the store: ids rise with time, so row groups of older fetches are skipped.
    Files are only added, and each holds whole fetches, so a run that stops
    half-way is finished by the next one.  Runs must not overlap.
    """
    pages = read_crawl_pages(spark, data_dir)
    known = read_facts(spark, facts_dir).select("fetch_id")
    # Written first, so that a few new ids are known to be few and no page body is shuffled to meet them.
    unseen, m = materialize_observed(
        pages.select("fetch_id").distinct().join(known, "fetch_id", "left_anti"), "unseen", n=F.count(F.lit(1)), first=F.min("fetch_id")
    )
    if m["n"]:
        new = pages.filter(F.col("fetch_id") >= m["first"])
        if not known.isEmpty():
            new = new.join(unseen, "fetch_id", "left_semi")
        source = new.select(*_FETCH[:-1], is_ok().alias("ok"), F.when(is_ok(), F.col("html")).alias("html"))
        # Parsing takes far longer than moving a page, so the work is dealt out evenly, copies of a fetch to one task.
        dealt = source.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fetch_id")
        parsed = parse_pages(dealt, list(KIND_TYPES), keep=_FETCH, prefilter=False, copies_of="fetch_id")
        with few_pages_at_a_time(spark):
            parsed.write.mode("append").parquet(facts_dir)
    return read_facts(spark, facts_dir)


def _setting(data_dir: str) -> str:
    return f"pagelake.facts.{data_dir.rstrip('/')}"


def use_facts(spark: SparkSession, data_dir: str, facts_dir: str | None) -> None:
    """Let this session's page queries over ``data_dir`` read the facts in ``facts_dir``; None ends it."""
    if facts_dir is None:
        spark.conf.unset(_setting(data_dir))
    else:
        spark.conf.set(_setting(data_dir), facts_dir)


def facts_in_use(spark: SparkSession, data_dir: str) -> str | None:
    return spark.conf.get(_setting(data_dir), None)
