"""Structured Streaming jobs over the page store and the API response store.

Each job reads its table as a file stream and runs to the end of the
available input (``availableNow``), checkpointing under its root folder, so
it can be stopped and restarted at any point.

* Aggregations (current page per URL, fetch counts per host and hour, job
  postings) are streaming dedups plus ``groupBy`` aggregations in update
  mode: Spark's state store holds the per-key state and each micro-batch
  upserts only the keys it changed into a versioned result table
  (``run_upsert_stream``).
* Extraction is append-only: a streaming dedup on the row id, a parse or
  explode, and parquet file sinks (job card sightings, API records and
  their quarantine).

Exactly-once: the stream checkpoint replays an unfinished batch with the
same batch id after a restart; the file sink commits each batch once, and
the upsert sink skips a batch whose version ``batch_id + 1`` is already
complete.  State-store aggregates do not depend on micro-batch boundaries
or arrival order, so neither does the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.text import strip_text
from pagelake.operators.extract import parse_pages
from pagelake.plans.api import parsed_responses, records
from pagelake.plans.pages import utc_hour
from pagelake.session import work_path
from pagelake.sinks.tables import _fs
from pagelake.sources.store import API_RESPONSES_SCHEMA, CRAWL_PAGES_SCHEMA, is_ok, table_path, url_host


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A store table read as a stream of newly arriving files.

    A table is normally a folder of part files.  When it is one file, the
    stream reads it through a glob that matches exactly that file, because a
    file stream source needs a folder or a pattern.
    """
    path = table_path(data_dir, name)
    fs, p, _ = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, base = path.rsplit("/", 1)
        path = f"{folder}/[{base[0]}]{base[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _version_exists(spark, root, v) -> bool:
    fs, path, jvm = _fs(spark, f"{root}/v={v}/_SUCCESS")
    return fs.exists(path)


def _latest(spark, root, names):
    """Newest complete version number present for every table in ``names``."""
    from pagelake.sinks.tables import current_version

    vs = [current_version(spark, f"{root}/{n}") for n in names]
    if any(v is None for v in vs):
        return None
    return min(vs)


def _read_final(spark, root, name) -> DataFrame:
    v = _latest(spark, root, [name])
    return spark.read.parquet(f"{root}/{name}/v={v}")


def run_upsert_stream(aggregated: DataFrame, root: str, key: list[str]) -> DataFrame:
    """Drive a streaming aggregation to the end of its input, upserting into a table.

    The aggregation runs in update mode: Spark keeps the per-key state in
    its state store, checkpointed under ``root``, and each micro-batch emits
    only the keys it changed, already holding their new totals.  The sink
    replaces those keys in the versioned result table and writes version
    ``batch_id + 1``; a batch replayed after a restart finds its version
    written and is skipped, so a restart neither loses nor repeats rows.
    """
    spark = aggregated.sparkSession
    table = f"{root}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        v = batch_id + 1
        if _version_exists(spark, table, v):
            return
        prev = _latest(spark, root, ["table"])
        out = batch
        if prev is not None:
            kept = spark.read.parquet(f"{table}/v={prev}").join(batch.select(*key), key, "left_anti")
            out = kept.unionByName(batch)
        out.write.mode("overwrite").parquet(f"{table}/v={v}")

    q = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if _latest(spark, root, ["table"]) is None:
        return spark.createDataFrame([], aggregated.schema)
    return _read_final(spark, root, "table")


# -- page snapshot ------------------------------------------------------------------


def stream_page_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current-page table (latest fetch per URL) up to date from the page stream.

    Stored copies of a fetch are dropped by a streaming dedup on fetch_id;
    the per-URL state holds the winning fetch (greatest fetched_at, then
    fetch_id), so a late row older than the current version changes nothing.
    """
    root = root or work_path(spark, "stream-page-snapshot")
    src = stream_table(spark, data_dir, "crawl_pages", CRAWL_PAGES_SCHEMA).select(
        "fetch_id", "url", "status", "fetched_at"
    )
    latest = (
        src.dropDuplicates(["fetch_id"])
        .groupBy("url")
        .agg(
            F.max_by(F.struct("fetch_id", "status", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("w"),
            F.count("*").alias("n_fetches"),
        )
        .select("url", "w.fetch_id", "w.status", "w.fetched_at", "n_fetches")
    )
    return run_upsert_stream(latest, root, ["url"]).select("url", "fetch_id", "status", "fetched_at", "n_fetches")


# -- fetch status per host and hour ----------------------------------------------------


def status_class(status) -> F.Column:
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), F.lit("none"))
        .when((s >= 200) & (s < 300), F.lit("2xx"))
        .when((s >= 300) & (s < 400), F.lit("3xx"))
        .when((s >= 400) & (s < 500), F.lit("4xx"))
        .when((s >= 500) & (s < 600), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )


def stream_fetch_status_hourly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fetches and body bytes per (host, UTC hour, status class), counted exactly once however late.

    No watermark: every row counts whenever it arrives, so the dedup state
    keeps every fetch_id seen (a RocksDB state store suits that at scale),
    while the counts state holds one row per (host, hour, status class).
    """
    root = root or work_path(spark, "stream-fetch-status")
    src = stream_table(spark, data_dir, "crawl_pages", CRAWL_PAGES_SCHEMA).select(
        "fetch_id", "url", "status", "fetched_at", F.octet_length("html").cast("bigint").alias("bytes")
    )
    key = ["host", "hour", "status_class"]
    counts = (
        src.dropDuplicates(["fetch_id"])
        .groupBy(
            url_host("url").alias("host"), utc_hour(F.col("fetched_at")).alias("hour"), status_class("status").alias("status_class")
        )
        .agg(F.count("*").alias("fetches"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )
    return run_upsert_stream(counts, root, key).select(*key, "fetches", "bytes")


# -- job postings ---------------------------------------------------------------------

POSTING_KEY = ["title", "company", "location"]


def stream_job_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per (title, company, location) over every successful fetch, kept up to date.

    Two stages, each a checkpointed stream:

    1. pages -> card sightings: usable fetches, a streaming dedup on
       fetch_id, one parse per fetch, one row per card, appended to a
       parquet sightings table (the file sink commits each batch once);
    2. sightings -> postings: two update-mode aggregations over the
       sightings stream, one for the first sighting and the count, one for
       the distinct page URLs (a streaming dedup on posting and URL, then a
       count), each upserted into its table.

    Every page is parsed once, and no state holds more than one row per
    fetch, per posting, or per (posting, URL).
    """
    root = root or work_path(spark, "stream-job-postings")
    pages = stream_table(spark, data_dir, "crawl_pages", CRAWL_PAGES_SCHEMA).filter(is_ok())
    fresh = pages.select("fetch_id", "url", "fetched_at", "html").dropDuplicates(["fetch_id"])
    parsed = parse_pages(fresh, ["jobs"], keep=("fetch_id", "url", "fetched_at"))
    cards = parsed.select("fetch_id", "url", "fetched_at", F.explode("jobs").alias("j")).select(
        *[F.coalesce(strip_text(F.col(f"j.{k}")), F.lit("")).alias(k) for k in POSTING_KEY],
        "fetch_id", "url", "fetched_at",
    )
    sightings_path = f"{root}/sightings"
    q = (
        cards.writeStream.format("parquet")
        .option("path", sightings_path)
        .option("checkpointLocation", f"{root}/_checkpoint_sightings")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()

    seen = spark.readStream.schema(cards.schema).parquet(sightings_path)
    first = seen.groupBy(*POSTING_KEY).agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first"), F.count("*").alias("n_sightings")
    )
    urls = seen.dropDuplicates([*POSTING_KEY, "url"]).groupBy(*POSTING_KEY).agg(F.count("*").alias("n_urls"))
    posts = run_upsert_stream(first, f"{root}/postings", POSTING_KEY)
    n_urls = run_upsert_stream(urls, f"{root}/urls", POSTING_KEY)
    return posts.join(n_urls, POSTING_KEY, "left").select(
        *POSTING_KEY,
        F.col("first.fetch_id").alias("first_fetch_id"),
        F.col("first.fetched_at").alias("first_seen_at"),
        "n_sightings",
        F.coalesce("n_urls", F.lit(0)).cast("bigint").alias("n_urls"),
    )


# -- API records ------------------------------------------------------------------------


def stream_api_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Explode arriving API responses into app records; unparsable bodies go to quarantine.

    Two append-only streams over the same source, each with a streaming
    dedup on response_id: records to one parquet folder, bodies that do not
    parse to another.  The file sink logs every committed batch, so a
    restart neither loses nor duplicates output files.
    """
    root = root or work_path(spark, "stream-api-records")
    fresh = (
        stream_table(spark, data_dir, "api_responses", API_RESPONSES_SCHEMA)
        .select("response_id", "body")
        .dropDuplicates(["response_id"])
    )
    parsed = parsed_responses(fresh)
    outputs = {
        "records": records(parsed).select("response_id", "pos", "title", "product_id", "developer", "rating"),
        "quarantine": parsed.filter(~F.col("parse_ok")).select("response_id", "body"),
    }
    for name, rows in outputs.items():
        q = (
            rows.writeStream.format("parquet")
            .option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/_checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return spark.read.schema(outputs["records"].schema).parquet(f"{root}/records")
