"""The page parse: one pass per page, prefilter, and copies within a task."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import StringType, StructField, StructType

from pagelake.operators import extract
from pagelake.operators.extract import parse_pages

PAGE = "<ul class='pager'><li class='next'><a href='page-2.html'>next</a></li></ul><div class='quote'></div>"


def test_copies_of_one_fetch_are_parsed_once_per_task(spark):
    rows = [(1, "u1", PAGE)] * 3 + [(2, "u2", PAGE), (3, "u3", None)]
    pages = spark.createDataFrame(rows, "fetch_id long, url string, html string").coalesce(1)
    out = parse_pages(pages, ["next_href"], keep=("fetch_id", "url"), prefilter=False, copies_of="fetch_id")
    got = sorted((r["fetch_id"], r["next_href"]) for r in out.collect())
    assert got == [(1, "page-2.html"), (2, "page-2.html"), (3, None)]


def test_prefilter_drops_pages_without_the_words(spark):
    # page 3 writes an attribute value with character references, which the
    # JVM-side test cannot read, so it goes to the parser too
    rows = [(1, "u1", PAGE), (2, "u2", "<p>nothing here</p>"), (3, "u3", "<div class=&#113;uote>x</div>")]
    pages = spark.createDataFrame(rows, "fetch_id long, url string, html string")
    out = parse_pages(pages, ["quotes"], keep=("fetch_id",))
    got = sorted((r["fetch_id"], len(r["quotes"])) for r in out.collect())
    assert got == [(1, 1), (3, 1)]


def test_pages_are_parsed_a_few_at_a_time(spark):
    n = 3 * extract.PAGES_AT_ONCE + 1
    schema = StructType([StructField("url", StringType()), StructField("links", extract.KIND_TYPES["links"][0])])
    pages = pa.record_batch([pa.array([f"p{i}" for i in range(n)]), pa.array([f"<a href='{i}'>x</a>" for i in range(n)])], ["url", "html"])
    found = list(extract._page_mapper(["links"], ["url"], "html", schema)(iter([pages])))
    assert max(b.num_rows for b in found) <= extract.PAGES_AT_ONCE
    assert [r["links"][0]["href"] for b in found for r in b.to_pylist()] == [str(i) for i in range(n)]


def test_tasks_are_sent_a_few_pages_at_a_time(spark):
    n, setting = 3 * extract.PAGES_AT_ONCE + 1, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], ["n"])

    sent = [r["n"] for r in extract.write_parsed(spark.range(n, numPartitions=1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(sent) == n and max(sent) <= extract.PAGES_AT_ONCE
    assert spark.conf.get(setting) == before
