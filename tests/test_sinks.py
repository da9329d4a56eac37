"""Writers: CSV dialect, JSON Lines, and the GraphML / GEXF documents."""

from __future__ import annotations

import csv
import glob
import json
import os
import xml.etree.ElementTree as ET

from conftest import data_dir
from helpers import rows_of
from pagelake.plans import pages
from pagelake.sinks.files import write_csv, write_json


def read_parts(path, pattern):
    return [open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, pattern)))]


def test_csv_writes_null_and_empty_alike_and_quotes_minimally(spark, out_dir):
    df = spark.createDataFrame(
        [(1, None, "a,b"), (2, "", 'say "hi"'), (3, " padded ", "line\nbreak")], "id int, x string, y string"
    )
    path = write_csv(df.coalesce(1), out_dir + "/t")
    text = "".join(read_parts(path, "part-*.csv"))
    rows = list(csv.reader(text.splitlines(keepends=True)))
    assert rows[0] == ["id", "x", "y"]
    assert rows[1:] == [["1", "", "a,b"], ["2", "", 'say "hi"'], ["3", " padded ", "line\nbreak"]]


def test_csv_of_an_empty_table_keeps_its_header(spark, out_dir):
    df = spark.createDataFrame([], "category string, avg_price double")
    path = write_csv(df, out_dir + "/empty")
    assert "".join(read_parts(path, "part-*.csv")).splitlines()[0] == "category,avg_price"


def test_json_lines_keep_nulls_and_non_ascii(spark, out_dir):
    df = spark.createDataFrame([("Zoë “quoted”", None, ["a"])], "text string, author string, tags array<string>")
    path = write_json(df.coalesce(1), out_dir + "/j")
    lines = "".join(read_parts(path, "part-*.json")).splitlines()
    assert "Zoë “quoted”" in lines[0]
    assert json.loads(lines[0]) == {"text": "Zoë “quoted”", "author": None, "tags": ["a"]}


def _document(path):
    return "\n".join(t.rstrip("\n") for t in read_parts(path, "part-*") if t) + "\n"


def test_small_merges_leave_other_buckets_alone(spark, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "pages").glob("data-*/**/*.parquet")}

    store, table = str(tmp_path / "store"), str(tmp_path)
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/crawl_pages.parquet")
    one = rows.orderBy("fetched_at", "fetch_id").tail(1)[0].url
    rows.filter(rows.url != one).write.parquet(f"{store}/crawl_pages.parquet")
    pages.page_snapshot_upsert(spark, store, table)
    before = files()
    rows.filter(rows.url == one).write.parquet(f"{store}2/crawl_pages.parquet")
    out = pages.page_snapshot_upsert(spark, f"{store}2", table)
    after = files()
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert rows_of(out) == rows_of(pages.page_snapshot_upsert(spark, data_dir("sf0.001")))
