"""Files the pipelines leave behind: run-stamped snapshots and ordered rankings."""

from __future__ import annotations

import csv
import glob
import os
import re

from conftest import data_dir
from pagelake.plans import books, categories, jobs


def read_csv_parts(path):
    rows = []
    for p in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(p, encoding="utf-8", newline="") as f:
            r = list(csv.reader(f))
        if r:
            header, body = r[0], r[1:]
            rows += [dict(zip(header, x)) for x in body]
    return rows


def test_cleaned_postings_are_kept_under_a_run_stamp(spark, out_dir):
    out = jobs.job_postings_clean(spark, data_dir("sf0.001"), out_dir)
    runs = os.listdir(os.path.join(out_dir, "python_jobs_clean"))
    stamps = [r for r in runs if r.startswith("run_id=")]
    assert len(stamps) == 1 and re.fullmatch(r"run_id=\d{8}_\d{6}", stamps[0])
    rows = read_csv_parts(os.path.join(out_dir, "python_jobs_clean", stamps[0]))
    assert len(rows) == out.count()


def test_postings_for_another_keyword(spark, out_dir):
    found = jobs.job_postings_clean(spark, data_dir("sf0.001"), out_dir, keyword="a").collect()
    assert found and all("a" in f"{r['title']} {r['description']}".lower() for r in found)
    assert any("python" not in f"{r['title']} {r['description']}".lower() for r in found)


def test_market_files_by_category_have_categories(spark, out_dir):
    market = books.catalogue_market_crawl(spark, data_dir("sf0.001"), out_dir)
    assert market.filter("category IS NOT NULL").isEmpty()
    want = {r["category"] for r in books.avg_price_by_category(spark, data_dir("sf0.001")).collect()}
    for name in ("avg_price_by_category", "price_stats_by_category"):
        assert {r["category"] for r in read_csv_parts(os.path.join(out_dir, name))} == want != set()


def test_ranking_csv_is_ordered_by_mean_price_then_category(spark, out_dir):
    ranking = categories.category_ranking_crawl(spark, data_dir("odd"), out_dir)
    rows = read_csv_parts(os.path.join(out_dir, "category_ranking"))
    assert len(rows) == ranking.count()
    keys = [(-(float(r["prix_moyen"]) if r["prix_moyen"] else float("-inf")), r["category"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1]))
