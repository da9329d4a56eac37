"""Streaming jobs: files arriving in several batches, with stops in between,
give the same tables as one batch run over all rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import duck_rows, rows_of
from pagelake.plans import api, pages
from pagelake.streaming import jobs as streams


def split_table(src_dir, dst_dir, table, order, parts):
    """Copy ``table`` as ``parts`` files, in ``order``; returns their paths."""
    t = pq.read_table(f"{src_dir}/{table}.parquet").sort_by(order)
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


CASES = {
    "stream_page_snapshot": (streams.stream_page_snapshot, pages.CURRENT_FETCH_PER_URL_SQL, "crawl_pages", "stored_at"),
    "stream_fetch_status_hourly": (streams.stream_fetch_status_hourly, pages.FETCH_STATUS_HOURLY_SQL, "crawl_pages", "stored_at"),
    "stream_api_records": (streams.stream_api_records, api.STREAMED_API_RECORDS_SQL, "api_responses", "fetched_at"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_restarts_equals_batch(spark, tmp_path, name):
    fn, sql, table, order = CASES[name]
    src = data_dir("odd")
    staged = str(tmp_path / "incoming")
    hidden = str(tmp_path / "later")
    os.makedirs(hidden)
    paths = split_table(src, staged, table, [(order, "ascending")], 3)
    # hold back the last two files: they "arrive" after the first run stops
    held = []
    for p in paths[1:]:
        q = os.path.join(hidden, os.path.basename(p))
        os.rename(p, q)
        held.append((q, p))
    root = str(tmp_path / "state")
    fn(spark, staged, root=root)
    for q, p in held:
        os.rename(q, p)
        fn(spark, staged, root=root)
    final = fn(spark, staged, root=root)
    assert rows_of(final) == duck_rows(sql, src, [table], final.columns)


def test_stream_job_postings_counts_each_fetch_once(spark, tmp_path):
    src = data_dir("sf0.001")
    root = str(tmp_path / "state")
    first = rows_of(streams.stream_job_postings(spark, src, root=root))
    again = rows_of(streams.stream_job_postings(spark, src, root=root))
    assert first == again
    assert all(r[5] >= 1 and r[6] >= 1 for r in first)


def test_stream_job_postings_equals_plain_count_over_every_fetch(spark, tmp_path):
    import pandas as pd

    from helpers import norm
    from pagelake.functions import dom

    src = data_dir("odd")
    staged = str(tmp_path / "incoming")
    split_table(src, staged, "crawl_pages", [("stored_at", "ascending")], 3)
    got = rows_of(streams.stream_job_postings(spark, staged, root=str(tmp_path / "state")))

    p = pd.read_parquet(f"{src}/crawl_pages.parquet").drop_duplicates("fetch_id")
    p = p[(p.status == 200) & p.html.notna()]
    acc = {}
    for r in p.itertuples(index=False):
        d = dom.parse_html(r.html)
        for card in d.find_all(0, "div.card-content"):
            def t(sel):
                i = d.find(card, sel)
                return "" if i is None else d.text(i).strip()

            key = (t("h2.title"), t("h3.company"), t("p.location"))
            first, n, urls = acc.get(key, ((r.fetched_at, r.fetch_id), 0, set()))
            acc[key] = (min(first, (r.fetched_at, r.fetch_id)), n + 1, urls | {r.url})
    want = sorted(
        (tuple(norm(v) for v in (*k, f[1], f[0], n, len(u))) for k, (f, n, u) in acc.items()), key=repr
    )
    assert got == want
