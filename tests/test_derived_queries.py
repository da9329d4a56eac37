"""Extraction, statistics, cleaning and graph queries against plain-Python versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

import bruteforce as bf
from conftest import data_dir
from helpers import norm, rows_of
from pagelake.plans import api, books, categories, jobs, pages, totals

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def store(request):
    return request.param, bf.Store(data_dir(request.param))


def same(df, expected, columns=None):
    assert rows_of(df, columns) == sorted((tuple(norm(v) for v in r) for r in expected), key=repr)


def test_clean_job_cards(spark, store):
    scale, s = store
    want = []
    for u, pos, *vals in bf.extract_job_cards(s):
        j = bf.clean_job(dict(zip(["title", "company", "location", "date_posted", "apply_url", "description"], vals)))
        want.append((u, pos, j["title"], j["company"], j["location"], j["date_posted"], j["contract_type"], j["apply_url"]))
    same(jobs.clean_job_cards(spark, data_dir(scale)), want)


def test_job_keyword_matches(spark, store):
    scale, s = store
    keys = ["title", "company", "location", "date_posted", "apply_url", "description"]
    same(jobs.job_keyword_matches(spark, data_dir(scale)),
         [(sid, n, pos, *[j[k] for k in keys]) for sid, n, pos, j in bf.job_keyword_matches(s)])


def test_job_dedup_report(spark, store):
    scale, s = store
    same(jobs.job_dedup_report(spark, data_dir(scale)), bf.job_dedup_report(s))


def test_company_posting_counts(spark, store):
    scale, s = store
    same(jobs.company_posting_counts(spark, data_dir(scale)), bf.company_posting_counts(s))


def test_job_counts_and_user_filter(spark, store):
    scale, s = store
    rows = bf.job_postings_clean(s)
    by_loc, by_contract = defaultdict(int), defaultdict(int)
    for r in rows:
        by_loc[r[5]] += 1
        by_contract[r[9]] += 1
    same(jobs.jobs_by_location(spark, data_dir(scale)), list(by_loc.items()))
    same(jobs.jobs_by_contract(spark, data_dir(scale)), list(by_contract.items()))
    picked = [(r[3], r[4], r[5], r[9], r[6]) for r in rows
              if re.search("berg|hof", r[5], re.I) and re.search("time", r[9], re.I)]
    same(jobs.job_postings_user_filter(spark, data_dir(scale)), picked)


def test_catalogue_statistics(spark, store):
    scale, s = store
    d = data_dir(scale)
    rows = bf.catalogue_books(s)
    ratings = defaultdict(int)
    for b in rows:
        if b["rating"] is not None:
            ratings[b["rating"]] += 1
    same(books.rating_distribution(spark, d), list(ratings.items()))
    same(books.rating_price_corr(spark, d), [bf.pearson([(b["rating"], b["price"]) for b in rows])])
    same(books.price_histogram(spark, d), bf.hist([b["price"] for b in rows]))
    key = ["start_id", "page_no", "pos"]
    same(books.out_of_stock_books(spark, d),
         [tuple(b[c] for c in key + ["title", "price", "rating", "stock", "detail_url"]) for b in rows if b["stock"] == 0])
    alerts = sorted((tuple(b[c] for c in key + ["title", "price", "rating"]) for b in rows
                     if b["price"] is not None and b["price"] > 50.0))
    same(books.price_alerts(spark, d), alerts)
    same(books.price_alert_preview(spark, d), [(i + 1, *a) for i, a in enumerate(alerts[:10])])


def test_detail_statistics(spark, store):
    scale, s = store
    d = data_dir(scale)
    enriched = bf.book_detail_enrichment(s)
    groups = defaultdict(list)
    for r in enriched:
        if r[6] is not None:
            groups[r[6]].append(r)
    avg, stats, stock = [], [], []
    for cat, rs in groups.items():
        prices = [r[4] for r in rs if r[4] is not None]
        avg.append((cat, bf._mean(prices)))
        stats.append((cat, min(prices) if prices else None, max(prices) if prices else None, bf._mean(prices), bf.median(prices)))
        stock.append((cat, len(rs), sum(1 for r in rs if r[9] == 0), sum(r[9] for r in rs if r[9] is not None)))
    same(books.avg_price_by_category(spark, d), avg)
    same(books.price_stats_by_category(spark, d), stats)
    same(books.stock_by_category(spark, d), stock)
    cat_of = {r[:3]: r[6] for r in enriched}
    same(books.rating_price_points(spark, d),
         [(b["start_id"], b["page_no"], b["pos"], b["rating"], b["price"], cat_of[(b["start_id"], b["page_no"], b["pos"])], b["title"])
          for b in bf.catalogue_books(s)])


def test_category_statistics(spark, store):
    scale, s = store
    d = data_dir(scale)
    ranking = bf.category_ranking(s)
    same(categories.category_stats(spark, d), [r[:6] for r in ranking])
    same(categories.weighted_avg_price(spark, d), [(r[0], r[1], r[6]) for r in ranking])


def test_approx_price_quantiles(spark, store):
    scale, s = store
    groups = defaultdict(list)
    for root, name, _, _, _, p, _ in bf.books_by_category(s):
        if p is not None:
            groups[(root, name)].append(p)
    got = {(r["start_url"], r["category"]): r for r in categories.approx_price_quantiles_by_category(spark, data_dir(scale)).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices.sort()
        n = len(prices)
        r = got[k]
        assert r["n"] == n
        slack = max(1, int(0.01 * n))
        for tenths, col in ((5, "p50"), (9, "p90")):
            exact = -(-n * tenths // 10)  # ceil(q * n) in integers
            ranks = [i + 1 for i, p in enumerate(prices) if p == r[col]]
            assert any(abs(rank - exact) <= slack for rank in ranks)


def test_crawl_totals(spark, store):
    scale, s = store
    roots = sorted({u for _, u in s.starts_of("category_index") if s.ok(u)})
    n_categories = sum(len(s.categories(r)) for r in roots)
    cat = bf.catalogue_books(s)
    want = (n_categories, len(bf.books_by_category(s)), len(cat), sum(1 for b in cat if b["stock"] == 0),
            sum(1 for b in cat if b["price"] is not None and b["price"] > 50.0), len(bf.job_postings_clean(s)),
            len(bf.quote_rows(s)))
    same(totals.crawl_totals(spark, data_dir(scale)), [want])


def test_extract_page_links(spark, store):
    scale, s = store
    same(pages.extract_page_links(spark, data_dir(scale)), bf.extract_page_links(s))


def test_listing_details_export(spark, store, out_dir):
    scale, s = store
    same(books.listing_details_export(spark, data_dir(scale), out_dir), bf.listing_details_export(s))


def test_extract_records_generic_with_caller_fields(spark, store):
    scale, s = store
    fields = {"text": ("text", "span.text"), "author": ("attr", "a", "href"), "tags": ("texts", "a.tag")}
    got = pages.extract_records_generic(spark, data_dir(scale), container="div.quote", fields=fields)
    want = []
    for u in s.ok_urls():
        d = s.doc(u)
        for pos, q in enumerate(d.find_all(0, "div.quote")):
            t, a = d.find(q, "span.text"), d.find(q, "a")
            want.append((u, pos, None if t is None else d.text(t), None if a is None else d.attrs[a].get("href"),
                         tuple(d.text(x) for x in d.find_all(q, "a.tag"))))
    same(got, want)


def test_page_snapshot_merge_is_idempotent(spark, tmp_path):
    d = data_dir("odd")
    root = str(tmp_path / "snapshot")
    first = rows_of(pages.page_snapshot_upsert(spark, d, root))
    again = rows_of(pages.page_snapshot_upsert(spark, d, root))
    assert first == again


def test_category_price_moves(spark, store):
    scale, s = store
    groups = defaultdict(list)
    for _, detail_url, _, _, _, old, new, _ in bf.price_change_events(data_dir(scale)):
        cat = s.detail(detail_url)["main_category"] if s.ok(detail_url) else None
        groups[cat].append((detail_url, old, new))
    want = []
    for cat, v in groups.items():
        pct = [(n - o) / o * 100.0 for _, o, n in v if o != 0]
        want.append((cat, len(v), len({u for u, _, _ in v}), sum(1 for _, o, n in v if n > o),
                     sum(1 for _, o, n in v if n < o), bf._mean(pct)))
    got = rows_of(books.category_price_moves(spark, data_dir(scale)))
    want = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for g, w in zip(got, want):
        assert (g[5] is None and w[5] is None) or abs(g[5] - w[5]) < 1e-6


def test_stock_change_events(spark, store):
    import pandas as pd

    from pagelake.functions import dom

    scale, _ = store
    p = pd.read_parquet(f"{data_dir(scale)}/crawl_pages.parquet").drop_duplicates("fetch_id")
    p = p[(p.status == 200) & p.html.notna()].sort_values(["fetched_at", "fetch_id"])
    seq = defaultdict(list)
    for r in p.itertuples(index=False):
        d = dom.parse_html(r.html)
        i = d.find(0, 'p[class="instock availability"]')
        if i is not None:
            seq[r.url].append((r.fetch_id, bf.first_number(d.text(i)), r.fetched_at))
    want = []
    for url, fs in seq.items():
        for (oid, old, _), (nid, new, at) in zip(fs, fs[1:]):
            if old != new:
                kind = "sold_out" if new == 0 else "restocked" if old == 0 else "changed"
                want.append((url, oid, nid, old, new, kind, at))
    same(books.stock_change_events(spark, data_dir(scale)), want)


def test_api_title_variants(spark, store):
    import json

    import pandas as pd

    scale, _ = store
    r = pd.read_parquet(f"{data_dir(scale)}/api_responses.parquet").drop_duplicates("response_id")
    spell = defaultdict(lambda: [0, None])
    for row in r.itertuples(index=False):
        try:
            body = json.loads(row.body) if row.body is not None else None
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("apps"), list):
            continue
        for e in body["apps"]:
            t = e.get("title") if isinstance(e, dict) else None
            if t is None:
                continue
            t = t if isinstance(t, str) else json.dumps(t)
            c = spell[(t.strip().lower(), t)]
            c[0] += 1
            c[1] = row.response_id if c[1] is None else min(c[1], row.response_id)
    keys = defaultdict(int)
    for k, _ in spell:
        keys[k] += 1
    want = [(k, t, keys[k], n, first) for (k, t), (n, first) in spell.items() if keys[k] >= 2]
    same(api.api_title_variants(spark, data_dir(scale)), want)


def test_job_posting_lifetimes(spark, store):
    import pandas as pd

    from pagelake.functions import dom

    scale, _ = store
    p = pd.read_parquet(f"{data_dir(scale)}/crawl_pages.parquet").drop_duplicates("fetch_id")
    p = p[(p.status == 200) & p.html.notna()]
    acc = {}
    for r in p.itertuples(index=False):
        d = dom.parse_html(r.html)
        for card in d.find_all(0, "div.card-content"):
            def t(sel):
                i = d.find(card, sel)
                return "" if i is None else d.text(i).strip()

            key = (t("h2.title"), t("h3.company"), t("p.location"))
            lo, hi, ids = acc.get(key, (r.fetched_at, r.fetched_at, set()))
            acc[key] = (min(lo, r.fetched_at), max(hi, r.fetched_at), ids | {r.fetch_id})
    want = [(*k, lo, hi, len(ids), int((hi - lo).total_seconds() // 86400)) for k, (lo, hi, ids) in acc.items()]
    same(jobs.job_posting_lifetimes(spark, data_dir(scale)), want)


def test_postings_of_several_keywords(spark, store, out_dir):
    scale, s = store
    keywords = ["machine learning", "python", "java", "python", "a.b"]
    want = [(k, *row) for k in dict.fromkeys(keywords) for row in bf.job_postings_clean(s, k)]
    same(jobs.job_postings_by_keyword(spark, data_dir(scale), keywords, out_dir), want)
    assert jobs.job_postings_by_keyword(spark, data_dir(scale), [], f"{out_dir}-none").count() == 0


def test_price_change_rates(spark, store):
    scale, _ = store
    got = {r["host"]: tuple(r)[1:] for r in books.price_change_rates(spark, data_dir(scale)).collect()}
    want = bf.price_change_rates(data_dir(scale))
    assert got.keys() == want.keys() and {h: r[:2] for h, r in got.items()} == {h: r[:2] for h, r in want.items()}
    for host, (*_, rate) in want.items():
        assert got[host][2] == (None if rate is None else pytest.approx(rate, rel=1e-3))


def test_price_change_rates_of_made_up_times():
    """Of many equal waits a known share changed, which fixes the rate."""
    import pandas as pd

    def rate(changed, steady, days):
        rows = [("h", c, n, n * days) for c, n in ((True, changed), (False, steady)) if n]
        return books._change_rate(pd.DataFrame(rows, columns=["host", "changed", "n", "days"]))["changes_per_day"][0]

    assert rate(30, 10, 2.0) == pytest.approx(-math.log(0.25) / 2, rel=1e-4)
    assert rate(30, 10, 4.0) == pytest.approx(rate(30, 10, 2.0) / 2, rel=1e-4)
    assert rate(0, 10, 2.0) == 0 and pd.isna(rate(10, 0, 2.0))
