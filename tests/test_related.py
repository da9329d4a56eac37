"""Link rank, similar texts, shared tags, frontier, health and price comparison against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import regex

import bruteforce as bf
from conftest import data_dir
from helpers import norm, rows_of
from pagelake.functions import dom
from pagelake.operators.linkrank import link_rank
from pagelake.operators.overlap import most_shared_tags
from pagelake.plans import books, pages

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def store(request):
    return data_dir(request.param), bf.Store(data_dir(request.param))


def same(df, expected):
    assert rows_of(df) == sorted((tuple(norm(v) for v in r) for r in expected), key=repr)


def links_of(s):
    return {(u, link.split("#", 1)[0]) for u, _, _, link, _ in bf.extract_page_links(s)}


# -- link rank


def plain_rank(urls, links):
    place = {u: i for i, u in enumerate(urls)}
    edges = {(place[a], place[b]) for a, b in links if a != b and a in place and b in place}
    n = len(urls)
    moves = np.zeros((n, n))
    out = Counter(a for a, _ in edges)
    for a, b in edges:
        moves[b, a] = 1 / out[a]
    moves[:, [i for i in range(n) if not out[i]]] = 1 / n
    rank = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15))
    n_in = Counter(b for _, b in edges)
    return {u: (rank[i], n_in[i], out[i]) for u, i in place.items()}


def check_rank(df, want):
    got = {r.url: (r["rank"], r.n_in, r.n_out) for r in df.collect()}
    assert got.keys() == want.keys()
    for u, (rank, n_in, n_out) in want.items():
        assert got[u][1:] == (n_in, n_out)
        assert abs(got[u][0] - rank) <= 1e-3 * rank


def test_page_link_rank(spark, store):
    folder, s = store
    check_rank(pages.page_link_rank(spark, folder), plain_rank(s.ok_urls(), links_of(s)))


def test_rank_of_a_ring_a_chain_and_pages_alone(spark):
    links = [(f"r{i}", f"r{(i + 1) % 30}") for i in range(30)] + [(f"c{i}", f"c{i + 1}") for i in range(40)]
    links += [("a", "a"), ("a", "unknown"), ("r1", "r2"), ("x", "y"), ("y", "x")] + [(f"r{i}", "x") for i in range(30)]
    urls = sorted({u for u, _ in links} | {"c40"})
    df = link_rank(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(links, "url string, link string"))
    check_rank(df, plain_rank(urls, links))


def test_rank_without_links_or_pages(spark):
    no_links = spark.createDataFrame([], "url string, link string")
    check_rank(link_rank(spark.createDataFrame([("a",), ("b",)], "url string"), no_links), {"a": (1, 0, 0), "b": (1, 0, 0)})
    assert link_rank(no_links.select("url"), no_links).count() == 0


# -- similar texts


def plain_similarity(texts):
    words = {i: Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", t.lower())) for i, t in texts}
    held = Counter(w for c in words.values() for w in c)
    weights = {i: {w: n * math.log(len(texts) / held[w]) for w, n in c.items()} for i, c in words.items()}
    size = {i: math.sqrt(sum(x * x for x in w.values())) for i, w in weights.items()}

    def cosine(a, b):
        dot = sum(x * weights[b].get(w, 0) for w, x in weights[a].items())
        return dot / (size[a] * size[b]) if dot else 0.0

    return cosine


def check_similar(rows, texts, k, share):
    cosine = plain_similarity(texts)
    ids = [i for i, _ in texts]
    total = 0.0
    for a, b, s in rows:
        assert a != b and math.isclose(s, cosine(a, b), rel_tol=1e-3)
        total += s
    assert len({(a, b) for a, b, _ in rows}) == len(rows)
    assert max(Counter(a for a, _, _ in rows).values(), default=0) <= k
    assert total >= share * sum(sum(sorted((cosine(a, b) for b in ids if b != a), reverse=True)[:k]) for a in ids)


def test_similar_books(spark, store):
    folder, s = store
    texts = [(r[0], r[3]) for r in bf.extract_book_details(s) if r[3]]
    check_similar([tuple(r) for r in books.similar_books(spark, folder).collect()], texts, 10, 0.999)


# -- shared tags


def plain_overlap(tags, k):
    out = []
    for a in tags:
        shared = sorted((-len(tags[a] & tags[b]), b.encode(), b) for b in tags if b != a and tags[a] & tags[b])
        out += [(a, i, b, -n) for i, (n, _, b) in enumerate(shared[:k], 1)]
    return out


@pytest.mark.parametrize("popular", [0, 6, 1000])
def test_popular_tags_change_nothing(spark, popular):
    rng = random.Random(5)
    tags = {f"n{i:03}": {"all"} | {f"t{min(int(rng.expovariate(0.2)), 40)}" for _ in range(rng.randint(0, 6))} for i in range(150)}
    tags["\U0001f388"], tags["～"] = {"all", "t1"}, {"all", "t1"}
    rows = [(n, t) for n, ts in tags.items() for t in ts] * 2 + [(None, "all"), ("n000", None)]
    same(most_shared_tags(spark.createDataFrame(rows, "name string, tag string"), 4, popular), plain_overlap(tags, 4))


# -- frontier, health, prices


def test_crawl_frontier(spark, store):
    folder, s = store
    wanted = defaultdict(set)
    for u in s.starts.url:
        wanted[u]
    for u, link in links_of(s):
        if "://" in link and bf.host(link) == bf.host(u):
            wanted[link].add(u)
    fetches = defaultdict(list)
    for r in pd.read_parquet(f"{folder}/crawl_pages.parquet").drop_duplicates("fetch_id").itertuples(index=False):
        fetches[r.url].append((r.fetched_at, r.fetch_id, r.status == 200 and r.html is not None))
    starts, out = set(s.starts.url), []
    for u, sources in wanted.items():
        if s.ok(u):
            continue
        failures = 0
        for _, _, ok in sorted(fetches[u], reverse=True):
            if ok:
                break
            failures += 1
        last = s.latest.get(u)
        out.append((u, "failed" if last else "absent", u in starts, len(sources),
                    None if last is None or pd.isna(last.status) else int(last.status), last and last.fetched_at, failures))
    same(pages.crawl_frontier(spark, folder), out)


def test_extraction_health(spark, store):
    folder, _ = store
    whole = pd.read_parquet(f"{folder}/crawl_pages.parquet").drop_duplicates("fetch_id")
    records, missing = Counter(), Counter()
    for r in whole[(whole.status == 200) & whole.html.notna()].itertuples(index=False):
        one = bf.Store.__new__(bf.Store)
        one.latest, one._docs = {r.url: r}, {r.url: dom.parse_html(r.html)}
        at = (bf.host(r.url), r.fetched_at.date())
        for kind, found in (("book", one.cards(r.url)), ("job", one.jobs(r.url)), ("quote", one.quotes(r.url))):
            for record in found:
                for field, v in record.items():
                    records[(*at, kind, field)] += 1
                    missing[(*at, kind, field)] += v is None or v == [] or isinstance(v, str) and not v.strip()
    same(pages.extraction_health(spark, folder), [(*k, n, missing[k]) for k, n in records.items()])


def test_book_price_comparison(spark, store):
    folder, s = store
    offers = defaultdict(lambda: defaultdict(list))
    for b in bf.catalogue_books(s):
        title = (b["title"] or "").strip().lower()
        if title and b["price"] is not None:
            offers[title][b["start_id"]].append((b["price"], b["start_id"], b["page_no"], b["pos"], b["detail_url"]))
    out = []
    for title, shops in offers.items():
        if len(shops) > 1:
            least = [min(rows)[0] for rows in shops.values()]
            best = min(row for rows in shops.values() for row in rows)
            out.append((title, len(shops), min(least), max(least), sum(least) / len(least), best[1], best[4]))
    same(books.book_price_comparison(spark, folder), out)
