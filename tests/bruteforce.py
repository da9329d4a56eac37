"""Plain-Python versions of the crawl-store queries, for small test tables.

Each function reads the parquet tables with pandas and computes a query's
result with ordinary loops, dicts and sorting -- one page at a time, one
chain at a time -- so it shares nothing with the Spark plans except the
per-page element tree (``pagelake.functions.dom``), which has its own tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd

from pagelake.functions import dom

RATINGS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
_URI = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)


# -- scalar helpers ----------------------------------------------------------------


def resolve(base: str | None, ref: str | None) -> str | None:
    """RFC 3986 section 5.2 reference resolution, no normalisation."""
    if base is None or ref is None:
        return None

    def parts(u):
        m = _URI.match(u)
        return m.group(1), m.group(2), m.group(3) or "", m.group(4), m.group(5)

    def dots(path):
        out = []
        segs = path.split("/")
        absolute = path.startswith("/")
        if absolute:
            segs = segs[1:]
        for i, s in enumerate(segs):
            last = i == len(segs) - 1
            if s == ".":
                if last:
                    out.append("")
            elif s == "..":
                if out:
                    out.pop()
                if last:
                    out.append("")
            else:
                out.append(s)
        return ("/" if absolute else "") + "/".join(out)

    bs, ba, bp, bq, _ = parts(base)
    rs, ra, rp, rq, rf = parts(ref)
    if rs is not None:
        ts, ta, tp, tq = rs, ra, dots(rp), rq
    elif ra is not None:
        ts, ta, tp, tq = bs, ra, dots(rp), rq
    elif rp == "":
        ts, ta, tp, tq = bs, ba, bp, rq if rq is not None else bq
    elif rp.startswith("/"):
        ts, ta, tp, tq = bs, ba, dots(rp), rq
    else:
        merged = "/" + rp if ba is not None and bp == "" else bp[: bp.rfind("/") + 1] + rp
        ts, ta, tp, tq = bs, ba, dots(merged), rq
    out = ""
    if ts is not None:
        out += ts + ":"
    if ta is not None:
        out += "//" + ta
    out += tp
    if tq is not None:
        out += "?" + tq
    if rf is not None:
        out += "#" + rf
    return out


def price(text):
    if text is None:
        return None
    s = text.replace("£", "").replace("Â", "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def rating(cls):
    if cls is None:
        return None
    toks = cls.split()
    if len(toks) < 2:
        return None
    return RATINGS.get(toks[1], 0)


def all_digits(text):
    if text is None:
        return None
    d = re.sub(r"[^0-9]", "", text)
    return int(d) if d else 0


def first_number(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text)
    return int(m.group(0)) if m else 0


def host(url):
    m = re.search(r"://([^/?#]*)", url)
    return m.group(1).lower() if m else ""


# -- the page store -----------------------------------------------------------------


class Store:
    """Latest fetch per URL and lazily parsed element trees."""

    def __init__(self, data_dir: str):
        p = pd.read_parquet(f"{data_dir}/crawl_pages.parquet")
        p = p.sort_values(["fetched_at", "fetch_id"])
        self.latest = {}
        for r in p.itertuples(index=False):
            self.latest[r.url] = r
        self.starts = pd.read_parquet(f"{data_dir}/start_urls.parquet").sort_values("start_id")
        self._docs = {}

    def ok(self, url) -> bool:
        r = self.latest.get(url)
        return r is not None and r.status == 200 and r.html is not None and not pd.isna(r.status)

    def ok_urls(self):
        return [u for u in self.latest if self.ok(u)]

    def doc(self, url):
        if url not in self._docs:
            self._docs[url] = dom.parse_html(self.latest[url].html)
        return self._docs[url]

    def text(self, doc, i):
        return None if i is None else doc.text(i)

    def attr(self, doc, i, name):
        return None if i is None else doc.attrs[i].get(name)

    # -- per-page extraction
    def next_url(self, url):
        d = self.doc(url)
        li = d.find(0, "li.next")
        a = d.find(li, "a") if li is not None else None
        return resolve(url, self.attr(d, a, "href"))

    def chain(self, start):
        """[(page_no, url)] and the end reason of the chain from ``start``."""
        if not self.ok(start):
            return [], "start_failed"
        seen, out, url = set(), [], start
        while True:
            seen.add(url)
            out.append((len(out) + 1, url))
            nxt = self.next_url(url)
            if nxt is None:
                return out, "no_next"
            if nxt not in self.latest:
                return out, "absent"
            if not self.ok(nxt):
                return out, "failed"
            if nxt in seen:
                return out, "cycle"
            url = nxt

    def cards(self, url):
        d = self.doc(url)
        out = []
        for art in d.find_all(0, "article.product_pod"):
            h3 = d.find(art, "h3")
            a = d.find(h3, "a") if h3 is not None else None
            out.append(
                {
                    "title": self.attr(d, a, "title"),
                    "detail_url": resolve(url, self.attr(d, a, "href")),
                    "price": price(self.text(d, d.find(art, "p.price_color"))),
                    "rating": rating(self.attr(d, d.find(art, "p"), "class")),
                    "stock": all_digits(self.text(d, d.find(art, 'p[class="instock availability"]'))),
                }
            )
        return out

    def detail(self, url):
        d = self.doc(url)
        ul = d.find(0, "ul.breadcrumb")
        crumbs = [d.text(li) for li in d.descendants(ul, "li")] if ul is not None else []
        meta = d.find(0, "meta[name=description]")
        gallery = d.find(0, 'div[class="item active"]')
        img = d.find(gallery, "img") if gallery is not None else None
        src = self.attr(d, img, "src")
        return {
            "main_category": crumbs[2].strip() if len(crumbs) > 2 else "",
            "sub_category": crumbs[3].strip() if len(crumbs) > 3 else "",
            "description": (self.attr(d, meta, "content") or "").strip(),
            "stock": first_number(self.text(d, d.find(0, 'p[class="instock availability"]'))),
            "img_url": None if gallery is None else ("" if not src else resolve(url, src)),
        }

    def categories(self, url):
        d = self.doc(url)
        names, first_pos = {}, {}
        for pos, a in enumerate(d.find_all(0, "ul.nav-list ul li a")):
            name = d.text(a).strip()
            names[name] = resolve(url, d.attrs[a].get("href"))
            first_pos.setdefault(name, pos)
        return [(n, names[n], first_pos[n]) for n in names]

    def jobs(self, url):
        d = self.doc(url)
        out = []
        for card in d.find_all(0, "div.card-content"):
            def t(sel):
                return (self.text(d, d.find(card, sel)) or "").strip()

            href = None
            for a in d.descendants(card, "a"):
                if d.text(a) == "Apply":
                    href = d.attrs[a].get("href")
                    break
            out.append(
                {
                    "title": t("h2.title"),
                    "company": t("h3.company"),
                    "location": t("p.location"),
                    "date_posted": t("time"),
                    "apply_url": resolve(url, href) or "",
                    "description": t("p.description"),
                }
            )
        return out

    def quotes(self, url):
        d = self.doc(url)
        out = []
        for q in d.find_all(0, "div.quote"):
            text = self.text(d, d.find(q, "span.text"))
            out.append(
                {
                    "text": None if text is None else text.strip(),
                    "author_name": (self.text(d, d.find(q, "small.author")) or "").strip(),
                    "author_url": resolve(url, self.attr(d, d.find(q, "a"), "href")) or "",
                    "tags": [d.text(t).strip() for t in d.find_all(q, "a.tag")],
                }
            )
        return out

    def author(self, url):
        empty = {"bio": "", "born_date": "", "born_location": "", "death_date": ""}
        if not url or not self.ok(url):
            return empty
        d = self.doc(url)
        sel = {
            "bio": "div.author-description",
            "born_date": "span.author-born-date",
            "born_location": "span.author-born-location",
            "death_date": "span.author-death-date",
        }
        return {k: (self.text(d, d.find(0, s)) or "").strip() for k, s in sel.items()}

    def starts_of(self, kind):
        """Distinct start urls of one kind under their least start_id, in id order."""
        seen = {}
        for r in self.starts.itertuples(index=False):
            if r.kind == kind and r.url not in seen:
                seen[r.url] = r.start_id
        return sorted(((sid, u) for u, sid in seen.items()))


# -- queries ------------------------------------------------------------------------


def follow_pagination(s: Store):
    return [(r.start_id, n, u) for r in s.starts.itertuples(index=False) for n, u in s.chain(r.url)[0]]


def pagination_chain_health(s: Store):
    out = []
    for r in s.starts.itertuples(index=False):
        pages, reason = s.chain(r.url)
        out.append((r.start_id, r.kind, len(pages), pages[-1][1] if pages else None, reason))
    return out


def catalogue_books(s: Store):
    rows = []
    for sid, start in s.starts_of("catalogue"):
        for n, url in s.chain(start)[0]:
            for pos, c in enumerate(s.cards(url)):
                rows.append({"start_id": sid, "page_no": n, "pos": pos, "page_url": url, **c, "category": None})
    return rows


def avg_price_by_rating(s: Store):
    groups = defaultdict(list)
    for b in catalogue_books(s):
        if b["rating"] is not None:
            groups[b["rating"]].append(b["price"])
    return [(k, _mean([p for p in v if p is not None])) for k, v in groups.items()]


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def book_detail_enrichment(s: Store):
    out = []
    for b in catalogue_books(s):
        u = b["detail_url"]
        d = s.detail(u) if u is not None and s.ok(u) else None
        out.append(
            (b["start_id"], b["page_no"], b["pos"], b["title"], b["price"], u)
            + (
                (d["main_category"], d["sub_category"], d["description"], d["stock"], d["img_url"])
                if d
                else (None,) * 5
            )
        )
    return out


def books_by_category(s: Store):
    rows = []
    roots = sorted({u for _, u in s.starts_of("category_index") if s.ok(u)})
    for root in roots:
        for name, url, _ in s.categories(root):
            if url is None:
                continue
            for n, page in s.chain(url)[0]:
                for pos, c in enumerate(s.cards(page)):
                    rows.append((root, name, n, pos, c["title"], c["price"], c["rating"]))
    return rows


def category_ranking(s: Store):
    groups = defaultdict(list)
    for root, name, _, _, _, p, r in books_by_category(s):
        groups[(root, name)].append((p, r))
    out = []
    for (root, name), v in groups.items():
        prices = [p for p, _ in v if p is not None]
        wsum = sum(r for _, r in v if r is not None)
        num = sum(p * r for p, r in v if p is not None and r is not None)
        out.append(
            (
                root,
                name,
                len(prices),
                _mean(prices),
                min(prices) if prices else None,
                max(prices) if prices else None,
                num / wsum if wsum > 0 else 0.0,
            )
        )
    return out


def job_postings_clean(s: Store, keyword: str = "python"):
    seen = {}
    for sid, start in s.starts_of("job_board"):
        for n, url in s.chain(start)[0]:
            for pos, j in enumerate(s.jobs(url)):
                if not any(keyword in j[part].lower() for part in ("title", "description")):
                    continue
                key = (j["title"], j["company"], j["location"])
                if key in seen:
                    continue
                m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", j["date_posted"])
                desc = j["description"].lower()
                contract = (
                    "Full-Time" if "full-time" in desc else
                    "Part-Time" if "part-time" in desc else
                    "Contract" if "contract" in desc else "Unknown"
                )
                apply = j["apply_url"] if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]", j["apply_url"]) else None
                seen[key] = (sid, n, pos, j["title"], j["company"], j["location"], m.group(0) if m else None,
                             apply, j["description"], contract)
    return list(seen.values())


def quote_rows(s: Store):
    rows = []
    for sid, start in s.starts_of("quote_site"):
        for n, url in s.chain(start)[0]:
            for pos, q in enumerate(s.quotes(url)):
                rows.append({"start_id": sid, "page_no": n, "pos": pos, **q})
    return rows


def quotes_by_author_url(s: Store):
    return [
        (q["start_id"], q["page_no"], q["pos"], q["text"], q["author_name"], q["author_url"], tuple(q["tags"]),
         tuple(sorted(s.author(q["author_url"]).items())))
        for q in quote_rows(s)
    ]


def quotes_with_authors(s: Store):
    fixed = {}
    out = []
    for q in quote_rows(s):
        name = q["author_name"]
        if name not in fixed and q["author_url"]:
            fixed[name] = s.author(q["author_url"])
        det = fixed.get(name)
        out.append(
            (q["start_id"], q["page_no"], q["pos"], q["text"], name, q["author_url"], tuple(q["tags"]),
             None if det is None else tuple(sorted(det.items())))
        )
    return out


def top_authors(s: Store, k: int = 10):
    rows = quote_rows(s)
    counts = Counter(q["author_name"] for q in rows)
    first = {}
    for i, q in enumerate(rows):
        first.setdefault(q["author_name"], i)
    ranked = sorted(counts, key=lambda n: (-counts[n], first[n]))[:k]
    return [(i + 1, n, counts[n]) for i, n in enumerate(ranked)]


def graph(s: Store):
    nodes, edges = {}, {}
    for q in quote_rows(s):
        nodes[q["author_name"]] = "author"
        nodes[q["text"]] = "quote"
        for t in q["tags"]:
            nodes[t] = "tag"
        edges[(q["author_name"], q["text"])] = "wrote"
        for t in q["tags"]:
            edges[(q["text"], t)] = "has_tag"
    return nodes, edges


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = []
    for ms in members.values():
        label = min(ms)
        out += [(n, nodes[n], label, len(ms)) for n in ms]
    return out


def extract_categories(s: Store):
    return [(u, n, url, pos) for u in s.ok_urls() for n, url, pos in s.categories(u)]


def listing_positional_pairs(s: Store):
    out = []
    for _, start in s.starts_of("listing"):
        if not s.ok(start):
            continue
        d = s.doc(start)
        prices = [d.text(p) for p in d.find_all(0, "p.price_color")]
        ratings = [d.attrs[p].get("class") for p in d.find_all(0, "p.star-rating")]
        for pos, h3 in enumerate(d.descendants(0, "h3")):
            a = d.find(h3, "a")
            title = s.attr(d, a, "title")
            out.append(
                (start, pos, None if title is None else title.strip(), resolve(start, s.attr(d, a, "href")),
                 price(prices[pos]) if pos < len(prices) else None,
                 rating(ratings[pos]) if pos < len(ratings) else None)
            )
    return out


def unreachable_pages(s: Store):
    reached = set()
    todo = [r.url for r in s.starts.itertuples(index=False) if r.url in s.latest]
    while todo:
        u = todo.pop()
        if u in reached:
            continue
        reached.add(u)
        if not s.ok(u):
            continue
        d = s.doc(u)
        for a in d.descendants(0, "a"):
            href = d.attrs[a].get("href")
            if href is None:
                continue
            t = resolve(u, href).split("#", 1)[0]
            if t in s.latest and t not in reached:
                todo.append(t)
    return [(u, host(u), None if pd.isna(r.status) else int(r.status), r.fetched_at)
            for u, r in s.latest.items() if u not in reached]


def compared_prices(data_dir: str):
    p = pd.read_parquet(f"{data_dir}/crawl_pages.parquet").drop_duplicates("fetch_id")
    p = p[(p.status == 200) & p.html.notna()].sort_values(["fetched_at", "fetch_id"])
    by_url = defaultdict(list)
    for r in p.itertuples(index=False):
        d = dom.parse_html(r.html)
        cards = {}
        for art in d.find_all(0, "article.product_pod"):
            h3 = d.find(art, "h3")
            a = d.find(h3, "a") if h3 is not None else None
            u = resolve(r.url, None if a is None else d.attrs[a].get("href"))
            if u is None or u in cards:
                continue
            pt = d.find(art, "p.price_color")
            cards[u] = (None if a is None else d.attrs[a].get("title"), price(None if pt is None else d.text(pt)))
        if d.find(0, "article.product_pod") is not None:
            by_url[r.url].append((r.fetch_id, r.fetched_at, cards))
    out = []
    for url, fetches in by_url.items():
        for (old_id, before, old), (new_id, at, new) in zip(fetches, fetches[1:]):
            for u, (title, p_new) in new.items():
                if u in old:
                    p_old = old[u][1]
                    if p_old is not None and p_new is not None:
                        out.append((url, u, title, old_id, new_id, p_old, p_new, at, before))
    return out


def price_change_events(data_dir: str):
    return [r[:-1] for r in compared_prices(data_dir) if r[5] != r[6]]


def price_change_rates(data_dir: str):
    """Each host's comparisons, changes, and likeliest rate by bisection on all single times."""
    hosts = defaultdict(list)
    for url, *_, old, new, at, before in compared_prices(data_dir):
        days = (at - before).total_seconds() / 86400
        if days > 0:
            hosts[host(url)].append((days, old != new))
    out = {}
    for name, seen in hosts.items():
        changed, steady = [t for t, c in seen if c], sum(t for t, c in seen if not c)
        low, high = 0.0, 1e6
        for _ in range(200):
            r = (low + high) / 2
            more = sum(t / math.expm1(min(r * t, 700)) for t in changed if r) > steady
            low, high = (r, high) if more else (low, r)
        out[name] = len(seen), len(changed), 0.0 if not changed else high if steady else None
    return out


# -- page-level extraction over every usable current page ----------------------------


def listing_urls(s: Store):
    return [u for u in s.ok_urls() if s.doc(u).find(0, "article.product_pod") is not None]


def extract_book_links(s: Store):
    out = []
    for u in listing_urls(s):
        d = s.doc(u)
        for pos, h3 in enumerate(d.descendants(0, "h3")):
            a = d.find(h3, "a")
            title = s.attr(d, a, "title")
            out.append((u, pos, None if title is None else title.strip(), resolve(u, s.attr(d, a, "href"))))
    return out


def extract_book_prices(s: Store):
    return [(u, pos, d.text(p), price(d.text(p)))
            for u in listing_urls(s) for d in [s.doc(u)] for pos, p in enumerate(d.find_all(0, "p.price_color"))]


def extract_book_ratings(s: Store):
    return [(u, pos, rating(d.attrs[p].get("class")))
            for u in listing_urls(s) for d in [s.doc(u)] for pos, p in enumerate(d.find_all(0, "p.star-rating"))]


def extract_book_details(s: Store):
    out = []
    for u in s.ok_urls():
        if s.doc(u).find(0, "ul.breadcrumb") is None:
            continue
        det = s.detail(u)
        out.append((u, det["main_category"], det["sub_category"], det["description"], det["stock"], det["img_url"]))
    return out


def extract_book_cards(s: Store):
    return [(u, pos, c["title"], c["price"], c["rating"], c["stock"], c["detail_url"])
            for u in listing_urls(s) for pos, c in enumerate(s.cards(u))]


def extract_job_cards(s: Store):
    keys = ["title", "company", "location", "date_posted", "apply_url", "description"]
    return [(u, pos, *[j[k] for k in keys]) for u in s.ok_urls() for pos, j in enumerate(s.jobs(u))]


def extract_quotes(s: Store):
    return [(u, pos, q["text"], q["author_name"], q["author_url"], tuple(q["tags"]))
            for u in s.ok_urls() for pos, q in enumerate(s.quotes(u))]


def extract_author_pages(s: Store):
    out = []
    for u in s.ok_urls():
        d = s.doc(u)
        if d.find(0, "div.author-description") is None and d.find(0, "span.author-born-date") is None:
            continue
        a = s.author(u)
        out.append((u, a["bio"], a["born_date"], a["born_location"], a["death_date"]))
    return out


# -- derived tables ----------------------------------------------------------------------


def clean_job(j):
    m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", j["date_posted"])
    desc = j["description"].lower()
    contract = ("Full-Time" if "full-time" in desc else "Part-Time" if "part-time" in desc
                else "Contract" if "contract" in desc else "Unknown")
    apply = j["apply_url"] if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]", j["apply_url"]) else None
    return {**j, "date_posted": m.group(0) if m else None, "contract_type": contract, "apply_url": apply}


def job_keyword_matches(s: Store):
    out = []
    for sid, start in s.starts_of("job_board"):
        for n, url in s.chain(start)[0]:
            for pos, j in enumerate(s.jobs(url)):
                if "python" in j["title"].lower() or "python" in j["description"].lower():
                    out.append((sid, n, pos, j))
    return out


def job_dedup_report(s: Store):
    groups = defaultdict(list)
    for sid, n, pos, j in job_keyword_matches(s):
        groups[(j["title"], j["company"], j["location"])].append(((sid, n, pos), j["description"]))
    return [(*k, len(v), len({d for _, d in v}), *min(o for o, _ in v)) for k, v in groups.items() if len(v) >= 2]


def company_posting_counts(s: Store):
    groups = defaultdict(list)
    for u, _, title, company, location, *_ in extract_job_cards(s):
        groups[company].append((u, title, location))
    return [(c, len(v), len({(t, l) for _, t, l in v}), len({u for u, _, _ in v})) for c, v in groups.items()]


def median(xs):
    xs = sorted(xs)
    n = len(xs)
    if not n:
        return None
    return xs[n // 2] if n % 2 else (xs[n // 2 - 1] + xs[n // 2]) / 2


def hist(prices, bins=20):
    prices = [p for p in prices if p is not None]
    if not prices:
        return []
    lo, hi = min(prices), max(prices)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for p in prices:
        counts[min(int((p - lo) / w), bins - 1)] += 1
    return [(i, lo + i * w, lo + (i + 1) * w, counts[i]) for i in range(bins)]


def pearson(pairs):
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return n, None
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if sxx == 0 or syy == 0:
        return n, None
    return n, sxy / math.sqrt(sxx * syy)


def extract_page_links(s: Store):
    out = []
    for u in s.ok_urls():
        d = s.doc(u)
        anchors = [a for a in d.descendants(0, "a") if "href" in d.attrs[a]]
        for pos, a in enumerate(anchors):
            href = d.attrs[a]["href"]
            out.append((u, pos, href, resolve(u, href), d.text(a).strip()))
    return out


def listing_details_export(s: Store):
    out = []
    for start, pos, title, url, p, r in listing_positional_pairs(s):
        det = s.detail(url) if url is not None and s.ok(url) else None
        tail = (det["main_category"], det["sub_category"], det["description"], det["stock"] or 0,
                det["img_url"] or "") if det else (None,) * 5
        out.append((start, pos, title, url, p, r) + tail)
    return out
