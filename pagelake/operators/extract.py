"""Extraction jobs: stored pages in, raw record fields out.

Spark cannot read HTML, so this is the one place Python touches page
content.  ``parse_pages`` runs as ``mapInArrow``: each task receives Arrow
batches of (url, html), builds each page's element tree once with
``pagelake.functions.dom`` and emits only the record *kinds* the caller
asks for, as arrays of structs of raw strings.  Everything after that --
stripping, number parsing, URL resolution, joins, aggregates -- is native
Spark on the much smaller extracted rows.

``mapInArrow`` (rather than a Python UDF) guarantees a single parse per page:
Catalyst may evaluate a UDF twice when its result is both filtered and
exploded.

Before the parse, a JVM-side prefilter drops pages that cannot hold the
requested elements: a page can only contain ``div.quote`` if the word
``quote`` appears in it, unless a class or name is written with character
references, which the prefilter lets through as well.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from pagelake.functions import dom
from pagelake.session import materialize

_S = StringType()


def _struct(*names: str) -> StructType:
    return StructType([StructField(n, _S) for n in names])


# kind -> (Spark type of its column, words one of which the page must contain,
#          or None when any page may hold it)
KIND_TYPES: dict[str, tuple] = {
    # href of the first a inside the first li.next
    "next_href": (_S, ("next",)),
    # every a with an href: raw href and raw anchor text
    "links": (ArrayType(_struct("href", "text")), None),
    # article.product_pod cards
    "cards": (
        ArrayType(_struct("title", "href", "price_text", "rating_class", "stock_text")),
        ("product_pod",),
    ),
    # True when the page holds at least one article.product_pod
    "is_listing": (BooleanType(), ("product_pod",)),
    # every h3 on the page: its first a's title and href
    "headings": (ArrayType(_struct("title", "href")), None),
    # text of every p.price_color on the page
    "prices": (ArrayType(_S), ("price_color",)),
    # class attribute of every p.star-rating on the page
    "ratings": (ArrayType(_S), ("star-rating",)),
    # detail page facts; crumbs null when the page has no ul.breadcrumb
    "detail": (
        StructType(
            [
                StructField("crumbs", ArrayType(_S)),
                StructField("description", _S),
                StructField("stock_text", _S),
                StructField("has_gallery", BooleanType()),
                StructField("img_src", _S),
            ]
        ),
        ("breadcrumb", "description", "instock availability", "item active"),
    ),
    # a elements of ul.nav-list ul li: raw text and href
    "categories": (ArrayType(_struct("text", "href")), ("nav-list",)),
    # div.card-content job cards
    "jobs": (
        ArrayType(_struct("title", "company", "location", "date_text", "description", "apply_href")),
        ("card-content",),
    ),
    # div.quote blocks
    "quotes": (
        ArrayType(
            StructType(
                [
                    StructField("text", _S),
                    StructField("author", _S),
                    StructField("author_href", _S),
                    StructField("tags", ArrayType(_S)),
                ]
            )
        ),
        ("quote",),
    ),
    # author page facts; null when the page has neither field
    "author": (_struct("bio", "born_date", "born_location", "death_date"), ("author-description", "author-born-date")),
}


def _text(doc, i):
    return None if i is None else doc.text(i)


def _attr(doc, i, name):
    return None if i is None else doc.attrs[i].get(name)


def _next_href(doc):
    li = doc.find(0, "li.next")
    if li is None:
        return None
    return _attr(doc, doc.find(li, "a"), "href")


def _links(doc):
    return [
        (doc.attrs[a]["href"], doc.text(a)) for a in doc.descendants(0, "a") if "href" in doc.attrs[a]
    ]


def _cards(doc):
    out = []
    for art in doc.find_all(0, "article.product_pod"):
        h3 = doc.find(art, "h3")
        a = doc.find(h3, "a") if h3 is not None else None
        first_p = doc.find(art, "p")
        out.append(
            (
                _attr(doc, a, "title"),
                _attr(doc, a, "href"),
                _text(doc, doc.find(art, "p.price_color")),
                _attr(doc, first_p, "class"),
                _text(doc, doc.find(art, 'p[class="instock availability"]')),
            )
        )
    return out


def _is_listing(doc):
    return doc.find(0, "article.product_pod") is not None


def _headings(doc):
    out = []
    for h3 in doc.descendants(0, "h3"):
        a = doc.find(h3, "a")
        out.append((_attr(doc, a, "title"), _attr(doc, a, "href")))
    return out


def _prices(doc):
    return [doc.text(p) for p in doc.find_all(0, "p.price_color")]


def _ratings(doc):
    return [doc.attrs[p].get("class") for p in doc.find_all(0, "p.star-rating")]


def _detail(doc):
    ul = doc.find(0, "ul.breadcrumb")
    gallery = doc.find(0, 'div[class="item active"]')
    img = doc.find(gallery, "img") if gallery is not None else None
    return {
        "crumbs": None if ul is None else [doc.text(li) for li in doc.descendants(ul, "li")],
        "description": _attr(doc, doc.find(0, "meta[name=description]"), "content"),
        "stock_text": _text(doc, doc.find(0, 'p[class="instock availability"]')),
        "has_gallery": gallery is not None,
        "img_src": None if gallery is None else (_attr(doc, img, "src") or ""),
    }


def _categories(doc):
    return [(doc.text(a), doc.attrs[a].get("href")) for a in doc.find_all(0, "ul.nav-list ul li a")]


def _jobs(doc):
    out = []
    for card in doc.find_all(0, "div.card-content"):
        apply_href = None
        for a in doc.descendants(card, "a"):
            if doc.text(a) == "Apply":
                apply_href = doc.attrs[a].get("href")
                break
        out.append(
            (
                _text(doc, doc.find(card, "h2.title")),
                _text(doc, doc.find(card, "h3.company")),
                _text(doc, doc.find(card, "p.location")),
                _text(doc, doc.find(card, "time")),
                _text(doc, doc.find(card, "p.description")),
                apply_href,
            )
        )
    return out


def _quotes(doc):
    out = []
    for q in doc.find_all(0, "div.quote"):
        out.append(
            {
                "text": _text(doc, doc.find(q, "span.text")),
                "author": _text(doc, doc.find(q, "small.author")),
                "author_href": _attr(doc, doc.find(q, "a"), "href"),
                "tags": [doc.text(t) for t in doc.find_all(q, "a.tag")],
            }
        )
    return out


def _author(doc):
    bio = doc.find(0, "div.author-description")
    born = doc.find(0, "span.author-born-date")
    if bio is None and born is None:
        return None
    return (
        _text(doc, bio),
        _text(doc, born),
        _text(doc, doc.find(0, "span.author-born-location")),
        _text(doc, doc.find(0, "span.author-death-date")),
    )


_EXTRACTORS = {
    "next_href": _next_href,
    "links": _links,
    "cards": _cards,
    "is_listing": _is_listing,
    "headings": _headings,
    "prices": _prices,
    "ratings": _ratings,
    "detail": _detail,
    "categories": _categories,
    "jobs": _jobs,
    "quotes": _quotes,
    "author": _author,
}

#: Pages that a task has in hand at a time.  A batch of thousands, with all that
#: is found on them, would take many times the memory of their text.
PAGES_AT_ONCE = 128


@contextmanager
def few_pages_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send pages to Python ``PAGES_AT_ONCE`` at a time.

    By default a Python worker is sent up to 10,000 rows at once and holds two
    such batches, so its memory would grow with the number and size of the
    pages.  The session's own setting is back in place afterwards.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.set(rows, PAGES_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(rows, before)


def write_parsed(parsed: DataFrame, name: str) -> DataFrame:
    """``materialize`` for rows that are parsed from pages on the way."""
    with few_pages_at_a_time(parsed.sparkSession):
        return materialize(parsed, name)


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


# A class or name written with a character reference: the prefilter cannot see
# its words, so such pages always go to the parser.
_ENCODED_NAME = r"""(?i)(?:class|name)\s*=\s*("[^"]*&|'[^']*&|[^\s>"']*&)"""


def _ship_package():
    """Pickle this package by value so workers need not have it installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["pagelake"])


def may_contain(html: Column, words: Iterable[str]) -> Column:
    """JVM-side prefilter: the page mentions one of ``words`` (or hides a class
    or name behind character references).

    Class names match case-sensitively, so they are plain substring tests.
    A word starting with ``<`` names a tag, which HTML spells in any case;
    it is matched by a case-insensitive pattern (``lower`` on the whole body
    would be far slower).
    """
    cond = None
    for w in words:
        c = html.rlike("(?i)" + re.escape(w)) if w.startswith("<") else html.contains(w)
        cond = c if cond is None else cond | c
    return cond | html.rlike(_ENCODED_NAME)


def parse_pages(
    pages: DataFrame,
    kinds: Sequence[str],
    keep: Sequence[str] = ("url",),
    html_col: str = "html",
    prefilter: bool | Sequence[str] = True,
    copies_of: str | None = None,
) -> DataFrame:
    """Parse each page once and return ``keep`` columns plus one column per kind.

    With ``prefilter`` the pages that cannot contain any requested kind are
    dropped on the JVM before any Python runs; pass ``False`` when a row is
    needed for every page, or a list of words when the caller only needs
    pages mentioning one of them.

    ``copies_of`` names a ``keep`` column whose equal values mark identical
    stored copies of one row.  A task then emits only the first copy it
    sees, so a heavily copied fetch is not parsed over and over within a
    task; copies in other tasks still come through, and callers that pick
    one row per value downstream get the same result either way.
    """
    kinds = list(dict.fromkeys(kinds))
    unknown = [k for k in kinds if k not in KIND_TYPES]
    if unknown:
        raise ValueError(f"unknown extraction kinds: {unknown}")
    keep = list(keep)
    src = pages.select(*keep, F.col(html_col).alias("_html")) if html_col not in keep else pages.select(*keep)
    hcol = "_html" if html_col not in keep else html_col
    if prefilter is True:
        word_lists = [KIND_TYPES[k][1] for k in kinds]
        words = None if any(w is None for w in word_lists) else [w for ws in word_lists for w in ws]
    else:
        words = list(prefilter) if prefilter else None
    if words:
        src = src.filter(may_contain(F.col(hcol), words))
    out_schema = StructType(
        [src.schema[c] for c in keep] + [StructField(k, KIND_TYPES[k][0]) for k in kinds]
    )
    if copies_of is not None and copies_of not in keep:
        raise ValueError(f"copies_of must be one of the kept columns: {copies_of!r}")
    _ship_package()
    return src.mapInArrow(_page_mapper(kinds, keep, hcol, out_schema, copies_of), out_schema)


def _page_mapper(kinds, keep, hcol, out_schema, copies_of=None):
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        parse_html = dom.parse_html

        arrow_types = {f.name: to_arrow_type(f.dataType) for f in out_schema.fields if f.name in kinds}
        extractors = [(k, _EXTRACTORS[k]) for k in kinds]
        seen = set()
        for batch in _slices(batches):
            if copies_of is not None:
                first = []
                for v in batch.column(copies_of).to_pylist():
                    first.append(v not in seen)
                    seen.add(v)
                if not all(first):
                    batch = batch.filter(pa.array(first))
                if batch.num_rows == 0:
                    continue
            htmls = batch.column(hcol).to_pylist()
            cols = {k: [] for k in kinds}
            for h in htmls:
                if h is None:
                    for k, _ in extractors:
                        cols[k].append(None)
                    continue
                doc = parse_html(h)
                for k, fn in extractors:
                    cols[k].append(fn(doc))
            arrays = [batch.column(c) for c in keep] + [pa.array(cols[k], type=arrow_types[k]) for k in kinds]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + kinds)

    return run


# -- generic extraction -------------------------------------------------------

FIELD_KINDS = ("text", "attr", "texts", "attrs")


def extract_records(
    pages: DataFrame,
    container: str,
    fields: dict[str, tuple],
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per element matching ``container``, in document order.

    ``fields`` maps an output column to a spec:
    ``("text", sel)`` the text of the first descendant matching ``sel``
    (``sel`` None: the container itself); ``("attr", sel, name)`` an
    attribute of it; ``("texts", sel)`` the texts of all matches;
    ``("attrs", sel, name)`` an attribute of all matches.  Missing values
    are null; texts are raw (entity-decoded, unstripped).
    Output: page_url, pos (0-based among the page's containers), fields,
    and the ``keep`` columns of the page row.
    """
    specs = []
    out_fields = []
    for name, spec in fields.items():
        kind = spec[0]
        if kind not in FIELD_KINDS:
            raise ValueError(f"field {name}: unknown kind {kind!r}")
        sel = spec[1]
        if sel is not None:
            dom.compile_selector(sel)
        specs.append((name, kind, sel, spec[2] if kind in ("attr", "attrs") else None))
        dtype = ArrayType(_S) if kind in ("texts", "attrs") else _S
        out_fields.append(StructField(name, dtype))
    dom.compile_selector(container)
    row_type = StructType(out_fields)
    keep = list(keep)
    schema = StructType(
        [StructField("page_url", _S)]
        + [pages.schema[c] for c in keep]
        + [StructField("records", ArrayType(row_type))]
    )
    _ship_package()

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        parse_html = dom.parse_html

        rec_type = to_arrow_type(schema["records"].dataType)
        for batch in _slices(batches):
            out = []
            for h in batch.column("html").to_pylist():
                if h is None:
                    out.append([])
                    continue
                doc = parse_html(h)
                recs = []
                for c in doc.find_all(0, container):
                    rec = {}
                    for name, kind, sel, attr in specs:
                        if kind in ("text", "attr"):
                            j = c if sel is None else doc.find(c, sel)
                            rec[name] = None if j is None else (doc.text(j) if kind == "text" else doc.attrs[j].get(attr))
                        else:
                            js = doc.find_all(c, sel)
                            rec[name] = [doc.text(j) if kind == "texts" else doc.attrs[j].get(attr) for j in js]
                    recs.append(rec)
                out.append(recs)
            passed = [batch.column(c) for c in ["page_url"] + keep]
            yield pa.RecordBatch.from_arrays(
                passed + [pa.array(out, type=rec_type)], names=["page_url"] + keep + ["records"]
            )

    src = pages.select(F.col(url_col).alias("page_url"), *keep, F.col(html_col).alias("html"))
    parsed = src.mapInArrow(run, schema)
    return parsed.select("page_url", *keep, F.posexplode("records").alias("pos", "r")).select(
        "page_url", F.col("pos").cast("int"), "r.*", *keep
    )
