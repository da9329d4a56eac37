"""URL resolution as Spark column expressions (RFC 3986, section 5.2).

Pages link with absolute, root-relative and ``../``-relative hrefs.
``resolve_url`` turns any of them into the absolute URL the link points to,
entirely on the JVM: the reference is split with the RFC's own regular
expression, the target is assembled by the section 5.2.2 rules, and dot
segments are removed with a higher-order ``aggregate`` over the path
segments.  No percent-encoding or case change is applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, '//authority', path, '?query', '#fragment' (RFC 3986 appendix B,
# with the scheme limited to its legal characters).
_URI = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, group: int) -> Column:
    return F.regexp_extract(c, _URI, group)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _without_dots(segs: Column) -> Column:
    # A final '.' or '..' leaves a trailing slash: give it an empty segment.
    segs = F.when(F.element_at(segs, -1).isin(".", ".."), F.concat(segs, F.array(F.lit("")))).otherwise(segs)
    kept = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.concat(acc, F.array(s))),
    )
    return F.array_join(kept, "/")


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 5.2.4 on a path column: '/a/b/../c/./d' -> '/a/c/d'."""

    def cleaned(path: Column) -> Column:
        absolute = path.startswith("/")
        body = F.when(absolute, F.substring(path, 2, 1 << 30)).otherwise(path)
        joined = F.concat(F.when(absolute, F.lit("/")).otherwise(F.lit("")), _once(F.split(body, "/", -1), _without_dots))
        return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), joined).otherwise(path)

    return _once(path, cleaned)


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Absolute URL of ``ref`` seen from the page ``base`` (RFC 3986 5.2.2).

    Null when either side is null.  The fragment of ``ref`` is kept.
    """
    base, ref = _col(base), _col(ref)
    names = ("scheme", "auth", "path", "query", "frag")
    parts = F.struct(*[_part(c, i).alias(f"{side}_{n}") for side, c in (("b", base), ("r", ref)) for i, n in enumerate(names, 1) if (side, n) != ("b", "frag")])

    def target(p: Column) -> Column:
        b_auth, b_path, r_path, r_query = p["b_auth"], p["b_path"], p["r_path"], p["r_query"]
        has_scheme = p["r_scheme"] != ""
        has_auth = has_scheme | (p["r_auth"] != "")
        scheme = F.when(has_scheme, p["r_scheme"]).otherwise(p["b_scheme"])
        merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
            F.concat(F.regexp_extract(b_path, r"(?s)^(.*/)", 1), r_path)
        )
        path = F.when(has_auth | r_path.startswith("/"), r_path).otherwise(merged)
        return F.when(
            ~has_auth & (r_path == ""), F.concat(scheme, F.lit(":"), b_auth, b_path, F.when(r_query != "", r_query).otherwise(p["b_query"]), p["r_frag"])
        ).otherwise(
            F.concat(scheme, F.lit(":"), F.when(has_auth, p["r_auth"]).otherwise(b_auth), remove_dot_segments(path), r_query, p["r_frag"])
        )

    return F.when(base.isNotNull() & ref.isNotNull(), _once(parts, target))


def drop_fragment(url: Column | str) -> Column:
    """The URL without its '#fragment'."""
    return F.regexp_replace(_col(url), r"(?s)#.*$", "")
