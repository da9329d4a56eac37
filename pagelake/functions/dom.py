"""A small element tree for one stored page, used inside extraction tasks.

Spark has no HTML reader, and ``xpath`` expressions fail on ordinary
malformed markup, so extraction runs the standard library's
``html.parser`` inside Arrow batches (see ``pagelake.operators.extract``).
This module is the per-page helper those tasks call: it builds a flat,
document-ordered tree and answers the few questions the extractors ask
(first or all descendants matching a simple selector, element text,
attributes).  It is never used on the driver.

Tree building follows the forgiving rules of a plain HTML tokenizer:

* void elements (``br``, ``img``, ``meta`` ...) and ``<x/>`` never open a
  scope;
* an end tag closes the nearest open element with the same name and every
  element opened inside it; an end tag with no open match is ignored;
* nothing is closed implicitly (an unclosed ``<p>`` nests what follows);
* comments are dropped, and ``script``/``style`` bodies are raw text that
  never forms elements and never counts as element text;
* character references are decoded in text and attribute values.

Nodes are numbered in creation order, which is document (pre-)order, so the
descendants of node ``i`` are exactly the nodes ``i+1 .. end[i]``.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from html import unescape
from html.parser import HTMLParser

# Elements that never have content (HTML "void elements").
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose body is raw text, never markup, and never element text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Document:
    """Flat element tree of one page.  Node 0 is the document root."""

    __slots__ = ("tag", "attrs", "parent", "end", "s0", "s1", "strings", "by_tag")

    def __init__(self):
        self.tag = ["#document"]
        self.attrs = [{}]
        self.parent = [-1]
        self.end = [0]
        self.s0 = [0]
        self.s1 = [0]
        self.strings: list[str] = []
        self.by_tag: dict[str, list[int]] = {}

    # -- navigation ---------------------------------------------------
    def descendants(self, i: int, tag: str | None = None):
        """Descendant node ids of ``i`` in document order, optionally of one tag."""
        if tag is None:
            return range(i + 1, self.end[i] + 1)
        ids = self.by_tag.get(tag)
        if not ids:
            return ()
        return ids[bisect_right(ids, i) : bisect_right(ids, self.end[i])]

    def children(self, i: int, tag: str | None = None):
        return [j for j in self.descendants(i, tag) if self.parent[j] == i]

    def text(self, i: int) -> str:
        """All descendant text, joined, without script/style bodies."""
        return "".join(self.strings[self.s0[i] : self.s1[i]])

    def attr(self, i: int, name: str):
        return self.attrs[i].get(name)

    def classes(self, i: int) -> list[str]:
        return (self.attrs[i].get("class") or "").split()

    # -- selectors ------------------------------------------------------
    def find_all(self, i: int, selector: "Selector | str") -> list[int]:
        sel = compile_selector(selector)
        last = sel.parts[-1]
        return [j for j in self.descendants(i, last.tag) if sel.matches(self, j, i)]

    def find(self, i: int, selector: "Selector | str"):
        sel = compile_selector(selector)
        last = sel.parts[-1]
        for j in self.descendants(i, last.tag):
            if sel.matches(self, j, i):
                return j
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.doc = Document()
        self.stack = [0]
        # Open elements by tag: an end tag without one needs no search.
        self.open = Counter()
        self.open_comment = False

    def _open(self, tag, attrs):
        d = self.doc
        i = len(d.tag)
        d.tag.append(tag)
        # A valueless attribute (<option selected>) reads as "".
        d.attrs.append({k: ("" if v is None else v) for k, v in attrs} if attrs else {})
        d.parent.append(self.stack[-1])
        d.end.append(i)
        n = len(d.strings)
        d.s0.append(n)
        d.s1.append(n)
        d.by_tag.setdefault(tag, []).append(i)
        return i

    def _close(self, i):
        d = self.doc
        d.end[i] = len(d.tag) - 1
        d.s1[i] = len(d.strings)

    def handle_starttag(self, tag, attrs):
        i = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(i)
        else:
            self.stack.append(i)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._close(self._open(tag, attrs))

    def handle_endtag(self, tag):
        while self.open[tag]:
            i = self.stack.pop()
            self._close(i)
            self.open[self.doc.tag[i]] -= 1
            if self.doc.tag[i] == tag:
                return

    def handle_data(self, data):
        if self.doc.tag[self.stack[-1]] not in RAW_TEXT_ELEMENTS:
            self.doc.strings.append(data)

    def parse_marked_section(self, i, report=1):
        # "<![...": a comment up to the next ">", as browsers read it.
        return self.parse_bogus_comment(i)

    def parse_comment(self, i, report=1):
        # Where one comment has no end, later ones have none either.
        k = -1 if self.open_comment else super().parse_comment(i, report)
        self.open_comment = k < 0
        return k

    def finish(self, rest: str) -> Document:
        self.close()
        self.handle_data(unescape(rest))
        while len(self.stack) > 1:
            self._close(self.stack.pop())
        self._close(0)
        return self.doc


def parse_html(html: str) -> Document:
    """Build the element tree of one page; bad markup is read as browsers read it.

    Nothing after the last ``>`` can be a tag.  It is taken as text at once:
    left to the parser, each ``<`` in it would be followed to the page's end.
    """
    end = html.rfind(">") + 1
    b = _Builder()
    b.feed(html[:end])
    return b.finish(html[end:])


# -- a CSS selector subset ---------------------------------------------------
#
# compound  := [tag] ('.' class | '[' name ('=' value)? ']')*
# selector  := compound ((' ' | '>') compound)*
# '.c' tests a class token; '[class="a b"]' tests the whole attribute value.

_COMPOUND = re.compile(
    r"""(?P<tag>[A-Za-z][A-Za-z0-9-]*|\*)?
        (?P<rest>(?:\.[-\w]+|\[\s*[-\w:]+\s*(?:=\s*(?:"[^"]*"|'[^']*'|[^\]\s]+)\s*)?\])*)""",
    re.X,
)
_PIECE = re.compile(r"""\.([-\w]+)|\[\s*([-\w:]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\]\s]+)\s*)?\]""")


class Compound:
    __slots__ = ("tag", "classes", "attrs")

    def __init__(self, tag, classes, attrs):
        self.tag = tag
        self.classes = classes
        self.attrs = attrs

    def matches(self, doc: Document, i: int) -> bool:
        if self.tag is not None and doc.tag[i] != self.tag:
            return False
        a = doc.attrs[i]
        if self.classes:
            toks = (a.get("class") or "").split()
            for c in self.classes:
                if c not in toks:
                    return False
        for name, value in self.attrs:
            if name not in a:
                return False
            if value is not None and (a[name] or "") != value:
                return False
        return True


class Selector:
    """Compiled selector: compounds joined by descendant or child combinators."""

    __slots__ = ("parts", "combinators")

    def __init__(self, parts, combinators):
        self.parts = parts
        self.combinators = combinators

    def matches(self, doc: Document, j: int, scope: int) -> bool:
        """Does node ``j`` match, with every ancestor step inside ``scope``?"""
        if not self.parts[-1].matches(doc, j):
            return False
        return self._up(doc, j, len(self.parts) - 2, scope)

    def _up(self, doc, j, k, scope):
        if k < 0:
            return True
        part = self.parts[k]
        if self.combinators[k] == ">":
            p = doc.parent[j]
            return p > scope and part.matches(doc, p) and self._up(doc, p, k - 1, scope)
        p = doc.parent[j]
        while p > scope:
            if part.matches(doc, p) and self._up(doc, p, k - 1, scope):
                return True
            p = doc.parent[p]
        return False


_CACHE: dict[str, Selector] = {}


def compile_selector(selector: "Selector | str") -> Selector:
    if isinstance(selector, Selector):
        return selector
    got = _CACHE.get(selector)
    if got is not None:
        return got
    text = selector.strip()
    parts, combinators, pending = [], [], " "
    pos = 0
    while pos < len(text):
        gap = re.compile(r"\s*>\s*|\s+").match(text, pos)
        if gap:
            if ">" in gap.group(0):
                pending = ">"
            pos = gap.end()
            continue
        m = _COMPOUND.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {selector!r}")
        pos = m.end()
        tag = m.group("tag")
        tag = None if tag in (None, "*") else tag.lower()
        classes, attrs = [], []
        for piece in _PIECE.finditer(m.group("rest") or ""):
            c, name, value = piece.groups()
            if c:
                classes.append(c)
            else:
                if value is not None and value[:1] in ("'", '"'):
                    value = value[1:-1]
                attrs.append((name.lower(), value))
        if parts:
            combinators.append(pending)
        parts.append(Compound(tag, classes, attrs))
        pending = " "
    if not parts:
        raise ValueError(f"empty selector: {selector!r}")
    sel = Selector(parts, combinators)
    _CACHE[selector] = sel
    return sel
