"""The per-page element tree: forgiving parsing and the selector subset."""

from __future__ import annotations

from pagelake.functions.dom import parse_html


def texts(doc, sel, scope=0):
    return [doc.text(i) for i in doc.find_all(scope, sel)]


def test_void_and_unclosed_tags_do_not_swallow_siblings():
    doc = parse_html("<div class='quote'><p>one<br>two</p><img src=x.png><span class=text>t</span></div>")
    assert texts(doc, "div.quote span.text") == ["t"]
    assert doc.attrs[doc.find(0, "img")]["src"] == "x.png"


def test_unclosed_element_nests_what_follows():
    doc = parse_html("<ul><li>a<li>b</ul><p>after</p>")
    lis = doc.find_all(0, "li")
    assert len(lis) == 2
    assert texts(doc, "p") == ["after"]


def test_comments_and_scripts_never_match():
    html = (
        "<!-- <div class='quote'><span class='text'>hidden</span></div> -->"
        "<script>var s = \"<div class='quote'></div></p>\";</script>"
        "<div class='quote'><span class='text'>seen</span></div>"
    )
    doc = parse_html(html)
    assert texts(doc, "div.quote span.text") == ["seen"]
    assert doc.text(0) == "seen"


def test_entities_are_decoded_in_text_and_attributes():
    doc = parse_html('<a href="/p?a=1&amp;b=2" title="Tom &quot;T&quot;">A &amp; B &rarr;</a>')
    a = doc.find(0, "a")
    assert doc.attrs[a]["href"] == "/p?a=1&b=2"
    assert doc.attrs[a]["title"] == 'Tom "T"'
    assert doc.text(a) == "A & B →"


def test_class_token_versus_whole_attribute():
    doc = parse_html('<p class="instock availability">5</p><p class="availability instock">6</p>')
    assert texts(doc, "p.instock") == ["5", "6"]
    assert texts(doc, 'p[class="instock availability"]') == ["5"]


def test_nested_menu_selector_skips_the_outer_entry():
    html = (
        '<ul class="nav nav-list"><li><a href="books_1/index.html">Books</a>'
        '<ul><li><a href="travel_2/index.html"> Travel </a></li><li><a href="poetry_3/index.html">Poetry</a></li></ul>'
        "</li></ul>"
    )
    doc = parse_html(html)
    assert texts(doc, "ul.nav-list ul li a") == [" Travel ", "Poetry"]


def test_upper_case_tags_and_attributes():
    doc = parse_html('<DIV CLASS="quote"><SPAN class="text">x</SPAN></DIV>')
    assert texts(doc, "div.quote span.text") == ["x"]


def test_first_descendant_in_document_order():
    doc = parse_html("<article><div><p class='a'>1</p></div><p class='b'>2</p></article>")
    art = doc.find(0, "article")
    assert doc.attrs[doc.find(art, "p")]["class"] == "a"


def test_empty_and_garbage_input():
    assert parse_html("").text(0) == ""
    doc = parse_html("<<<>>> </div></div> <p>x")
    assert texts(doc, "p") == ["x"]


def test_unknown_declarations_end_at_the_next_bracket():
    for bad in ("<![foo[x]]>", "<![>", "<![ IE ]>", "<![CDATA[ x ]]>"):
        page = parse_html(f"<p>one</p>{bad}<p>two</p>")
        assert page.tag.count("p") == 2
    assert parse_html("<p>one</p><![foo").tag.count("p") == 1
