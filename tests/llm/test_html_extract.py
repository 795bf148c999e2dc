"""Main texts of pages made up for the test."""

from __future__ import annotations

import tracemalloc

from panelforge.llm.html_extract import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar"><header>Site</header>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First   para<br>goes on.<p>Second&nbsp;&#233; a<i>b</i>c</p><!-- no --><ul><li>One<li>Two</ul>
<form>Name <input></form><div class="comments"><p>Nice!</p></div></article><aside>Side</aside><footer>&copy; x</footer></body></html>"""
TEXT = "Title & more\nFirst para goes on.\nSecond é abc\nOne\nTwo"


def test_one_page():
    assert main_text(PAGE) == TEXT
    assert main_text(None) == main_text("") == main_text("<p") == main_text("<nav>x</nav>") == ""
    assert main_text("just &lt;text&gt;") == "just <text>"


def test_the_host_decides(spark):
    page = lambda body, side: f'<body><div class="c1">{body}</div><div class="box">{side}</div></body>'
    long, rows = "<p>" + "word " * 40 + "</p>", []
    rows += [(i, "http://a.example/x", page(long, "<p>small</p>"), "n") for i in range(4)]
    rows += [(5, "http://a.example/y", page("<p>short</p>", long), "n"), (6, None, page("<p>short</p>", long), "n"),
             (7, "http://b.example", None, "n"), (7, "http://b.example", None, "n"), (None, "http://a.example", PAGE, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = [(r["row"]["page_id"], r["text"]) for r in extract_text(pages).collect()]
    words = ("word " * 40).strip()
    assert sorted(out, key=str) == sorted([(i, words) for i in range(4)] + [(5, "short"), (6, words), (7, ""), (7, ""), (None, TEXT)], key=str)
    assert extract_text(pages.limit(0)).count() == 0


def test_names_of_the_layout_are_no_surroundings():
    page = '<body><div class="content has-sidebar comments-open"><p>The article.</p><div class="sidebar">Side</div></div></body>'
    assert main_text(page) == "The article."


def test_deep_nesting_takes_little_memory():
    tracemalloc.start()
    assert main_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_columns_of_any_name_are_kept(spark):
    pages = spark.createDataFrame([("http://a.example/x", "<p>text", 1, 2, 3, 4, 5)], "url string, html string, _host int, _path int, _voted int, host int, path int")
    out = extract_text(pages).first()
    assert out["text"] == "text" and out["row"][1:] == (1, 2, 3, 4, 5)
