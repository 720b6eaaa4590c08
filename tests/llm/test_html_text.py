"""Main text of pages, the scan behind it and the weights."""

import pytest

from changelake.llm import html_text, queries

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy <div>this</div> now</div>
%s
<aside>Other news</aside><section id="comments"><article class="comment"><p>First comment, and a long one!</p></article>
</section><form><label>Mail</label><button>Send</button></form><footer>&copy; 2024</footer></body></html>"""
BODY = """<h1>One &amp;&lt;two&gt;</h1><p>Some <b>bold</b>
  text &eacute;&#233;<br>here<p>left open<script>x()</script><div class="ad">ad</div><ul><li>a<li><a href="/b">b c</a></ul>"""
WANT = "One &<two>\n\nSome bold text éé here\n\nleft open\n\na\n\nb c"


def test_labelled_page():
    assert html_text.main_text(PAGE % f"<article>{BODY}</article>") == WANT


def test_names_of_layouts():
    inside = '<div class="with-sidebar"><p>Some text</p><div class="post-comments"><p>Nice!</p></div></div>'
    assert html_text.main_text(inside) == "Some text"
    held = '<div class="sidebar-left"><ul><li>x</ul><main><p>The text here</p></main></div><article class="comment">No</article>'
    assert html_text.main_text(held) == "The text here"


@pytest.mark.parametrize("page", ["<article>%s</article>", "<main>%s</main>", "<div>%s</div>"])
def test_ids_made_from_headings(page):
    text = """<h2 id="related-work">Related work</h2><p>One</p><section id="social-impact"><p>Two</p></section>
<h2 id="ad-hoc-queries">Ad hoc queries</h2><div id="market-share"><h3 id="share">Share</h3><p>Three</p></div>"""
    left_out = '<div class="ad-slot">Buy</div><div id="post-comments">Nice!</div><div id="comment-12">No</div>'
    want = "Related work\n\nOne\n\nTwo\n\nAd hoc queries\n\nShare\n\nThree"
    assert html_text.main_text(page % (text + left_out), (1.0, -1.0, -0.01)) == want


def test_unlabelled_page():
    text = "<div><a href=1>Menu</a> <a href=2>Other</a></div>%s<p>The article goes on for some words.</p>"
    want = "One &<two>\n\nSome bold text éé here\n\nleft open"
    assert html_text.main_text(PAGE % (text % BODY)).startswith(want)
    assert html_text.main_text(PAGE % (text % BODY)).endswith("The article goes on for some words.")


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("<nav>only menu</nav>", ""), ("plain words", "plain words"), ("<p>cut &am", "cut &am"),
    ("<article><p>cut off <b", "cut off"), ("<p>a</p></div></p></article><p>b", "a\n\nb"),
    ("<article>" + "<p>w x</p>" * 3000, "\n\n".join(["w x"] * 3000)), ("<div>" * 3000 + "deep", "deep")])
def test_odd_pages(html, want):
    assert html_text.main_text(html, (1.0, -1.0, -0.0001)) == want


LAYOUT = """<body><header><a href="/">Home</a></header><nav><a href="/a">A</a></nav>%s
<form action="/search"><label>Find</label><input name="q"></form><footer>All rights</footer></body>"""


@pytest.mark.parametrize("html, want", [
    # Made-up pages: a form around everything, wiki headings, manuals, and several parts in one element.
    (f'<form id="aspnetForm" method="post">{LAYOUT % "<article><p>Text of it</p></article>"}</form>', "Text of it"),
    ('<article><h2><span id="Navigation">Navigation</span></h2><p>At sea</p></article>', "Navigation\n\nAt sea"),
    ('<article><div class="section" id="search"><h2>Search</h2><p>Press a key</p></div></article>', "Search\n\nPress a key"),
    ('<div class="body"><div class="section" id="search"><h2>Search</h2><p>Press a key</p></div></div>', "Search\n\nPress a key"),
    ("<main><article><p>The first and longer part</p></article><article><p>Second</p></article></main>",
     "The first and longer part\n\nSecond"),
    ("<article><p>The first and longer part</p></article>\n<article><p>Second</p></article>", "The first and longer part\n\nSecond"),
    ("<main><h1>Title</h1><article><p>What follows it</p></article></main>", "Title\n\nWhat follows it"),
    ('<main><p>Some text here</p><form class="login"><p>Your name</p><input></form></main>', "Some text here"),
    ('<div><p>Nothing but words, and no element says so</p><p>More of them</p></div><div id="comments"><h2>Comments</h2><p>Nice!</p></div>',
     "Nothing but words, and no element says so\n\nMore of them"),
])
def test_whole_articles(html, want):
    assert html_text.main_text(html) == want
    assert html_text.main_text(html if html.startswith("<form") else LAYOUT % html) == want


def test_best_stretch():
    pieces = [-1, 2, 3, -4, 5, -9, 1]
    sums = {sum(pieces[a:b]) for a in range(7) for b in range(a, 8)}
    start, end = html_text._best_stretch(pieces)
    assert sum(pieces[start:end]) == max(sums)
    assert html_text._best_stretch([-1, -2]) == (0, 0) == html_text._best_stretch([])


def test_weights_and_frames(spark, sf0001):
    pages = queries.table(spark, sf0001, "pages")
    word, link, tag = html_text.fit_weights(pages)
    assert word > 0 > max(link, tag)
    assert html_text.fit_weights(pages.limit(0)) == html_text.DEFAULT_WEIGHTS
    odd = spark.createDataFrame([(1, None, "x"), (1, "<p>a b</p>", "x"), (1, "<p>a b</p>", "x")], "id int, html string, text string")
    assert sorted(r.text for r in html_text.extract_text(odd).collect()) == ["", "a b", "a b"]
    rows = queries.page_texts(spark, sf0001).collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) > 0 for r in rows)
