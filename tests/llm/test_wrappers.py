"""Main text of made-up pages."""

from __future__ import annotations

from plugwatch.llm.wrappers import align, blocks, expression, page_texts, page_wrapper

PAGE = ("<!doctype html><html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body>"
        "<header><a href='/'>Home</a></header><div class='cookie-notice'>We use cookies</div>"
        "<nav><ul><li>One<li>Two</ul></nav>{}<aside>Side</aside><section id=comments><p>Nice!</p></section>"
        "<form><label>Mail</label><input></form><footer>&copy; x</footer></body></html>")


def _texts(spark, rows):
    pages = spark.createDataFrame([(*r, "h", "w") for r in rows],
                                  "page_id long, url string, html string, host string, wrapper string")
    return sorted(((r.page_id, r.text, r.n_chars) for r in page_texts(pages).collect()), key=str)


def test_articles(spark):
    rows = [
        (1, "http://a.com/1", PAGE.format("<article><h1>Head</h1><p>One <b>t</b>wo<br>three\n &amp; 4 &lt;x&gt;<p>Last</article>")),
        (2, "http://a.com/2", PAGE.format("<article><p>cut off &eacute;")), (3, "http://a.com/3", None), (4, None, ""),
        (5, "x", "just text"), (5, "x", "just text"), (6, "http://a.com/4", PAGE.format("")),
        (7, "http://a.com/5", PAGE.format("<article>" + "<p>word</p>" * 20_000 + "</article>"))]
    assert _texts(spark, rows) == sorted([
        (1, "Head One two three & 4 <x> Last", 31), (2, "cut off \u00e9", 9), (3, "", 0), (4, "", 0),
        (5, "just text", 9), (5, "just text", 9), (6, "", 0), (7, " ".join(["word"] * 20_000), 99_999)], key=str)
    assert _texts(spark, []) == []


def test_template_texts_are_learned_from_the_host(spark):
    body = "<div class=top><p>Welcome to our site</p></div><div class=body><p>Story {0} goes on for quite a while</p><p>end {0}</p></div>"
    rows = [(i, f"http://b.com/{i}", PAGE.format(body.format(i))) for i in range(5)]
    assert _texts(spark, rows) == [(i, f"Story {i} goes on for quite a while end {i}", 39) for i in range(5)]


def test_mismatches_become_optional_and_repeated_groups():
    left = page_wrapper(blocks("<div><h1>A</h1><p>1</p></div>"))
    right = page_wrapper(blocks("<div><h1>A</h1><h2>s</h2><p>2</p><p>3</p></div>"))
    assert expression(align(left, right)) == '<div><h1>"A"</>(<h2>"s"</>)?(<p>#</>)+</>'


def test_deep_and_alternating_pages(spark):
    """Made-up pages: elements nested thousands deep, with and without an article below, and very many blocks."""
    deep = "<div><section>" * 2500 + "deep text" + "</section></div>" * 2500
    below = "<div>" * 200 + "<nav>menu</nav><article>inner</article>" + "</div>" * 200 + "<p>outside</p>"
    many = "".join(f"<p>p{k}</p><blockquote>q{k}</blockquote>" for k in range(10_000))
    rows = [(1, "http://a.org/1", deep), (2, "http://a.org/2", below), (3, "http://b.org/1", many), (4, "http://b.org/2", "<p>p1</p>")]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "deep text" and found[2] == "inner" and found[4] == "p1"
    assert found[3] == " ".join(f"p{k} q{k}" for k in range(10_000))


def test_pages_without_article(spark):
    """Made-up pages: titles beside the text stay, what all pages share goes, and copies are no template."""
    pages = [(k, "http://a.org/", f"<body><div>Daily News</div><h1>Title {k}</h1><div class=body><p>Text {k}</p></div></body>") for k in range(6)]
    pages += [(10 + k, "http://b.org/", "<body><h1>One</h1><p>page</p></body>") for k in range(6)]
    pages += [(20, "http://c.org/", "<article><div class='social-studies'>school</div><div class='share-buttons'>x</div></article>")]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()}
    assert found == {k: f"Title {k} Text {k}" for k in range(6)} | {10 + k: "One page" for k in range(6)} | {20: "school"}
