"""Main texts of made-up web pages that the decision tree was not trained on."""

import pytest

from fundlake.llm.html_text import extract_text

LONG = "The river rose during the night and by morning the lower road was under water, so the bus took the way over the hill. " * 3
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"

PAGES = [
    # An article with everything around it that is not one, in lower and upper case, and without closing tags.
    (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p><p>no';</script></head><body><nav>{MENU}</nav>"
     f"<div class='cookie-banner'>We use cookies. {LONG}</div><ARTICLE><H1>High  water</H1><p>Short.<p>{LONG}<b>Bold<br>line<p>Salt &amp; pep&shy;per&nbsp;&#8364;5 &lt;b&gt;"
     f"<div class=comments><article>Nice! {LONG}</article></div></ARTICLE><aside>{LONG}</aside><footer>&copy; someone</footer>",
     f"High water Short. {LONG.strip()} Bold line Salt & pep\xadper €5 <b>"),
    # No element says where the text is.
    (f"<div>{MENU}</div><h1>High water</h1><p>{LONG}</p><p>A word.</p><p>{LONG}</p><div><a href=x>Next page</a></div>", f"High water {LONG}A word. {LONG.strip()}"),
    # Class names say it; a form and an advert stand in between.
    (f"<div class='header'>My site, {LONG}</div><div id=content><p>One.</p><form><p>{LONG}</p></form><p>{LONG}</p><div class='ad'>{LONG}</div></div>", f"One. {LONG.strip()}"),
    ("<article>1 < 2 <!-- not > shown --> yes<a href='a>b'>!</a></article><p>cut <a href='x", "1 < 2 yes!"),
    ("<p>Only this.</p>", "Only this."), ("plain text, no markup", "plain text, no markup"),
    ("", ""), (None, ""), ("<script>x()", ""), (f"<nav>{MENU}</nav>", ""),
]


def test_main_texts(spark):
    rows = [(k, f"u{k}" if k else None, page, "clash") for k, (page, _) in enumerate(PAGES)]
    table = spark.createDataFrame([*rows, rows[0], (None, None, "<article>x</article>", "clash")], "page_id bigint, url string, html string, text string")
    found = extract_text(table).collect()
    assert len(found) == len(PAGES) + 2 and [r.url for r in found if r.page_id == 0] == [None, None]
    for row in found:
        want = "x" if row.page_id is None else PAGES[row.page_id][1]
        assert (row.text, row.n_chars) == (want, len(want))
    assert extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("page", ["<a " * 100_000, "<!--" * 100_000, "<p x=\"" * 50_000, "<div>" * 30_000 + "</p>" * 30_000, "<article>" + "long text " * 500_000])
def test_long_pages_take_time_in_proportion(spark, page):
    row = extract_text(spark.createDataFrame([(1, "u", page)], "page_id int, url string, html string")).first()
    assert row.text == (("long text " * 500_000).strip() if "long" in page else "")
