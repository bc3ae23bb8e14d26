"""Page extraction on small made-up pages."""

import itertools
import random

import pytest

from ledgerline.llm import pagetext
from ledgerline.session import WorkTables

ARTICLE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="ad-free menu">
<header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div>
<div id='side' class="Sidebar"><p>More</div><article class="post comments-open"><header><h1>A &amp; B</h1></header>
<p><b>One<br>two   three
four<p>Caf&eacute; &#x201c;x&#8221;&nbsp;!<form>Mail <input></form><div class=ad>Buy</div>
<ul><li>first<li>sec<i>ond</i></ul><section id="comments"><article><p>Nice!</p></article></section><footer>Tags</footer>
</article><footer>&copy; us</footer>"""


def test_article_is_read_without_furniture():
    assert pagetext.main_lines(ARTICLE) == (True, ["A & B", "One two three four", "Café “x” !", "first", "second"])


@pytest.mark.parametrize("html, lines", [
    (None, []), ("", []), ("plain < text &", ["plain < text &"]), ("<p>a</b></p></div>b", ["a", "b"]),
    ("<main><p>x</main><p>y", ["x"]), ("<article></article><p>y", []), ("<nav><p>x</nav>y<br/>z", ["y z"]),
    ("<p>" + "word " * 100_000, [" ".join(["word"] * 100_000)]),
])
def test_odd_pages(html, lines):
    assert pagetext.main_lines(html)[1] == lines


def test_common_lines_are_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        left, right = (rng.sample("abcdefgh", rng.randrange(9)) for _ in range(2))
        places = pagetext.common_lines(left, right)
        assert [left[i] for i in places[0]] == [right[j] for j in places[1]]
        best = max(n for n in range(9) if set(itertools.combinations(left, n)) & set(itertools.combinations(right, n)))
        assert len(places[0]) == len(places[1]) == best


def test_lines_of_the_site_are_deleted_by_comparing_neighbours(spark):
    def page(n, body):
        return f"<div>All offers today</div><div>Written by the team</div><p>{body}</p><div>Imprint of page {n % 2}</div>"

    body = ["A long report about number {0} that says quite a lot of things about {0} and more".format(i) for i in range(6)]
    rows = [(i, f"http://a.example/news/{i}?x=1", page(i, body[i]), "x") for i in range(6)]
    rows += [(10, "http://b.example/", page(0, body[0]), "x"), (11, None, page(0, body[0]), "x"), (12, "no url", None, "x"),
             # Copies of one article on one host: their text stays.
             (20, "http://c.example/1", "<p>" + body[1] + "</p><p>x</p>", "x"),
             (21, "http://c.example/2", "<p>" + body[1] + "</p><p>y</p>", "x"), (21, "http://c.example/2", "", "x"),
             (30, "http://a.example/news/2", "<article><p>All offers today</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, cut string")
    got = {}
    for r in pagetext.extract_text(pages, WorkTables(spark, "test")).collect():
        got.setdefault(r.page_id, []).append(r.text)
    for i in range(6):
        assert got[i] == [f"{body[i]}\n\nImprint of page {i % 2}"]
    whole = "\n\n".join(["All offers today", "Written by the team", body[0], "Imprint of page 0"])
    assert got[10] == got[11] == [whole] and got[12] == [""] and got[30] == ["All offers today"]
    assert got[20] == [body[1] + "\n\nx"] and sorted(got[21]) == ["", body[1] + "\n\ny"]
    assert pagetext.extract_text(pages.limit(0), WorkTables(spark, "test")).count() == 0
