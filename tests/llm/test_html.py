"""Main text of small pages, and the minimum cut against every labelling."""

from __future__ import annotations

import itertools
import random

from featurekiln.llm.html import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for everybody who reads it.</div>
<article><h1>Rivers &amp; stones</h1><p>The first  paragraph tells, in some words,
 what the river does to a stone.<p>Short one.</p><div class="advert">Buy a very good boat today and get a second one for free.</div>
<p>The last paragraph &lt;ends&gt; the <b>article</b> with a<br>thought about water.</p></article>
<aside><p>Other stories that you may like to read after this one.</p></aside>
<section id="comments"><p>Reader: what a fine text, I have never read a better one about stones.</p></section>
<form><label>Mail</label><input name="q"><button>Send</button></form>
<footer>&copy; Example &middot; All rights reserved by the makers of this page.</footer></body></html>"""


def test_article_is_told_from_everything_else():
    assert main_text(PAGE) == (
        "Rivers & stones\nThe first paragraph tells, in some words, what the river does to a stone.\nShort one.\n"
        "The last paragraph <ends> the article with a thought about water."
    )


def test_stray_quotes_end_with_their_tag():
    said = "It is a fine day to walk along the river and look at stones. Don't go home before it's dark."
    for tag in ("<img alt='Bob's house'>", "<img alt=\"the 5\" pipe\">", "<img alt=Bob's>", "<img ' src=a>", "<img src = 'a>b' title=\"c>d\">", "<img alt=>"):
        assert main_text(f"<article><p>{tag}{said}</p><p>{said}</p></article>") == f"{said}\n{said}", tag


def test_names_of_wrappers_do_not_hide_the_article():
    said = "The river carries every stone a little further each spring, until none of them has an edge left to show."
    article = f"<article><p>{said}</p><p>{said}</p><p>{said}</p></article>"
    menu, footer = '<nav><a href="/">Home</a></nav>', "<footer>All rights reserved by the makers of this page.</footer>"
    comments = f'<section id="comments">{"<p>Reader: what a fine text, I have never read a better one about stones.</p>" * 9}</section>'
    for page in (
        f'<html class="no-overlay"><body class="right-sidebar">{menu}{article}{footer}</body></html>',
        f'<body><form id="aspnetForm">{menu}{article}{footer}</form></body>',
        f'<body>{menu}<div class="with-sidebar"><div class="banner-top">{article}</div></div>{footer}</body>',
        f"<body>{menu}{article}{comments}{footer}</body>",
        f'<body class="has-comments"><div id="page-with-sidebar">{menu}{article}{comments}{footer}</div></body>',
    ):
        assert main_text(page) == "\n".join([said] * 3), page


def test_pages_without_telling_elements_keep_their_article():
    said = "The river carries every stone a little further each spring."
    menu = '<ul><li><a href="/">Home page</a></li><li><a href="/b">All the news</a></li></ul>'
    linked = f'<p><a href="/stones">{said}</a></p>'
    page = f"<body>{menu}{f'<p>{said}</p>' * 3}{linked}{f'<p>{said}</p>' * 3}</body>"
    assert main_text(page) == "\n".join([said] * 7)
    short = "The river has many cold stones."
    assert main_text(f"<body>{menu}<h1>Stones</h1>{f'<p>{short}</p>' * 30}</body>") == "\n".join(["Stones", *[short] * 30])


def test_unclosed_elements_take_time_in_proportion():
    from time import process_time

    began = process_time()
    rows = main_text("<article><table>" + "<tr><td>one cell of this row<td>and another" * 20_000 + "</table>")
    assert rows.count("\n") == 39_999
    for opened in ("<a ", "<b>x ", "<div>x ", '<a b="x '):
        main_text(opened * 20_000)
    assert main_text("<p>" + "some words of an article that go on and on " * 3 + "<!-- <p>never ended") == ("some words of an article that go on and on " * 3).strip()
    assert process_time() - began < 20


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.randint(-9, 9) / 2 for _ in range(n)]
        edges = [(a, b, rng.randint(0, 6) / 2) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            terminal = sum(abs(s) for s, content in zip(scores, side) if (s > 0) != content and s)
            return terminal + sum(w for a, b, w in edges if side[a] != side[b])

        assert abs(cost(minimum_cut(scores, edges)) - min(map(cost, itertools.product([True, False], repeat=n)))) < 1e-9


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain words without any tag at all, but quite a few of them here", "<p", "<p>cut off tag <b", "<<<>>>", "</div></p>", '<a href="x', "<p>" + "word " * 50000, "<div>" * 3000 + "deep text"]
    pages = spark.createDataFrame([(i, h, "mine") for i, h in enumerate(odd)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert len(got) == len(odd) and None not in got.values()
    assert got[0] == got[1] == got[2] == "" and got[3] == odd[3] and len(got[9]) == 249999
    assert extract_main_text(pages.limit(0)).count() == 0
