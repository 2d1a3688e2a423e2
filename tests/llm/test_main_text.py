"""Main text of web pages; all pages are made up for the tests."""

import html
import random
import time

from pyspark.sql import functions as F

from roofatlas.llm.main_text import extract, main_text

PROSE = "The river was high in the spring, and the people of the town had to walk over the old bridge to get to the market."
MORE = "It was not until the end of the year that they could use the road again, which was a relief to all of them."


def test_furniture_around_and_inside_an_article_goes():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
      <div class="cookie-notice"><p>{PROSE}</p></div><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
      <div id="content"><article class="post"><header><h1>The flood</h1></header><p class="lead">Short.</p>
      <p>{PROSE}</p><div class="ad-slot"><p>{MORE}</p></div><script>var t = "</p><p>" + '<article>';</script>
      <blockquote>So it goes</blockquote><ul><li><a href="/1">One more</a></li><li><a href="/2">And another</a></li></ul>
      <form><label>Mail</label><button>Send</button></form><p>1 &lt; 2 &amp;amp; caf&eacute;&nbsp;x<br>next</p>
      <footer>Filed under water</footer></article><aside><p>{PROSE}</p></aside>
      <section><h2>3 Comments</h2><div><p>{MORE}</p></div></section></div><footer><p>{PROSE}</p></footer></body></html>"""
    assert main_text(page).split("\n") == ["The flood", "Short.", PROSE, "So it goes", "1 < 2 &amp; café x next"]


def test_reader_comments_in_the_article_go():
    page = f"<article><h1>A</h1><p>{PROSE}</p><h3>Comments (2)</h3><p>{MORE}</p><article><p>{MORE}</p></article></article>"
    assert main_text(page) == f"A\n{PROSE}"
    page = f"<article><p>{PROSE}</p><div id=comments><article><p>{MORE}</p></article></div><p>End</p></article>"
    assert main_text(page) == f"{PROSE}\nEnd"


def test_pages_without_a_marked_article_follow_their_prose():
    page = f"""<div id=top><a href=a>News</a> <a href=b>Sport</a></div><div class=text><h2>The flood</h2><p>{PROSE}<p>Really.<p>{MORE}</div>
      <div><a href=c>Older</a></div><div>Imprint</div><div><a href=d>Contact</a></div>"""
    assert main_text(page) == f"The flood\n{PROSE}\nReally.\n{MORE}"


def test_text_without_stop_words_is_kept_in_an_article():
    rows = ["x | 17 | " * 12, "Zażółć gęślą jaźń " * 9, "Of."]
    page = "<nav>Menu</nav><article>" + "".join(f"<p>{r}</p>" for r in rows) + "</article><footer>(c)</footer>"
    assert main_text(page) == "\n".join(r.strip() for r in rows)


def test_any_text_of_paragraphs_comes_back():
    letters = random.Random(4)
    for _ in range(300):
        rows = ["".join(letters.choice("ab é<>&;\"'=/!-#x3 \n\t\xa0") for _ in range(40)) for _ in range(4)]
        page = "<body><nav>a</nav><article>" + "".join(f"<p>{html.escape(r, quote=False)}" for r in rows) + "</article>"
        assert main_text(page) == "\n".join(filter(None, (" ".join(r.split()) for r in rows)))


def test_broken_and_very_long_markup_takes_linear_time():
    began = time.monotonic()
    for part in ("<div>", "<a b='", "<p title=\"", "<!--", "</div>", "<object>", "<", "&", "<script>", "<h1>x</h2>", "<article>"):
        main_text(part * 100_000)
    assert len(main_text("<article>" + f"<p>{PROSE}</p>" * 20_000)) == 20_000 * (len(PROSE) + 1) - 1
    assert time.monotonic() - began < 30


def test_columns_with_nulls_repeats_and_clashing_names(spark):
    page = f"<article><p>{PROSE}</p></article>"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, page), (3, page), (None, "<p>x")], "text int, html string")
    rows = pages.select("text", extract(F.col("html")).alias("found")).collect()
    assert sorted((r.text or 0, r.found) for r in rows) == [(0, ""), (1, ""), (2, ""), (3, PROSE), (3, PROSE)]
    assert pages.limit(0).select(extract(F.col("html"))).count() == 0
