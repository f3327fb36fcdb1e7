import re
import time
from html import unescape

import pytest

from marquee.llm.html_text import html_text_query, main_text, pages_text

STORY = "The river rose for three days, and on the fourth it took the old bridge, the mill and the road to town."

CASES = {
    "chrome": (f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
        <nav><ul><li><a href=/>Home</a></ul></nav><div id=cookie-notice><p>We use cookies, many, many cookies, really.</div>
        <article><header><h1>Flood</h1></header><p>{STORY}</p><script>var x = "</p>";</script>
        <p>A second   paragraph<br>ends &amp; here&hellip;&nbsp;now.</p><div class="ad">Buy boots, cheap boots, now!</div>
        <form>Subscribe <input></form><ul class=related><li>More</ul></article><aside>{STORY}</aside>
        <div class=comments><p>{STORY}</div><footer>c</footer></body></html>""",
               f"Flood {STORY} A second paragraph ends & here… now."),
    "divs": (f"""<div class=wrap><div class=sidebarLeft>{STORY}</div><div><h1>Flood</h1><div>{STORY}</div><div>{STORY}</div>
        <div><a>one link</a> <a>two links</a></div></div><div><a href=x>{STORY}</a></div></div>""",
             f"Flood {STORY} {STORY}"),
    "forgotten ends": (f"<article><p><b>{STORY}<br><p>b<i>o</i>ld</b> &lt;tag&gt;<li>x<li>y</article><p>after",
                       f"{STORY} bold <tag> x y"),
    "plain": ("just a few words", "just a few words"),
    "table": (f"<table><tr><td><p>{STORY}<td>{STORY}</table>", f"{STORY} {STORY}"),
    "hidden": (f"<main><p hidden>no</p><p style='display: none'>no</p><p>{STORY}</main>", STORY),
    "empty": ("<p> <div></div><!-- x -->", ""),
    "broken": ("<<p a='>< </ >& &#0; &#xD800; <![CDATA[x]]> word", None),
}


@pytest.mark.parametrize("name", CASES)
def test_article_is_found(name):
    html, text = CASES[name]
    assert text in (None, main_text(html))


@pytest.mark.parametrize("page", [
    '<article class="post category-social">{}</article><div><p>Other words.</p></div>',
    '<div class="layout has-sidebar"><article>{}</article></div><div><p>Other words.</p></div>',
    '<div class="layout has-sidebar"><div>{}</div></div>',
    '<article>{}</article><div id="comments"><p>' + "I saw the lake, too, and it was high. " * 40 + "</p></div>",
])
def test_class_names_do_not_hide_the_article(page):
    assert main_text(page.format(f"<p>{STORY}</p>" * 3)) == " ".join([STORY] * 3)


def test_short_sections_and_link_lists_stay():
    page = f"<div><div>{f'<p>{STORY}</p>' * 8}</div><div><p>The closing words.</p></div></div>"
    assert main_text(page) == " ".join([STORY] * 8 + ["The closing words."])
    page = f"<article><p>{STORY}</p><ul><li><a href=x>First source</a></ul><p>{STORY}</p><ul><li><a href=y>Next</a></ul></article>"
    assert main_text(page) == f"{STORY} First source {STORY}"


@pytest.mark.parametrize("page", [
    "<body><form action=x><div>{}</div><input></form></body>",
    '<div class="page with-header">{}</div>',
    "<main><article><p>" + STORY + "</p></article><article><p>" + STORY + "</p><p>" + STORY + "</p></article></main>",
    '<div><div>{}</div><ol class="commentlist"><li>I saw the lake, too.</li></ol></div>',
    "<article>{}<form>Your address, please: <input></form></article>",
])
def test_page_wide_forms_and_headers_and_several_articles_are_read(page):
    assert main_text(page.format(f"<p>{STORY}</p>" * 3)) == " ".join([STORY] * 3)


def test_very_deep_and_long_pages():
    begin = time.process_time()
    assert main_text("<div>" + "<b>x " * 32000).startswith("x x x")
    assert time.process_time() - begin < 5
    assert main_text("<div>" * 20000 + STORY) == STORY
    assert main_text(f"<p>{STORY}</p>" * 5000) == " ".join([STORY] * 5000)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", None), (3, "<p>a", "x")], "i int, html string, text string")
    assert sorted((r.i, r.text) for r in pages_text(pages).collect()) == [(1, ""), (1, ""), (2, ""), (3, "a")]
    assert pages_text(pages.limit(0)).count() == 0


def test_table_is_read_whole(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    rows = html_text_query(spark, f"{data_root}/sf0.001").collect()
    assert {r.page_id for r in rows} == set(pages)
    for r in rows:  # these pages hold one article without markup of interest
        inner = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        assert re.sub(r"\s", "", unescape(re.sub("<[^>]*>", "", inner))) == r.text.replace(" ", "")
        assert r.n_chars == len(r.text)
