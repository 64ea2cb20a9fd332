"""Main text of web pages: a hand-written page, odd ones, and accuracy on pages not learned from."""

from collections import Counter

import pytest

from subsight.llm import main_text
from subsight.llm.page_layouts import MARK, LayoutWriter
from subsight.llm.page_tree import Page


@pytest.fixture(scope="module")
def model(spark):
    return main_text.learn_layouts(spark)


def texts(spark, model, pages):
    df = spark.createDataFrame([(i, html, "old") for i, html in enumerate(pages)], "page_id bigint, html string, text string")
    return [r["text"] for r in main_text.extract_text(df, "html", model).orderBy("page_id").collect()]


# Made up for the test.
PAGE = """<html><head><title>Site</title><style>p{margin:0}</style></head><body>
<div id="cookie-banner"><p>We use cookies to improve your visit.</p><button>Accept</button></div>
<header class="site-header"><a href="/">My Site</a><nav><ul><li><a>Home</a><li><a>About</a></ul></nav></header>
<div class="container"><div class="post-content"><h1>The&nbsp;title &amp; more</h1><p>First para<b>graph</b>
 of<br>the story.<script>var a = "</p>";</script><div class="ad-slot">Buy now! Cheap.</div><p>Short.<!-- <p>hidden --><p>1 &lt; 2, and a <a href="x>y">link</a>.</p>
<form class="newsletter"><label>Subscribe to our list</label><input></form></div>
<div class="sidebar"><h3>Related</h3><ul><li><a>Other story</a></li></ul></div></div>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I like this story a lot. It was great to read.</p></div></section>
<footer>&copy; 2024 Someone. All rights reserved.</footer></body></html>"""


def test_only_the_article_is_kept(spark, model):
    found = texts(spark, model, [PAGE, None, "", "<article>Hi.</article><footer>x</footer>", "plain &amp; simple", "<p>The first words.<p>Then more</p></div></p>of them.",
                                 "<article><p>" + "long words here. " * 100_000 + "</article>", "<div>" * 5000 + "deep text in it", "<a " * 5000])
    assert found[0] == "The title & more First paragraph of the story. Short. 1 < 2, and a link."
    assert found[1:6] == ["", "", "Hi.", "plain & simple", "The first words. Then more of them."]
    assert found[6] == ("long words here. " * 100_000).strip() and found[8] == ""


def test_invented_pages_not_learned_from(spark, model):
    pages = [LayoutWriter(-seed).page() for seed in range(1, 300)]
    kept = held = common = 0
    for html, text in zip(pages, texts(spark, model, pages)):
        expected = Counter(word for block in Page.parse(html).text if block and MARK in block for word in block.split())
        found = Counter(text.split())
        kept, held, common = kept + found.total(), held + expected.total(), common + (expected & found).total()
    assert common >= 0.98 * kept and common >= 0.98 * held


def test_empty_table(spark, model):
    df = spark.createDataFrame([], "page_id bigint, html string")
    assert main_text.extract_text(df, "html", model).count() == 0
