from pyspark.sql import functions as F

from commentflow.llm.main_text import extract, in_place, nest, read_page, unfold


def blocks(html):
    return read_page(html).texts


# An invented page with what sites put around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="ad">Buy now</div><article><h1>Title &amp; more %d</h1><p><b>First
 paragraph %d&nbsp;here.<br>Same block.<p>Second &lt;b&gt; %d.</p><p>Read our newsletter every day.</p>
<form>Name <input name=x></form><aside>Aside</aside><ul><li>One %d<li>Two %d</ul><script>x</script></article>
<section id="comments"><p>Nice post</p></section><footer>&copy; me</footer></body></html>"""


def test_blocks_of_the_article_only():
    assert blocks(PAGE % (1, 2, 3, 4, 5)) == ["Title & more 1", "First paragraph 2 here. Same block.", "Second <b> 3.", "Read our newsletter every day.", "One 4", "Two 5"]
    assert blocks("") == blocks("<div><!-- x") == []
    assert blocks("plain <i>text</i> <") == ["plain text <"]


def test_pages_laid_out_by_open_heads_forms_and_named_wrappers():
    assert blocks("<html><head><title>T</title><meta charset=utf-8><body><p>Text</p></body></html>") == ["Text"]
    assert blocks("<head><title>T</title><link rel=x><p>Text") == ["Text"]
    rest = '<div class="sidebar">Links</div><div id="comments"><article>Nice post</article></div><nav>Menu</nav>'
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ("<form id=page>", "</form>"), ('<main><h2>Site</h2><div class="header-top">', "</div></main>")):
        found = blocks(f"<body>{start}<article><p>One</p><div class=related>Other</div></article><article>Two</article>{rest}{end}</body>")
        assert [b for b in found if b != "Site"] == ["One", "Two"]
        assert blocks(f"<body>{start}<p>One</p>{rest.replace('article', 'p')}{end}</body>")[-1] in ("One", "Site")
    assert blocks("<nav>Menu</nav><aside><article>Teaser</article></aside>") == []


def test_titles_alerts_and_stray_quotes_in_articles():
    assert blocks('<article><header class="entry-header"><h1>Title</h1></header><div class="alert">Mind the step.</div><p>One <a href="x"">two</a> "three"</p></article>') == [
        "Title", "Mind the step.", 'One two "three"']
    assert blocks('<p title="a > b" class=x>One</p><p title=">Two</p>') == ["One", "Two"]  # a quote that never ends opens nothing


def texts(spark, rows):
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("old")).repartition(3)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text.split("\n\n") if r.text else [] for r in found}


def test_all_text_of_marked_articles_stays(spark):
    rows = [(i, f"https://a.example/{i}", PAGE % (i, i, i, i, i)) for i in range(9)] + [(20 + i, "https://c.example/x", PAGE % (1, 2, 3, 4, 5)) for i in range(6)]
    found = texts(spark, [*rows, (51, None, None), (52, "x", "")])
    assert all(found[i] == blocks(html) != [] for i, _, html in rows)
    assert found[51] == found[52] == []
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_text_outside_the_article_is_left_out(spark):
    """Invented pages of three sites that mark no article."""
    page = ("<body><div><p>My site</p><p>Fine food</p></div><div><h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0} eggs and some flour.</p><h2>Steps</h2><p>Stir {0} times, then wait.</p></div>"
            "<div>Printed {0}</div><div>All rights reserved</div></body>")
    flat = "<body><p>My site</p><h1>Dish {0}</h1><h2>Steps</h2><p>Stir {0} times.</p><p>All rights reserved</p></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)] + [(10 + i, f"https://b.example/{i}", flat.format(i)) for i in range(8)]
    # Half of the third site's pages are copies of one; the fourth has too few pages for a template.
    rows += [(20 + i, f"https://c.example/{i}", page.format(max(i, 6))) for i in range(12)] + [(40, "https://d.example/", flat.format(0))]
    found = texts(spark, rows)
    for i in range(8):
        assert found[i] == [f"Dish {i}", "Ingredients", f"Take {i} eggs and some flour.", "Steps", f"Stir {i} times, then wait.", f"Printed {i}"]
        assert found[10 + i] == [f"Dish {i}", "Steps", f"Stir {i} times."]
    for i in range(12):
        k = max(i, 6)
        assert found[20 + i] == [f"Dish {k}", "Ingredients", f"Take {k} eggs and some flour.", "Steps", f"Stir {k} times, then wait.", f"Printed {k}"]
    assert found[40] == ["My site", "Dish 0", "Steps", "Stir 0 times.", "All rights reserved"]


def test_places_in_order():
    assert in_place([]) == in_place([None]) == set()
    assert in_place([5, 0, None, 1, 9, 2, 3]) == {1, 3, 5, 6}


def test_marked_elements_of_the_template_are_no_article(spark):
    """Invented pages that mark their article and a teaser that is the same on each page."""
    page = "<body><article><h1>Dish {0}</h1><h2>Steps</h2><p>Stir {0} times.</p></article><section><article><h3>Our best cake</h3><p>Try it today.</p></article></section></body>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)] + [(20, "https://b.example/", page.format(20))]
    found = texts(spark, rows)
    assert all(found[i] == [f"Dish {i}", "Steps", f"Stir {i} times."] for i in range(8))
    assert found[20] == ["Dish 20", "Steps", "Stir 20 times.", "Our best cake", "Try it today."]  # one page has no template


def test_classes_are_nested_by_their_places():
    classes = {1: (10, 0), 2: (10, 1), 3: (10, 2), 4: (20, 0), 5: (20, 1), 6: (30, 0)}
    around = nest([1, 99, 2, 4, 6, 5, 98, 3], classes)
    assert around == [(10, 0, 0), (20, 10, 2), (30, 20, 1)]
    assert unfold({10: [1, 2, 3], 20: [4, 5], 30: [6]}, around) == [1, 2, 4, 6, 5, 3]
    assert nest([1, 4, 2, 5, 3], classes) == [(10, 0, 0)]  # 4 and 5 stand in different slots
    assert nest([2, 1, 3, 6], classes) == [(30, 0, 0)]  # out of order
    assert nest([], classes) == unfold({}, []) == []
