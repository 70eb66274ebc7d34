"""Main text of web pages. All pages are made up for the test."""

from fleetlake.llm.main_text import extract_main_text, main_text

LONG = "One sentence, with a comma, and a few more words so that it reads as prose rather than as a label. " * 2
BOILERPLATE = """<header class="site"><h1>The Daily Page</h1></header><nav><ul><li><a href="/a">Home, sweet</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, and we say so, at length, in many words, again and again.</p></div>"""


def page(body):
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body class='with-sidebar'>{BOILERPLATE}{body}</body></html>"


def test_article_element_without_what_surrounds_it():
    html = page(f"""<main><article><header><h1>Head &amp; line</h1></header><p><b>{LONG}<br>next<p>Short.</p>
        <script>var t = "</p>, , ,";</script><aside>Read, this, too</aside><form>Your name, please<input></form>
        <ul><li>first</li><li>second</ul></article><section id="comments"><p>{LONG}</p></section></main><footer>&copy; us, them</footer>""")
    assert main_text(html).split("\n\n") == ["Head & line", f"{LONG}next", "Short.", "first", "second"]


def test_plain_boxes_are_found_by_score():
    html = page(f"""<div id="wrap"><h1>Heading</h1><div class="part"><p>{LONG}</p><p>tiny</p></div><div class="part"><p>Brief end.</p></div>
        <div><a href="1">One other page</a> <a href="2">Another page</a> <a href="3">A third page</a></div></div>
        <div class="sidebar"><p>{LONG}{LONG}</p></div>""")
    assert main_text(html).split("\n\n") == ["Heading", LONG.strip(), "tiny", "Brief end."]


def test_damaged_and_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> </p>") == main_text("<script>x</script>") == ""
    assert main_text("no markup\n at  all") == "no markup at all"
    assert main_text(f"<article><p>{LONG}&am") == LONG + "&am"
    assert main_text("<p>a</div></p></p><p>b &#233;&eacute;&nbsp;c</p") == "a\n\nb éé c"
    assert len(main_text("<div>" * 20000 + "<p>" + "long, " * 200000)) == 6 * 200000 - 1


def test_every_row_keeps_its_columns(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "old", 5), (1, "u", f"<p>{LONG}</p>", "old", 5), (None, None, None, None, None), (2, "v", "", "x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, tag int")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "html", "tag", "text", "n_chars"]
    assert sorted((r.page_id or 0, r.text, r.n_chars, r.tag) for r in got.na.fill(0).collect()) == [
        (0, "", 0, 0), (1, LONG.strip(), len(LONG) - 1, 5), (1, LONG.strip(), len(LONG) - 1, 5), (2, "", 0, 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
