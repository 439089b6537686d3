import time

import pytest

from sunledger.llm.main_text import extract, with_main_text

# A page made up for the test, in a layout of its own.
PAGE = """<!doctype html><html><head><title>Tram</title><style>p{}</style></head><body><div class="masthead menu"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>
<article class="story"><h1>New &amp; fast tram</h1><p>The tram   runs <b>every</b> five minutes<br>from May.<p>It&nbsp;costs 2 &euro;.</p><script>var a = "<p>no</p>";</script>
<div class="ad">Buy a bike now.</div></article><section class="comments"><p>I like the tram, it is a very good tram and it is fast.</p></section>
<form><p>Subscribe to our letter</p></form><footer>All rights reserved</footer>"""


def test_article_without_its_surroundings():
    assert extract(PAGE) == "New & fast tram The tram runs every five minutes from May. It costs 2 €."


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<!-- <p>x</p>", "</div></p>", "<div>" * 3000 + "x"]
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r["page_id"]: r for r in with_main_text(rows).collect()}
    assert len(got) == len(pages) and got[0]["text"] == got[1]["text"] == got[4]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_missing_end_tags_hide_no_article():
    whole = extract(PAGE)
    assert extract(PAGE.replace("<h1>", "<select><option>Red<option>Blue<h1>")) == whole
    assert extract(PAGE.replace("</head>", "")) == extract(PAGE.replace("</head><body>", "")) == whole
    for tag in ("button", "select", "svg", "object", "noscript", "canvas", "iframe", "template"):
        for end in ("", f"</{tag}>"):
            assert extract(PAGE.replace("<h1>", f"<{tag}>Share{end}<h1>")) == whole
            assert extract(PAGE.replace("every</b>", f"every<{tag}>Share{end}</b>")) == whole
        assert extract(PAGE.replace("every</b>", f"<{tag}>Share</b> every")) == whole
        assert extract(PAGE.replace("<h1>", f"<{tag}><div>Share</div></{tag}><h1>")) == whole


# Made-up texts and layouts that the model was not trained on.
NEWS = "The harbour was closed for a week, and ships had to wait outside. Nobody was hurt."
MENU, END = '<nav><a href="/">Home</a> <a href="/n">News</a></nav>', "<footer>Imprint</footer>"
LAYOUTS = {
    "text in the body": (f"{NEWS} {NEWS}", f"{NEWS} {NEWS}"),
    "paragraphs in the body": (f"<h1>Harbour</h1><p>{NEWS}</p><p>{NEWS}</p>", f"Harbour {NEWS} {NEWS}"),
    "plain containers": (f"<div><div><p>{NEWS}</p><p>{NEWS}</p></div></div>", f"{NEWS} {NEWS}"),
    "links in an article": (
        f"<article><h1>Harbour</h1><p>{NEWS}</p><p><a>More on ships</a></p><ul><li><a>One ship</a></li><li><a>Two ships</a></li></ul></article>",
        f"Harbour {NEWS} More on ships One ship Two ships",
    ),
}


@pytest.mark.parametrize("surroundings", [("", ""), (MENU, END), (MENU, ""), (f'<div class="menu">{MENU}</div>', f'<div id="comments"><p>{NEWS}</p></div>{END}')])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_without_telling_names(layout, surroundings):
    article, text = LAYOUTS[layout]
    assert extract(f"<html><body>{surroundings[0]}{article}{surroundings[1]}</body></html>") == text


def test_broken_pages_take_time_in_proportion_to_their_length():
    broken = ("<div>" * 9 + "</p>" * 9, '<a "', '<a x="', "<a x='>", "<", "<!", "<p><b>x", "</p", "<script ")
    for part in broken:
        started = time.process_time()
        extract(part * (600_000 // len(part)) + ">")
        assert time.process_time() - started < 20  # several minutes if quadratic


def test_quotes_in_tags():
    assert extract(f'<article><p title="a > b">{NEWS}</p><p title=it\'s>It\'s open.</p></article>') == f"{NEWS} It's open."
