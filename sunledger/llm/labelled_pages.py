"""Small labelled web pages that the main-text model learns from.

Each page puts an article into one of several layouts among boilerplate.  The
attribute ``data-main`` labels an element and all below it as main text (1) or
not (0).  The texts are made up.
"""

from __future__ import annotations

from itertools import product

SENTENCE = "The council opened the new bridge on Monday after two years of work, and traffic moved freely by noon. "

ARTICLES = (
    '<article data-main="1"><h1>Bridge opens</h1>{body}</article>',
    '<main data-main="1"><h1>Bridge opens</h1><div>{body}</div></main>',
    '<div class="content" data-main="1"><h2>Bridge opens</h2>{body}</div>',
    '<div id="main-content"><article class="post entry" data-main="1"><h1>Bridge opens</h1>{body}</article></div>',
    '<section class="story text" data-main="1"><h1>Bridge opens</h1>{body}</section>',
    '<div class="wrapper"><div class="article-body" data-main="1">{body}</div></div>',
    '<div data-main="1"><h1>Bridge opens</h1>{body}</div>',
    '<div><div data-main="1">{body}</div></div>',
    '<div data-main="1"><div>{body}</div></div>',
)

BODIES = (
    f'<p>{SENTENCE * 2}</p><ul><li><a href="/a">The first plan</a></li><li><a href="/b">The second plan</a></li></ul><p><a href="/c">All plans of the bridge</a></p>',
    f"<p>{SENTENCE * 3}</p><p>{SENTENCE}</p><p>Yes.</p><ol><li><a>One source</a></li><li><a>Two sources</a></li><li><a>Three sources</a></li></ol>",
    f"<p>{SENTENCE * 3}</p><p>{SENTENCE}</p><p>Yes.</p><ul><li><a>Map</a></li><li><a>Photographs</a></li><li><a>Timetable</a></li><li><a>Tolls</a></li></ul>",
    f"<p>{SENTENCE}</p><ul><li>Two lanes</li><li>One footpath</li></ul><blockquote><p>{SENTENCE}</p></blockquote>",
    f'<p>Short note.</p><table><tr><td>Length</td><td>90 m</td></tr></table><p>{SENTENCE * 2}</p><div class="ad" data-main="0">Buy one today.</div>',
    f'<h2>Costs</h2><p>{SENTENCE}<a href="/x">See the plans</a></p><pre>a = 1</pre><div class="share social" data-main="0"><a>Share</a></div>',
    f'<header><h1>Bridge opens</h1></header><p>{SENTENCE * 2}</p><figure><figcaption>The bridge</figcaption></figure><section class="comments" data-main="0"><div class="comment"><p>{SENTENCE}</p></div></section>',
)

LINKS = "<ul><li><a>Home</a></li><li><a>News</a></li><li><a>Sport and weather</a></li></ul>"

BOILERPLATE = (
    (f'<nav data-main="0">{LINKS}</nav>', '<footer data-main="0">© 2024 The Courier · All rights reserved. Contact us at any time.</footer>'),
    (f'<header class="site-header" data-main="0"><h1>The Courier</h1>{LINKS}</header>', f'<aside class="sidebar" data-main="0"><h3>Related</h3>{LINKS}</aside><div id="footer" data-main="0"><p>Imprint and terms</p></div>'),
    (f'<div class="menu navbar" data-main="0">{LINKS}</div><div class="cookie-notice banner" data-main="0"><p>{SENTENCE}</p></div>', f'<div class="comments" id="comments" data-main="0"><h3>3 comments</h3><div class="comment"><p>{SENTENCE}</p></div></div>'),
    (f'<div id="nav" data-main="0">{LINKS}</div><div class="ad advert" data-main="0"><p>{SENTENCE}</p></div>', f'<form class="newsletter subscribe" data-main="0"><p>{SENTENCE}</p></form><div class="related" data-main="0">{LINKS}</div>'),
    (f'<div role="navigation" class="breadcrumb" data-main="0">{LINKS}</div><div class="promo sponsored" data-main="0">{SENTENCE}</div>', f'<section class="reader-responses comment-list" data-main="0"><p>{SENTENCE}</p></section><div class="popup modal notice" data-main="0"><p>We use cookies.</p></div>'),
    (f'<div class="top-bar login search" data-main="0"><form><p>Search</p></form></div><div class="ads" data-main="0">{SENTENCE}</div>', f'<div role="contentinfo" data-main="0"><p>{SENTENCE}</p></div><aside data-main="0"><p>{SENTENCE}</p></aside>'),
    ('<div data-main="0">Skip to content</div>', '<div class="footer copyright" data-main="0">© 2024</div><div class="disclaimer legal" data-main="0"><p>No liability.</p></div>'),
)


# Articles that no element of their own surrounds.
BARE = (
    "{body}",
    "<h1>Bridge opens</h1>{body}",
    f"{SENTENCE * 3}<br><br>{SENTENCE}",
)


def labelled_pages() -> list[str]:
    """All combinations of article, layout and boilerplate."""
    page = '<html><body data-main="{main}">{top}{article}{bottom}</body></html>'
    layouts = [(0, a) for a in ARTICLES] + [(1, a) for a in BARE]
    return [page.format(main=main, top=top, article=article.format(body=body), bottom=bottom)
            for (main, article), body, (top, bottom) in product(layouts, BODIES, BOILERPLATE)]
