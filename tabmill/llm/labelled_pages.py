"""Labelled pages to train the extraction of main texts from.

The pages are made up.  They combine usual layouts: ``data-part="main"`` marks the
element that holds the main text, ``data-part="other"`` what stands in it but isn't part
of it.  Everything outside the main element is no main text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle, islice

#: Tag and attributes of elements that hold an article.
MAIN = [
    "article", 'div class="article"', 'div class="post"', 'div class="entry-content"', 'main', 'div id="content"',
    'section class="story"', 'div class="article-body"', 'div class="main text"', 'article class="post-content"',
    'article role="main"', 'div class="page content"', 'article class="story-body"', 'article id="article"',
]
#: Tag and attributes of other parts of a page, with what they say.
OTHER = [
    ("nav", "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About</a></li></ul>"),
    ("header", "<a href='/'>The Daily Page</a><p>News since 1999</p>"),
    ("footer", "&copy; 2020 The Daily Page &middot; All rights reserved."),
    ('div class="ad"', "Buy two lamps now and get a third one free."),
    ('div class="ads advert advertisement"', "<p>Fly to the sea for less than you think.</p>"),
    ("aside", "<h3>Most read</h3><ul><li><a href='/1'>Rain in May</a></li><li><a href='/2'>Ten soups</a></li></ul>"),
    ('div class="sidebar widget"', "<h4>Archive</h4><table><tr><td>May</td><td>12</td></tr></table><p>All issues of last year.</p>"),
    ('div class="menu navigation"', "<a href='/a'>Sports</a> <a href='/b'>Weather</a>"),
    ('div class="cookie notice consent banner"', "<p>We use cookies to improve this site.</p><button>Accept</button>"),
    ('div class="comments"', "<h3>Comments</h3><div class='comment'><p>I read this twice, and I still disagree.</p></div>"
                             "<div class='comment reply'><p>Thank you, this helped me a lot.</p></div>"),
    ('section id="comments"', "<h2>What readers say</h2><article class='comment'><p>My neighbour told me the same story.</p></article>"),
    ("form", "<label>Your name</label><input name='n'><textarea>Write here</textarea><button>Send</button>"),
    ('div class="related recommended"', "<p><a href='/3'>How to mend a fence in one day</a></p>"),
    ('div class="newsletter subscribe signup"', "<h2>Stay informed</h2><p>Get our best stories by mail each week.</p>"),
    ('div class="share social"', "<a href='/s'>Share</a> <a href='/t'>Post</a>"),
    ('div class="promo sponsor sponsored"', "<h1>Sale</h1><p>This week only: boots at half their price.</p>"),
    ('div id="header" class="top masthead"', "<p>Your town, your paper</p>"),
    ('div id="footer" class="bottom copyright"', "<h2>Contact</h2><div><p>Imprint and terms</p></div><table><tr><td>Mail</td><td>Box 7</td></tr></table>"),
    ('div class="breadcrumb breadcrumbs"', "<a href='/'>Home</a> / <a href='/n'>News</a>"),
    ('div class="popup modal overlay alert warning"', "<p>This page has moved. Please update your bookmarks.</p>"),
    ('div class="login search toolbar"', "<p>Sign in to read on</p>"),
    ('div role="complementary"', "<p>Tickets for the fair are on sale at the door.</p>"),
]
MAIN_PART = ' data-part="main"'
BODIES = [
    "<h1>The river is back</h1><p>After three dry years the river reached the old bridge again on Monday, and half the "
    "town came to see it.</p><p>Nobody had expected it.</p><p>The mayor spoke of a <a href='/x'>good year</a> to come.</p>",
    "<h1>Bread</h1><div><p>Flour, water, salt and time.</p></div><div><ul><li>Mix the flour and the water.</li><li>Wait for an hour."
    "</li></ul><blockquote>Good bread needs nobody's help.</blockquote></div><p>Bake it until it sounds hollow.</p>",
    "<h2>What we measured</h2><div><p>Each of the twelve stations counted birds from dawn to noon, in all weathers.</p></div>"
    "<table><tr><th>Station</th><th>Birds</th></tr><tr><td>North</td><td>412</td></tr></table><pre>total = 4051</pre>",
    "<p><a href='/report'>The full report of the committee</a></p><p><a href='/map'>A map of all stations</a></p>"
    "<h4>How to get there</h4><p>By boat.</p><p><a href='/times'>Times and fares</a></p>",
    "A letter without any paragraph, which goes on for a while and then ends.<br>Yours, the editor.",
    "<div><p>First.</p><p>Then the committee voted, and the plan for the new library was accepted by a wide margin.</p>"
    "</div><section><h3>Costs</h3><p>The council pays a third.</p></section><figure><figcaption>The old hall</figcaption>"
    "</figure>",
    "<h1><a href='/ferry'>The ferry runs again</a></h1><p>From May on it crosses the lake every hour.</p>",
    "<h2><a href='/tools'>Tools</a></h2><ul><li><a href='/saw'>A saw</a></li><li>Twenty nails</li><li><a href='/rope'>Rope</a>"
    "</li></ul>",
]


def labelled_pages() -> Iterator[str]:
    """Pages in which every main element meets every other part, outside it and inside.
    In some the whole body is the main element."""
    element = lambda head, inner, part="": f"<{head}{part}>{inner}</{head.split()[0]}>"
    bodies = cycle(BODIES)
    for i, main in enumerate(MAIN):
        for k in range(0, len(OTHER), 4):
            before, after, inside, last = islice(cycle(OTHER), i + k, i + k + 4)
            body = next(bodies)
            if k:  # the first page of a main element has nothing else in it
                body += element(*inside, ' data-part="other"') + element(*last, ' data-part="other"')
            page = element(*before) + element(main, body, MAIN_PART) + element(*after) + element(*last)
            if i % 3 == 1:
                page = f'<div class="wrapper container">{page}</div>'
            yield f"<html><head><title>The Daily Page</title></head><body>{page}</body></html>"
    for k, body in zip(range(0, len(OTHER), 4), BODIES):
        parts = [element(*part, ' data-part="other"') for part in OTHER[k:k + 3]]
        yield f"<html><head><title>Notes</title></head>{element('body', parts[0] + body + ''.join(parts[1:]), MAIN_PART)}"
    for body in BODIES:  # pages with nothing but their text
        yield f"<html><head><title>Notes</title></head>{element('body', body, MAIN_PART)}</html>"
    for body in BODIES * 2:  # pages with nothing but their text
        yield f"<html><head><title>Notes</title></head>{element('body', body, MAIN_PART)}</html>"
        yield f"<html>{element('body', f'<div>{body}</div>', MAIN_PART)}</html>"
