"""The main text of web pages, block by block.

A page is read as a flat list of text blocks. A decision tree looks at each
block's word count and link density, those of its neighbours, and what kind
of element it stands in, and keeps the blocks of the article. The tree is
trained on the small labelled pages in ``EXAMPLE_PAGES``.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style noscript template svg math canvas iframe object audio video select "
             "textarea button".split())
# Elements that end when one of these starts inside them, up to the element that holds them all.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
            "td": {"td", "th", "tr", "tbody", "thead", "tfoot"}, "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
            "tr": {"tr", "tbody", "thead", "tfoot"}, "tbody": {"tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tfoot": {"tbody"}}
MAIN = set("article main content post entry story".split())
ASIDE = set("nav menu navbar navigation header masthead footer aside sidebar form dialog ad ads advert adverts "
            "advertisement banner promo sponsor sponsored cookie cookies consent notice alert comment comments "
            "disqus reply replies related recommended share sharing social breadcrumb breadcrumbs pagination "
            "newsletter subscribe signup login popup modal widget toolbar copyright".split())
HEADINGS = {f"h{i}" for i in range(1, 7)}
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_main", "in_aside", "heading")

# Made-up pages. Blocks whose element has the attribute ``keep`` are article text.
EXAMPLE_PAGES = [
    """<header><a href=/>Home</a> <p>The daily page</p></header><nav><ul><li><a href=/1>News</a><li><a href=/2>Sports pages</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this site work well for all of our many readers every day.</p></div>
    <article><h1 keep>Rain again</h1><p keep>It rained all week and the river rose by a metre before the town could close its gates.</p><p keep>Nobody was hurt.</p>
    <p keep>Yes.</p><p keep>The <a href=/x>gates</a> will be repaired in spring, said the mayor, who had asked for money last year.</p>
    <section id="comments"><h3>Comments</h3><p>I live there and it was really much worse than this article says it was.</p><p>Same here.</p></section></article>
    <aside><h2>Most read</h2><ul><li><a href=/3>Ten walks near the river</a><li><a href=/4>A new bridge</a></ul></aside>
    <footer><p>All rights reserved by the daily page and the people who write for it.</p></footer>""",
    """<div id=top-menu><a href=/>Start</a><a href=/a>About</a></div><div class="post"><h2 keep>My bread</h2><p keep>Mix flour and water.</p>
    <ul><li keep>500 g flour<li keep>350 g water</ul><p keep>Wait for a night, then fold the dough four times and let it rest once more.</p></div>
    <div class="ad">Buy a better oven today and get a second one for only half of the usual price.</div>
    <div class="sidebar"><p>I bake and write about it, mostly at night when everybody else is asleep.</p><a href=/b>More recipes</a></div>
    <form><p>Leave your address and we will write to you once a month.</p><label>Mail</label></form>""",
    """<table><tr><td><a href=/>Index</a><td><a href=/up>Up one page</a></table><h1 keep>Notes on tides</h1>
    <p keep>Tides follow the moon, and twice in a month the sun adds its pull so that the water stands higher than usual.</p>
    <p keep>In narrow bays the wave is squeezed, which is why some harbours fall dry while others hardly see a change at all.</p>
    <p keep>The tables list both for each day of the year, in local time and without the hour that summer adds.</p>
    <p><a href=/n>Next page</a></p><p>Page 3</p><p><a href=/c>Write to us</a> or <a href=/d>read more</a></p>""",
    """<div>Site map</div><div><a href=/q>Questions</a></div><div keep>The old mill was sold in March to a couple who want to grind corn there again, as people did for three hundred years.</div>
    <div keep>They have ordered new stones, and the wheel will be lifted out of the stream as soon as the water is low enough.</div>
    <div>Login</div><div><a href=/r>Terms</a> <a href=/s>Privacy</a></div>""",
    """<main><h1 keep>A short one</h1><p keep>Closed today.</p></main><div class="newsletter"><p>Get our letter each week and never miss any of the stories again.</p></div>
    <div class="comments"><article class="comment"><p>First! And thanks for the fine photo of the closed door, I liked it a lot.</p></article></div>""",
    """<article><header><h1 keep>Snow</h1></header><p keep>Snow fell on the pass last night and the road stays closed until noon.</p><p keep><b>Update.</b></p><p keep>Open.</p>
    <div class="advert"><p>Warm boots for cold days, now in our shop and in all sizes for the whole family.</p></div><p keep>Take care.</p>
    <div class="related"><a href=/u>More snow</a></div><footer><p>Written by the weather desk.</p></footer></article>""",
    """<ul class="menu"><li><a href=/v>Bees</a></ul><article><h2 keep>Bees</h2><p keep>Fine.</p><p keep><a href=/w>The keeper's report</a></p>
    <p keep>Short.</p><p keep><a href=/y>Another report of the same year</a> and its <a href=/z>sequel</a></p><p keep>Good night.</p></article>
    <div class="share"><a href=/t>Send</a></div>""",
    """<div class="content"><h1 keep><a href=/g>Goats</a></h1><p keep>They climb.</p><p keep><a href=/h>See them here</a></p><p keep>So do we.</p></div>
    <div><a href=/i>Sheep</a> <a href=/j>Cows</a></div><p>Top</p>""",
]


class _Blocks(HTMLParser):
    """Collects (text, features of the block alone, wanted) for each text block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, in main part, in aside, unseen
        self.count = Counter()  # open elements by tag
        self.blocks: list[tuple[str, int, float, bool, bool, bool, bool]] = []
        self.links = 0
        self.heading = self.keep = False
        self._new()

    def _new(self):
        self.text, self.linked = [], []

    def close_last(self):
        tag = self.open.pop()[0]
        self.count[tag] -= 1
        return tag

    def end_block(self):
        words = "".join(self.text).split()
        if words:
            _, main, aside, _ = self.open[-1] if self.open else ("", False, False, False)
            linked = len("".join(self.linked).split())
            self.blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), main, aside, self.heading, self.keep))
        self._new()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] == "p":  # a block element ends an open paragraph
            self.close_last()
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self.close_last()
        _, main, aside, unseen = self.open[-1] if self.open else ("", False, False, False)
        named = {tag, *re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())}
        if tag == "body":
            named = {tag}
        apart = bool(named & ASIDE) and not (tag == "header" and main)
        self.open.append((tag, main or bool(named & MAIN) and not apart, aside or apart, unseen or tag in UNSEEN))
        self.count[tag] += 1
        self.heading, self.keep, self.links = tag in HEADINGS, any(k == "keep" for k, _ in attrs), 0

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        if self.count[tag]:  # a stray end tag closes nothing
            while self.close_last() != tag:
                pass
        self.heading = self.keep = False

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)  # as browsers do

    def handle_data(self, data):
        if not (self.open and self.open[-1][3]):
            self.text.append(data)
            if self.links:
                self.linked.append(data)


def text_blocks(html: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts of a page's blocks, their features, and which are marked ``keep``."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    own = np.array([b[1:3] for b in parser.blocks], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([b[3:6] for b in parser.blocks], dtype=float).reshape(-1, 3)
    return ([b[0] for b in parser.blocks], np.hstack([own, around[:-2], around[2:], place]),
            np.array([b[6] for b in parser.blocks], dtype=bool))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, bound, tree if at most bound, tree if more), or the answer."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for bound in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= bound
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(bound))
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, f, bound = best
    low = x[:, f] <= bound
    return f, bound, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def decide(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        f, bound, low, high = tree
        tree = low if row[f] <= bound else high
    return tree


def train_on_examples() -> tuple | bool:
    parts = [text_blocks(page) for page in EXAMPLE_PAGES]
    return grow_tree(np.vstack([p[1] for p in parts]), np.concatenate([p[2] for p in parts]))


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The article's blocks in page order, joined by line ends; empty if there are none."""
    texts, features, _ = text_blocks(html or "")
    return "\n".join(t for t, row in zip(texts, features) if decide(tree, row))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Whole pages are read, cut-off ones as far as they go. White space within a
    block becomes one blank. Null and empty pages give an empty text.
    """
    tree = train_on_examples()

    def run(batches):
        for b in batches:
            texts = [main_text(h.as_py(), tree) for h in b.column(2)]
            yield pa.record_batch([b.column(0), b.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
