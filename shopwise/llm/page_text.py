"""The main text of web pages, by text density.

A streaming parser turns a page into lines, one per block of text, with the
tags met on the way. The ratio of text to tags is smoothed over neighbouring
lines with a Gaussian, and lines over a threshold are content, wherever on the
page they are. Content brings along the other blocks of the element that holds
it, such as titles and short paragraphs, and the whole article if it lies in
one. Parts whose tag or class says that they are navigation, adverts, notices,
forms or comments never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr br img".split())
_SKIPPED = frozenset("nav footer aside form script style noscript template head button select textarea svg iframe "
                     "dialog menu object canvas".split())
_ARTICLE = frozenset(("article", "main"))
_HOLDERS = frozenset(("div", "section", "td", "center", *_ARTICLE))
#: Text with as many characters a tag is content, however much longer the page's longest paragraphs are.
PROSE = 75
_SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|respond|related|recommended|share|"
    r"sharing|social|footer|masthead|widget|login|search)(?:$|[\s_-])", re.I)
#: Names of content, and what precedes a name that only describes the layout around it.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_LAYOUT = re.compile("(?:has|no|with|without)[_-]", re.I)
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())


def _named_clutter(names: str) -> bool:
    """Whether an element's classes and id say that it is no content.

    They do not if one of them names content, as in ``content sidebar-left``: its density decides then.
    """
    each = names.split()
    return not any(name.lower() in _CONTENT_NAMES for name in each) and any(
        _SKIPPED_NAMES.search(name) for name in each if not _LAYOUT.match(name))


class _Lines(HTMLParser):
    """Collects (text, tags, holder) lines.

    The holder is the number of the innermost element that groups blocks, or
    of the outermost article around it; 0 is the page. ``around`` has the
    holder around each, and for the page and articles themselves. With
    ``trust_articles``, articles count even within elements whose names say
    that they are no content.
    """

    def __init__(self, trust_articles: bool = False):
        super().__init__(convert_charrefs=True)
        self.trust_articles = trust_articles
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, int, bool]] = []  # tag, skipped, holder, whether in an article
        self.around = [0]
        self.text: list[str] = []
        self.tags = 0

    def _state(self) -> tuple[int, int, bool]:
        """Whether text is skipped here (by an element's name 1, by its kind 2), the holder, whether in an article."""
        return self.open[-1][1:] if self.open else (0, 0, False)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self._state()[1]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in _VOID:
            return
        skipped, holder, article = self._state()
        if tag in _HOLDERS and not article:
            article = tag in _ARTICLE
            self.around.append(len(self.around) if article else holder)
            holder = len(self.around) - 1
        named = dict(attrs)
        if self.trust_articles and tag in _ARTICLE and skipped == 1:
            skipped = 0
        if (tag in _SKIPPED or tag == "header" and not article or "hidden" in named
                or (named.get("role") or "").lower() in _SKIPPED_ROLES):
            skipped = 2
        elif not skipped and tag not in ("html", "body", *_ARTICLE):
            skipped = int(_named_clutter(f"{named.get('class') or ''} {named.get('id') or ''}"))
        self.open.append((tag, skipped, holder, article))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        if not self._state()[0]:
            self.text.append(data)


def main_text(html: str | None, spread: float = 1.0) -> str:
    """The page's main text, one block a line; empty if the page is null or has none.

    ``spread`` is the Gaussian's standard deviation in lines.
    """
    for trust_articles in (False, True):  # names that leave a page without any text are wrong about its articles
        parser = _Lines(trust_articles)
        parser.feed(html or "")
        parser.close()
        parser.end_line()
        if parser.lines:
            break
    else:
        return ""
    texts, tags, holders = zip(*parser.lines)
    # The logarithm keeps one very long paragraph from outweighing all others.
    ratio = np.log1p(np.fromiter(map(len, texts), float, len(texts)) / np.maximum(tags, 1))
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    padded = np.pad(ratio, reach)
    covered = np.pad(np.ones(len(ratio)), reach)
    smooth = np.convolve(padded, weights, "valid") / np.convolve(covered, weights, "valid")
    # Two clusters split best half-way between the mean of the dense and of the sparse lines.
    threshold = min(smooth.mean(), smooth.max())
    for _ in range(20):
        dense, sparse = smooth[smooth >= threshold], smooth[smooth < threshold]
        if not sparse.size or threshold == (new := (dense.mean() + sparse.mean()) / 2):
            break
        threshold = new
    # An element with a single block is a block of the element around it.
    sizes, outer = Counter(holders), set(parser.around)
    holder = np.array([parser.around[h] or h if sizes[h] == 1 and h not in outer else h for h in holders])
    chosen = np.zeros(len(ratio), bool)
    for content in np.unique(holder[smooth >= min(threshold, np.log1p(PROSE))]):
        blocks = np.flatnonzero(holder == content)
        chosen[blocks[0]:blocks[-1] + 1] = True
    return "\n".join(text for text, keep in zip(texts, chosen) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], text], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string")
