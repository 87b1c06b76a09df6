"""Main text of web pages from the ratio of text to tags.

The parser's events are cut into lines, one for each block of the page. A line's ratio is its
number of characters for each tag in it; the ratios are smoothed along the page with a Gaussian,
and lines above a share of their standard deviation form the content clusters, wherever they lie. A
cluster inside an article element stands for the article, but for runs of links before or after the
clusters. Elsewhere it stands for all lines beside it in the same parent element and for headings
just before them, and the lines between two clusters stay too, so short titles and paragraphs are
kept with the long ones.

Some lines take part in the ratios but are never content: those in elements that HTML or their class
name calls a menu, footer, advert, comment and the like, those under a heading such as "Comments", and
articles headed by a link, if the page has a titled story besides. How long such a part is makes no
difference.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Blocks of running text; their lines lie beside those of the element around them.
FLOW = HEADINGS | frozenset("address blockquote caption dd details dl dt figcaption figure hr li ol p pre summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the main text.
BOILERPLATE = frozenset(
    "aside button canvas dialog footer form head iframe input menu nav noscript object script select style svg template textarea".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words for boilerplate in class names and ids.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertisements advertising adverts aside banner breadcrumb breadcrumbs comment commentlist"
    " comments consent cookie cookies copyright discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice notices notification outbrain pager pagination popup promo promoted promotion promotions rail recommended related replies"
    " reply respond responses share sharing sidebar signup social sponsor sponsored subscribe subscription taboola teaser teasers toolbar topbar".split()
)
#: Such words that also end a name written as one word, as in ``leftsidebar``.
ENDINGS = ("advert", "comments", "footer", "navbar", "sidebar")
#: Words that only say where in the page, or what kind of box, the thing named before them is.
NEUTRAL = frozenset(
    "area articles bar block body bottom box button buttons card cards column container content desktop feed form frame group holder"
    " inner item items left links list main mobile module outer panel posts right root row section site slot stories text thread top"
    " unit widget widgets wrap wrapper zone".split()
)
#: Words of names that tell of a state or a topic instead: ``has-sidebar``, ``category-social``.
STATES = frozenset("category format has hide is no not show tag topic type with without".split())
#: Words that make a header the title of a story.
STORY = frozenset("article content entry post story title".split())
#: Headings over reader comments or links to other pages, in English, German, French and Spanish.
SECTIONS = re.compile(
    r"(\d+ )?(reader |user )?(comments?|responses|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|leave a (comment|reply)|related( (articles|links|posts|stories))?:?|(you may|you might) also like:?",
    re.IGNORECASE,
)
ROOTS = frozenset(("article", "main"))
#: Elements that no class name hides.
PAGE = frozenset(("html", "body", "main", "article"))
SPACE = re.compile(r"\s+")
SIGMA = 1.0
THRESHOLD = 0.5


@lru_cache(1 << 14)
def is_mark(name: str, in_story: bool = False) -> bool:
    """Whether a class name says boilerplate: the last word that says what the element is decides.

    A header is boilerplate unless it lies ``in_story`` or is that of one, like ``post-header``.

    >>> [is_mark(x) for x in ("site-footer", "adSlot", "user-comments", "has-sidebar", "comments-open", "site-header")]
    [True, True, True, False, False, True]
    """
    parts = [p.lower() for p in re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name))]
    things = list(parts)
    while things and (things[-1] in NEUTRAL or any(c.isdigit() for c in things[-1])):
        things.pop()
    if not things or not STATES.isdisjoint(parts) or (things != parts and "content" in things):
        return False
    if things[-1] == "header":
        return not in_story and STORY.isdisjoint(parts[:-1])
    return things[-1] in MARKS or things[-1].endswith(ENDINGS)


class Place(NamedTuple):
    """Where a line lies: the number of its ``article``, of the element that ``holds`` it and of the one ``around`` that.

    ``mark`` is the number of the innermost part around it that is marked as boilerplate by a name or a
    heading, ``section`` the level of that heading, and ``story`` the number of the innermost article element.
    """

    name: str = ""
    boilerplate: bool = False
    article: int = 0
    holds: int = 0
    around: int = 0
    heading: bool = False
    link: bool = False
    mark: int = 0
    story: int = 0
    section: int = 0


class Lines(HTMLParser):
    """Lines of a page: ``texts``, ``tags`` in each, ``places``, and whether each is made of ``links`` alone.

    A line right in a div or the like is a paragraph of its own, beside those around the div, unless
    it is made of links alone.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.places: list[Place] = []
        self.links: list[bool] = []
        self._parts: list[str] = []
        self._count = 0
        #: For each mark the one around it; number 0 is the page.
        self._marks = [0]
        #: Marks around a titled story: they name the layout, not boilerplate.
        self._layouts: set[int] = set()
        #: Articles headed by a link, and whether a story has a title of its own.
        self._cards: set[int] = set()
        self._titled = False
        self._plain = False
        self._stack = [Place()]
        self._elements = 0

    def end_line(self) -> None:
        if text := SPACE.sub(" ", "".join(self._parts)).strip():
            place = self._stack[-1]
            self.texts.append(text)
            self.tags.append(self._count)
            self.places.append(place if self._plain else place._replace(around=place.holds))
            self.links.append(not self._plain)
            self._count = 0
        self._parts.clear()
        self._plain = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if tag in ("li", "p") or tag not in ("dd", "dt", "td", "th", "tr"):
                self._close_implied(tag)
        self._count += 1
        if tag in VOID:
            self._parts.append(" " if tag == "br" else "")
            return
        if tag in HEADINGS and int(tag[1]) <= self._stack[-1].section:
            self._stack[-1] = self._stack[-1]._replace(mark=self._marks[self._stack[-1].mark], section=0)
        _, boilerplate, root, holds, around, heading, link, mark, story, _ = self._stack[-1]
        self._elements += 1
        if tag in ROOTS and not root:
            root = self._elements
        if tag in FLOW:
            around, heading = holds, tag in HEADINGS
        elif tag in BLOCKS:
            holds, around, heading = self._elements, holds, False
        named = dict(attrs)
        hidden = (
            tag in BOILERPLATE
            or (tag == "header" and not root)
            or (named.get("role") or "").lower() in ROLES
            or "hidden" in named
            or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        )
        marked = tag not in PAGE and any(is_mark(x, root > 0) for key in ("class", "id") for x in (named.get(key) or "").split())
        if (hidden or marked) and not boilerplate:
            self.end_line()
            if marked:
                mark = self._mark(mark)
        if tag == "article":
            story = self._elements
        if tag == "h1" and root and not boilerplate:
            self._titled = True
            self._layouts.add(next(p.mark for p in self._stack if p.article))
        self._stack.append(Place(tag, boilerplate or hidden, root, holds, around, heading, link or tag == "a", mark, story))

    def _mark(self, around: int) -> int:
        self._marks.append(around)
        return len(self._marks) - 1

    def _close_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new list item the one before."""
        for depth in range(len(self._stack) - 1, 0, -1):
            name = self._stack[depth].name
            if name == "p" or (name == tag == "li"):
                del self._stack[depth:]
                return
            if name in BLOCKS:
                return

    def handle_endtag(self, tag: str) -> None:
        lines = len(self.texts)
        if tag in BLOCKS:
            self.end_line()
        self._count += 1
        for depth in range(len(self._stack) - 1, 0, -1):
            if self._stack[depth].name == tag:
                inner, outer = self._stack[depth], self._stack[depth - 1]
                if (inner.boilerplate, inner.mark) != (outer.boilerplate, outer.mark):
                    self.end_line()
                del self._stack[depth:]
                if tag in HEADINGS and tag != "h1" and len(self.texts) > lines:
                    self._end_heading(int(tag[1]))
                return

    def _end_heading(self, level: int) -> None:
        """What follows a heading like "Comments" beside it is boilerplate, up to the next heading of its level."""
        place = self._stack[-1]
        if SECTIONS.fullmatch(self.texts[-1]):
            mark = self._mark(place.mark)
            self.places[-1] = self.places[-1]._replace(mark=mark)
            self._stack[-1] = place._replace(mark=mark, section=level)
        elif self.links[-1] and place.story:
            self._cards.add(place.story)

    def handle_data(self, data: str) -> None:
        self._parts.append(data)
        if not self._plain and not self._stack[-1].link:
            self._plain = not data.isspace()

    def free(self) -> np.ndarray:
        """Which lines may be content."""
        hides = [False]
        for mark in range(len(self._marks) - 1, 0, -1):
            if mark in self._layouts:
                self._layouts.add(self._marks[mark])
        for mark, around in enumerate(self._marks[1:], 1):
            hides.append(hides[around] or mark not in self._layouts)
        cards = self._cards if self._titled else ()
        return np.array([not (p.boilerplate or hides[p.mark] or p.story in cards) for p in self.places], dtype=bool)


def content_lines(ratios: np.ndarray, sigma: float = SIGMA, threshold: float = THRESHOLD) -> np.ndarray:
    """Which lines are in a content cluster: those above the threshold both smoothed and by themselves.

    Smoothing finds where the page is dense; the line's own ratio keeps the edges of clusters sharp.
    """
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach : reach + len(ratios)]
    bar = threshold * smooth.std()
    return (smooth >= min(bar, smooth.max())) & (ratios >= min(bar, ratios.max()))


def link_runs(links: np.ndarray, headings: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Lines of an article that are runs of links before its first or after its last content line, with their headings."""
    inner = np.flatnonzero(content & ~links)
    edge = np.ones(len(links), dtype=bool)
    if len(inner):
        edge[inner[0] : inner[-1] + 1] = False
    single = links & edge & ~headings
    runs = single & (np.append(False, single[:-1]) | np.append(single[1:], False))
    return runs | (headings & edge & np.append(runs[1:], False))


def main_text(html: str) -> str:
    """The blocks of the main text, joined by spaces; empty if the page has none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    free = page.free()
    if not free.any():
        return ""
    roots, holds, around, headings = np.array([(p.article, p.holds, p.around, p.heading) for p in page.places]).T
    ratios = np.array([len(t) for t in page.texts]) / np.maximum(1, page.tags)
    content = content_lines(ratios) & free
    if not content.any():
        content = free & (ratios == ratios[free].max())
    kept = content.copy()
    inside = np.flatnonzero(free & np.isin(roots, roots[content & (roots > 0)]))
    inside = inside[np.argsort(roots[inside], kind="stable")]
    links = np.array(page.links)
    for lines in np.split(inside, np.flatnonzero(np.diff(roots[inside])) + 1):
        kept[lines] = ~link_runs(links[lines], headings[lines] > 0, content[lines])
    outside = free & (roots == 0)
    if len(places := np.flatnonzero(content & outside)):
        kept[places[0] : places[-1]] |= outside[places[0] : places[-1]]
        near = np.union1d(holds[places], around[places])
        kept |= outside & (np.isin(holds, near) | np.isin(around, near))
        lines = np.flatnonzero(outside)
        for line, following in zip(lines[-2::-1], lines[:0:-1], strict=True):
            kept[line] |= headings[line] and kept[following]
    return " ".join(t for t, keep in zip(page.texts, kept & free, strict=True) if keep)


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The pages with ``text_column`` in place of ``html_column``; all other columns stay.

    Character references are decoded and white space in a block becomes one space. Null and empty
    pages and pages of boilerplate alone give an empty text; repeated rows are extracted each; an
    empty table gives no rows. A column that is already named like the new one is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                rows = batch.slice(first, 64)
                texts = pa.array([main_text(html.as_py()) for html in rows.column(0)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], texts], schema=pa.schema([*list(rows.schema)[1:], ("text", pa.string())]))

    others = [c for c in pages.columns if c not in (html_column, text_column)]
    frame = pages.select(or_empty(F.col(html_column)).alias("html"), *(F.col(f"`{c}`") for c in others))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema[1:])
    return frame.mapInArrow(run, f"{kinds}`{text_column}` string")
