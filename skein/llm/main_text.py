"""The main text of web pages, by the ratio of text to tags.

A page is parsed as a stream of events into lines, one for each block of text. Menus, adverts, forms and
the like are marked by their tags and class names. Each line has so many characters to a tag; the
ratios are smoothed with a Gaussian, and lines at or above the threshold are content.

Marked elements are left out, but for forms and named elements that the content itself lies in: page
builders wrap whole pages in forms or in elements named after a sidebar or footer. If the page has article elements, only their lines
are looked at. The text goes from the first content line to the last, and takes in what
lies beside their divisions in the same parent: that keeps short paragraphs, headings and sections.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that hold no text of the page.
PASSED_OVER = frozenset("audio button canvas datalist head iframe noscript object script select style svg template textarea video".split())
# Elements that are never part of the article.
BESIDE = frozenset("aside dialog footer menu nav".split())
# Parts of class names, ids and roles of what isn't the article.
_OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_NEVER_CLOSED = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Where one of these begins or ends, an open paragraph ends, too.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote body div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
_DIVISIONS = frozenset("article body div main section td".split())
_IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
# End tags that HTML lets be left out: what ends where an element begins, and what it must be searched within.
_LISTS, _TABLE = frozenset("dl menu ol table td th ul".split()), frozenset(["table"])
_ENDS = {
    "li": (frozenset(["li"]), _LISTS),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _LISTS)),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), _TABLE)),
    "tr": (frozenset(["caption", "tr"]), _TABLE),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (frozenset(["caption", "tbody", "tfoot", "thead", "tr"]), _TABLE)),
}
_PARAGRAPH, _CELLS = frozenset(["p"]), frozenset("caption table td th".split())
_TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
_SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


@dataclass
class Line:
    text: str
    tags: int
    division: int  # the innermost it lies in
    mark: int  # the innermost marked element
    in_article: bool


@dataclass
class Part:
    """An element of the page and the lines in it."""

    parent: int
    first: int
    end: int
    beside: bool = False  # never part of the article


@dataclass
class Element:
    tag: str
    division: int
    mark: int


class _Lines(HTMLParser):
    """Gathers a page's lines of text from its events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[Element] = []  # elements but for inline ones
        self.count: Counter[str] = Counter()  # of the open elements by tag
        self.passing: int | None = None  # place in ``open`` of the element that is passed over
        self.divisions, self.marks = [Part(0, 0, 0)], [Part(0, 0, 0)]  # the first of each is the page

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self.end_head()
        if tag in _ENDS_PARAGRAPH:
            self.close_nearest(_PARAGRAPH, _CELLS)
        if tag in _ENDS:
            self.close_nearest(*_ENDS[tag])
        if self.passing is not None:
            if tag not in _NEVER_CLOSED and (tag not in _INLINE or tag == self.open[self.passing].tag):
                self.begin(tag)
            return
        if tag in PASSED_OVER:
            self.end_line()
            self.passing = len(self.open)
            self.begin(tag)
            return
        beside = tag in BESIDE or (tag == "header" and not self.count["article"]) or any(name == "hidden" for name, _ in attrs)
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        marked = beside or tag == "form" or bool(named and _OTHER.search(named))
        marked = marked and tag not in _NEVER_CLOSED and tag not in ("html", "body", "article", "main")
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE or marked:
            self.end_line()
            if tag not in _NEVER_CLOSED:
                self.begin(tag, tag in _DIVISIONS, marked, beside)
        elif self.count[tag]:  # an inline element within a marked one of its kind
            self.begin(tag)

    def begin(self, tag: str, division: bool = False, marked: bool = False, beside: bool = False):
        inside = self.open[-1] if self.open else Element("", 0, 0)
        element = Element(tag, inside.division, inside.mark)
        if division:
            self.divisions.append(Part(inside.division, len(self.lines), 0))
            element.division = len(self.divisions) - 1
        if marked:
            self.marks.append(Part(inside.mark, len(self.lines), 0, beside))
            element.mark = len(self.marks) - 1
        self.open.append(element)
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag in _NEVER_CLOSED:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.passing is None and tag not in _INLINE:
            self.end_line()
        if tag not in ("body", "html"):  # what follows these still belongs to the open elements
            self.close_nearest((tag,), _TABLE if tag in _TABLE_PARTS else _CELLS)

    def handle_data(self, data):
        if self.passing is not None and not data.isspace():
            self.end_head()
        if self.passing is None:
            self.parts.append(data)

    def end_head(self):
        """End a head without an end tag, unless one of its elements is open."""
        if self.open and self.open[-1].tag == "head":
            self.close_nearest(("head",), ())

    def close_nearest(self, tags, bounds):
        """End the innermost open element of these, and all in it, unless one of the bounds lies between."""
        if not any(self.count[tag] for tag in tags):
            return
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place].tag
            if name in tags:
                if self.passing is None:
                    self.end_line()
                elif place <= self.passing:
                    self.passing = None
                self.close_from(place)
                return
            if name in bounds:
                return

    def close_from(self, place: int):
        for element in self.open[place:]:
            self.count[element.tag] -= 1
            for parts, number in ((self.divisions, element.division), (self.marks, element.mark)):
                parts[number].end = len(self.lines)  # of an outer part, too early: it is set again when that ends
        del self.open[place:]

    def end_line(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                inside = self.open[-1] if self.open else Element("", 0, 0)
                self.lines.append(Line(text, self.tags, inside.division, inside.mark, self.count["article"] > 0))
                self.tags = 0
            self.parts = []

    def finish(self):
        self.close()
        self.end_line()
        self.close_from(0)
        self.divisions[0].end = self.marks[0].end = len(self.lines)


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks apart by an empty line; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.finish()
    lines = page.lines
    wanted = np.array([line.in_article for line in lines], dtype=bool)
    wanted = wanted if wanted.any() else ~wanted
    wanted &= _unmarked(page, wanted & _content(lines, wanted))
    content = np.flatnonzero(wanted & _content(lines, wanted))
    if not len(content):
        return ""
    taken = np.zeros(len(lines), dtype=bool)
    taken[content[0] : content[-1] + 1] = True
    for parent in {page.divisions[lines[i].division].parent for i in content}:
        taken[page.divisions[parent].first : page.divisions[parent].end] = True
    return "\n\n".join(lines[i].text for i in np.flatnonzero(taken & wanted))


def _content(lines: list[Line], wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted lines are content, by their smoothed ratios of text to tags."""
    found = np.zeros(len(lines), dtype=bool)
    at = np.flatnonzero(wanted)
    if len(at):
        ratios = np.array([len(lines[i].text) / max(lines[i].tags, 1) for i in at])
        smooth = np.convolve(ratios, _SMOOTHING / _SMOOTHING.sum())[2:-2]
        found[at] = smooth >= min(smooth.std() or smooth.max(), smooth.max())
    return found


def _unmarked(page: _Lines, content: np.ndarray) -> np.ndarray:
    """Which lines lie in no marked element, but for those elements that all content lies in.

    Beginning with the whole page, the search goes into the marked element with most content for as long
    as there is no content outside of such elements.
    """
    own, marks = [0] * len(page.marks), [line.mark for line in page.lines]
    for i in np.flatnonzero(content):
        own[marks[i]] += len(page.lines[i].text)
    whole = own.copy()
    best = [0] * len(own)
    for mark in range(len(own) - 1, 0, -1):  # inner elements come after outer ones
        if page.marks[mark].beside:
            continue
        parent = page.marks[mark].parent
        whole[parent] += whole[mark]
        if whole[mark] and (not best[parent] or whole[mark] >= whole[best[parent]]):
            best[parent] = mark
    ignored, mark = {0}, 0
    while not own[mark] and best[mark]:
        mark = best[mark]
        ignored.add(mark)
    return np.array([mark in ignored for mark in marks], dtype=bool)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "main_text") -> DataFrame:
    """The pages with their main text in ``text_column`` instead of the html; null and empty pages have an empty one.

    Repeated rows get a text each.
    """
    kept = [name for name in pages.columns if name not in (html_column, text_column)]
    picked = pages.select(*kept, F.col(html_column).alias(text_column))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, text_column])

    return picked.mapInArrow(extract, picked.schema)
