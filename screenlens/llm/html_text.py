"""The main text of web pages.

A page is read as a stream of parser events and cut into lines at block
elements.  Each line has a text-to-tag ratio: its characters outside links per
tag.  The ratios are smoothed with a Gaussian, since an article's lines stand
together, and the regions whose text lies above a threshold are content.
All lines of such a region are kept, short ones too.  An article mark raises the
ratios within it, and once an article is chosen, its short sections and tables
stay with it: only parts full of markup or links go.  Elements whose name or class says that they are menus, adverts,
comments and the like are left out, unless the class is that of a wrapper around
the page's main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr br img".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside form button select"
    " textarea dialog menu".split()
)
#: Words in an element's class, id or role that say the same.
BOILERPLATE = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " header login menu modal nav navbar navigation newsletter notice pagination popup promo related replies search"
    " share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that readers write: such an element is never a wrapper, however long.
COMMENTS = frozenset(["comment", "comments", "replies"])
#: Elements that hold a region of lines; the first group holds whole articles.
ARTICLES = frozenset(["article", "main"])
REGIONS = ARTICLES | {"body", "section", "div", "td", "center"}
#: Of these, table cells are regions only outside articles, where tables lay out pages.
CELLS = frozenset(["td"])
#: Text of a region in an article has so many characters for each inline tag, at least.
PLAIN_PER_MARK = 5
#: Elements that hold lines of a region, but are left out by themselves if they mostly link elsewhere.
LISTS = frozenset(["ul", "ol", "dl"])
#: How much more the ratios within an article count.
MARKED = 1.5
#: Width of the smoothing, in lines.
SIGMA = 1.0


class Place(NamedTuple):
    """Where text stands: numbers of its region, innermost list or region, outermost article and innermost element
    named like boilerplate; 0 for none."""

    region: int = 0
    block: int = 0
    article: int = 0
    named: int = 0


class Line(NamedTuple):
    """A line's text, its characters outside links, its tags, the inline ones among them, and its place."""

    text: str
    plain: int
    tags: int
    marks: int
    place: Place


class LineParser(HTMLParser):
    """Collects the ``lines`` of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.stack: list[tuple[str, bool, Place]] = [("", False, Place())]  # element, skipped, place
        self.open: Counter[str] = Counter()
        self.blocks = self.links = self.tags = self.marks = self.plain = 0
        self.text: list[str] = []
        self.around = [0]  # the next such element around each one named like boilerplate
        self.plainly: set[int] = set()  # those with no other name

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.plain, self.tags, self.marks, self.stack[-1][2]))
        self.text, self.plain, self.tags, self.marks = [], 0, 0, 0

    def _close(self, name: str) -> None:
        """Leave the innermost open element of this name and all within it; ignore it if there is none."""
        if not self.open[name]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            own = self.stack[at][0]
            if own == name:
                for left, *_ in self.stack[at:]:
                    self.open[left] -= 1
                self.links = self.links if self.open["a"] else 0
                del self.stack[at:]
                return
            if own in REGIONS and (name in INLINE or name == "p"):
                return

    def handle_starttag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        if name not in INLINE:
            self._end_line()
            self._close("p")  # a block ends an open paragraph
            if name == "body":
                self._close("head")
        self.tags += 1
        self.marks += name in INLINE
        if name == "br":
            self.text.append(" ")
        if name in VOID:
            return
        _, skipped, place = self.stack[-1]
        if not skipped:
            skipped = name in SKIPPED or any(key == "hidden" for key, _ in attrs)
            if name in LISTS or name in REGIONS and not (name in CELLS and place.article):
                self.blocks += 1
                region = self.blocks if name in REGIONS else place.region
                article = place.article or (self.blocks if name in ARTICLES else 0)
                place = place._replace(region=region, block=self.blocks, article=article)
            if attrs and name not in ("html", "body"):
                named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
                if not COMMENTS.isdisjoint(named.split()):
                    skipped = True
                elif name not in ARTICLES and not BOILERPLATE.isdisjoint(words := re.findall("[a-z]+", named)):
                    self.around.append(place.named)
                    place = place._replace(named=len(self.around) - 1)
                    if BOILERPLATE.issuperset(words):
                        self.plainly.add(place.named)
        # What an article cites lies elsewhere; menus lead to pages of the same site.
        self.links += name == "a" and not (place.article and any(key == "href" and "://" in (value or "") for key, value in attrs))
        self.open[name] += 1
        self.stack.append((name, skipped, place))

    def handle_startendtag(self, name: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(name, attrs)  # the slash of <div/> means nothing in HTML

    def handle_endtag(self, name: str) -> None:
        if name not in INLINE:
            self._end_line()
        self.tags += 1
        self._close(name)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][1]:
            self.text.append(data)
            self.plain += 0 if self.links else len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a mark such as ``<![if IE]>`` up to its end; what it surrounds is read as usual."""
        return self.rawdata.find(">", i) + 1 or -1

    def close(self) -> None:
        super().close()
        self._end_line()


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """The values averaged with their neighbours by Gaussian weights; the ends repeat."""
    reach = int(np.ceil(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), "valid")


def _without_boilerplate(lines: list[Line], around: list[int], plainly: set[int]) -> list[Line]:
    """The lines outside elements named like boilerplate, and those in wrappers that only share such a name.

    ``around`` tells which such element each one stands in.  A wrapper holds most
    of the page's text.  One in ``plainly`` has no other name, and is only
    believed to be one if no article stands outside.
    """
    depth = [0] * len(around)
    for i in range(1, len(around)):
        depth[i] = depth[around[i]] + 1
    sizes = Counter()
    for line in lines:
        sizes[line.place.named] += line.plain
    least = min((depth[line.place.named] for line in lines if line.place.article), default=-1)
    allowed = [True] + [False] * (len(around) - 1)
    largest, size = max(sizes.items(), key=lambda own: own[1], default=(0, 0))
    if 2 * size > sizes.total():
        chain = [largest]
        while chain[-1]:
            chain.append(around[chain[-1]])
        if least or plainly.isdisjoint(chain):
            for i in chain:
                allowed[i] = True
    kept = [line for line in lines if allowed[line.place.named]]
    # An article within the fewest such elements is the page's own, if it outweighs all other text.
    articles = [line for line in lines if line.place.article and depth[line.place.named] == least]
    if least > 0 and sum(line.plain for line in articles) > sum(line.plain for line in kept):
        own = {line.place for line in (*kept, *articles)}
        kept = [line for line in lines if line.place in own]
    return kept


def _without_link_lists(lines: list[Line]) -> list[Line]:
    """The lines of lists and regions that aren't mostly links; all lines if there are no others."""
    plain, size = Counter(), Counter()
    for line in lines:
        plain[line.place.block] += line.plain
        size[line.place.block] += len(line.text)
    return [line for line in lines if 2 * plain[line.place.block] >= size[line.place.block]] or lines


def main_text(html: str | None) -> str:
    """The blocks of a page's article, joined by an empty line; empty for NULL and pages without text.

    Character references are decoded and white space within a block becomes one
    space.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines = _without_link_lists(_without_boilerplate(parser.lines, parser.around, parser.plainly))
    if not lines:
        return ""
    ratio = np.array([line.plain / max(1, line.tags) for line in lines], float)
    value = smooth(ratio) * [MARKED if line.place.article else 1 for line in lines]
    regions, own = np.unique([line.place.region for line in lines], return_inverse=True)
    size = np.array([len(line.text) for line in lines])
    mean = np.bincount(own, value * size) / np.bincount(own, size)  # long lines tell more about a region
    content = mean >= min(ratio.std(), mean.max())
    chosen = {line.place.article for line, region in zip(lines, own) if content[region]} - {0}
    marks, plain = (np.bincount(own, [getattr(line, name) for line in lines]) for name in ("marks", "plain"))
    prose = plain >= PLAIN_PER_MARK * marks
    kept = [content[region] or (prose[region] and line.place.article in chosen) for line, region in zip(lines, own)]
    return "\n\n".join(line.text for line, keep in zip(lines, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The columns of ``pages``, with ``text`` (see ``main_text``) in place of the page."""
    keep = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*keep, "text"])

    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep]
    return pages.select(html, *keep).mapInArrow(run, ", ".join([*kinds, "text string"]))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
