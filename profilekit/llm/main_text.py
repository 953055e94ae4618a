"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block element. Elements that never hold the article
(menus, page headers and footers, sidebars, notices, adverts, forms, reader comments,
scripts, styles) are left out. Classes and ids count as whole names, so a page inside
``has-sidebar`` stays, and so does an element that holds the page's ``main`` element or most of
its text, such as a form around the whole page. Menus, page headers and footers, reader comments and runs of
links cut the page into regions; adverts, forms and the like may stand inside a text and do
not. Text lengths without links are summed over windows of consecutive lines that hold text.
A region whose sum surges above ``SURGE`` characters (or half of the page's highest sum, if
that is less) is kept from its first text to its last, with short lines, table cells and
links between. Each article element is a region of its own, and its sums count
``ARTICLE_WEIGHT``-fold when the highest sum decides whether the text stands in article
elements or outside. In the first case all of them are kept, whatever their length. Regions
of the other kind, such as teasers around the text, need half of the highest sum.

Kept lines have character references decoded and white space turned into single spaces.
A null, empty or text-free page gives an empty string. Unclosed and stray tags, comments
without an end and unknown declarations are allowed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.corpus import read_corpus

WINDOW_LINES = 3
SURGE = 86
ARTICLE_WEIGHT = 2
ARTICLE = {"article", "main"}
NEVER_TEXT = {
    "head", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "form", "button", "select",
    "textarea", "iframe", "svg", "canvas", "dialog", "object", "audio", "video",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be left out, and the start tags that end them outside a nested list or table.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
NESTING = ("ul", "ol", "dl", "table")
_COMMENT_END = re.compile("--!?>")
# Names of parts around the text, and words that may stand beside them in a name such as "bottom-ad-2".
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar sidenav nav navbar navigation "
    "menu breadcrumb breadcrumbs footer masthead siteheader cookie cookies consent gdpr notice notices notification notifications "
    "alert popup modal newsletter subscribe signup comment comments disqus replies respond share sharing social related recommended "
    "widget toolbar search".split()
)
BESIDE_NAMES = set(
    "site main page top bottom left right primary secondary global box block wrapper wrap container inner outer bar list links "
    "buttons icons item items section area header posts articles stories form media slot unit side".split()
)
COMMENTS = re.compile("comment|disqus|replies|respond", re.IGNORECASE)
# Left-out elements between regions of a page; other ones may stand inside a text.
DIVIDERS = {"nav", "menu", "header", "footer"}
DIVIDER_NAMES = re.compile(r"nav|menu|breadcrumb|footer|masthead|site-?header|comment|disqus|replies|respond|contentinfo|banner", re.IGNORECASE)
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}


def names_boilerplate(value: str) -> bool:
    """Whether one of the names in a class or id attribute stands for a part around the text."""
    for name in value.lower().split():
        parts = [p for p in re.split("[_-]+", name) if p and not p[0].isdigit()]
        if set(parts) <= BOILERPLATE_NAMES | BESIDE_NAMES and (BOILERPLATE_NAMES.intersection(parts) or parts == ["site", "header"]):
            return True
    return False


@dataclass
class Line:
    text: list[str] = field(default_factory=list)
    linked: int = 0
    in_article: bool = False
    region: int = 0
    heading: bool = False

    def __str__(self) -> str:
        return " ".join("".join(self.text).split())


class _Lines(HTMLParser):
    """Collects one line per block, skipping elements that never hold the article.

    ``wrappers`` are start tags, by number, that are not skipped. ``skipped_text`` tells how much
    text each skipped element held that could be a wrapper, and ``with_main`` which held ``main``.
    """

    def __init__(self, wrappers: set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers, self.tag_number, self.skipped_tag = wrappers, 0, 0
        self.length = 0
        self.skipped_text: Counter[int] = Counter()
        self.with_main: set[int] = set()
        self.lines = [Line()]
        self.article = self.links = self.region = 0
        self.skipped: str | None = None
        self.inside: Counter[str] = Counter()  # elements open inside the skipped one

    def _break(self, heading: bool = False) -> None:
        self.lines.append(Line(in_article=self.article > 0, region=self.region, heading=heading))

    def _stop_skipping(self) -> None:
        if self.skipped in BLOCKS or self.skipped in NEVER_TEXT:
            self._break()
        self.skipped, self.inside = None, Counter()

    # The whole page is fed at once: a comment or declaration without an end runs to the
    # end of the page, and an unknown declaration is a comment, as in browsers.
    def parse_comment(self, i: int, report: bool = True) -> int:
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_TEXT or (tag == "header" and not self.article):
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return tag == "article" and any(k in ("class", "id") and v and re.search("comment", v, re.I) for k, v in attrs)
        # The id of a heading, or of anything inside an article, is a place to link to.
        named = ("class",) if self.article or tag in HEADINGS else ("class", "id")
        return any(
            (k in named and v and names_boilerplate(v)) or (k == "role" and v in BOILERPLATE_ROLES) or k == "hidden" for k, v in attrs
        )

    def _could_wrap(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in NEVER_TEXT - {"form"} and not any(
            k == "hidden" or (k in ("class", "id") and v and COMMENTS.search(v)) for k, v in attrs)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tag_number += 1
        if self.skipped:
            if tag == "main" and self.skipped_tag:
                self.with_main.add(self.skipped_tag)
            if tag not in ENDED_BY.get(self.skipped, ()) or any(self.inside[t] for t in NESTING):
                self.inside[tag] += tag not in VOID
                return
            self._stop_skipping()
        if tag in VOID:
            if tag == "hr":
                self._break()
            elif tag == "br":
                self.lines[-1].text.append(" ")
            return
        if self.tag_number not in self.wrappers and self._is_boilerplate(tag, attrs):
            self.skipped, self.inside = tag, Counter()
            self.skipped_tag = self.tag_number if self._could_wrap(tag, attrs) else 0
            if tag in BLOCKS or tag in NEVER_TEXT:
                named = any(k in ("class", "id", "role") and v and DIVIDER_NAMES.search(v) for k, v in attrs)
                self.region += not self.article and (tag in DIVIDERS or named)
                self._break()
            return
        if tag in ARTICLE:
            self.region += not self.article
            self.article += 1
        if tag == "a":
            self.links = 1
        if tag in BLOCKS:
            self._break(tag in HEADINGS)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if self.inside[tag]:
                self.inside[tag] -= 1
                return
            ended = tag == self.skipped
            if ended or (self.skipped in ENDED_BY and tag in BLOCKS):  # its own end, or that of an element around it
                self._stop_skipping()
            if ended or self.skipped:
                return
        if tag in ARTICLE and self.article:
            self.article -= 1
            self.region += not self.article
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self._break()

    def handle_data(self, data: str) -> None:
        if self.skipped not in ("script", "style", "head") and not self.inside["script"] and not self.inside["style"]:
            self.length += len(data.strip())
            if self.skipped and self.skipped_tag:
                self.skipped_text[self.skipped_tag] += len(data.strip())
        if not self.skipped:
            line = self.lines[-1]
            line.text.append(data)
            line.linked += len(data) * self.links


@dataclass
class Region:
    """Consecutive lines with text, and how many characters of each are no links."""

    lines: list[Line]
    weights: list[int]

    @property
    def in_article(self) -> bool:
        return self.lines[0].in_article

    def highest_sum(self) -> int:
        return max(sum(self.weights[i : i + WINDOW_LINES]) for i in range(len(self.weights)))

    def texts(self) -> list[str]:
        """All lines, without links before the first text (but with its headings) and after the last."""
        holding = [i for i, w in enumerate(self.weights) if w]
        if self.in_article or not holding:
            return [str(line) for line in self.lines]
        first = holding[0]
        while first and self.lines[first - 1].heading:
            first -= 1
        return [str(line) for line in self.lines[first : holding[-1] + 1]]


def _regions(lines: list[Line]) -> list[Region]:
    """The regions of a page; outside articles, ``WINDOW_LINES`` or more lines of links in a row also divide."""
    regions = []
    for _, members in groupby((line for line in lines if str(line)), key=lambda line: line.region):
        region = Region([], [])
        regions.append(region)
        for linked, run in groupby(members, key=lambda line: not line.in_article and 2 * line.linked > len(str(line))):
            run = list(run)
            if linked and len(run) >= WINDOW_LINES:
                region = Region([], [])
                regions.append(region)
                continue
            region.lines += run
            region.weights += [max(len(str(line)) - line.linked, 0) for line in run]
    return [r for r in regions if r.lines]


def _lines(html: str) -> list[Line]:
    """The lines of a page. Elements first skipped that turn out to wrap the text are read after all."""
    wrappers: set[int] = set()
    while True:
        parser = _Lines(wrappers)
        parser.feed(html)
        parser.close()
        found = parser.with_main | {tag for tag, n in parser.skipped_text.items() if 2 * n > parser.length}
        if not found:
            return parser.lines
        wrappers = wrappers | found


def main_text(html: str | None) -> str:
    """The article of one page, one line per block."""
    regions = [(r, r.highest_sum()) for r in _regions(_lines(html or ""))]
    highest, in_article = max(((n * (ARTICLE_WEIGHT if r.in_article else 1), r.in_article) for r, n in regions), default=(0, False))

    def surges(region: Region, total: int) -> bool:
        if region.in_article != in_article:
            return total > highest / 2
        return in_article or total > min(SURGE, highest / 2)

    return "\n".join(text for r, n in regions if surges(r, n) for text in r.texts())


def extract_main_text(html: Column) -> Column:
    """The article of an HTML column."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
