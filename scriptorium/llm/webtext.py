"""Extracts the main text of web pages.

A page becomes a tree of elements.  Every paragraph passes points, for its length
and its commas, to the element that holds it, and half as many to each next
ancestor.  An element's points are discounted by the share of its text that lies
in links.  The best element is taken with those of its siblings that also read like
text.  Elements that never belong to an article, such as menus and forms, are left
out before.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that hold no article text.
LEFT_OUT = frozenset(
    "noscript template head title nav footer aside form button select textarea input dialog menu svg math canvas iframe "
    "object audio video map".split()
)
#: Words in the class or id of an element, or its role, that say the same.
UNWANTED = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead sidebar complementary widget "
    "footer contentinfo copyright cookie cookies consent gdpr notice notices alert disclaimer newsletter subscribe "
    "signup login search share sharing social related recommended comment comments commentlist disqus respond "
    "replies hidden".split()
)
#: Elements whose content is never text, without content, and inside a line of text.
CODE = frozenset(["script", "style"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that the start of another one ends, where HTML lets authors omit end tags.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
#: What an omitted end tag never reaches across.
LISTS = frozenset(["ul", "ol", "dl", "table"])
#: Elements that are menus when they hold little but links.
GROUPS = LISTS | {"td", "div", "section"}
#: Elements that say they hold the article.
ARTICLE = frozenset(["article", "main"])
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An element; ``parts`` are its blocks of text, as numbers, and its children."""

    tag: str
    parent: "Element | None"
    wanted: bool = True
    parts: list = field(default_factory=list)
    points: float = 0.0
    size: int = 0
    linked: int = 0

    def linked_share(self) -> float:
        return self.linked / self.size if self.size else 0.0


def _wanted(tag: str, attributes: list, inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return False
    own = {k: v or "" for k, v in attributes}
    if "hidden" in own or own.get("aria-hidden") == "true" or _HIDDEN.search(own.get("style", "").lower()):
        return False
    if tag in ("html", "body", "main"):
        return True
    names = _NAMES.findall(" ".join(own.get(k, "") for k in ("class", "id", "role")))
    return UNWANTED.isdisjoint(x.lower() for x in names)


class Page(HTMLParser):
    """Builds the tree and gathers blocks: text without a block element in between."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements, self.blocks = [self.root], []
        self.words: list[str] = []
        self.links = self.linked = self.articles = self.code = 0
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            at = self.at
            at.parts.append(len(self.blocks))
            self.blocks.append(text)
            at.size += len(text)
            at.linked += min(self.linked, len(text))
            # a paragraph is an element of its own; loose text speaks for the element it stands in
            holder = at.parent if at.tag in ("p", "pre", "blockquote", "li", "td", *HEADINGS) and at.parent else at
            if at.tag not in HEADINGS:
                holder.points += (1 + text.count(",") + len(text) / 100) * (1 - min(self.linked / len(text), 1))
        self.words, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in INLINE or tag in CODE:
            self.links += tag == "a"
            self.code += tag in CODE
            if tag == "br":
                self.words.append(" ")
            return
        self.end_block()
        if tag in ("html", "body"):
            return
        if tag in CLOSED_BY or self.at.tag == "p":
            self._end_omitted(tag)
        if tag in VOID:
            return
        self.at = Element(tag, self.at, self.at.wanted and _wanted(tag, attributes, self.articles > 0))
        self.articles += tag in ARTICLE
        self.open[tag] += 1
        self.at.parent.parts.append(self.at)
        self.elements.append(self.at)

    def _end_omitted(self, tag: str) -> None:
        found = self.at
        if found.tag == "p":
            found = found.parent
            self._leave(found)
        while found.parent and found.tag not in LISTS:
            if tag in CLOSED_BY.get(found.tag, ()):
                self._leave(found.parent)
                return
            found = found.parent

    def _leave(self, up: Element) -> None:
        """Close what is open inside ``up``."""
        while self.at is not up:
            self.articles -= self.at.tag in ARTICLE
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)  # a slash means nothing outside void elements

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in CODE:
            self.links = max(self.links - (tag == "a"), 0)
            self.code = max(self.code - (tag in CODE), 0)
            return
        self.end_block()
        if self.open[tag]:
            found = self.at
            while found.tag != tag:
                found = found.parent
            self._leave(found.parent)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.at.wanted and not self.code:
            self.words.append(data)
            if self.links:
                self.linked += len(data.strip())


def _reads_like_text(own: Element, blocks: list[str], best: Element) -> bool:
    """Whether a sibling of the best element belongs to it."""
    if own.tag == "h1" or own.points * (1 - own.linked_share()) >= max(best.points * (1 - best.linked_share()) / 5, 3):
        return True
    if own.tag not in ("p", "pre", "blockquote", "ul", "ol", "table", "figure") or own.linked_share() > 0.25:
        return False
    last = next((blocks[x] for x in reversed(own.parts) if isinstance(x, int)), "")
    return own.size > 80 or last.endswith((".", "!", "?", "…", "。"))


def main_text(html: str) -> str:
    """The blocks of the article of a page, one per line."""
    page = Page(html)
    for own in reversed(page.elements[1:]):  # children before parents
        up = own.parent
        up.size += own.size
        up.linked += own.linked
        up.points += own.points / 2
    best = max(page.elements, key=lambda x: (x.wanted, x.points * (1 - x.linked_share())))
    if not best.points:
        best = next((x for x in page.elements if x.tag in ARTICLE and x.wanted), page.root)
    # an element marked as the article holds all of it
    around = best
    while around:
        if around.tag in ARTICLE:
            best = around
            break
        around = around.parent
    chosen = [best]
    if best.parent and best.tag not in ARTICLE:
        chosen = [x for x in best.parent.parts if isinstance(x, Element) and (x is best or _reads_like_text(x, page.blocks, best))]
    found: list[str] = []
    open_ = chosen[::-1]
    while open_:
        part = open_.pop()
        if isinstance(part, int):
            found.append(page.blocks[part])
        elif part.tag not in GROUPS or part.linked_share() < 0.8 or part in chosen:  # else a menu
            open_ += part.parts[::-1]
    return "\n".join(found)


def extract_text(html: str = "html") -> Column:
    """The main text of a column of pages: the article without menus, headers,
    footers, side bars, notices, adverts, forms, scripts and comments.

    White space inside a block of text becomes one space, and each block one line.
    A null or empty page, and one without text, gives an empty string.  Pages
    that break off or leave elements open are read as far as they go.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())

    return extract(F.col(html))
