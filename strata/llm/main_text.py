"""Extract the main text of web pages by scoring the element tree.

Each block of text gives points for its length and commas to the elements that
hold it, discounted by the share of its text that is linked. The best container
is kept with those siblings that read like part of it. Class names only hint at
what isn't the article: an element that holds most of the text is scored anyway.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is never part of an article.
SKIPPED = set("title script style noscript template nav header footer aside form button select textarea iframe object "
              "svg canvas menu dialog datalist".split())
#: Elements that start a block of text.
BLOCKS = set("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
             "caption pre blockquote figure figcaption address hr details summary fieldset center".split()) | SKIPPED
#: Elements that hold a single block, so that their points go to their parents.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An open element on the left is closed by the start of one on the right.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in a class, id or role that hint at what isn't the article.
ASIDE = set("ad ads advert advertisement adverts adsense banner sponsor sponsored promo promotion sidebar menu nav navbar "
            "navigation breadcrumb breadcrumbs footer header masthead comment comments disqus respond replies cookie cookies "
            "consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login share "
            "sharing social related recommended widget toolbar pagination pager search complementary contentinfo".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An open or closed element and the blocks of text within it."""

    __slots__ = ("tag", "parent", "skipped", "aside", "first", "last", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, aside: bool, first: int):
        self.tag, self.parent, self.skipped, self.aside, self.first, self.last = tag, parent, skipped, aside, first, first
        self.score, self.chars, self.linked = 0.0, 0, 0

    @property
    def plain(self) -> int:
        """Characters outside links."""
        return self.chars - self.linked


def is_aside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's names hint that it isn't the article."""
    return any(p.lower() in ASIDE for name, value in attrs if name in ("class", "id", "role") for p in _PARTS.findall(value or ""))


def is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes say that it isn't shown."""
    return any(name == "hidden" or name == "aria-hidden" and value == "true"
               or name == "style" and re.search(r"display\s*:\s*none", value or "") for name, value in attrs)


class PageTree(HTMLParser):
    """Blocks of visible text in page order, and the tree of elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = self.root = Element("", None, False, False, 0)
        self.elements, self.blocks = [self.root], []
        self.pieces: list[str] = []
        self.links = self.linked = 0
        self.open: Counter[str] = Counter()  # open elements by tag

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            linked = min(self.linked, len(text))
            self.blocks.append((text, self.here, linked))
            self.here.chars += len(text)
            self.here.linked += linked
        self.pieces, self.linked = [], 0

    def close_element(self, tag: str, within: set[str] | None = None) -> None:
        """Close the nearest open element of this kind, with all in it, unless one of ``within`` comes first."""
        if not self.open[tag]:
            return
        at = self.here
        while at.parent is not None and at.tag != tag and not (within and at.tag in within):
            at = at.parent
        if at.tag == tag and at.parent is not None:
            while self.here is not at.parent:
                self.open[self.here.tag] -= 1
                self.here.last, self.here = len(self.blocks), self.here.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.pieces.append(" ")
        named = bool(attrs) and tag not in ("html", "body", "a")
        aside, hidden = named and is_aside(attrs), named and is_hidden(attrs)
        if tag not in BLOCKS and not aside and not hidden:
            return
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        if tag in BLOCKS:
            self.close_element("p", {"td", "th", "li", "button"})
        for open_tag, closers in CLOSED_BY.items():
            if tag in closers:
                self.close_element(open_tag, {"ul", "ol", "dl", "table"})
        up = self.here
        skipped = up.skipped or hidden or tag in SKIPPED
        if skipped and tag in HEADINGS and up.tag == "header" and not aside and not hidden and self.in_article(up):
            skipped = False  # the article's own headline
        self.here = Element(tag, up, skipped, aside, len(self.blocks))
        self.elements.append(self.here)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS or self.here.tag == tag:
            self.end_block()
            self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.here.skipped:
            self.pieces.append(data)
            self.linked += self.links * len(data.strip())

    @staticmethod
    def in_article(at: Element | None) -> bool:
        while at is not None and at.tag not in ("article", "main"):
            at = at.parent
        return at is not None

    def finish(self) -> None:
        self.close()
        self.end_block()
        while self.here is not None:
            self.here.last, self.here = len(self.blocks), self.here.parent
        for e in reversed(self.elements[1:]):  # an element comes after its parent
            e.parent.chars += e.chars
            e.parent.linked += e.linked
        self.settle_asides()
        self.score_blocks()

    def settle_asides(self) -> None:
        """Keep as asides only elements whose names are borne out by the page, and all within them."""
        hinted: set[Element] = set()
        for e in self.elements:
            if e.aside or e.parent in hinted:
                hinted.add(e)
        articles = [e for e in self.elements if e.tag in ("article", "main") and e not in hinted]
        for e in self.elements[1:]:
            if e.aside and e.tag in ("article", "main"):
                at = e.parent
                while at is not None and at.tag != "article":
                    at = at.parent
                e.aside = at is not None
            elif e.aside and 2 * e.plain > self.root.plain:  # unless an article of some length stands beside it
                e.aside = any(a.plain >= 0.2 * e.plain and (a.last <= e.first or a.first >= e.last) for a in articles)
            e.aside = e.aside or e.parent.aside

    def score_blocks(self) -> None:
        """Pass points for each block to the elements around it. From here on, text in asides doesn't count."""
        for e in self.elements:
            e.chars = e.linked = 0
        for text, here, linked in self.blocks:
            if here.aside:
                continue
            here.chars += len(text)
            here.linked += linked
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
            share, at = 1.0, here.parent if here.tag in LEAVES and here.parent else here
            while at is not None and share > 0.2:
                at.score += points * share
                share, at = share / 2, at.parent
        for e in reversed(self.elements[1:]):
            e.parent.chars += e.chars
            e.parent.linked += e.linked


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by one space; empty if the page has none."""
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    if not tree.root.chars:
        return ""

    def merit(e: Element) -> float:
        return e.score * (1 - e.linked / e.chars) if e.chars else 0.0

    best = max((e for e in tree.elements if e.tag not in LEAVES), key=merit)
    at = best
    while at is not None and at.tag != "article":
        at = at.parent
    if at is not None:
        kept = [at]
    else:
        least = 0.2 * merit(best)
        kept = [e for e in tree.elements if e is best or e.parent is best.parent and e.chars and (
            merit(e) >= least or e.tag in LEAVES and e.linked < 0.25 * e.chars)]
    menus = [e for e in tree.elements if e.tag in ("ul", "ol") and e.chars and e.linked > 0.9 * e.chars]
    dropped = {i for e in menus for i in range(e.first, e.last)} | {i for i, b in enumerate(tree.blocks) if b[1].aside}
    chosen = sorted({i for e in kept for i in range(e.first, e.last)} - dropped)
    return " ".join(tree.blocks[i][0] for i in chosen)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page, also of repeated rows. A null page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
