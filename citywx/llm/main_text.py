"""The main text of web pages, by scoring the tree of elements.

Every paragraph passes points for its length and its commas to the elements around it, fewer to those
farther out and fewer the more of it is links.  The element with most points holds the article; if it
lies in an element marked as the article, that one does.  Otherwise all that stands beside it or beside
the elements around it stays too, unless it is mostly links.  Menus, adverts, comments and other known
furniture are left out before scoring.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citywx.sources.tables import read_table

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s"'>][^\s>]*)))?|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)""")

#: Elements whose content is not text of the page, up to their end tag.
RAW = frozenset(("script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "canvas"))
#: Elements of page furniture.
FURNITURE = frozenset(("nav", "footer", "aside", "form", "button", "select", "menu", "dialog"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
BLOCKS = frozenset(("address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
                    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html",
                    "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
                    "aside", "menu", "dialog"))
#: Words in class names, ids and roles that mark furniture, and words that turn them into their opposite.
MARKS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification
    pagination popup promo promotion related respond share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget""".split())
OPPOSITES = frozenset(("no", "has", "with", "without"))
#: Class names that begin like this name the topics of a post.
TOPICS = ("tag-", "category-")
#: A new one of these ends an open one, up to the element that holds them.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}
HOLDERS = frozenset(("ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "blockquote", "aside", "nav", "footer", "header"))


class Element:
    """An open or closed element: its parent, whether it is furniture, for certain or by its names only, and its points."""

    __slots__ = ("dropped", "links", "marked", "named", "parent", "points", "tag")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, marked: bool = False, named: bool = False):
        self.tag, self.parent, self.dropped, self.marked, self.named, self.points = tag, parent, dropped, marked, named, 0.0
        self.links = (tag == "a") + (parent.links if parent else 0)

    def inside(self, other: Element) -> bool:
        element = self
        while element is not None and element is not other:
            element = element.parent
        return element is not None

    def holds_article(self) -> None:
        """Clears the names of all elements around this article, unless it belongs to another one."""
        around, element = [], self.parent
        while element is not None:
            if element.tag == "article":
                return
            around.append(element)
            element = element.parent
        for element in around:
            element.named = False


def _furniture(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is furniture for certain, and whether its class or id says so.

    An article is no furniture by its class or id, unless they call it a reader's comment.
    """
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True, False
    if tag in ("html", "body", "main") or not attributes:
        return False, False
    named = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden":
            return True, False
        if name not in ("class", "id", "role", "itemprop"):
            continue
        for word in "".join(values).lower().split():
            parts = set(re.split(r"[^a-z]+", word))
            if word.startswith(TOPICS) or not (parts & MARKS and not parts & OPPOSITES or (parts & {"header"} and not in_article)):
                continue
            if name in ("role", "itemprop"):
                return True, False
            named = named or tag != "article" or "comment" in parts
    return False, named


def blocks_of(page: str) -> list[tuple[Element, str, float]]:
    """The page's blocks of text outside furniture: their element, text, and share of linked text."""
    top = Element("", None)
    open_, blocks, pieces = [top], [], []
    links = 0

    def text(piece: str) -> None:
        if piece and not open_[-1].dropped:
            pieces.append((html.unescape(piece), links > 0, open_[-1]))

    def flush() -> None:
        if pieces:
            blocks.append((next(e for e in reversed(open_) if e.tag != "a"), pieces.copy()))
            pieces.clear()

    def in_line() -> bool:
        """Whether an inline element is open that is furniture; its end tag is only found if those inside it are open too."""
        inner = next((e for e in reversed(open_) if e.tag != "a"))
        return inner is not top and inner.tag not in BLOCKS

    at = 0
    while match := _MARKUP.search(page, at):
        text(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}[^>]*(?:>|\\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br" or tag in ("td", "th"):
            text(" ")
        if tag in BLOCKS:
            flush()
        if tag in VOID:
            continue
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
                if tag not in BLOCKS and open_[i].tag in BLOCKS:
                    break
            links = open_[-1].links
            continue
        for i in range(len(open_) - 1, 0, -1) if tag in ENDS else ():
            if open_[i].tag in ENDS[tag]:
                del open_[i:]
                break
            if open_[i].tag in HOLDERS:
                break
        parent = open_[-1]
        marked = parent.marked or tag in ("article", "main")
        certain, named = _furniture(tag, attributes, marked)
        dropped = parent.dropped or certain
        if tag in BLOCKS or tag == "a" or dropped or named or in_line():
            open_.append(Element(tag, parent, dropped, marked, named))
            if tag == "article" and not dropped and not named:
                open_[-1].holds_article()
        links = open_[-1].links
    text(page[at:])
    flush()
    return list(_outside_furniture(blocks))


def _outside_furniture(blocks: list[tuple[Element, list[tuple[str, bool, Element]]]]) -> Iterator[tuple[Element, str, float]]:
    """The blocks without the pieces in elements that are furniture by name, now that all articles are known."""
    known = {None: False}

    def inside(element: Element) -> bool:
        path = []
        while element not in known:
            path.append(element)
            element = element.parent
        answer = known[element]
        for e in reversed(path):
            answer = known[e] = answer or e.named
        return answer

    for owner, pieces in blocks:
        kept = [(piece, linked) for piece, linked, element in pieces if not inside(element)]
        whole = " ".join("".join(piece for piece, _ in kept).split())
        if whole:
            yield owner, whole, min(1.0, sum(len(piece) for piece, linked in kept if linked) / len(whole))


def main_text(page: str) -> str:
    """The article's blocks, one a line; empty if the page has no text."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    elements = {}
    for owner, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        share, element = 1.0, owner.parent if owner.tag in ("p", "li", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") else owner
        while element is not None and share > 0.1:
            element.points += points * share
            elements[id(element)] = element
            share, element = share / 2, element.parent
    best = max(elements.values(), key=lambda e: e.points)
    article = best
    while article is not None and article.tag not in ("article", "main"):
        article = article.parent
    if article is not None:
        return "\n".join(text for owner, text, _ in blocks if owner.inside(article))
    around, element = set(), best.parent
    while element is not None:
        around.add(element)
        element = element.parent
    parts, length, linked_length = [], Counter(), Counter()
    for owner, text, linked in blocks:
        # Text that stands directly in an element around the best one is a part of its own.
        part = text if owner in around else owner
        while part is not text and part is not best and part.parent is not None and part.parent not in around:
            part = part.parent
        parts.append(part)
        length[part] += len(text)
        linked_length[part] += linked * len(text)
    return "\n".join(text for part, (_, text, _) in zip(parts, blocks, strict=True)
                     if part is best or 2 * linked_length[part] <= length[part])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each row of ``pages``; null html is empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read_table(spark, data_dir, "pages"))
