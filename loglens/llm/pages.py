"""Main text of web pages by composite text density.

Every node of the page gets a density: its characters per tag, lowered when
much of its text stands in links compared with the rest of the page.  Running
text is dense, menus and link lists are not.  The node whose children's
densities add up to the most holds the article; the lowest density on its way
up to the body is the threshold at which other subtrees belong to it too.
Parts that a page itself marks as something else, such as navigation, adverts,
forms or comments, are taken out first.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.common import map_texts

# Elements that never hold article text, and those that do only as a wrapper.
SKIPPED = {
    "head", "title", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video",
    "button", "select", "textarea", "input", "dialog", "menu",
}
ASIDE_TAGS = {"nav", "footer", "aside", "form"}

# Words in a class, id or role that name something other than the article.
ASIDE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "footer", "sidebar", "complementary", "contentinfo", "masthead", "widget", "related", "recommended",
    "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login", "search",
    "share", "sharing", "social",
}
COMMENT_WORDS = {"comment", "comments", "disqus", "respond", "replies"}
PAGE_HEADER_WORDS = {"header", "topbar", "top"}

# A name that begins or ends like this, as in "has-sidebar" or "comments-open", tells a state of the page, not what the element is.
STATE_WORDS = {"has", "no", "with", "without", "is", "not", "show", "hide"}
STATE_ENDS = {"open", "closed", "enabled", "disabled"}

# An element marked by name holds the article if it has more than this share of the text.
MOST = 0.5

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# Elements that stand on lines of their own; all others run on in the line.
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption",
}

# What an opening tag ends when its end tag was left out.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
SCOPES = {"html", "body", "table", "ul", "ol", "dl", "div", "article", "section", "main", "aside", "nav", "td", "th", "blockquote"}

# Elements nested deeper than this are taken as neighbours, as browsers do.
MAX_DEPTH = 200

NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element: its parts in page order (texts and elements) and its sums for the density."""

    __slots__ = ("tag", "parent", "parts", "mark", "skipped", "articles", "chars", "tags", "link_chars", "link_tags", "density", "sum", "depth")

    def __init__(self, tag: str, parent: Node | None, mark: str = ""):
        self.tag, self.parent, self.parts, self.mark, self.skipped = tag, parent, [], mark, mark == "never"
        self.depth = parent.depth + 1 if parent else 0


def mark_of(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> str:
    """How an element is marked as something other than the article.

    ``never`` holds for good, ``tag``, ``name`` and ``comment`` only if the
    article doesn't turn out to be inside; an empty mark is none.
    """
    if tag in SKIPPED:
        return "never"
    found = set()
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "never"
        if name in ("class", "id", "role") and value:
            for token in value.split():
                words = [word.lower() for word in NAME.findall(token)]
                if words and words[0] not in STATE_WORDS and words[-1] not in STATE_ENDS:
                    found.update(words)
    if found & COMMENT_WORDS:
        return "comment"
    if tag in ("article", "main"):
        return ""
    if tag in ASIDE_TAGS - {"form"} or tag == "header" and not in_article:
        return "tag"
    return "name" if tag == "form" or found & ASIDE_WORDS or not in_article and found & PAGE_HEADER_WORDS else ""


class PageTree(HTMLParser):
    """Builds the tree of a page; end tags may be missing or cross each other."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.articles = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.at.tag in ("html", "body"):
            return
        self.end_open(tag)
        if self.at.depth >= MAX_DEPTH:
            self.leave(self.at.parent)
        article = tag in ("article", "main")
        node = Node(tag, self.at, mark_of(tag, attributes, self.articles > 0))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.articles += article

    def end_open(self, tag: str) -> None:
        """Close what a new element can't stand in: a paragraph, or an item before the next one."""
        ended = ENDS.get(tag, {"p"} if tag in BLOCKS else ())
        node = self.at
        while ended and node.parent:
            if node.tag in ended:
                self.leave(node.parent)
                return
            if node.tag in SCOPES:
                return
            node = node.parent

    def leave(self, to: Node) -> None:
        while self.at is not to:
            self.articles -= self.at.tag in ("article", "main")
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in SCOPES and tag not in SCOPES:
                return
            node = node.parent
        if node.parent:
            self.leave(node.parent)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def survey(node: Node) -> None:
    """Characters and articles of a subtree, whatever is marked inside; articles of readers are comments."""
    node.chars = 0
    node.articles = int(node.tag in ("article", "main") and not node.mark)
    for part in node.parts:
        if isinstance(part, str):
            node.chars += len(part.strip())
        elif part.mark != "never":
            survey(part)
            node.chars += part.chars
            if node.mark != "comment" or part.tag == "main":
                node.articles += part.articles


def settle_marks(node: Node, page: Node) -> None:
    """Decide which marked elements are left out."""
    for part in node.parts:
        if isinstance(part, str) or part.mark == "never":
            continue
        wraps = part.articles or part.mark == "name" and not page.articles and part.chars > MOST * page.chars
        part.skipped = bool(part.mark) and not wraps
        if not part.skipped:
            settle_marks(part, page)


def measure(node: Node) -> None:
    """Characters and tags of a subtree, in all and in links."""
    node.chars = node.link_chars = node.link_tags = 0
    node.tags = 1
    for part in node.parts:
        if isinstance(part, str):
            node.chars += len(part.strip())
        elif not part.skipped:
            measure(part)
            node.chars += part.chars
            node.tags += part.tags
            node.link_chars += part.link_chars
            node.link_tags += part.link_tags
    if node.tag == "a":
        node.link_chars, node.link_tags = node.chars, node.link_tags + 1


def weigh(node: Node, page_ratio: float) -> None:
    """Composite density of every node, and the sum of its children's."""
    node.density = density(node.chars, node.tags, node.link_chars, node.link_tags, page_ratio)
    node.sum = 0.0
    for part in node.parts:
        if isinstance(part, str):
            node.sum += density(len(part.strip()), 1, 0, 0, page_ratio)
        elif not part.skipped:
            weigh(part, page_ratio)
            node.sum += part.density


def density(chars: int, tags: int, link_chars: int, link_tags: int, page_ratio: float) -> float:
    """Characters per tag, scaled by how little of the text and how few of the tags are links."""
    if not chars:
        return 0.0
    links = max(link_chars, 1)
    base = log(chars / max(chars - link_chars, 1) * link_chars + page_ratio * chars + e)
    return chars / tags * max(0.0, log(chars / links * tags / max(link_tags, 1)) / log(max(base, 1.01)))


def densest(node: Node) -> Node:
    """The node of a subtree whose children's densities add up to the most; the outermost on ties."""
    best = node
    for part in node.parts:
        if not isinstance(part, str) and not part.skipped:
            inner = densest(part)
            if inner.sum > best.sum:
                best = inner
    return best


def chosen_parts(node: Node, threshold: float) -> list[Node]:
    """The densest node of every outermost subtree that reaches the threshold."""
    if node.density < threshold:
        return []
    best = densest(node)
    if best is node:
        return [node]
    found: list[Node] = []
    for part in node.parts:
        if not isinstance(part, str) and not part.skipped:
            found += chosen_parts(part, threshold)
    return found or [best]


def block_lines(node: Node) -> list[str]:
    """The text of a subtree, one line per block, white space made single spaces."""
    lines: list[list[str]] = [[]]

    def walk(at: Node) -> None:
        own_line = at.tag in BLOCKS
        if own_line:
            lines.append([])
        for part in at.parts:
            if isinstance(part, str):
                lines[-1].append(part)
            elif not part.skipped:
                walk(part)
        if own_line:
            lines.append([])
        elif at.tag == "br":
            lines[-1].append(" ")

    walk(node)
    return [line for parts in lines if (line := " ".join("".join(parts).split()))]


def main_text(html: str | None) -> str:
    """The article of a page as lines; empty for a null page or one without text."""
    if not html:
        return ""
    body = PageTree(html).root
    survey(body)
    settle_marks(body, body)
    measure(body)
    if not body.chars:
        return ""
    weigh(body, body.link_chars / body.chars)
    best = densest(body)
    threshold, up = best.density, best
    while up.parent:
        up = up.parent
        threshold = min(threshold, up.density)
    chosen = chosen_parts(body, threshold)
    marked = list(dict.fromkeys(article for node in chosen if (article := article_of(node))))
    return "\n".join(line for node in marked or chosen for line in block_lines(node))


def article_of(node: Node) -> Node | None:
    """The innermost element marked as an article that a node is or lies in."""
    while node and node.tag not in ("article", "main"):
        node = node.parent
    return node


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """``(key, url, text)`` for every page, from its whole source.

    A null or empty page gives an empty text.  Every row comes back, repeated
    ones too; other columns are not looked at.
    """
    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"url": batch.column(1), "text": [main_text(page.as_py()) for page in batch.column(2)]}

    return map_texts(pages, [key, url, html], make, url="string", text="string")
