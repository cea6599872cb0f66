"""Extracting the main text of web pages by scoring the element tree.

Paragraphs give points for length and commas to the elements around them, half
as many to the next level up. Links discount an element's points. The element
with most points lies in the article, which is the whole ``article`` or
``main`` element around it. On pages without one, all that stands beside it
belongs to the article, unless it is mostly links. Menus, forms, adverts and the
like are left out by their element or by the words in their class and id.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm import textarrays as ta

TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[a-z]+")
#: Class names that say what an element has beside it, not what it is, and sections of an article that sound like noise.
STATE = re.compile(r"(?<![^\s])(?:(?:has|with|without|no)[-_]\S*|related[-_]works?(?!\S))")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that do not end the block they stand in.
WITHIN = INLINE | RAW
#: Elements that never hold the article's text.
LEFT_OUT = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that mark what is not the article.
NOISE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "recommended",
    "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Points that an element starts with.
START = {"article": 25, "main": 10, "div": 5, "section": 5, "pre": 3, "td": 3, "blockquote": 3, "ul": -3, "ol": -3, "dl": -3}
COMMAS = re.compile("[,،、，;]")


class Page:
    """The elements and texts of one page, in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.last, self.hidden = [""], [0], [0], [False]
        self.texts: list[tuple[int, int, bool, str]] = []  # element, block, in a link, text
        self.open, self.block, self.links = [0], 0, 0
        at = 0
        while tag := TAG.search(html, at):
            self.text(html[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name not in WITHIN:
                self.block += 1
            elif name == "br":
                self.text(" ")
            if tag[1]:
                self.close(name)
            elif name not in VOID and not (name == "svg" and tag[3].endswith("/")):
                self.start(name, tag[3])
                if name in RAW:
                    end = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    self.close(name)
        self.text(html[at:])
        while len(self.open) > 1:
            self.leave()
        self.last[0] = len(self.tags) - 1

    def text(self, text: str) -> None:
        if text and not self.hidden[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, self.links > 0, text))

    def start(self, name: str, attributes: str) -> None:
        if name not in WITHIN and "p" in (self.tags[k] for k in self.open[-8:]):
            self.close("p")  # a new block ends an open paragraph
        noisy = name in LEFT_OUT
        if attributes and not noisy and name not in ("html", "body", "article", "main"):
            noisy = any(not NOISE.isdisjoint(WORD.findall(STATE.sub("", "".join(filter(None, found)).lower()))) for found in NAMES.findall(attributes))
        self.tags.append(name)
        self.parents.append(self.open[-1])
        self.last.append(0)
        self.hidden.append(noisy or self.hidden[self.open[-1]])
        self.open.append(len(self.tags) - 1)
        self.links += name == "a"

    def leave(self) -> None:
        element = self.open.pop()
        self.last[element] = len(self.tags) - 1
        self.links -= self.tags[element] == "a"

    def close(self, name: str) -> None:
        """End the innermost open ``name`` and what is open in it; an end tag without a start is ignored."""
        if name in (self.tags[k] for k in self.open[1:]):
            while self.tags[self.open[-1]] != name:
                self.leave()
            self.leave()


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text."""
    page = Page(html or "")
    blocks: dict[int, list] = {}  # block: element, text, characters in links
    for element, block, linked, text in page.texts:
        while page.tags[element] in INLINE:
            element = page.parents[element]
        own = blocks.setdefault(block, [element, [], 0])
        own[1].append(text)
        own[2] += len(text) * linked
    for own in blocks.values():
        own[1] = " ".join(unescape("".join(own[1])).split())
    blocks = {k: own for k, own in blocks.items() if own[1]}
    if not blocks:
        return ""

    n = len(page.tags)
    points, chars, links = [float(START.get(t, 0)) for t in page.tags], [0] * n, [0] * n
    scored = set()
    for element, text, linked in blocks.values():
        chars[element] += len(text)
        links[element] += linked
        holder = page.parents[element] if page.tags[element] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li") else element
        given = 1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)
        points[holder] += given
        points[page.parents[holder]] += given / 2
        scored |= {holder, page.parents[holder]}
    for element in range(n - 1, 0, -1):
        chars[page.parents[element]] += chars[element]
        links[page.parents[element]] += links[element]
    share = [min(1.0, links[k] / chars[k]) if chars[k] else 0.0 for k in range(n)]
    value = {k: points[k] * (1 - share[k]) for k in scored}
    best = max(value, key=lambda k: (value[k], -k))

    whole = best
    while whole and page.tags[whole] not in ("article", "main"):
        whole = page.parents[whole]
    marked, whole = whole > 0, whole or best
    while not marked and page.parents[whole] and chars[page.parents[whole]] == chars[whole]:
        whole = page.parents[whole]  # an element that only wraps this one

    chosen = [whole]
    for k in range(1, n) if whole else ():
        if k != whole and page.parents[k] == page.parents[whole] and not page.hidden[k] and chars[k]:
            if marked:
                prose = page.tags[k] == "h1" or page.tags[k] == "p" and chars[k] > 80 and share[k] < 0.25
                belongs = prose or value.get(k, 0) >= max(10, value[best] / 5)
            else:
                belongs = share[k] < 0.5
            if belongs:
                chosen.append(k)
    spans = [(k, page.last[k]) for k in chosen]
    return "\n".join(text for element, text, _ in blocks.values() if any(a <= element <= b for a, b in spans))


def extract_main_text(pages: DataFrame, into: str = "main", html: str = "html") -> DataFrame:
    """``pages`` with a struct of the main text and its length in characters.

    A null or empty page has an empty text. Each page is read by itself, so
    repeated rows and skew do not matter.
    """

    def compute(column: pa.Array) -> dict[str, list]:
        texts = [main_text(page.as_py()) for page in column]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return ta.map_texts(pages, compute, "text string, n_chars long", into, html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "main.*")
