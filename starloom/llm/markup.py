"""Parse HTML into one line of text per block, along with each block's enclosing elements.

Scripts, styles and inline boilerplate are removed with their content. The parser accepts any input
and runs in linear time.
"""

from __future__ import annotations

import re
import string
import sys
from collections import Counter
from html import unescape
from typing import NamedTuple

from starloom.llm.furniture import (
    is_hidden,
    has_ad_attributes,
    has_boilerplate_attributes,
)


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in text extraction.
_RAW_TEXT_TAGS = _words("script style title textarea iframe noscript noembed noframes")
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = HEADING_TAGS | _words(
    "p pre blockquote ul ol li dl dt dd figure figcaption address hgroup details summary "
    "table caption thead tbody tfoot tr th td"
)
_BOILERPLATE_BLOCK_TAGS = _words("nav header footer aside form dialog menu search")
_CONTAINER_TAGS = _BOILERPLATE_BLOCK_TAGS | _words(
    "html body div section article main center fieldset"
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | _words(
    "button select template svg canvas audio video object"
)
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(("td", "th"), _words("td th tr")),
    **dict.fromkeys(("dt", "dd"), _words("dt dd")),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
    "li": _words("li"),
    "tr": _words("tr"),
    "p": _BLOCK_TAGS,
}

# Content embedded between an article's paragraphs.
_EMBEDDED_CONTENT_TAGS = _words("pre blockquote figcaption caption th td")

# A line with more than this fraction of its text in links is treated as navigation.
MAX_LINK_DENSITY = 0.5

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


class Element:
    """An HTML element with its nearest block, container, article and boilerplate ancestor-or-self."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.kind = attributes.get("class") or attributes.get("id", "").rstrip(
            string.digits
        )
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _CONTAINER_TAGS else parent.container
        self.in_link = (
            bool(parent and parent.in_link) or tag == "a" and "href" in attributes
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        self.article = self if is_article else parent and parent.article
        self.furniture = (
            self if _is_boilerplate(tag, attributes) else parent and parent.furniture
        )
        # Statistics for the element's direct content, followed by those for its whole subtree.
        self.breaks, self.has_paragraphs = 0, False
        self.lines = self.characters = 0
        self.first_line, self.last_line = sys.maxsize, -1
        self.holds_main = "main" in (tag, attributes.get("role"))
        self.holds_title = tag == "h1"
        self.holds_layout = self.holds_running_text = False

    def hand_up(self) -> None:
        parent = self.parent
        parent.lines += self.lines
        parent.first_line = min(parent.first_line, self.first_line)
        parent.last_line = max(parent.last_line, self.last_line)
        parent.holds_main |= self.holds_main
        parent.holds_layout |= (
            self.holds_layout or self is self.container and self.lines > 1
        )
        if self.furniture is not self:
            parent.characters += self.characters
            parent.holds_title |= self.holds_title
            parent.holds_running_text |= self.holds_running_text


class TextBlock(NamedTuple):
    text: str
    link_share: float
    block: Element


class ParsedPage(NamedTuple):
    title: str
    texts: list[TextBlock]
    # In document order, so parents precede their children.
    elements: list[Element]
    # Total number of characters outside links.
    characters: float


def parse_page(html: str) -> ParsedPage:
    """Extract the text of each block, decoding HTML entities and collapsing whitespace."""
    parser = _PageParser()
    text_blocks = parser.read(html)
    for index, (text, link_density, block) in enumerate(text_blocks):
        block.lines += max(block.breaks, 1)
        block.first_line, block.last_line = min(block.first_line, index), index
        block.characters += len(text) * (1 - link_density)
        block.holds_layout |= link_density > MAX_LINK_DENSITY
        block.holds_title |= block.tag in HEADING_TAGS and repeats_title(
            text, parser.title
        )
        block.holds_running_text |= block.tag not in _EMBEDDED_CONTENT_TAGS
    for element in reversed(parser.elements):
        element.hand_up()
    non_link_chars = sum(
        len(text) * (1 - link_density) for text, link_density, _ in text_blocks
    )
    return ParsedPage(parser.title, text_blocks, parser.elements, non_link_chars)


def repeats_title(text: str, title: str) -> bool:
    return 2 * len(text) > len(title) and text in title


class _PageParser:
    """HTML parser that tracks open elements and approximates browser rules for closing them."""

    def __init__(self) -> None:
        self.elements: list[Element] = []
        self.title = ""
        self._top = Element("html", {}, None)
        self._open = Counter()
        self._lines: list[TextBlock] = []
        self._pieces: list[str] = []
        self._linked = 0

    def read(self, html: str) -> list[TextBlock]:
        pos = 0
        while match := _TAG_PATTERN.search(html, pos):
            self._add(html[pos : match.start()])
            closing, tag, raw_attributes = match.groups("")
            tag, pos = tag.lower(), match.end()
            if tag in ("br", "hr"):
                self._add(" ")
                self._top.block.breaks += 1
            elif closing:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS and not raw_attributes.endswith("/"):
                end, pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).span()
                if tag == "title" and not self.title:
                    self.title = " ".join(unescape(html[match.end() : end]).split())
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, raw_attributes)
        self._add(html[pos:])
        self._end_line()
        return self._lines

    def _add(self, text: str) -> None:
        if text and self._top.furniture is self._top.block.furniture:
            self._pieces.append(unescape(text))
            self._linked += len(self._pieces[-1].strip()) if self._top.in_link else 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                TextBlock(text, min(self._linked / len(text), 1), self._top.block)
            )
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._top.block.tag, ()):
                self._close(self._top.block.tag)
            if self._top.block.tag == "td":
                self._top.container = self._top.block.container = self._top.block
            self._top.container.has_paragraphs |= tag == "p"
        if not raw_attributes.endswith((" /", '"/', "'/")) and raw_attributes != "/":
            attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            self._top = Element(tag, attributes, self._top)
            self._open[tag] += 1
            self.elements.append(self._top)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        # An inline end tag cannot close elements outside the current block.
        while self._open[tag] and (
            tag in _BLOCK_TAGS or self._top is not self._top.block
        ):
            closed, self._top = self._top, self._top.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if is_hidden(attributes):
        return True
    # Avoid false positives: most inline classes only style text (e.g. syntax highlighting), and a
    # heading's id repeats its text.
    if tag not in _BLOCK_TAGS:
        return "class" in attributes and has_ad_attributes(
            {"class": attributes["class"]}
        )
    return tag not in HEADING_TAGS and has_boilerplate_attributes(attributes)
