"""Extract the non-boilerplate lines of a page and assign each to a text flow.

Boilerplate is detected by tags and attributes, or by a label such as "12 comments". A text flow
groups the lines of one container, preserving layout boundaries after the markup is stripped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from starloom.llm.furniture import is_ad_label, is_trailer_label, has_content_attributes
from starloom.llm.markup import (
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    Element,
    ParsedPage,
    TextBlock,
    parse_page,
    repeats_title,
)

# Maximum text length of a real form or page header. Larger ones may wrap the page content.
_MAX_FORM_OR_HEADER_CHARS = 1_000

# Maximum number of lines in a container labelled as an ad, including the label.
_MAX_AD_LINES = 4

_ROOT_TAGS = ("html", "body")

# Parts of lists, tables and other embedded content. These never act as labels or start a new layout.
_ITEM_TAGS = ("li", "dt", "dd", "th", "pre", "blockquote", "figure", "details")


class Line(NamedTuple):
    text: str
    link_share: float
    # Grouping key shared by all lines in the same text flow.
    container: object
    in_article: bool
    tag: str
    is_title: bool = False


class _SiblingFlow(NamedTuple):
    """Text flow key for single-line sibling elements with the same tag and kind."""

    container: Element
    tag: str
    kind: str


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-boilerplate lines, with HTML entities decoded and whitespace collapsed."""
    page = parse_page(html)
    resolver, lines = _FlowResolver(page), []
    for text, link_density, block in (
        page.texts[index] for index in _content_indices_with_headline(page)
    ):
        flow = resolver.of(block)
        if (
            lines
            and lines[-1].tag in HEADING_TAGS
            and _is_sibling_flow_in(flow, lines[-1].container)
        ):
            lines[-1] = lines[-1]._replace(container=flow)
        lines.append(Line(text, link_density, flow, bool(block.article), block.tag))
    title_indices = _find_title_indices(lines, page.title)
    return [
        line._replace(is_title=True) if i in title_indices else line
        for i, line in enumerate(lines)
    ]


def is_same_text_flow(container: object, other: object) -> bool:
    """Return whether two flows are equal or are sibling sections of the same kind."""
    if container == other:
        return True
    if not isinstance(container, Element) or not isinstance(other, Element):
        return False
    if (container.parent, container.tag, container.kind) != (
        other.parent,
        other.tag,
        other.kind,
    ):
        return False
    return container.tag == "section" or container.tag == "div" and bool(container.kind)


class _FlowResolver:
    """Resolves the text flow that each block belongs to."""

    def __init__(self, page: ParsedPage) -> None:
        self._texts = page.texts
        # Maps an element to its outermost single-line container, which may be the element itself.
        self._wrappers: dict[Element, Element] = {}
        # Maps a container that only continues the surrounding text to that text's container.
        self._hosts: dict[Element, Element] = {}
        for element in page.elements:
            is_container = element is element.container and element.lines
            if element.parent in self._wrappers or is_container and element.lines == 1:
                self._wrappers[element] = self._wrappers.get(element.parent, element)
            if is_container and self._continues(element, self._host(element.parent)):
                self._hosts[element] = self._host(element.parent)

    def of(self, block: Element) -> object:
        """Return the block's text flow: its enclosing article, if any, otherwise its container.

        Some pages wrap each paragraph separately. These wrappers join the parent container's flow
        if it has no other content. Otherwise, only wrappers of the same kind share a flow.
        """
        if block.article:
            return block.article
        host = self._host(block)
        wrapper = self._wrappers.get(block)
        if block.tag == "td" and not (
            host.has_paragraphs or block.container.has_paragraphs
        ):
            return (
                block if block.lines > 1 else _SiblingFlow(host, block.tag, block.kind)
            )
        if not wrapper or wrapper in self._hosts:
            return self._hosts.get(wrapper, host)
        parent_container = wrapper.parent.container
        if (
            parent_container.has_paragraphs
            or parent_container.holds_layout
            or parent_container.tag in _ROOT_TAGS
        ):
            return _SiblingFlow(self._host(parent_container), wrapper.tag, wrapper.kind)
        return self._host(parent_container)

    def _host(self, element: Element) -> Element:
        return self._hosts.get(element.container, element.container)

    def _continues(self, inner: Element, host: Element) -> bool:
        """Return whether ``inner`` continues ``host`` as embedded content, a subsection or its body."""
        is_embedded = (
            not inner.holds_running_text or inner.parent.block.tag in _ITEM_TAGS
        )
        if is_embedded and (
            host.has_paragraphs or inner.parent.container.has_paragraphs
        ):
            return True
        host_heading = self._heading_of(host)
        inner_heading = self._heading_of(inner)
        if (
            not host_heading
            or host_heading.container is not host
            or host.tag in _ROOT_TAGS
            or inner.holds_title
        ):
            return False
        if inner.tag == "section" and "class" not in inner.attributes:
            return bool(inner_heading) or not host.has_paragraphs
        if inner_heading:
            return (
                bool(host.kind)
                and inner.kind == host.kind
                and inner_heading.tag > host_heading.tag
            )
        return inner.lines > 1 and has_content_attributes(inner.attributes)

    def _heading_of(self, container: Element) -> Element | None:
        first_block = self._texts[container.first_line].block
        return first_block if first_block.tag in HEADING_TAGS else None


def _content_indices_with_headline(page: ParsedPage) -> list[int]:
    """Return the content line indices, adding a post header's headline if the title is missing."""
    indices = list(_iter_content_indices(page))
    headings = (
        page.texts[i] for i in indices if page.texts[i].block.tag in HEADING_TAGS
    )
    if any(line.block.tag == "h1" or line.text in page.title for line in headings):
        return indices
    for index, (text, _, block) in enumerate(page.texts):
        header = block.furniture
        if (
            block.tag in HEADING_TAGS
            and repeats_title(text, page.title)
            and _is_post_header(header)
        ):
            return sorted([*indices, index])
    return indices


def _is_post_header(boilerplate: Element | None) -> bool:
    """Distinguish a post header from the site header, which is top-level or contains a menu."""
    if not boilerplate or not _is_header(boilerplate) or boilerplate.parent.furniture:
        return False
    return (
        boilerplate.parent.container.tag not in _ROOT_TAGS
        and not boilerplate.holds_layout
    )


def _iter_content_indices(page: ParsedPage) -> Iterator[int]:
    resume_index, follows_text = 0, False
    for index, line in enumerate(page.texts):
        if (
            index < resume_index
            or not _is_content(line.block, page.characters)
            or _is_link_box(line)
        ):
            continue
        if not line.block.holds_title and line.block.tag not in _ITEM_TAGS:
            if is_ad_label(line.text):
                resume_index = _find_ad_end(page, index)
            elif follows_text and is_trailer_label(line.text):
                resume_index = _find_trailer_end(page, index)
        if index >= resume_index:
            is_text = (
                line.block.tag not in HEADING_TAGS
                and line.link_share <= MAX_LINK_DENSITY
            )
            follows_text = is_text or follows_text and not line.block.holds_title
            yield index


def _is_content(block: Element, page_chars: float) -> bool:
    """Return whether a block is content rather than boilerplate.

    Headings in an article's header count as content, as do blocks in an element that is marked as
    boilerplate but actually wraps the page.
    """
    boilerplate = block.furniture
    if not boilerplate or boilerplate.holds_main:
        return True
    is_header = _is_header(boilerplate)
    if is_header and boilerplate.article and not boilerplate.parent.furniture:
        return block.tag in HEADING_TAGS
    may_wrap_page = boilerplate.holds_title or boilerplate.tag == "form"
    min_chars = (
        _MAX_FORM_OR_HEADER_CHARS if is_header or not boilerplate.holds_title else 0
    )
    return may_wrap_page and boilerplate.characters > max(page_chars / 2, min_chars)


def _is_header(boilerplate: Element) -> bool:
    return boilerplate.tag == "header" or "header" in boilerplate.kind


def _is_link_box(line: TextBlock) -> bool:
    """Detect a link-only container inside an article, which is otherwise treated as one flow."""
    container = line.block.container
    article = line.block.article
    if (
        not article
        or container is article
        or line.block.tag in (*HEADING_TAGS, "th", "td")
    ):
        return False
    return line.link_share > MAX_LINK_DENSITY and not container.characters


def _find_label_container(label: Element) -> Element:
    """Return the nearest container that has text besides the label."""
    container = label.container
    while container.parent and container.first_line == container.last_line:
        container = container.parent.container
    return container


def _find_ad_end(page: ParsedPage, label_index: int) -> int:
    """Return the index after the small container an ad label starts, or else after the label."""
    container = _find_label_container(page.texts[label_index].block)
    is_small = (
        container.lines <= _MAX_AD_LINES and container.characters < page.characters / 2
    )
    starts_ad = (
        container.first_line == label_index and is_small and not container.holds_title
    )
    return (container.last_line if starts_ad else label_index) + 1


def _find_trailer_end(page: ParsedPage, label_index: int) -> int:
    """Return the exclusive end index of trailing boilerplate, such as a comments section.

    It ends with its container or at the next heading ranked at least as high as its label. If the
    same text continues there, the label is an ordinary section heading and nothing is skipped.
    """
    block = page.texts[label_index].block
    container = _find_label_container(block)
    if block.tag not in HEADING_TAGS:
        return (
            container.last_line + 1
            if container.first_line == label_index and not container.holds_title
            else label_index
        )
    for index in range(label_index + 1, container.last_line + 1):
        text, _, next_block = page.texts[index]
        if next_block.tag in HEADING_TAGS and (
            next_block.tag <= block.tag or next_block.holds_title
        ):
            is_sibling = (
                next_block.container is block.container and not next_block.holds_title
            )
            return label_index if is_sibling and not is_trailer_label(text) else index
    return container.last_line + 1


def _find_title_indices(lines: list[Line], title: str) -> set[int]:
    """Find the first line matching most of the title, preferring headings, or else every h1."""
    candidates = [
        (line.tag not in HEADING_TAGS, index)
        for index, line in enumerate(lines)
        if repeats_title(line.text, title)
    ]
    return (
        {min(candidates)[1]}
        if candidates
        else {i for i, line in enumerate(lines) if line.tag == "h1"}
    )


def _is_sibling_flow_in(flow: object, container: object) -> bool:
    return isinstance(flow, _SiblingFlow) and flow.container is container
