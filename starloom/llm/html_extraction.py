"""Extract the main text of web pages using line-based text density.

Based on Chen, "General web page text extraction based on the line block distribution function".
Stripping the markup turns a page into a list of lines, with blank lines at layout boundaries. Line
lengths are summed over a sliding window of three lines (a block). The sum rises sharply in prose
and drops to zero where the prose ends. The main text is the highest-scoring dense region, together
with any other regions in the same text flow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from starloom.llm.markup import MAX_LINK_DENSITY
from starloom.llm.page_lines import Line, is_same_text_flow, extract_text_lines

# Lines per block.
WINDOW_LINES = 3

# Characters a block needs to count as dense. If no block reaches this, the page's maximum is used.
DENSITY_THRESHOLD = 80

# Score multipliers for text marked up as an article and for regions that contain the title.
_ARTICLE_WEIGHT = 4
_TITLE_WEIGHT = 4


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length ``n_chars``.

    Text blocks are joined with single spaces. A null page, or one without an article, yields an
    empty string. Invalid UTF-8 bytes become U+FFFD. Rows are processed independently, regardless of
    length. Other columns are preserved, but existing ``text`` and ``n_chars`` are overwritten.
    """
    html_bytes = col(html).cast("binary")
    extracted = pages.withColumn(
        "text", arrow_udf(_extract_main_text_batch, "string")(html_bytes)
    )
    extracted = extracted.withColumn("n_chars", length("text").cast("bigint"))
    return extracted if html == "text" else extracted.drop(html)


def html_to_main_text(html: str) -> str:
    lines = _pad_text_flows(extract_text_lines(html))
    line_lengths = [_effective_line_length(line) for line in lines]
    densities = block_lengths(line_lengths)
    regions = list(find_dense_regions(densities))
    if not regions:
        return ""

    def score_region(region: slice) -> tuple[bool, int]:
        """Rank regions with a title and multiple full paragraphs first, then by weighted length."""
        has_title = any(line.is_title for line in lines[region])
        n_paragraphs = sum(
            len(line.text) >= DENSITY_THRESHOLD and not line.is_title
            for line in lines[region]
        )
        weighted_length = sum(line_lengths[region]) * (
            _TITLE_WEIGHT if has_title else 1
        )
        return has_title and n_paragraphs > 1, weighted_length

    def get_container(region: slice) -> object:
        return lines[region.stop - 1].container

    threshold = min(DENSITY_THRESHOLD, max(densities))
    main_region = max(
        (region for region in regions if max(densities[region]) >= threshold),
        key=score_region,
    )
    selected = (
        region
        for region in regions
        if is_same_text_flow(get_container(main_region), get_container(region))
    )
    return " ".join(line.text for region in selected for line in lines[region])


def block_lengths(line_lengths: Sequence[int]) -> list[int]:
    """Return the total length of the sliding window that starts at each line."""
    return [
        sum(line_lengths[start : start + WINDOW_LINES])
        for start in range(len(line_lengths))
    ]


def find_dense_regions(densities: Sequence[int]) -> Iterator[slice]:
    """Yield the line range of each run of non-empty blocks. The first block must be empty."""
    start = None
    for index, density in enumerate([*densities, 0]):
        if density and start is None:
            start = index + WINDOW_LINES - 1
        elif not density and start is not None:
            yield slice(start, index)
            start = None


def _pad_text_flows(lines: list[Line]) -> list[Line | None]:
    """Insert a blank block before each text flow, keeping a title with the text that follows it."""
    padded: list[Line | None] = []
    for previous, line in zip([None, *lines], lines):
        follows_title = previous and previous.is_title and not previous.in_article
        if not previous or previous.container != line.container and not follows_title:
            padded += [None] * WINDOW_LINES
        padded.append(line)
    return padded


def _effective_line_length(line: Line | None) -> int:
    """Return the weighted line length, or 0 for blank and link-heavy (navigation) lines.

    Article titles are exempt from the link check because they often link to the article itself.
    """
    if (
        not line
        or line.link_share > MAX_LINK_DENSITY
        and not (line.in_article and line.is_title)
    ):
        return 0
    return len(line.text) * (_ARTICLE_WEIGHT if line.in_article else 1)


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    decoded = ((page.as_py() or b"").decode(errors="replace") for page in pages)
    return pa.array([html_to_main_text(page) for page in decoded], pa.string())
