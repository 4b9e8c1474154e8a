"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Per-line text-to-tag ratios are smoothed with a Gaussian kernel, and two-means clustering finds the threshold between
content and boilerplate. Regions with lines above the threshold are candidates. The one with the most content is
selected, along with those that match its layout. Regions are kept whole so that short paragraphs are not lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmloom.llm.batches import slice_batches
from filmloom.llm.columns import text_or_empty
from filmloom.llm.html_lines import Line, parse_lines

SMOOTHING_SIGMA = 1.0


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted main ``text`` for each (page_id, url, html) row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. Null pages and pages without content yield an empty string. Pages are
    parsed in full regardless of size or malformed markup. Rows are processed independently without a shuffle, so
    null and duplicate ids pass through. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(html.decode(errors="replace"), sigma)
                for html in batch["html"].to_pylist()
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    raw_pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("html")
    )
    return raw_pages.mapInArrow(
        extract_batches, raw_pages.drop("html").schema.add("text", "string")
    )


def extract_page_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    lines = _select_candidate_lines(parse_lines(html))
    # Take the square root so that one very long paragraph cannot push the threshold above all other lines.
    ratios = np.sqrt(
        [max(len(line.text) - line.link_chars, 0) / max(line.tags, 1) for line in lines]
    )
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma)
    # Smoothing may lower the score of an isolated long line, but must not boost an ad adjacent to the article.
    density = np.minimum(ratios, smoothed)
    threshold = two_means_threshold(density)
    content_mask = _build_region_mask(
        _find_content_regions(lines, density >= threshold), lines
    )
    first, last = np.flatnonzero(content_mask)[[0, -1]]
    content_mask[first:last] |= smoothed[first:last] >= threshold
    if first and lines[first - 1].block_tag == "h1" != lines[first].block_tag:
        content_mask[first - 1] = True
    return "\n".join(
        line.text
        for line, is_content in zip(lines, content_mask)
        if is_content and line.text and not _is_menu(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Compute the two-means threshold, fixing one centroid at zero so that an all-content page is not split."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _select_candidate_lines(lines: list[Line]) -> list[Line]:
    """Clear text outside the page's articles, falling back to its main element if it has one.

    The fallback also applies if every article starts with a link, which indicates a teaser.
    """
    first_lines = {
        line.article: line for line in reversed(lines) if line.text and line.article
    }
    if any(not _is_mostly_links(line) for line in first_lines.values()):
        return [line if line.article else line._replace(text="") for line in lines]
    if any(line.text and line.in_main for line in lines):
        return [line if line.in_main else line._replace(text="") for line in lines]
    return lines


def _find_content_regions(lines: list[Line], is_content: np.ndarray) -> set[int]:
    """Return the main content region and any content regions with the same, an ancestor or a descendant path.

    The main region has the most content, with priority given to regions that have both an ``h1`` and body text.
    Matching on path excludes reader comments and notices, which are as dense as an article but differ in layout.
    """
    char_counts, paths = Counter(), {}
    for line in compress(lines, is_content):
        char_counts[_get_region_id(line)] += len(line.text)
        paths[_get_region_id(line)] = line.path
    titled_regions = {_get_region_id(line) for line in lines if line.block_tag == "h1"}
    titled_regions &= {
        _get_region_id(line)
        for line in compress(lines, is_content)
        if line.block_tag != "h1"
    }
    main_path = paths[
        max(
            char_counts,
            key=lambda region: (region in titled_regions, char_counts[region]),
        )
    ]
    return {
        region
        for region, path in paths.items()
        if bool(path) == bool(main_path) and all(map(eq, path, main_path))
    }


def _build_region_mask(regions: set[int], lines: list[Line]) -> np.ndarray:
    """Build a mask spanning each region's first to last text line, which includes nested tables and lists."""
    spans = {}
    for line_no, line in enumerate(lines):
        if line.text and _get_region_id(line) in regions:
            spans.setdefault(_get_region_id(line), [line_no, line_no])[1] = line_no
    mask = np.zeros(len(lines), bool)
    for first, last in spans.values():
        mask[first : last + 1] = True
    return mask


def _get_region_id(line: Line) -> int:
    return line.article or line.container


def _is_menu(line: Line) -> bool:
    return _is_mostly_links(line) and (
        line.block_tag == "li" or not (line.article or line.in_main)
    )


def _is_mostly_links(line: Line) -> bool:
    return 4 * line.link_chars > 3 * len(line.text)
