"""Extract the main text of web pages using the line-block distribution (Chen, 2010).

Once markup is stripped, an article is a run of long, closely spaced lines. Text density in a sliding
window of lines rises sharply where the article starts and drops to zero where it ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import sanitize_text
from tickloom.llm.html_lines import Line, extract_text_lines

# Character weights for text in a discussion thread or outside a marked article, and for the region under the headline.
_OUTSIDE_WEIGHT = 0.05
_HEADED_WEIGHT = 4
_MAX_LINK_SHARE = 0.7
# This many consecutive link lines are treated as a link list rather than as content.
_MIN_LIST_LINKS = 3


@dataclass
class _Region:
    """The lines between two zero-density windows, with their total text weight and peak window weight."""

    lines: list[Line]
    weight: float
    peak: float
    bonus: float = 1

    def claim(self) -> float:
        """Return the boosted weight used to rank this region as an article candidate."""
        return self.weight * self.bonus

    def longest(self) -> Line:
        """Return the longest line, which best represents the region's location in the page."""
        return max(self.lines, key=lambda line: len(line.text))


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window_lines: int = 3,
    surge_chars: int = 120,
    min_share: float = 0.6,
) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the article from ``html_col``, one block per line. Needs no shuffle.

    Scripts, styles and elements labeled as menus, ads, comments and the like are stripped with the markup.
    Non-link text is then summed over sliding windows of ``window_lines``, and the page is split into regions wherever
    the sum drops to zero. The highest-weighted region is the article, with a boost for the one under the headline.
    Another region is kept if it reaches ``surge_chars`` in a window and has ``min_share`` of the article's unboosted
    weight, or if it continues in the same kind of container as the article. It is compared with the article's boosted
    weight only where the page indicates the article's extent: through article markup, a discussion thread, or a detached
    headline that points to one container. Short lines inside a kept region are retained. Runs of posts with bylines are
    down-weighted, so a long discussion does not outrank a short article.

    Lines that are over 70% link text have zero weight. One or two consecutive link lines are retained inside the kept
    text; three or more are dropped as a link list. At the boundary of the text, they are retained if they share its
    container and are a sentence, the headline or part of a marked article.

    A null, empty or textless page produces an empty string. Pages are never truncated, and ties between regions go to
    the first. All rows are preserved, including duplicates. An existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = [
            main_text(source.as_py(), window_lines, surge_chars, min_share)
            for source in sources
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(sanitize_text(html_col)))


def main_text(html: str, window_lines: int, surge_chars: int, min_share: float) -> str:
    """Extract the article text from a single page; see ``extract_main_text``."""
    lines = extract_text_lines(html)
    padded_lines = _insert_blank_lines(lines)
    has_article_markup = any(line.in_article for line in padded_lines if line)
    regions = list(_find_regions(padded_lines, window_lines, has_article_markup))
    if not regions:
        return ""
    headline, is_headline_detached = _boost_headline_region(regions)
    article = max(regions, key=_Region.claim)
    main_box = article.longest().box
    region_by_line_id = {}
    for region in regions:
        use_boosted_weight = is_headline_detached or _is_outside_article(
            region.longest(), has_article_markup
        )
        min_weight = min_share * (
            article.claim() if use_boosted_weight else article.weight
        )
        is_dense = region.peak >= surge_chars and region.claim() >= min_weight
        is_continuation = any(
            line.box is main_box
            or (main_box.is_named and line.box.style == main_box.style)
            for line in region.lines
        )
        region_by_line_id |= {
            id(line): region
            for line in region.lines
            if is_dense or is_continuation or line is headline
        }
    return "\n".join(
        line.text for line in _include_inner_links(lines, region_by_line_id)
    )


def _include_inner_links(
    lines: list[Line], region_by_line_id: dict[int, _Region]
) -> Iterator[Line]:
    """Yield the lines selected in ``region_by_line_id`` and the isolated link lines among them, in page order."""
    runs = [[], *(list(run) for _, run in groupby(lines, _is_link)), []]
    for previous_run, run, next_run in zip(runs, runs[1:], runs[2:]):
        if not _is_link(run[0]):
            yield from (line for line in run if id(line) in region_by_line_id)
            continue
        adjacent = [
            line
            for line in previous_run[-1:] + next_run[:1]
            if id(line) in region_by_line_id
        ]
        is_inner = len(adjacent) == 2
        if (
            is_inner
            and region_by_line_id[id(adjacent[0])] is region_by_line_id[id(adjacent[1])]
            and len(run) < _MIN_LIST_LINKS
        ):
            yield from run
            continue
        sibling_links = [
            link for link in run if any(link.box is line.box for line in adjacent)
        ]
        if len(sibling_links) < _MIN_LIST_LINKS:
            yield from (
                link
                for link in sibling_links
                if is_inner or _is_allowed_boundary_link(link)
            )


def _is_allowed_boundary_link(link: Line) -> bool:
    return link.in_article or link.is_headline or link.text.endswith((".", "?", "!"))


def _is_link(line: Line) -> bool:
    return line.link_chars > _MAX_LINK_SHARE * len(line.text) and not (
        line.is_headline and line.in_article
    )


def _boost_headline_region(regions: list[_Region]) -> tuple[Line | None, bool]:
    """Boost the weight of the region under the first headline.

    Return that headline if it is in a marked article or the boosted region ranks highest (otherwise None), and whether
    the headline is detached from the boosted region.
    """
    for index, region in enumerate(regions):
        for line in (line for line in region.lines if line.is_headline):
            is_detached = (
                line is region.lines[-1]
                and not line.in_article
                and index + 1 < len(regions)
            )
            boosted_region = regions[index + is_detached]
            boosted_region.bonus = _HEADED_WEIGHT
            is_top_ranked = boosted_region.claim() == max(map(_Region.claim, regions))
            return line if line.in_article or is_top_ranked else None, is_detached
    return None, False


def _insert_blank_lines(lines: list[Line]) -> list[Line | None]:
    """Return the non-link lines, with blank lines (None) inserted where markup and link lists separate them."""
    padded_lines, previous, n_links = [], None, 0
    for line in lines:
        if _is_link(line):
            n_links += 1
            continue
        if (
            previous
            and not (previous.in_article and line.in_article)
            and previous.box is not line.box
        ):
            padded_lines += [None] * (n_links + _container_gap(previous, line))
        padded_lines.append(line)
        previous, n_links = line, 0
    return padded_lines


def _container_gap(previous: Line, current: Line) -> int:
    """Return the gap in blank lines between two containers: zero if similar, small if closely nested, else large."""
    outer, inner = sorted((previous.box, current.box), key=lambda box: box.depth)
    levels = 0
    while inner.depth > outer.depth and levels < 2:
        inner, levels = inner.parent, levels + 1
    return (
        levels
        if inner.style == outer.style and previous.in_article == current.in_article
        else 4
    )


def _find_regions(
    lines: list[Line | None], window_lines: int, has_article_markup: bool
) -> Iterator[_Region]:
    """Split the lines into regions wherever the sliding window's total weight drops to zero."""
    weights = [_line_weight(line, has_article_markup) if line else 0 for line in lines]
    start, peak = 0, 0
    for end in range(len(lines) + 1):
        window_weight = sum(weights[end : end + window_lines])
        if peak and not window_weight:
            yield _Region(
                [line for line in lines[start:end] if line],
                sum(weights[start:end]),
                peak,
            )
            start, peak = end, 0
        peak = max(peak, window_weight)


def _is_outside_article(line: Line, has_article_markup: bool) -> bool:
    return line.in_thread or (has_article_markup and not line.in_article)


def _line_weight(line: Line, has_article_markup: bool) -> float:
    return max(len(line.text) - line.link_chars, 1) * (
        _OUTSIDE_WEIGHT if _is_outside_article(line, has_article_markup) else 1
    )
