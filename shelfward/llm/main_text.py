"""Main text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). An element's
density is its characters per tag, adjusted for its share of link text. The element with the highest
density sum (the total density of its children) is the core of the article. The lowest density on
its path to the body is the threshold that other parts of the article must reach.

Density alone cannot distinguish a long notice or reader comment from a paragraph. When the markup
suggests that an element is boilerplate (:mod:`shelfward.llm.page_marks`), a fraction of its text
counts as link text. Boilerplate scores have no other effect, and those on the core and its
ancestors are treated as false positives.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfward.llm.dom import Page
from shelfward.llm.page_marks import LIKELY, boilerplate_scores, layout_hints
from shelfward.llm.runtime import apply_text_udf

# Tags that can hold a whole article, as opposed to a paragraph or a list within one.
_CONTAINER_TAGS = set("body main article section div td center form".split())
_LIST_TAGS = {*_CONTAINER_TAGS, "ul", "ol", "dl", "table"} - {"td"}


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in document order by a blank line. Null pages and pages without an article
    yield an empty string. Rows are processed independently, so duplicates are preserved and there
    is no shuffle. Pages of any length or depth are parsed in full, in linear time and memory.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_text_udf(pages, "html", extract_batch, "string")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    in_article = _main_text_mask(page)
    blocks: dict[int, list[str]] = {}
    for run in page.runs:
        if in_article[run.element]:
            blocks.setdefault(run.block, []).append(run.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(runs).split()) for runs in blocks.values()))
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized for links. Zero counts become 1, as in the paper."""
    if chars == link_chars:
        return 0.0
    tags = tags or 1
    non_link_chars = chars - link_chars
    link_chars = link_chars or 1
    link_tags = link_tags or 1
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars / tags * math.log(max(1.0, chars / link_chars * tags / link_tags), base)
    )


class _DensityStats:
    """Text density statistics for a page, stored as lists in element order.

    ``penalties`` is the fraction of each subtree's text that counts as link text. Nested penalties
    compound.
    """

    def __init__(self, page: Page, penalties: Sequence[float]):
        link_weights = [0.0]
        for element, penalty in zip(page.elements[1:], penalties[1:]):
            is_link = element.tag == "a" and "href" in element.attributes
            link_weights.append(
                1.0
                if is_link
                else 1 - (1 - penalty) * (1 - link_weights[element.parent])
            )
        own_link_chars = [
            chars * weight for chars, weight in zip(page.own_chars, link_weights)
        ]
        self.chars = page.totals(page.own_chars)
        self.link_chars = page.totals(own_link_chars)
        tags = page.totals([1] * len(link_weights))
        link_tags = page.totals(link_weights)
        link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        self.density = [
            composite_density(
                chars,
                tags[n] - 1,
                link_chars,
                link_tags[n] - link_weights[n],
                link_ratio,
            )
            for n, (chars, link_chars) in enumerate(zip(self.chars, self.link_chars))
        ]
        # An element's direct text counts as an additional child in its density sum.
        self.sums = [
            composite_density(chars, 1, link_chars, 0, link_ratio) if chars else 0.0
            for chars, link_chars in zip(page.own_chars, own_link_chars)
        ]
        self.nested_sums = [0.0] * len(link_weights)
        for n, element in enumerate(page.elements[1:], start=1):
            self.sums[element.parent] += self.density[n]
            self.nested_sums[element.parent] += self.density[n] * (
                element.tag in _CONTAINER_TAGS
            )

        # The element with the highest density sum per subtree. Ties go to the innermost and first.
        self.richest = best_in_subtree = list(range(len(link_weights)))
        for n in range(len(link_weights) - 1, 0, -1):
            if (
                self.sums[best_in_subtree[n]]
                >= self.sums[best_in_subtree[page.parents[n]]]
            ):
                best_in_subtree[page.parents[n]] = best_in_subtree[n]


def _main_text_mask(page: Page) -> list[bool]:
    """Return whether each element's direct text is part of the main text."""
    scores = boilerplate_scores(page)
    hints = layout_hints(page)
    mask = [False] * len(page.elements)
    initial_stats = _DensityStats(
        page, [1 - (1 - score) * (1 - hint) for score, hint in zip(scores, hints)]
    )
    if initial_stats.chars[0] == initial_stats.link_chars[0]:
        return mask
    path = page.path(initial_stats.richest[0] if max(initial_stats.sums) else 0)
    for n in path:
        scores[n] = hints[n] = 0.0

    # With the article located, apply the full penalty for any remaining boilerplate score.
    stats = _DensityStats(page, [float(score > 0) for score in scores])
    core = _find_enclosing_article(page, path)
    # A single-character article has zero density, in which case no other element should qualify.
    threshold = min(stats.density[n] for n in page.path(core)) or math.inf
    parts = _parts(
        page, stats, core, threshold, page.inherited(h >= LIKELY for h in hints)
    )
    for n, element in enumerate(page.elements):
        is_link_list = (
            element.tag in _LIST_TAGS and 4 * stats.link_chars[n] > 3 * stats.chars[n]
        )
        is_boilerplate = (scores[n] > 0 or is_link_list) and stats.density[
            n
        ] < threshold
        mask[n] = n in parts or mask[element.parent] and not is_boilerplate
    return mask


def _find_enclosing_article(page: Page, path: list[int]) -> int:
    """Return the innermost ``article`` on the path, falling back to the innermost container."""
    articles = [n for n in path if page.elements[n].tag == "article"]
    return (articles or [n for n in path if page.elements[n].tag in _CONTAINER_TAGS])[0]


def _parts(
    page: Page,
    stats: _DensityStats,
    core: int,
    threshold: float,
    is_likely_boilerplate: list[bool],
) -> set[int]:
    """Return the core, its headline, and the best elements of dense subtrees that continue it."""
    elements = page.elements
    core_element = page.elements[core]

    def is_continuation(n: int) -> bool:
        """Check for the core's tag and class, or a prose sibling with a comparable density sum."""
        css_class = elements[n].attributes.get("class")
        matches_core = elements[
            n
        ].tag == core_element.tag and css_class == core_element.attributes.get("class")
        if matches_core and css_class:
            return True
        is_substantial = (
            2 * stats.sums[n] >= stats.sums[core]
            or matches_core
            and core_element.tag == "section"
        )
        is_prose = (
            2 * stats.nested_sums[n] < stats.sums[n] and not is_likely_boilerplate[n]
        )
        return elements[n].parent == core_element.parent and is_substantial and is_prose

    parts, dense_elements = {core}, {0} - {core}
    for n in range(1, len(elements)):
        if (
            elements[n].parent in dense_elements
            and n != core
            and stats.density[n] >= threshold
        ):
            dense_elements.add(n)
            if is_continuation(stats.richest[n]):
                parts.add(stats.richest[n])
    headline_counts = page.totals(element.tag == "h1" for element in elements)
    if not any(headline_counts[n] for n in parts):
        preceding_headlines = [
            n for n in range(core) if elements[n].tag == "h1" and stats.density[n]
        ]
        parts.update(preceding_headlines[-1:])
    return parts
