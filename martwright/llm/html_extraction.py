"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each element is scored by this density, and the one
with the highest sum of child densities is the article's core element. The minimum density on the path from the body
to the core is the threshold for including other elements and for dropping link lists.

Density cannot distinguish a long comment or notice from a short article, so elements marked as boilerplate by their
tag, role or class are removed first.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.batches import with_arrow_columns
from martwright.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse

# Tags, and words in a role, class or id, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot"
    " footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe the content and are not boilerplate markers.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?![0-9]*[a-z])|[A-Z]+(?![a-z])")
_ARTICLE_TAGS = ("article", "main")

# Without this lower bound, all blocks on a page with no links would get the same density regardless of length.
_MIN_LINK_RATIO = 0.1
# Density sum multiplier for elements within <article> or <main>, and for flat elements with an <h1> child.
_DECLARED_ARTICLE_WEIGHT = 3
# A dense element outside the core needs this fraction of the core's density sum, which filters out isolated snippets.
_MIN_DENSITY_SUM_RATIO = 0.3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with `text`: the article's blocks in document order, with whitespace collapsed and no markup.

    Null, empty and boilerplate-only pages give an empty string. There is no limit on page length or depth, and density
    ties go to the first element. Rows map one-to-one with no shuffle, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, but an existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                extract_article_text(html)
                for html in html_batch.to_numpy(zero_copy_only=False)
            ]
        ]

    return with_arrow_columns(
        pages, extract_batch, "text string", source="html", keep_source=False
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements = parse(html)
    page_stats = _compute_element_stats(elements, _MIN_LINK_RATIO)
    body_counts = page_stats[elements[0]].counts
    link_ratio = max(
        body_counts.link_chars / max(body_counts.chars, 1), _MIN_LINK_RATIO
    )
    content, article_elements = _remove_boilerplate(page_stats)
    stats_by_element = _compute_element_stats(content, link_ratio)
    article_elements |= {
        element.parent
        for element in content
        if element.tag == "h1" and stats_by_element[element.parent].is_flat
    }

    core = max(
        content,
        key=lambda element: stats_by_element[element].density_sum
        * (_DECLARED_ARTICLE_WEIGHT if element in article_elements else 1),
    )
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(stats_by_element[element].density for element in path)
    article = next((element for element in path if element.tag == "article"), None)
    content_roots = (
        [article]
        if article
        else _select_content_elements(path, stats_by_element, threshold)
    )
    return " ".join(
        "".join(_iter_content_text(content_roots, stats_by_element, threshold)).split()
    )


@dataclass(slots=True)
class Counts:
    """Character and tag counts for part of a page, in total and for links only."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0

    def add(self, other: "Counts") -> None:
        self.chars += other.chars
        self.tags += other.tags
        self.link_chars += other.link_chars
        self.link_tags += other.link_tags

    def density(self, page_link_ratio: float) -> float:
        """Return the composite text density: characters per tag, penalised for link characters and link tags."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        base = math.log(
            self.chars / non_link_chars * self.link_chars
            + page_link_ratio * self.chars
            + math.e
        )
        inverse_link_ratio = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return self.chars / tags * math.log(inverse_link_ratio, base)


@dataclass(slots=True)
class _ElementStats:
    """Text statistics for an element.

    `flat_chars` counts the characters in its own paragraphs, and `core_chars` is the maximum `flat_chars` in its subtree.
    """

    counts: Counts
    density: float
    density_sum: float
    blocks: int
    has_title: bool
    flat_chars: int
    core_chars: int

    @property
    def is_flat(self) -> bool:
        return 3 * self.flat_chars >= 2 * self.counts.chars

    @property
    def is_one_text(self) -> bool:
        """Whether the element is a single body of text rather than a list of snippets, such as comments or teasers."""
        return (
            3 * self.core_chars >= 2 * self.counts.chars
            and 3 * self.counts.link_chars < self.counts.chars
        )


def _compute_element_stats(
    elements: list[Element], link_ratio: float
) -> dict[Element, _ElementStats]:
    """Compute statistics for each element bottom-up, skipping child elements that are not in `elements`.

    Inline formatting tags are not counted. An element's inline text, outside any child block, counts as one child.
    Its line breaks are treated as paragraph boundaries, so they do not lower its density.
    """
    stats_by_element: dict[Element, _ElementStats] = {}
    for element in reversed(elements):
        counts = Counts()
        inline_counts = Counts()
        density_sum = 0.0
        blocks = int(element.tag in BLOCK_TAGS)
        has_title = element.tag in ("h1", "main")
        inline_counts.tags = blocks + (element.tag == "br")
        flat_chars = core_chars = 0
        for child in element.children:
            if isinstance(child, str):
                inline_counts.chars += len(child.strip())
            elif child_stats := stats_by_element.get(child):
                (counts if child_stats.blocks else inline_counts).add(
                    child_stats.counts
                )
                density_sum += child_stats.density if child_stats.blocks else 0
                blocks = blocks + child_stats.blocks
                has_title = has_title or child_stats.has_title
                flat_chars += child_stats.counts.chars if child_stats.blocks == 1 else 0
                core_chars = max(core_chars, child_stats.core_chars)
        counts.add(inline_counts)
        if element.tag == "a" and "href" in element.attributes:
            counts = Counts(
                counts.chars, counts.tags + 1, counts.chars, counts.link_tags + 1
            )
        if blocks:
            inline_counts.tags = 1 + inline_counts.link_tags
            density_sum += inline_counts.density(link_ratio)
        flat_chars += inline_counts.chars
        stats_by_element[element] = _ElementStats(
            counts,
            counts.density(link_ratio),
            density_sum,
            blocks,
            has_title,
            flat_chars,
            max(core_chars, flat_chars),
        )
    return stats_by_element


def _remove_boilerplate(
    stats_by_element: dict[Element, _ElementStats],
) -> tuple[list[Element], set[Element]]:
    """Return the non-boilerplate elements in document order, and the subset within <article> or <main>."""
    body, *descendants = reversed(stats_by_element)
    content, article_elements = {body: None}, set()
    page_non_link_chars = (
        stats_by_element[body].counts.chars - stats_by_element[body].counts.link_chars
    )
    for element in descendants:
        if element.parent not in content:
            continue
        stats = stats_by_element[element]
        markers = _find_boilerplate_markers(element)
        if element.parent in article_elements:
            markers.discard("header")
        # Some pages are wrapped entirely in a form, an unclosed menu, or a layout container named after its sidebar.
        contains_most_text = (
            2 * (stats.counts.chars - stats.counts.link_chars) > page_non_link_chars
        )
        wraps_article = (
            contains_most_text
            and stats.blocks > 3
            and (stats.has_title or markers == {"form"})
        )
        if not markers or wraps_article or element.tag == "main":
            content[element] = None
            if element.parent in article_elements or element.tag in _ARTICLE_TAGS:
                article_elements.add(element)
    return list(content), article_elements


def _find_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    # Ignore heading ids, which are usually derived from the heading text.
    for attribute in (
        ("role", "class") if element.tag in HEADING_TAGS else ("role", "class", "id")
    ):
        if value := element.attributes.get(attribute):
            markers |= {
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", value))
            } & BOILERPLATE_WORDS
    return markers


def _select_content_elements(
    path: list[Element],
    stats_by_element: dict[Element, _ElementStats],
    threshold: float,
) -> list[Element]:
    """Return the core element and any siblings along `path` (core to body) that belong to the article, in document order."""
    core_stats = stats_by_element[path[0]]
    selected = {path[0]}
    has_title = core_stats.has_title
    for node, parent in zip(path, path[1:]):
        precedes_core = True
        for sibling in parent.children:
            precedes_core &= sibling is not node
            if sibling is node or sibling not in stats_by_element:
                continue
            stats = stats_by_element[sibling]
            has_same_markup = (
                sibling.tag == node.tag
                and sibling.attributes == node.attributes
                and node is path[0]
            )
            has_specific_markup = bool(sibling.attributes) or sibling.tag not in (
                "div",
                "td",
                "tr",
            )
            is_dense = stats.density >= threshold
            is_large = (
                stats.density_sum >= _MIN_DENSITY_SUM_RATIO * core_stats.density_sum
            )
            is_lead = (
                node is path[0]
                and parent.parent
                and (sibling.tag in HEADING_TAGS or is_dense and sibling.tag == "p")
            )
            is_title = (
                precedes_core
                and not has_title
                and stats.has_title
                and not stats.counts.link_chars
            )
            # A core that contains the title is treated as the whole article, unless a sibling has the same markup.
            is_continuation = (
                is_dense and is_large and (has_same_markup or not core_stats.has_title)
            )
            is_section = (
                has_same_markup and has_specific_markup and not core_stats.has_title
            )
            if (
                stats.is_one_text
                and (is_continuation or is_section)
                or is_lead
                or is_title
            ):
                selected.add(sibling)
                has_title |= stats.has_title
    return [element for element in reversed(stats_by_element) if element in selected]


def _iter_content_text(
    content_roots: list[Element],
    stats_by_element: dict[Element, _ElementStats],
    threshold: float,
) -> Iterator[str]:
    """Yield the text under each root, with spaces around blocks. Skip link lists at or below the density threshold."""
    stack: list[Element | str] = [
        item for root in reversed(content_roots) for item in (" ", root)
    ]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
            continue
        separator = [" "] if node.tag in BLOCK_TAGS or node.tag == "br" else []
        stack += separator
        if (stats := stats_by_element.get(node)) and not _is_link_list(
            stats, threshold
        ):
            stack += [*reversed(node.children), *separator]


def _is_link_list(stats: _ElementStats, threshold: float) -> bool:
    counts = stats.counts
    is_mostly_links = counts.link_tags > 1 and 3 * counts.link_chars > 2 * counts.chars
    return (
        bool(stats.blocks)
        and is_mostly_links
        and stats.density <= threshold
        and not stats.has_title
    )
