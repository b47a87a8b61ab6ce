"""Main content extraction for web pages using composite text density.

The method is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A
node's density is its characters per tag, penalized for links. The main content is the node with the
highest sum of child densities. The minimum density on the path from that node to the body is the
threshold that any additional region must meet. Reader comments and other boilerplate are removed
first by :mod:`html_furniture`.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.html_furniture import remove_boilerplate
from tillbook.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    SubtreeStats,
    parse,
)
from tillbook.llm.tasks import Columns, with_text_columns

# These are only parts of an article, so their container is selected however dense they are.
ARTICLE_PART_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody tfoot thead tr ul".split()
)
# Fraction of link text above which an element counts as a menu.
MENU_LINK_DENSITY = 0.8
# Additional regions need this fraction of the best density sum, which excludes isolated notices.
MIN_REGION_SHARE = 0.25

_MAIN_CONTENT_TAGS = ("article", "main")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from ``html``.

    Character references are decoded, whitespace and line breaks within a block collapse to one
    space, and blocks are joined with newlines. Null, empty or boilerplate-only pages give an empty
    string. Tied articles are all kept, in document order. Pages of any length and depth are parsed
    in full, and malformed markup is repaired. Rows are processed independently, and empty input
    gives empty output.
    """

    def extract(batch: pa.Array) -> Columns:
        return [[extract_article(html or "") for html in batch.to_pylist()]]

    return with_text_columns(pages, "html", lambda: extract, "text string")


def extract_article(html: str) -> str:
    """Extract the article text from a single page."""
    page = _Page(remove_boilerplate(parse(html.removeprefix("\ufeff"))))
    return "\n".join(
        block for region in page.regions() for block in page.blocks(region)
    )


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _find_enclosing(element: Element | None, tag: str) -> Element | None:
    return next((node for node in _path_to_body(element) if node.tag == tag), None)


def _find_article_container(region: Element) -> Element:
    return next(
        node for node in _path_to_body(region) if node.tag not in ARTICLE_PART_TAGS
    )


class _Page:
    """A page's candidate content elements and their text densities."""

    def __init__(self, elements: list[Element]):
        self._elements = elements
        self._tally = SubtreeStats(elements)
        chars, _, link_chars, _ = self._tally.counts(elements[0])
        self._link_share = (link_chars + 1) / (chars + 1)
        self._densities = {
            node: self._density(*self._tally.counts(node)) for node in elements
        }

    def _density(
        self, chars: int, tags: int = 0, link_chars: int = 0, links: int = 0
    ) -> float:
        """Compute composite text density, smoothed so that zero links needs no special case."""
        if chars == link_chars:
            return 0.0
        link_penalty = (
            chars / (chars - link_chars) * (link_chars + 1) + self._link_share * chars
        )
        text_link_ratio = (chars + 1) / (link_chars + 1) * (tags + 1) / (links + 1)
        return (
            chars
            / max(tags, 1)
            * math.log(text_link_ratio, math.log(link_penalty + math.e))
        )

    def _is_menu(self, element: Element) -> bool:
        chars, _, link_chars, links = self._tally.counts(element)
        mostly_links = links > 2 and link_chars > MENU_LINK_DENSITY * chars
        return mostly_links and element.tag in BLOCK_TAGS and element.tag != "p"

    def _is_layout(self, element: Element) -> bool:
        """Return whether an element is a layout container with a menu and no text of its own."""
        children = self._children(element)
        has_text = element.own_chars or any(
            child.tag in PARAGRAPH_TAGS for child in children
        )
        return not has_text and any(map(self._is_menu, children))

    def _children(self, element: Element) -> list[Element]:
        """Return the non-boilerplate children that contain text."""
        return [
            x
            for x in element.elements()
            if x in self._densities and self._tally.chars(x)
        ]

    def _densest_below(self) -> tuple[dict[Element, float], dict[Element, Element]]:
        """Return each element's density sum and the region with the highest sum in its subtree.

        An element's direct text counts as an extra child. Only block containers and whole articles
        can be regions, so a paragraph is never selected without its siblings.
        """
        sums = {element: self._density(element.own_chars) for element in self._elements}
        densest, containers = {}, {self._elements[0]}
        for element in reversed(self._elements):
            best = densest.get(element)
            if element in containers or element.tag in _MAIN_CONTENT_TAGS:
                best_sum = sums[best] if best else -1
                if sums[element] > best_sum and (
                    best_sum <= 0 or not self._is_layout(element)
                ):
                    best = densest[element] = element
            if (parent := element.parent) is not None:
                sums[parent] += self._densities[element]
                if best is not None or element.tag in BLOCK_TAGS:
                    containers.add(parent)
                if best and sums[best] >= sums[densest.get(parent, best)]:
                    densest[parent] = best
        return sums, densest

    def _look_of(self, region: Element) -> tuple:
        densest_child = max(
            self._children(region), key=self._densities.get, default=region
        )
        return region.tag, region.attributes().get("class"), densest_child.tag

    def regions(self) -> list[Element]:
        """Return the subtrees that make up the article, in document order."""
        body = self._elements[0]
        sums, densest = self._densest_below()
        best = densest[body]
        if not self._tally.prose(best):
            return []
        threshold = min(map(self._densities.get, _path_to_body(best)))
        reachable = {body}
        for element in self._elements[1:]:
            if element.parent in reachable and self._densities[element] >= threshold:
                reachable.add(element)
        min_sum = MIN_REGION_SHARE * sums[best]
        signature = self._look_of(best)
        candidates = {densest[element] for element in reachable if element in densest}
        candidates = {region for region in candidates if sums[region] >= min_sum}
        # Include sibling sections of the article regardless of their length.
        if best.parent is not None and (best.tag == "section" or signature[1]):
            candidates.update(self._children(best.parent))
        regions = {
            _find_article_container(region)
            for region in candidates
            if self._look_of(region) == signature
        }
        # Density locates the article, but explicit markup gives more precise boundaries.
        article = self._declared_article(best)
        return [article] if article else self._with_title(self._with_lead_ins(regions))

    def _declared_article(self, best: Element) -> Element | None:
        """Return the ``article`` or ``main`` element enclosing or dominating ``best``, if any.

        An element elsewhere on the page is used only if it is the only one with its tag and it
        contains the title.
        """
        prose_chars = self._tally.prose
        has_tags = self._tally.holds
        for tag in _MAIN_CONTENT_TAGS:
            if enclosing := _find_enclosing(best, tag):
                return enclosing
            candidates = [
                node for node in self._elements if node.tag == tag and prose_chars(node)
            ]
            largest = max(candidates, key=prose_chars, default=None)
            if best in _path_to_body(largest):
                if len(candidates) == 1 or 2 * prose_chars(largest) > prose_chars(best):
                    return largest
            elif (
                len(candidates) == 1
                and has_tags(largest, "h1", "p")
                and not has_tags(best, "h1")
            ):
                return largest
        return None

    def _with_lead_ins(self, regions: set[Element]) -> list[Element]:
        """Return the outermost regions along with their sibling headings and paragraphs."""
        parents = {region.parent for region in regions}
        selected, covered = [], set()
        for element in self._elements:
            if element.parent in covered:
                covered.add(element)
            elif element in regions or (
                element.parent in parents
                and element.tag in PARAGRAPH_TAGS
                and self._is_prose(element)
            ):
                covered.add(element)
                selected.append(element)
        return selected

    def _with_title(self, regions: list[Element]) -> list[Element]:
        """Prepend a heading-only previous sibling if the first region has no opening heading."""
        if (
            not regions
            or regions[0].parent is None
            or self._opening_heading(regions[0])
        ):
            return regions
        for sibling, next_sibling in pairwise(self._children(regions[0].parent)):
            if next_sibling is regions[0] and (
                heading := self._opening_heading(sibling)
            ):
                if self._tally.chars(heading) == self._tally.chars(
                    sibling
                ) and self._is_prose(sibling):
                    return [sibling, *regions]
        return regions

    def _opening_heading(self, element: Element | None) -> Element | None:
        while element is not None and element.tag not in HEADING_TAGS:
            element = next(iter(self._children(element)), None)
        return element

    def _is_prose(self, element: Element) -> bool:
        return 2 * self._tally.prose(element) > self._tally.chars(element)

    def blocks(self, region: Element) -> Iterator[str]:
        """Yield a subtree's non-empty text blocks. ``None`` on the stack marks a block boundary."""
        stack, fragments = [None, region], []
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
            elif node is None:
                if block := " ".join("".join(fragments).split()):
                    yield block
                fragments.clear()
            else:
                boundary = [None] if node.tag in BLOCK_TAGS else []
                is_excluded = node not in self._densities or self._is_menu(node)
                stack += (
                    boundary
                    if is_excluded
                    else boundary + node.children[::-1] + boundary
                )
