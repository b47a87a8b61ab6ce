"""HTML boilerplate removal: menus, sidebars, ads, notices and reader comments.

Text density cannot distinguish a long comment from an article, so elements marked up as boilerplate
and threads of posts with bylines are removed before density scoring.
"""

import re
from collections.abc import Sequence

from tillbook.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    SubtreeStats,
)

# Tags, ARIA roles and class/id/itemprop words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply responses share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate markers that page builders also use on whole-page wrappers.
LAYOUT_MARKERS = frozenset(("form", "sidebar", "widget"))
# Words that distinguish an article header from a site header.
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
# Maximum length of a post's byline.
MAX_BYLINE_CHARS = 60

_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Names such as "has-sidebar" or "comments-open" describe the page and not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|\S*[-_](?:closed|disabled|enabled|free|open)\b)"
)
# Match words with an optional digit suffix ("ad2"), but not letters inside generated ids ("4ad2").
_NAME_WORD = re.compile("(?<![a-z0-9])([a-z]+)[0-9]?(?![a-z0-9])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def remove_boilerplate(elements: Sequence[Element]) -> list[Element]:
    """Drop boilerplate subtrees, keeping article wrappers even if they have boilerplate markers."""
    body = elements[0]
    markers = _find_boilerplate_markers(elements)
    unmarked = {body: None}
    for element in elements[1:]:
        if element.parent in unmarked and not markers[element.number]:
            unmarked[element] = None
    stats = SubtreeStats(elements)
    unmarked_stats = SubtreeStats(list(unmarked))

    retained, seen_tags = {body: None}, set()
    for element in elements[1:]:
        if element.parent not in retained:
            continue
        if stats.holds(element, "main"):
            should_keep = True
        elif markers[element.number]:
            should_keep = _is_article_wrapper(
                element, markers[element.number], stats, unmarked_stats
            )
        elif stats.holds(element, "h1") or not _is_comment_thread(element, stats):
            should_keep = True
        else:
            follows_article = "p" in seen_tags and seen_tags & (
                HEADING_TAGS | {"article"}
            )
            should_keep = not (follows_article or stats.holds(body, "h1"))
        if should_keep:
            retained[element] = None
            seen_tags.add(element.tag)
    return list(retained)


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop"))
    return set(
        _NAME_WORD.findall(
            _DESCRIPTIVE_NAME.sub(" ", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden", "").lower() == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _find_boilerplate_markers(elements: Sequence[Element]) -> list[set[str]]:
    """Return the boilerplate markers (tag, role and name words) found on each element."""
    markers = [set()]
    enclosing_tag = [None]
    has_article_word = [False]
    for element in elements[1:]:
        attributes = element.attributes()
        parent = element.parent.number
        # Ignore heading ids, which are usually generated from the heading text.
        if element.tag in HEADING_TAGS:
            attributes.pop("id", None)
        words = _extract_name_words(attributes) if attributes else set()
        enclosing_tag.append(
            element.tag if element.tag in ("article", "main") else enclosing_tag[parent]
        )
        has_article_word.append(not words.isdisjoint(ARTICLE_WORDS))

        found = {element.tag} & BOILERPLATE_TAGS | words & BOILERPLATE_WORDS
        found |= {attributes.get("role", "").lower()} & BOILERPLATE_ROLES
        if element.tag == "header" or "header" in words:
            if not (
                enclosing_tag[parent]
                or has_article_word[parent]
                or has_article_word[-1]
            ):
                found.add("header")
        if element.tag == enclosing_tag[parent] == "article":
            found.add("comment")
        if attributes and _is_hidden(attributes):
            found.add("hidden")
        markers.append(found)
    return markers


def _is_article_wrapper(
    element: Element,
    markers: set[str],
    stats: SubtreeStats,
    unmarked_stats: SubtreeStats,
) -> bool:
    """Return whether the article is in this marked element rather than the unmarked content."""
    if element.tag == "header" or stats.prose(element) <= unmarked_stats.prose(
        unmarked_stats.body
    ):
        return False
    if stats.holds(element, "h1", "p"):
        return not unmarked_stats.holds(unmarked_stats.body, "article", "h1", "p")
    if not markers <= LAYOUT_MARKERS or unmarked_stats.holds(unmarked_stats.body, "p"):
        return False
    is_page_form = (
        element.tag == "form" and stats.holds(element, "p") and stats.links(element) > 2
    )
    return (
        is_page_form
        or stats.holds(element, "article")
        and not unmarked_stats.holds(unmarked_stats.body, "article")
    )


def _is_comment_thread(element: Element, stats: SubtreeStats) -> bool:
    """Return whether most of an element's non-link text is in two or more posts with bylines."""
    posts = [child for child in element.elements() if _is_post(child, stats)]
    return len(posts) > 1 and 2 * sum(map(stats.prose, posts)) > stats.prose(element)


def _is_post(element: Element, stats: SubtreeStats) -> bool:
    if element.tag not in ("article", "div", "li"):
        return False
    children = [child for child in element.elements() if stats.chars(child)]
    return (
        any(child.tag in BLOCK_TAGS for child in children[1:])
        and children[0].tag not in PARAGRAPH_TAGS
        and stats.chars(children[0]) <= MAX_BYLINE_CHARS
    )
