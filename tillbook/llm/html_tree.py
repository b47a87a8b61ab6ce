"""A lenient, linear-time HTML parser that builds a tree of elements and decoded text."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Void elements have no content, raw text is not parsed as markup, and implied tags map to the root.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Elements whose end tag also closes any unclosed blocks inside them.
_CONTAINER_TAGS = BLOCK_TAGS | frozenset(
    "audio button canvas object select svg template video".split()
)
# Bit flags for the tags whose presence is tracked per subtree.
_LANDMARK_BITS = {"article": 1, "h1": 2, "main": 4, "p": 8}
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened later).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")


class Element:
    """An HTML element, numbered in document order. Its ``children`` are elements and strings."""

    __slots__ = ("number", "tag", "parent", "children", "own_chars", "_attributes")

    def __init__(
        self, number: int, tag: str, attributes: str, parent: "Element | None"
    ):
        self.number = number
        self.tag = tag
        self.parent = parent
        self._attributes = attributes
        self.children: list[Element | str] = []
        self.own_chars = 0

    @property
    def is_link(self) -> bool:
        """Whether this is a hyperlink, as opposed to a named anchor with no ``href``."""
        return self.tag == "a" and "href" in self._attributes.lower()

    def attributes(self) -> dict[str, str]:
        """Return the attribute values keyed by lowercase name."""
        matches = _ATTRIBUTE.findall(self._attributes)
        return {name.lower(): "".join(values) for name, *values in matches}

    def elements(self) -> Iterator["Element"]:
        """Iterate over child elements, skipping text nodes."""
        return (child for child in self.children if not isinstance(child, str))


class SubtreeStats:
    """Per-subtree statistics over only the given elements, which must be in document order."""

    def __init__(self, elements: Sequence[Element]):
        self.body = elements[0]
        size = elements[-1].number + 1
        self._counts = chars, tags, link_chars, links = [[0] * size for _ in range(4)]
        self._chars = chars
        self._link_chars = link_chars
        self._links = links
        self._landmarks = [0] * size
        for element in reversed(elements):
            index, is_link = element.number, element.is_link
            chars[index] += element.own_chars
            self._landmarks[index] |= _LANDMARK_BITS.get(element.tag, 0)
            if is_link:
                link_chars[index] = chars[index]
            if element.parent is not None:
                parent = element.parent.number
                chars[parent] += chars[index]
                tags[parent] += tags[index] + 1
                link_chars[parent] += link_chars[index]
                links[parent] += links[index] + is_link
                self._landmarks[parent] |= self._landmarks[index]

    def counts(self, element: Element) -> list[int]:
        """Return the counts of characters, tags, link characters and links under an element."""
        return [column[element.number] for column in self._counts]

    def chars(self, element: Element) -> int:
        """Return the number of characters in a subtree."""
        return self._chars[element.number]

    def prose(self, element: Element) -> int:
        """Return the number of non-link characters in a subtree."""
        return self._chars[element.number] - self._link_chars[element.number]

    def links(self, element: Element) -> int:
        """Return the number of links under an element."""
        return self._links[element.number]

    def holds(self, element: Element, *tags: str) -> bool:
        """Return whether a subtree contains all of ``tags``.

        Only ``article``, ``h1``, ``main`` and ``p`` are supported.
        """
        mask = sum(map(_LANDMARK_BITS.__getitem__, tags))
        return self._landmarks[element.number] & mask == mask


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element(0, "body", "", None)]
        self._open = self.elements.copy()
        self._depths = defaultdict(list)

    def _depth(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth > 0:
            self._depths[self._open.pop().tag].pop()

    def text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric references, since Python rejects integers with thousands of
            # digits. Eight digits are still outside the Unicode range.
            text = unescape(
                _LONG_NUMERIC_CHARREF.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
        if text:
            self._open[-1].children.append(text)
            self._open[-1].own_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _AUTO_CLOSE_RULES:
            close_depth, scope_depth = map(self._depth, _AUTO_CLOSE_RULES[tag])
            if close_depth > scope_depth and (
                tag != "a" or close_depth == len(self._open) - 1
            ):
                self._close_from(close_depth)
        if tag in BLOCK_TAGS and self._depths["p"]:
            self.end("p")
        element = Element(len(self.elements), tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open[-1].children.append(element)
        if tag == "br":
            element.children.append(" ")
        elif tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._close_from(len(self._open) - 1)
        elif tag == "br":
            self.start("br", "")
        elif tag == "p" and not self._depths["p"]:
            self.start("hr", "")
        elif tag in _CONTAINER_TAGS or self._open[-1].tag not in BLOCK_TAGS:
            self._close_from(
                self._depth(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            )


def parse(html: str) -> list[Element]:
    """Parse HTML into a list of elements in document order, starting with the body.

    Scripts and comments are skipped, and missing end tags are inferred. Unmatched end tags are
    ignored, except for ``br`` and ``p``, which break the text as they do in a browser.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
    builder.text(html[position:])
    return builder.elements
