"""Lenient HTML parser that produces a flat list of elements and the text runs between them."""

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML tag names, grouped by how they affect parsing and layout.
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "script style title textarea noscript iframe noembed noframes".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd
    label mark math nobr picture q rp rt ruby s samp select small source span strike strong sub sup
    svg time tt u var wbr""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# A start tag closes an open element in the first set, unless one in the second set is in between.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    attributes: dict[str, str]
    is_block: bool


class Run(NamedTuple):
    """A run of decoded text, with the indices of its parent element and its text block."""

    element: int
    block: int
    text: str


class Page:
    """A parsed page, with elements in document order (parents first). Element 0 is the body.

    Parses any input in linear time and without recursion: unmatched end tags are ignored and
    missing ones are implied.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", 0, {}, True)]
        self.runs: list[Run] = []
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = {}
        self._block = 0

        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if tag == "br":
                self._add_text(" ")
            elif match[1]:
                self._close(
                    self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
                )
            elif tag in _END_TAG_PATTERNS:
                position = _END_TAG_PATTERNS[tag].search(markup, position).end()
            else:
                self._start(tag, match[3])
        self._add_text(markup[position:])

        self.parents = [element.parent for element in self.elements]
        self.own_chars = [0] * len(self.elements)
        for run in self.runs:
            self.own_chars[run.element] += len(run.text.strip())

    def totals(self, values: Iterable[float]) -> list:
        """Return the sum of ``values`` over each element's subtree."""
        totals, parents = list(values), self.parents
        for i in range(len(totals) - 1, 0, -1):
            totals[parents[i]] += totals[i]
        return totals

    def inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Return, for each element, whether it or any ancestor is flagged."""
        flags = list(flags)
        for i, parent in enumerate(self.parents):
            flags[i] = flags[i] or flags[parent]
        return flags

    def path(self, element_index: int) -> list[int]:
        """Return the indices of an element and its ancestors, up to the body."""
        path = [element_index]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append(Run(self._open[-1], self._block, _unescape_html(text)))

    def _start(self, tag: str, attribute_text: str) -> None:
        in_foreign_content = tag in ("svg", "math") or bool(
            self._innermost(("svg", "math"))
        )
        is_block = tag not in _INLINE_TAGS and not in_foreign_content
        if tag in _IMPLIED_END_TAGS:
            element_to_close, scope_boundary = map(
                self._innermost, _IMPLIED_END_TAGS[tag]
            )
            if element_to_close > scope_boundary:
                self._close(element_to_close)
        if is_block:
            self._close(self._innermost(("p",)))
            self._block += 1
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        self.elements.append(Element(tag, self._open[-1], attributes, is_block))
        if tag not in _VOID_TAGS and not (
            in_foreign_content and attribute_text.endswith("/")
        ):
            self._open.append(len(self.elements) - 1)
            self._open_by_tag.setdefault(tag, []).append(self._open[-1])

    def _innermost(self, tags) -> int:
        """Return the index of the innermost open element with one of ``tags``, or 0 if none."""
        innermost = 0
        for tag in tags:
            if open_elements := self._open_by_tag.get(tag):
                innermost = max(innermost, open_elements[-1])
        return innermost

    def _close(self, element_index: int) -> None:
        """Close an element and its open descendants. The body is never closed."""
        while element_index and self._open[-1] >= element_index:
            element = self.elements[self._open.pop()]
            self._open_by_tag[element.tag].pop()
            self._block += element.is_block


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects very long integer strings; eight digits already exceed the Unicode range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
