"""Parse HTML into visible text lines, each with its enclosing block element. Accepts any malformed input."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Start tags that implicitly close an open sibling whose end tag was omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_TAG_REST = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_TAG_REST}>?(.*?)(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)({_TAG_REST})>?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


def decode_references(text: str) -> str:
    """Apply ``html.unescape`` safely to untrusted input: Python rejects integers with thousands of digits."""
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): decode_references("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class Element:
    """An HTML element spanning the page's lines from ``first`` up to ``end``, which is None if never closed."""

    __slots__ = (
        "tag",
        "source",
        "parent",
        "block",
        "depth",
        "invisible",
        "first",
        "end",
    )

    def __init__(
        self, tag: str, source: str, parent: "Element | None", first_line: int
    ):
        self.tag = tag
        self.source = source
        self.parent = parent
        self.first = first_line
        self.end = None
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.depth = parent.depth + 1 if parent else 0
        self.invisible = (
            tag in _INVISIBLE_TAGS or parent is not None and parent.invisible
        )


class Line(NamedTuple):
    text: str
    block: Element
    runs: list[tuple[Element, str]]


def collapse_whitespace(text: str) -> str:
    """Replace each run of whitespace with a single space and strip both ends."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


class Page:
    """A parsed HTML page with its ``title``, and its ``lines`` and ``elements`` in document order.

    Block elements, ``br`` and ``hr`` end a line.
    """

    def __init__(self, source: str):
        self.title = ""
        self.lines: list[Line] = []
        self._current = Element("", "", None, 0)
        self.elements = [self._current]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._runs: list[tuple[Element, str]] = []
        parts = _MARKUP.split(source.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for raw_tag, raw_text, closing_slash, tag, attr_text, text in zip(
            *[iter(parts[1:])] * 6
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attr_text)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or collapse_whitespace(
                    decode_references(raw_text)
                )
            if text:
                self._add_text(text)
        self._end_line()

    def _add_text(self, text: str) -> None:
        if text and not self._current.invisible:
            self._runs.append((self._current, decode_references(text)))

    def _end_line(self) -> None:
        if self._runs:
            if text := collapse_whitespace("".join([run for _, run in self._runs])):
                self.lines.append(Line(text, self._current.block, self._runs))
            self._runs = []

    def _start_tag(self, tag: str, attr_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if self._current.block.tag == "p":
                self._close(self._current.block)
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.block)
        elif tag in ("br", "hr"):
            self._end_line()
        element = Element(tag, attr_text, self._current, len(self.lines))
        self.elements.append(element)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attr_text.endswith("/")
        ):
            element.end = element.first
        else:
            self._current = element
            self._open[tag].append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        stack = self._open[tag]
        if stack and (
            tag in _BLOCK_TAGS
            or stack[-1].invisible
            or stack[-1].depth > self._current.block.depth
        ):
            self._close(stack[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop().end = len(self.lines)
            self._current = self._current.parent
