"""Parse HTML into lines, one per block of text, using the standard library's HTML parser.

Line boundaries come from the markup rather than source newlines, so minified and indented pages parse the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories: void, not rendered as text, headings, prose, and landmarks that surround articles.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th thead tr ul".split()
)
LANDMARK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | LANDMARK_TAGS
    | set(
        "address article body center details div fieldset main section summary td".split()
    )
)

# Elements that are implicitly closed by another start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li tr".split())

# A line is classified as a link if its fraction of link text exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.8

# Numeric character references with thousands of digits make Python's int conversion raise, so truncate them first.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: Block | None
    start: int
    end: int = 0
    children: list[Block] = field(default_factory=list)

    @property
    def is_prose(self) -> bool:
        """Whether this is a prose element or single-line table cell, rather than a layout container."""
        return self.tag in PROSE_TAGS or self.tag == "td" and self.end - self.start == 1

    @property
    def kind(self) -> tuple[str, str | None]:
        return self.tag, self.attributes.get("class")

    def outwards(self) -> Iterator[Block]:
        """Yield this block and its ancestors, innermost first."""
        block = self
        while block:
            yield block
            block = block.parent


@dataclass(slots=True)
class Line:
    text: str
    link_chars: int
    tags: int
    block: Block

    @property
    def own_chars(self) -> int:
        return len(self.text) - self.link_chars

    @property
    def ratio(self) -> float:
        """The text-to-tag ratio in characters per tag, excluding link text."""
        return self.own_chars / max(1, self.tags)

    @property
    def is_link(self) -> bool:
        return self.link_chars > _LINK_DENSITY_THRESHOLD * len(self.text)

    @property
    def is_menu_entry(self) -> bool:
        return self.is_link and (self.block.tag == "li" or not self.block.is_prose)


class _LineParser(HTMLParser):
    """Collects lines and blocks, tolerating missing and unmatched end tags much as a browser does."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("page", {}, None, 0)]
        # One entry per open tag: (tag name, its own or enclosing block, whether its text is visible).
        self._stack = [("", self.blocks[0], True)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._stack[-1][2]:
            self._close("p")
        if tag in ("tr", "td", "th") and self._stack[-1][0] in ("td", "th"):
            self._pop()
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self._pop()
        if tag in ("br", "hr"):
            self._end_line()
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "br" or tag in _BLOCK_TAGS and self._stack[-1][2]:
            self._end_line()
        # A misnested inline end tag must not close the blocks that are still open inside the element.
        if (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._stack[-1][0] not in _BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._stack[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class raises on most of these."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        _, block, visible = self._stack[-1]
        hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDING_STYLE.search(attributes.get("style") or "")
        )
        visible = visible and not hidden
        if visible and tag in _BLOCK_TAGS:
            self._end_line()
            block = Block(
                "main" if attributes.get("role") == "main" else tag,
                attributes,
                block,
                len(self.lines),
            )
            block.parent.children.append(block)
            self.blocks.append(block)
        self._stack.append((tag, block, visible))
        self._open[tag] += 1

    def _pop(self) -> str:
        tag, block, _ = self._stack[-1]
        if len(self._stack) == 1 or self._stack[-2][1] is not block:
            self._end_line()
            block.end = len(self.lines)
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _close(self, tag: str) -> None:
        while self._open[tag] and self._pop() != tag:
            pass

    def _end_line(self) -> None:
        """Flush the buffered text as a line. If there is no text, the tag count carries over to the next line."""
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._tags,
                    self._stack[-1][1],
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._link_chars = 0


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order. The first block is the page root."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks
