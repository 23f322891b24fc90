"""Parse HTML into leaf blocks: runs of visible text between block-level tags, each linked to its DOM element.

The parser accepts any string and runs in linear time. Implied end tags are inferred as in browsers, and unmatched end
tags are ignored.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

# Standard HTML tag names, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
# Start tag -> (siblings, parents). The tag closes an open sibling unless one of the parents was opened after it.
_IMPLIED_END_TAG_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``names`` holds its id, class and role attributes, separated by spaces."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    depth: int = 0
    unseen: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """Unescaped text with collapsed whitespace, its link density, and the innermost element containing all of it."""

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    """A parsed page with elements and blocks in document order; parents precede their children."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("html")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into text blocks. A single ``<br>`` becomes a space, and two in a row end the block."""
    builder = _PageBuilder()
    for token_type, tag, content in _tokenize_html(
        _OVERLONG_REFERENCE.sub("\ufffd", source.removeprefix("\ufeff"))
    ):
        if token_type == "text":
            builder.add_text(html.unescape(content))
        elif token_type == "start":
            builder.open(tag, content)
        elif token_type == "end":
            builder.close(tag)
        elif tag == "title" and not builder.page.title:
            builder.page.title = " ".join(html.unescape(content).split())
    builder.end_block()
    return builder.page


def _tokenize_html(source: str) -> Iterator[tuple[str, str, str]]:
    position = 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            yield "text", "", source[position : markup.start()]
        position = markup.end()
        tag = (markup[2] or "").lower()
        if tag in _RAW_TEXT_ENDS and not markup[1] and not markup[3].endswith("/"):
            end_tag = _RAW_TEXT_ENDS[tag].search(source, position)
            yield "raw", tag, source[position : end_tag.start()]
            position = end_tag.end()
        elif tag:
            yield "end" if markup[1] else "start", tag, markup[3]
    yield "text", "", source[position:]


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = [self.page.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._start_block()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag in BLOCK_TAGS:
            self._pop_to(self._depth_of("p"))
        if tag in _IMPLIED_END_TAG_RULES:
            siblings, parents = _IMPLIED_END_TAG_RULES[tag]
            if self._depth_of(*siblings) > self._depth_of(*parents):
                self._pop_to(self._depth_of(*siblings))
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith(('"/', "'/", " /"))
            or raw_attributes == "/"
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        names = " ".join(filter(None, map(attributes.get, ("id", "class", "role"))))
        has_hidden_style = bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        is_hidden = tag in _NON_TEXT_TAGS or "hidden" in attributes or has_hidden_style
        parent = self._stack[-1]
        element = Element(
            tag, names, parent, len(self._stack), parent.unseen or is_hidden
        )
        self._depths[tag].append(element.depth)
        self._stack.append(element)
        self.page.elements.append(element)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._pop_to(self._depth_of(tag))

    def add_text(self, text: str) -> None:
        if self._stack[-1].unseen:
            return
        self._parts.append(text)
        if visible_chars := len(text.strip()):
            self._first, self._last, self._after_break = (
                self._first or self._stack[-1],
                self._stack[-1],
                False,
            )
            self._chars += visible_chars
            self._link_chars += visible_chars * bool(self._depths["a"])

    def end_block(self) -> None:
        if self._first:
            left, right = self._first, self._last
            while left is not right:
                left, right = (
                    (left.parent, right)
                    if left.depth >= right.depth
                    else (left, right.parent)
                )
            self.page.blocks.append(
                Block(
                    " ".join("".join(self._parts).split()),
                    self._link_chars / self._chars,
                    left,
                )
            )
        self._start_block()

    def _start_block(self) -> None:
        self._parts: list[str] = []
        self._first = self._last = None
        self._chars, self._link_chars, self._after_break = 0, 0, False

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _pop_to(self, depth: int) -> None:
        while depth and len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
