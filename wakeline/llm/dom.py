"""Parse possibly malformed HTML into a tree of block elements and a list of text blocks."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Tag categories: headings, block-level elements, and elements whose content is not rendered as page text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}
# Elements nested deeper than this still split text blocks but are not added to the tree.
_MAX_DEPTH = 100

_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.S,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False, slots=True)
class Node:
    """A block-level element. `names` holds the tokens from its class, id and role attributes."""

    tag: str
    names: tuple[str, ...] = ()
    parent: "Node | None" = None
    hidden: bool = False
    children: list["Node"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Text between block boundaries, with character references decoded and whitespace collapsed."""

    node: Node
    text: str
    link_chars: int


class Page(NamedTuple):
    """A page's elements and visible text blocks, both in document order. The first node is the root."""

    nodes: list[Node]
    blocks: list[TextBlock]


def parse_page(markup: str | None) -> Page:
    """Parse an HTML page. Unclosed elements are closed with their parent, and unmatched end tags are ignored."""
    builder = _PageBuilder()
    markup = markup or ""
    position = 0
    unclosed_tags = set()
    while tag_match := _MARKUP_RE.search(markup, position):
        if tag_match.start() > position:
            builder.add_text(markup[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _NON_TEXT_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(
                markup, position
            ):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(markup)
            else:
                unclosed_tags.add(tag)
    builder.add_text(markup[position:])
    builder.end_block()
    return builder.page


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's lowercased class, id and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = _NAME_PART_RE.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return tuple(map(str.lower, names)), "hidden" in values or bool(
        _HIDDEN_STYLE_RE.search(values.get("style", ""))
    )


class _PageBuilder:
    def __init__(self):
        self.page = Page([Node("body")], [])
        self._open = self.page.nodes[:]
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._hidden_inline = []

    def add_text(self, text: str) -> None:
        if not self._hidden_inline:
            self._parts.append(html.unescape(text))
            if self._in_link:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text and not self._open[-1].hidden:
                self.page.blocks.append(
                    TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0
        self._hidden_inline.clear()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(
                tag, *(_parse_attributes(attributes) if attributes else ((), False))
            )
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif self._hidden_inline:
            self._hidden_inline += [tag] * (tag == self._hidden_inline[0])
        elif (
            ("hidden" in attributes or "none" in attributes)
            and tag not in _VOID_TAGS
            and _parse_attributes(attributes)[1]
        ):
            self._hidden_inline.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ("table",))
        elif tag in self._hidden_inline[:1]:
            self._hidden_inline.pop()
        if tag in ("a", "li", "p", "td"):
            self._in_link = False

    def _start_block(self, tag: str, names: tuple[str, ...], hidden: bool) -> None:
        self.end_block()
        if self._open[-1].tag == "p" or (
            self._open[-1].tag in HEADING_TAGS and tag != "div"
        ):
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if len(self._open) < _MAX_DEPTH:
            parent = self._open[-1]
            node = Node(tag, names, parent, hidden or parent.hidden)
            for nodes in (parent.children, self.page.nodes, self._open):
                nodes.append(node)

    def _close(self, tags, boundary_tags) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
                return
            if self._open[depth].tag in boundary_tags:
                return
