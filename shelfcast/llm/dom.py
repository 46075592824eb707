"""Lenient HTML parser that builds a flat, array-backed tree with no limit on nesting depth."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tags("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tags(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = tags(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tags("iframe noembed noframes noscript script style textarea title")
_DOCUMENT_TAGS = tags("html head body")
# Optional end tags: start tag -> (siblings it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Every alternative can terminate at end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/)?(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Truncates numeric character references. Eight digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Node:
    """An element, or a text node if ``tag`` is empty.

    Nodes are indexed in document order, so a node's descendants are the nodes after it up to
    ``end`` (exclusive).
    """

    tag: str
    parent: int
    end: int
    text: str = ""
    attributes: dict[str, str] = field(default_factory=dict)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes rooted at the body, skipping scripts, styles, titles and comments.

    Missing end tags are inferred, unmatched end tags are ignored, and truncated input is accepted.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        is_self_closing = markup["attributes"].endswith("/")
        if markup["closing"]:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            if not is_self_closing:
                end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
        else:
            builder.start(tag, markup["attributes"])
            if tag in _VOID_TAGS or (is_self_closing and tag != "a"):
                builder.end(tag)
    builder.add_text(html[position:])
    builder.close_from(0)
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 1)]
        self._open = [0]
        self._open_by_tag = defaultdict(list, body=[0])

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            self.nodes.append(Node("", self._open[-1], len(self.nodes) + 1, text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_innermost(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close_innermost(*_IMPLIED_END_TAGS[tag])
        parsed_attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        index = len(self.nodes)
        self.nodes.append(Node(tag, self._open[-1], index + 1, attributes=parsed_attrs))
        self._open.append(index)
        self._open_by_tag[tag].append(index)

    def end(self, tag: str) -> None:
        self._close_innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def close_from(self, index: int) -> None:
        """Close all open elements at or after node ``index``."""
        while self._open and self._open[-1] >= index:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._open_by_tag[node.tag].pop()

    def _close_innermost(self, tag_names, scope_tags=()) -> None:
        index = self._innermost(tag_names)
        if index > self._innermost(scope_tags):
            self.close_from(index)

    def _innermost(self, tag_names) -> int:
        return max(
            (indices[-1] for tag in tag_names if (indices := self._open_by_tag[tag])),
            default=0,
        )
