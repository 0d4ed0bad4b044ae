"""A lenient HTML parser that builds a flat list of nodes and flags boilerplate based on the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

TEXT, BREAK = "#text", "#break"

# Standard HTML tags, grouped by how they are handled.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, limited to the enclosing list or table.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_PAGE_HEADER_NAMES = frozenset("head header masthead topbar".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the content and do not identify a page region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a comment, tag or declaration. As in browsers, an unterminated one runs to the end of the page. The standard
# library's parser is not used because it takes quadratic time on such pages.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# End patterns for raw text elements, whose contents are not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Truncate to eight digits: that already exceeds the last code point, and Python rejects thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Node:
    """An element, a text node or a break between blocks. Its descendants follow it in the list, up to ``end``."""

    __slots__ = (
        "tag",
        "parent",
        "text",
        "end",
        "in_link",
        "classes",
        "excluded",
        "suspect",
    )

    def __init__(
        self, tag: str, parent: int, end: int, text: str = "", in_link: bool = False
    ):
        self.tag = tag
        self.parent = parent
        self.end = end
        self.text = text
        self.in_link = in_link
        self.classes = ""
        self.excluded = self.suspect = False


class _TreeBuilder:
    """Builds the node list. Node 0 represents the body, even if the page has no ``<body>`` tag."""

    def __init__(self):
        self.nodes = [Node("body", 0, 1)]
        self._open = [0]
        self._open_by_tag = defaultdict(list)

    def read(self, html: str) -> list[Node]:
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, markup["attributes"])
                if markup["attributes"][-2:].lstrip("\"' \t\n") == "/":
                    self._end(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
        self._text(html[position:])
        for index in self._open:
            self.nodes[index].end = len(self.nodes)
        return self.nodes

    def _add(self, tag: str, text: str = "") -> Node:
        self.nodes.append(
            Node(
                tag,
                self._open[-1],
                len(self.nodes) + 1,
                text,
                bool(self._open_by_tag["a"]),
            )
        )
        return self.nodes[-1]

    def _text(self, raw_text: str) -> None:
        if raw_text:
            self._add(TEXT, unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text)))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (index for tag in tags for index in self._open_by_tag[tag][-1:]), default=0
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "a":
            self._end("a" if tag == "a" else "p")
        if tag in _IMPLIED_END_TAGS and (
            sibling := self._innermost(_IMPLIED_END_TAGS[tag])
        ) > self._innermost(_SCOPE_TAGS):
            self._end(self.nodes[sibling].tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._add(BREAK)
        node = self._add(tag)
        if tag not in _VOID_TAGS:
            self._judge(
                node,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
                },
            )
            self._open.append(len(self.nodes) - 1)
            self._open_by_tag[tag].append(len(self.nodes) - 1)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        for index in self._open_by_tag[tag][-1:]:
            while self._open[-1] >= index:
                node = self.nodes[self._open.pop()]
                node.end = len(self.nodes)
                self._open_by_tag[node.tag].pop()
                if node.tag in _BLOCK_TAGS:
                    self._add(BREAK)

    def _judge(self, node: Node, attributes: dict[str, str]) -> None:
        in_content = self._open_by_tag["article"] or self._open_by_tag["main"]
        node.excluded = (
            node.tag in _NON_CONTENT_TAGS or node.tag == "header" and not in_content
        )
        node.suspect = node.tag == "form"
        if attributes:
            node.classes = attributes.get("class", "")
            is_hidden = (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            node.excluded |= is_hidden or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
            # Ignore a heading's id, which usually just repeats its text.
            name_attributes = (
                ("class", "role") if node.tag in HEADINGS else ("class", "role", "id")
            )
            names = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(attributes.get(name, "") for name in name_attributes)
            )
            words = {word.lower() for word in _NAME_PART_PATTERN.findall(names)}
            boilerplate_matches = (
                words & _BOILERPLATE_NAMES
                or not in_content
                and words & _PAGE_HEADER_NAMES
            )
            node.suspect |= bool(boilerplate_matches) and not self._open_by_tag["pre"]


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, setting ``excluded`` on those whose markup indicates boilerplate.

    A form or an element with a boilerplate name (e.g. "sidebar") is kept if it wraps the main heading and most of
    the text. Parsing is iterative, so there is no limit on nesting depth.
    """
    nodes = _TreeBuilder().read(html.removeprefix("\ufeff"))

    n_chars = [0] * len(nodes)
    has_title = [node.tag in ("h1", "main") for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if not node.excluded:
            n_chars[node.parent] += n_chars[index] + (
                0 if node.in_link else len(node.text.strip())
            )
            has_title[node.parent] |= has_title[index]
    for index, node in enumerate(nodes):
        wraps_page = has_title[index] and 2 * n_chars[index] > n_chars[0]
        node.excluded |= nodes[node.parent].excluded or node.suspect and not wraps_page
    return nodes
