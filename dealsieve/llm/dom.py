"""Parse a web page into a compact tree of block elements and the text blocks they contain."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Semantic roles declared by an element's markup. FURNITURE marks boilerplate.
PLAIN = "plain"
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd tr figure figcaption caption address summary".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main table thead tbody tfoot td th center details hgroup".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
BLOCK_TAGS = FLOW_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OUTER_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role that identify boilerplate around an article.
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar header masthead banner
    footer contentinfo sidebar aside complementary widget related recommended share sharing social notice cookie
    cookies consent alert dialog popup modal newsletter subscribe signup login ad ads advert adverts advertisement
    advertising adsbygoogle sponsor sponsored promo comment comments replies discussion""".split()
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Beyond these limits, elements reuse their ancestor's node or that of the last similar sibling. This bounds the
# cost of matching two trees without losing any text.
MAX_DEPTH = 100
MAX_SIMILAR_SIBLINGS = 16

# Match unambiguous markup and the text before it. Anything else falls back to the standard parser.
TAG_NAME_PATTERN = "[a-zA-Z][-a-zA-Z0-9:]*+"
ATTRIBUTE_NAME_PATTERN = "[a-zA-Z_:@][-a-zA-Z0-9_:@.]*+"
ATTRIBUTE_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'|[^\s"'=>][^\s>]*+"""
ATTRIBUTE_PATTERN = re.compile(
    f"({ATTRIBUTE_NAME_PATTERN})(?:=({ATTRIBUTE_VALUE_PATTERN}))?"
)
WELL_FORMED_PATTERN = re.compile(
    rf"""([^<]*+)<(?:
        /({TAG_NAME_PATTERN})>
        | ({TAG_NAME_PATTERN}) ((?:[ \t\r\n]++{ATTRIBUTE_NAME_PATTERN}(?:=(?:{ATTRIBUTE_VALUE_PATTERN}))?)*) [ \t\r\n]*+ (/?)>
        | !--(?!-?>) (?>.*?(?=--)) -->
        | !(?ai:doctype)[^>]*+>
    )""",
    re.VERBOSE | re.DOTALL,
)

# Match the possible start of each raw text element's end tag. The set of elements depends on the Python version.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</\s*{tag}", re.IGNORECASE)
    for tag in (
        *HTMLParser.CDATA_CONTENT_ELEMENTS,
        *getattr(HTMLParser, "RCDATA_CONTENT_ELEMENTS", ()),
    )
}

# Limits for the cache of parsed start tags: number of entries and characters per tag.
TAG_CACHE_SIZE = 4096
MAX_CACHED_TAG_CHARS = 200


class Node(NamedTuple):
    """An element in the tree. Sibling paragraphs, list items and the like are merged into a single node."""

    parent: int
    tag: str
    role: str
    name: str


class Block(NamedTuple):
    """A run of whitespace-normalized text, with its containing node and its number of link text characters."""

    node: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page. Nodes start at the root, with parents before children; blocks are in document order."""

    nodes: tuple[Node, ...]
    blocks: tuple[Block, ...]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, repairing malformed markup roughly as browsers do and skipping hidden content."""
    parser = _PageParser()
    # The standard parser rejects unknown marked sections, while browsers treat them as comments.
    html = html.replace("<![", "<!-[")
    parser.feed(html[parser.read_well_formed(html) :])
    parser.close()
    parser.end_block()
    return Page(tuple(parser.nodes), tuple(parser.blocks))


class _TagInfo(NamedTuple):
    role: str
    name: str
    hidden: bool
    has_target: bool


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    node: int
    depth: int
    hidden: bool


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body", PLAIN, "")]
        self.blocks: list[Block] = []
        self.stack = [_OpenElement("body", "body", 0, 0, False)]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.siblings: dict[tuple, list[int]] = {}
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = False

    def read_well_formed(self, html: str) -> int:
        """Parse like the standard parser, using one regex match per tag. Return the offset where it must take over."""
        position = 0
        while match := WELL_FORMED_PATTERN.match(html, position):
            text, end_tag, tag, attributes, self_closing = match.groups()
            tag = tag and tag.lower()
            stop = content_start = match.end()
            if tag in RAW_TEXT_END_PATTERNS and not self_closing:
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, content_start)
                if (
                    not end_match
                    or html[end_match.start() : end_match.end() + 1].lower()
                    != f"</{tag}>"
                ):
                    break
                stop = end_match.start()
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag.lower())
            elif tag:
                parse_tag = (
                    _cached_tag_info
                    if len(tag) + len(attributes) <= MAX_CACHED_TAG_CHARS
                    else _parse_tag_info
                )
                self.open_element(tag, parse_tag(tag, attributes))
                if self_closing:
                    self.handle_endtag(tag)
                elif content_start < stop:
                    self.handle_data(html[content_start:stop])
            position = stop
        return position

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.open_element(
            tag, _get_tag_info(tag, {name: value or "" for name, value in attrs})
        )

    def open_element(self, tag: str, tag_info: _TagInfo) -> None:
        if tag in VOID_TAGS or tag in OUTER_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:
            self.close_element("p")
            while self.stack[-1].block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close_element(self.stack[-1].block_tag)
        role, name, tag_hidden, has_href = tag_info
        if tag == "a":
            self.in_link = has_href
        _, block_tag, node, depth, hidden = self.stack[-1]
        hidden = hidden or tag_hidden
        if not hidden and (
            tag in BLOCK_TAGS or role != PLAIN and not self.open_tags["pre"]
        ):
            self.end_block()
            if depth < MAX_DEPTH:
                node = self.child_node(Node(node, tag, role, name))
                depth = depth + 1
        self.stack.append(
            _OpenElement(
                tag, tag if tag in BLOCK_TAGS else block_tag, node, depth, hidden
            )
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self.stack[-1].hidden:
            self.end_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].hidden:
            self.parts.append(data)
            if self.in_link and self.open_tags["a"]:
                self.link_chars += len(data)

    def close_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self.open_tags[tag]:
            if self.stack[-1].node != self.stack[-2].node:
                self.end_block()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(
                    Block(self.stack[-1].node, text, min(self.link_chars, len(text)))
                )
            self.parts, self.link_chars = [], 0

    def child_node(self, node: Node) -> int:
        similar_siblings = self.siblings.setdefault(
            (node.parent, node.tag, node.role), []
        )
        if len(similar_siblings) < (
            1 if node.tag in FLOW_TAGS else MAX_SIMILAR_SIBLINGS
        ):
            similar_siblings.append(len(self.nodes))
            self.nodes.append(node)
        return similar_siblings[-1]


def _get_tag_info(tag: str, attributes: dict[str, str]) -> _TagInfo:
    return _TagInfo(
        *_describe_element(tag, attributes),
        tag in NON_CONTENT_TAGS or _is_hidden(attributes),
        "href" in attributes,
    )


def _parse_tag_info(tag: str, attributes: str) -> _TagInfo:
    """Build tag info from a raw, well-formed attribute string."""
    unquoted = {
        name.lower(): value[1:-1] if value[:1] in "\"'" else value
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    return _get_tag_info(
        tag,
        (
            {name: unescape(value) for name, value in unquoted.items()}
            if "&" in attributes
            else unquoted
        ),
    )


_cached_tag_info = lru_cache(TAG_CACHE_SIZE)(_parse_tag_info)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )


def _describe_element(tag: str, attributes: dict[str, str]) -> tuple[str, str]:
    """Return an element's role and a name built from the words in its identifying attributes."""
    attr_values = [
        attributes[key]
        for key in ("id", "class", "role", "itemprop")
        if key in attributes
    ]
    name = (
        " ".join(NAME_WORD_PATTERN.findall(" ".join(attr_values))).lower()
        if attr_values
        else ""
    )
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(name.split()):
        return FURNITURE, name
    if tag == "article" or attributes.get("role") == "article":
        return ARTICLE, name
    return (MAIN if tag == "main" or attributes.get("role") == "main" else PLAIN), name
