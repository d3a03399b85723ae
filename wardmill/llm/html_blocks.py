"""Parse possibly malformed HTML into text blocks, excluding elements marked as boilerplate."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements with no content, and elements whose content is neither markup nor visible text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Block-level elements, grouped into text structure, table parts and page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header html main "
    "menu nav section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | LAYOUT_TAGS

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class names, ids and roles, that indicate non-article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo rail recommended related replies reply respond responses share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify an element's role.
MODIFIER_PREFIXES = frozenset("category has is layout no tag with without".split())

_TOKEN_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z\d]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``name`` combines its class and id, and distinguishes its tag path.

    ``block`` and ``article`` are the nearest enclosing elements of each kind, including itself.
    ``headline_depth`` is the number of block levels down to the nearest descendant ``h1``.
    """

    tag: str
    parent: "Element | None"
    name: str = ""
    block: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False
    holds_article: bool = False
    headline_depth: float = math.inf
    prose: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _ParserState(), 0
    while token := _TOKEN_PATTERN.search(html, position):
        parser.add_text(html[position : token.start()])
        position = token.end()
        is_end_tag = token[1]
        tag = (token[2] or "").lower()
        attributes = token[3]
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.blocks()


class _ParserState:
    """Tracks open elements and parsed text. Uses no recursion, so any nesting depth is safe."""

    def __init__(self):
        root = Element("", None)
        root.block = self.current = root
        self.elements = []
        self.open_tags = Counter()
        self.runs = [[]]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if text:
            self.runs[-1].append((self.current, text))
            self.current.prose += 0 if self.current.in_link else len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = HEADING_TAGS | {"p"} | IMPLIED_END_TAGS.get(tag, set())
            while self.current.block.tag in tags_to_close:
                self.close(self.current.block.tag)
        elif tag == "a":
            self.close("a")
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.runs.append([])
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self.current
        element = self.current = Element(tag, parent)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag in ("article", "main") else parent.article
        element.in_link = parent.in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        element.furniture = tag in BOILERPLATE_TAGS
        element.suspect = tag == "form" or (tag == "header" and not parent.article)
        if attributes and tag not in ("html", "body"):
            _parse_attributes(element, attributes)
        self.elements.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            if self.current.tag in BLOCK_TAGS:
                self.runs.append([])
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def blocks(self) -> list[Block]:
        self._settle_furniture()
        blocks = []
        for runs in filter(None, self.runs):
            content_runs = [
                (element, text) for element, text in runs if not element.furniture
            ]
            if words := "".join(text for _, text in content_runs).split():
                link_chars = sum(
                    len(text.strip())
                    for element, text in content_runs
                    if element.in_link
                )
                blocks.append(
                    Block(content_runs[0][0].block, " ".join(words), link_chars)
                )
        return blocks

    def _settle_furniture(self) -> None:
        """Mark suspect elements as boilerplate unless they wrap the main content.

        An element wraps the main content if it is or contains ``main`` or an ``article`` with a
        headline, or if it contains both a headline and most of the page's non-link text.
        """
        total_prose_chars = sum(element.prose for element in self.elements)
        for element in reversed(self.elements):
            parent = element.parent
            depth = 0 if element.tag == "h1" else element.headline_depth
            element.holds_article |= element.tag == "main"
            element.holds_article |= element.tag == "article" and depth < math.inf
            parent.holds_article |= element.holds_article
            parent.headline_depth = min(
                parent.headline_depth, depth + (element.tag in BLOCK_TAGS)
            )
            parent.prose += element.prose
        for element in self.elements:
            has_headline = element.headline_depth < math.inf
            wraps_content = element.holds_article or (
                has_headline and 2 * element.prose > total_prose_chars
            )
            element.furniture |= element.parent.furniture or (
                element.suspect and not wraps_content
            )


def _parse_attributes(element: Element, raw_attrs: str) -> None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    classes, element_id, role = (
        attrs.get(name, "") for name in ("class", "id", "role")
    )
    # Ignore ids with digits, which would give every paragraph or comment its own tag path.
    element.name = classes + ("" if re.search(r"\d", element_id) else element_id)
    if role in ("main", "article") or attrs.get("itemprop") == "articleBody":
        element.article = element.article or element
    element.furniture |= (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    # Avoid false positives: heading ids derive from their text, and code uses "comment" classes.
    if element.tag in HEADING_TAGS or element.block.tag == "pre":
        return
    for name in f"{classes} {element_id} {role}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in MODIFIER_PREFIXES:
            element.suspect |= not BOILERPLATE_KEYWORDS.isdisjoint(words)
        is_page_header = words in (["header"], ["site", "header"])
        element.suspect |= is_page_header and not element.article
