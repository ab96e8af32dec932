"""Split an HTML page into visible text blocks and classify each block from its markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block roles inferred from markup. The highest of PLAIN, MAIN and ARTICLE on a page is treated as its main content.
HIDDEN, FURNITURE, FORM, MASTHEAD, PLAIN, MAIN, ARTICLE = range(-4, 3)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
# Page layout tags. Excludes lists, quotations and tables, which vary between articles.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer gdpr menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_KEYWORDS = frozenset("header masthead topbar".split())
# Modifier classes such as has-sidebar or tag-social describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    text: str
    role: int
    path: int
    parent: int
    frame: int


class _Element(NamedTuple):
    tag: str
    role: int
    block_tag: str
    path: int
    number: int
    parent: int
    frame: int


def extract_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with entities decoded and whitespace collapsed. A ``br`` also ends a block.

    ``path`` is a hash of the enclosing block tags and is stable across pages that share a template. ``parent`` is
    the index of the block's parent element. ``frame`` is like ``path`` but includes only layout containers.
    Unclosed and unmatched tags are tolerated at any nesting depth.
    """
    parser = _BlockParser()
    # Match browser handling of "<![". HTMLParser would treat it as a marked section and fail on unknown types.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


def _classify_role(
    tag: str, attributes: list[tuple[str, str | None]], parent_role: int
) -> int:
    attr_values, keywords = dict(attributes), ()
    if parent_role == HIDDEN or tag in _HIDDEN_TAGS:
        return HIDDEN
    if tag in ("html", "body"):
        return parent_role
    if (
        "hidden" in attr_values
        or "style" in attr_values
        and _HIDDEN_STYLE_PATTERN.search(attr_values["style"] or "")
    ):
        return HIDDEN
    if tag == "main" or attr_values.get("role") == "main":
        return max(parent_role, MAIN)
    if names := " ".join(filter(None, map(attr_values.get, ("class", "id", "role")))):
        keywords = [
            word.lower()
            for word in re.findall(
                "[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        ]
    # These keywords have other meanings on inline elements, such as "comment" in a code sample.
    has_boilerplate_keyword = tag not in (
        "span",
        "code",
        "em",
    ) and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    if parent_role == FURNITURE or tag in _BOILERPLATE_TAGS or has_boilerplate_keyword:
        return FURNITURE
    if tag == "article" or attr_values.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "header" or not _HEADER_KEYWORDS.isdisjoint(keywords):
        return MASTHEAD if parent_role > PLAIN or parent_role == MASTHEAD else FURNITURE
    return FORM if tag == "form" else parent_role


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", PLAIN, "", 0, 0, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._content_role = PLAIN
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ())
                and self._open[-1].tag not in _HIDDEN_TAGS
            ):
                self.handle_endtag(self._open[-1].block_tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        role = _classify_role(tag, attrs, parent.role)
        if parent.role > PLAIN:
            self._content_role = parent.role
        # In an article header, the headline counts as content but bylines do not.
        if role == MASTHEAD and tag in _HEADING_TAGS:
            role = self._content_role
        if is_block:
            self._elements += 1
            path_hash = zlib.crc32(tag.encode(), parent.path)
            layout_hash = (
                zlib.crc32(tag.encode(), parent.frame)
                if tag in _CONTAINER_TAGS
                else parent.frame
            )
            element = _Element(
                tag, role, tag, path_hash, self._elements, parent.number, layout_hash
            )
        else:
            element = _Element(
                tag,
                HIDDEN if role < min(parent.role, PLAIN) else parent.role,
                *parent[2:],
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].role != HIDDEN:
            self._holder = self._open[-1]
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder
            is_navigation = (
                element.role == PLAIN
                and self._linked > len(text) / 2
                and element.block_tag not in _HEADING_TAGS
            )
            role = FURNITURE if is_navigation else element.role
            self.blocks.append(
                Block(text, role, element.path >> 1, element.parent, element.frame)
            )
        self._pieces, self._linked = [], 0
