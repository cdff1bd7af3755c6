"""Split an HTML page into text blocks and extract numeric features for each block and its neighbours."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
# Elements that start and end a block.
BLOCK_TAGS = HEADINGS | _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul"""
)
# Elements without content.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is not rendered as body text.
NON_TEXT_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
# Elements that are implicitly closed by a start tag of the same name.
IMPLICITLY_CLOSED_TAGS = _word_set("a dd dt li p td th tr")
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
BOILERPLATE_HINTS = _word_set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget"""
)
ARTICLE_HINTS = _word_set("article articlebody entry post story")
MAIN_HINTS = _word_set("content main")
HEADER_HINTS = _word_set("head header")
# Prefixes of class names that describe a layout or topic (e.g. "has-sidebar") rather than the element itself.
MODIFIER_PREFIXES = _word_set("category has is no tag with without")
CLASS_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,}")
MARKUP_START = re.compile(r"<[A-Za-z/!?]")

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "in_furniture",
    "in_content",
    "beside_content",
)


class Zone(IntEnum):
    """Page region inferred from a block's enclosing markup. MAIN and the more specific ARTICLE are content."""

    FURNITURE = 0
    FRAME = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    words: int
    link_density: float
    heading: int
    zone: Zone
    text: str = ""


class _Element(NamedTuple):
    tag: str = ""
    zone: Zone = Zone.UNMARKED
    heading: int = 0
    linked: bool = False
    silent: bool = False
    place: tuple[int, int] = (0, 0)


def split_blocks(html: str) -> list[Block]:
    """Split a page's visible text into blocks, decoding character references and collapsing whitespace.

    A hint such as "sidebar-right" or "comments-open" may describe the layout around an article. Hints on ancestors
    of the first article headline are therefore ignored if they alone would classify most of the text as boilerplate.
    """
    # HTMLParser raises on unknown marked sections and oversized references. Browsers read a comment and U+FFFD.
    sanitised = OVERSIZED_CHAR_REFERENCE.sub(
        "&#0", html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
    )
    page = _parse(sanitised)
    if page.around_headline:
        reparsed = _parse(sanitised, page.around_headline)
        if _count_words_from_zone(
            Zone.ARTICLE, reparsed.blocks
        ) > 2 * _count_words_from_zone(Zone.UNMARKED, page.blocks):
            return reparsed.blocks
    return page.blocks


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a row of ``FEATURES`` per block of a page. Missing neighbours have 0 words and a link density of 1."""
    words, density, heading, zone = (
        np.array([block[:4] for block in blocks], float).reshape(-1, 4).T
    )
    content_zone = max(zone[density < 0.5].max(initial=0), Zone.UNMARKED)
    has_content_zone = content_zone >= Zone.MAIN
    is_boilerplate = zone <= Zone.FRAME
    padded_words = np.concatenate(([0], words, [0]))
    padded_density = np.concatenate(([1], density, [1]))
    return np.column_stack(
        (
            words,
            density,
            padded_words[:-2],
            padded_density[:-2],
            padded_words[2:],
            padded_density[2:],
            np.where(heading > 0, 7 - heading, 0),
            is_boilerplate,
            has_content_zone & (zone >= content_zone),
            has_content_zone & (zone < content_zone) & ~is_boilerplate,
        )
    )


def _parse(
    html: str, ignore_hints_at: frozenset[tuple[int, int]] = frozenset()
) -> _BlockParser:
    parser = _BlockParser(ignore_hints_at)
    parser.feed(html)
    parser.close()
    return parser


def _count_words_from_zone(min_zone: Zone, blocks: Sequence[Block]) -> int:
    return sum(block.words for block in blocks if block.zone >= min_zone)


class _BlockParser(HTMLParser):
    """Block parser that tracks open elements only for context. Tolerates unclosed and unmatched tags.

    Elements are identified by line and column. Attribute hints are ignored for those in ``ignore_hints_at``.
    ``around_headline`` holds the ancestors of the first article headline if it is classified as boilerplate.
    """

    def __init__(self, ignore_hints_at: frozenset[tuple[int, int]]) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.around_headline: frozenset[tuple[int, int]] | None = None
        self._unnamed = ignore_hints_at
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return
        current_tag = self._open[-1].tag
        if (
            current_tag == tag
            and tag in IMPLICITLY_CLOSED_TAGS
            or current_tag == "p"
            and tag in BLOCK_TAGS
        ):
            self.handle_endtag(current_tag)
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or INVISIBLE_STYLE.search(attributes.get("style") or "") is not None
        )
        zone = _classify_zone(
            tag, {} if self.getpos() in self._unnamed else attributes, parent.zone
        )
        if tag == "h1" and self._open_tags["article"] and self.around_headline is None:
            self.around_headline = frozenset(
                element.place for element in self._open if zone == Zone.FURNITURE
            )
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                zone,
                int(tag[1]) if tag in HEADINGS else parent.heading,
                parent.linked or tag == "a" and "href" in attributes,
                parent.silent or is_hidden or tag in NON_TEXT_TAGS,
                self.getpos(),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append((data, self._open[-1]))
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        """Flush the last block, discarding any incomplete tag or comment at the end of a truncated page."""
        if not MARKUP_START.match(self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (words := "".join(data for data, _ in parts).split()):
            sizes = [len(data.strip()) for data, _ in parts]
            link_chars = sum(
                size for size, (_, element) in zip(sizes, parts) if element.linked
            )
            _, parent = parts[sizes.index(max(sizes))]
            self.blocks.append(
                Block(
                    len(words),
                    link_chars / sum(sizes),
                    parent.heading,
                    parent.zone,
                    " ".join(words),
                )
            )


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    """Classify an element from its tag, attributes and parent zone.

    Descendants inherit the boilerplate zone unless marked as main. Headers and forms get the overridable FRAME zone
    instead, because some sites wrap the whole page in one.
    """
    hints = (
        _extract_hints(attributes)
        if attributes and tag not in ("html", "body")
        else frozenset()
    )
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if (
        parent_zone == Zone.FURNITURE
        or tag in BOILERPLATE_TAGS
        or hints & BOILERPLATE_HINTS
    ):
        return Zone.FURNITURE
    if tag == "form":
        return Zone.FRAME
    if tag == "header" or hints & HEADER_HINTS:
        return (
            parent_zone
            if parent_zone >= Zone.MAIN or hints & ARTICLE_HINTS
            else Zone.FRAME
        )
    if tag in HEADINGS or tag not in BLOCK_TAGS:
        return parent_zone
    if tag == "article" or hints & ARTICLE_HINTS:
        return Zone.ARTICLE
    return max(parent_zone, Zone.MAIN) if hints & MAIN_HINTS else parent_zone


def _extract_hints(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    ).split()
    tokenised = (
        [word.lower().rstrip(string.digits) for word in CLASS_WORD.findall(name)]
        for name in names
    )
    return frozenset(
        word
        for words in tokenised
        if words and words[0] not in MODIFIER_PREFIXES
        for word in words
    )
