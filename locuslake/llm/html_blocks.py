"""Split an HTML page into DOM leaf blocks and extract features for each block.

A leaf block is the text between two block-level tags. The parser tolerates missing or unmatched end
tags and truncated pages, and runs in time linear in the page length.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# DOM relationship between a block and the previous one. Selects the model's transition weights.
SIBLING, COUSIN, DISTANT = EDGE_KINDS = range(3)

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body html main section td".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Tags and class/id/role keywords that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adv advert advertisement advertising adverts alert aside author "
    "banner bottom breadcrumb breadcrumbs comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright cta dialog discussion disqus feedback foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo rail recommended related replies reply respond responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "trending widget widgets".split()
)
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"([^<]++)"
    rf"|<({_UNRENDERED_TAGS})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\2\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?"
    r"|(<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PHRASES = (
    "©",
    "cookie",
    "rights reserved",
    "subscribe",
    "sign in",
    "log in",
    "advertis",
)
_MAX_NOTICE_CHARS = 300
_MAX_ANCESTOR_FEATURES = 24


class AncestorContext(NamedTuple):
    """Features inherited from a block's ancestors, and the innermost content or boilerplate cue."""

    features: tuple[str, ...] = ()
    cue: str = "none"


@lru_cache(maxsize=1 << 12)
def _element_features(tag: str, attributes: str) -> AncestorContext:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = (
        []
        if tag in ("html", "body")
        else [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]
    )
    # Modifier classes don't indicate boilerplate: a "has-sidebar" wrapper is not a sidebar.
    lacks_modifier = "has" not in words and "with" not in words and "no" not in words
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS:
        cue = "furniture"
    elif lacks_modifier and not _BOILERPLATE_WORDS.isdisjoint(words) and tag != "main":
        cue = "content" if tag == "article" and "post" in words else "furniture"
    elif tag in _CONTENT_TAGS or not _CONTENT_WORDS.isdisjoint(words):
        cue = "content"
    else:
        return AncestorContext((f"in:{tag}",))
    return AncestorContext((f"in:{tag}", f"under:{cue}"), cue)


@lru_cache(maxsize=1 << 12)
def _inherit_context(outer: AncestorContext, own: AncestorContext) -> AncestorContext:
    features = tuple(dict.fromkeys(outer.features + own.features))[
        -_MAX_ANCESTOR_FEATURES:
    ]
    return AncestorContext(features, outer.cue if own.cue == "none" else own.cue)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    depth: int
    ancestry: AncestorContext
    # The nearest block-level ancestor.
    holder: "_Element | None"


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    ancestry: AncestorContext
    element: _Element


class _BlockParser:
    """Tracks the stack of open elements and buffers text since the last block-level tag."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("html", 0, AncestorContext(), None)]
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._shallowest: _Element | None = None

    def _holder(self) -> _Element:
        top = self._stack[-1]
        return top if top.tag in _BLOCK_TAGS else top.holder

    def text(self, fragment: str) -> None:
        self._pieces.append(fragment := unescape(fragment))
        if not fragment.isspace():
            self._link_chars += len(fragment) if self._open["a"] else 0
            if (
                self._shallowest is None
                or self._stack[-1].depth < self._shallowest.depth
            ):
                self._shallowest = self._stack[-1]

    def finish_block(self) -> None:
        if self._shallowest and (text := " ".join("".join(self._pieces).split())):
            context = self._shallowest.ancestry
            self.blocks.append(Block(text, self._link_chars, context, self._holder()))
        self._pieces, self._link_chars, self._shallowest = [], 0, None

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.finish_block()
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (parent := self._holder()).tag == "p" or parent.tag in tags_to_close:
                self._close(parent)
        if tag not in _VOID_TAGS:
            context = _inherit_context(
                self._stack[-1].ancestry, _element_features(tag, attributes)
            )
            element = _Element(tag, len(self._stack), context, self._holder())
            self._stack.append(element)
            self._open[tag].append(element)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish_block()
        if open_elements := self._open[tag]:
            if tag in _BLOCK_TAGS or open_elements[-1].depth > self._holder().depth:
                self._close(open_elements[-1])

    def _close(self, element: _Element) -> None:
        while len(self._stack) > element.depth:
            self._open[self._stack.pop().tag].pop()


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, _, slash, tag, attributes, bracket in _TOKEN_PATTERN.findall(html):
        if text or bracket:
            parser.text(text or bracket)
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.finish_block()
    return parser.blocks


def _self_and_ancestors(element: _Element | None) -> list[_Element]:
    """Return the element and up to three block-level ancestors, innermost first."""
    elements = []
    while element and len(elements) < 4:
        elements.append(element)
        element = element.holder
    return elements


def _edge_kind(first: Block, second: Block) -> int:
    first_path = _self_and_ancestors(first.element)
    second_path = _self_and_ancestors(second.element)
    if first.ancestry.cue != second.ancestry.cue or set(first_path[:3]).isdisjoint(
        second_path[:3]
    ):
        return DISTANT
    return COUSIN if set(first_path[:2]).isdisjoint(second_path[:2]) else SIBLING


def _find_main_container(blocks: list[Block], has_content_cue: bool) -> _Element | None:
    """Return the element with the most non-link text, weighted by DOM proximity and markup cues."""
    block_counts = Counter(block.element for block in blocks)
    weights = Counter()
    for block in (block for block in blocks if block.ancestry.cue != "furniture"):
        element, (ancestor_features, cue) = block.element, block.ancestry
        is_penalized = "under:furniture" in ancestor_features or (
            has_content_cue and cue == "none"
        )
        weight = (len(block.text) - block.link_chars) / (32 if is_penalized else 1)
        is_container = element.tag in _CONTAINER_TAGS or block_counts[element] > 1
        container = element if is_container and element.tag != "p" else element.holder
        weights[container] += weight
        if container.holder and container.holder.tag not in ("body", "html", "tr"):
            # Propagate weight to the parent so a multi-section article outranks its sections.
            weights[container.holder] += 0.7 * weight
    return max(weights, key=weights.get, default=None)


def extract_block_features(blocks: list[Block]) -> tuple[list[list[str]], list[int]]:
    """Return the features and incoming edge kind for each block."""
    has_content_cue = any(block.ancestry.cue == "content" for block in blocks)
    main_container = _find_main_container(blocks, has_content_cue)
    outside_position = "before"
    title_container = None
    features = []
    for block in blocks:
        path = _self_and_ancestors(block.element)
        text, tag, (ancestor_features, cue) = (
            block.text,
            block.element.tag,
            block.ancestry,
        )
        if main_container in path:
            position = f"inside{path.index(main_container)}"
            outside_position = "after"
        else:
            position = outside_position
        if tag == "h1" and "under:content" in ancestor_features:
            # Treat an article's title as content even though its <header> counts as boilerplate.
            ancestor_features, cue = ("headline",), "content"
        if title_container is None and tag == "h1" and cue != "furniture":
            title_container = path[1].holder if path[1].tag == "header" else path[1]
        title_position = (
            "ahead"
            if title_container is None
            else "own" if title_container in path else "past"
        )
        tag_kind = "heading" if tag in _HEADINGS and tag != "h1" else tag
        block_features = [
            "bias",
            f"tag:{tag_kind}:{cue}",
            f"cue:{cue}:{has_content_cue}",
            f"place:{position}:{cue}",
            f"place:{position}:{title_position}",
            f"place:{position}:{tag_kind}",
            f"title:{title_position}:{cue}",
            f"title:{title_position}:{tag_kind}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"links:{min(-(-4 * block.link_chars // len(text)), 4)}",
            f"sentence:{text[-1] in '.!?。'}",
        ]
        if position in ("before", "after") and (
            block is blocks[0] or block is blocks[-1]
        ):
            block_features.append(f"page_edge:{tag_kind}")
        if 2 * block.link_chars > len(text):
            block_features.append("mostly_links")
        if len(text) <= _MAX_NOTICE_CHARS and any(
            map(text.lower().__contains__, _BOILERPLATE_PHRASES)
        ):
            block_features.append(f"stock_phrase:{cue}")
        features.append([*block_features, *ancestor_features])
    return features, [DISTANT, *map(_edge_kind, blocks, blocks[1:])][: len(blocks)]
