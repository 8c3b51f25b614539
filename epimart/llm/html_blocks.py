"""Parse a web page into leaf blocks and extract features from each block's text and ancestors."""

import re
import sys
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

Attributes = dict[str, str | None]

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_INVISIBLE_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)

# Inline elements that are skipped if they are hidden or marked as ads.
_INLINE_WRAPPERS = frozenset("a ins span".split())

# Skipped elements that close with their enclosing block if their own end tag is missing.
_CLOSED_WITH_BLOCK = _INLINE_WRAPPERS | {"button", "object", "select", "svg"}

# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Role hints inferred from tags and class, id and role tokens. The first match wins. FURNITURE means boilerplate.
FURNITURE = "furniture"
HEADER = "header"
CONTENT = "content"
_ADVERTS = frozenset("ad adbox ads adsbygoogle adslot advert".split())
_HINTS = {
    FURNITURE: _ADVERTS.union(
        "alert aside banner breadcrumb byline comment complementary consent contentinfo cookie copyright cta "
        "dialog disclaimer discussion disqus feedback foot footer form gdpr login masthead menu modal nav navbar "
        "navigation newsletter notice pager pagination paywall popup promo recommended related replies reply "
        "respond responses search share sharing side sidebar signup social sponsor subscribe tags toolbar topbar "
        "widget".split()
    ),
    HEADER: frozenset("head header".split()),
    CONTENT: frozenset("article content entry main post story".split()),
}

# Longer than a typical subtitle or byline.
_MIN_PROSE_CHARS = 100

# Class names that describe a state or a topic, such as has-sidebar, instead of the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:has|is|no|with|without|tag|category)[-_]\S+|\w+-(?:open|closed)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Keywords that also match as the prefix of a longer token, as in commentlist.
_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|promo|sidebar|sponsor|widget|.*"
)

# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader\S* |user )?comments|1 comment|replies|leave a (?:comment|reply)"
    r"|commentaires|kommentare|comentarios)[\d\W]*",
    re.IGNORECASE,
)
_MAX_HEADING_CHARS = 40

_WHITE_SPACE = re.compile(r"[\t-\r][\t-\r ]*| [\t-\r ]+")
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False)
class Element:
    """A block-level element. `tags` and `hints` include those of its ancestors.

    It contains the blocks with indices in `[first, end)`. `furniture` is the nearest ancestor marked
    as boilerplate, including the element itself. `classes` is its own class attribute.
    """

    tag: str
    parent: "Element | None" = field(repr=False)
    tags: frozenset[str]
    hints: tuple[str, ...]
    hidden: bool
    first: int = 0
    end: int = sys.maxsize
    classes: str | None = None
    furniture: "Element | None" = field(default=None, repr=False)

    def is_fenced_off_from(self, other: "Element") -> bool:
        """Return whether this element is inside a boilerplate element that does not also contain `other`."""
        boilerplate = self.furniture
        return boilerplate is not None and not (
            boilerplate.first <= other.first and other.end <= boilerplate.end
        )

    def is_twin_of(self, other: "Element") -> bool:
        """Return whether `other` is a sibling with the same tag and class, as in an article split into parts."""
        same_signature = (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )
        return same_signature and bool(self.classes) and self is not other

    def place_of(self, block_index: int) -> str:
        """Return the position of a block relative to this element: before, inside or after."""
        return (
            "before"
            if block_index < self.first
            else "inside" if block_index < self.end else "after"
        )


class Block(NamedTuple):
    """A run of text with no block-level tags, and its link density (the fraction of text inside links)."""

    text: str
    element: Element
    link_share: float

    @property
    def prose(self) -> float:
        """The number of characters outside links, heavily down-weighted in boilerplate."""
        return (
            len(self.text)
            * (1 - self.link_share)
            / (20 if FURNITURE in self.element.hints[-2:] else 1)
        )

    @property
    def container(self) -> Element:
        """The element that groups this block with its neighbours, such as the parent of its paragraph or list."""
        element = self.element.parent or self.element
        return (
            element.parent
            if element.tag in ("blockquote", "dl", "figure", "ol", "ul")
            else element
        )


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do. HTMLParser would raise on an unknown one.
    parser.feed((html or "").replace("<![", "<!_["))
    return parser.finish()


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active features for each block."""
    if not blocks:
        return []
    prose_scores = Counter()
    comment_flags = _flag_comment_section_blocks(blocks)
    for block, is_comment in zip(blocks, comment_flags):
        prose_scores[block.container] += 0 if is_comment else block.prose
    ((main_container, max_score),) = prose_scores.most_common(1)
    title_container = _find_title_container(blocks)
    page_has_content = any(block.element.hints[-2:] == (CONTENT,) for block in blocks)
    features = []
    for index, block in enumerate(blocks):
        element, hints = block.element, ">".join(block.element.hints)
        local = [
            f"tag={element.tag}",
            f"words={min(block.text.count(' ').bit_length(), 7)}",
            f"links={round(block.link_share * 3)}",
            f"sentence={block.text[-1] in '.!?'}",
            f"copyright={'©' in block.text}",
            f"weight={int(4 * prose_scores[block.container] / (max_score or 1))}",
            f"heaviest={main_container.place_of(index)}",
            f"titled={title_container and title_container.place_of(index)}",
        ]
        contextual = [
            f"hints={hints}",
            f"hints={hints}&{page_has_content}",
            f"nearest={element.hints[-1:]}",
        ]
        if comment_flags[index]:
            local = [f"commented&{name}" for name in ("bias", *local)]
        elif element.is_fenced_off_from(title_container or main_container):
            local = [
                f"fenced&{name}" for name in (f"by={element.furniture.tag}", *local)
            ]
        elif block.container.is_twin_of(title_container or main_container):
            local = [f"twin&{name}" for name in local]
        crossed = [f"{hints}&{name}" for name in local]
        features.append(
            [
                "bias",
                *contextual,
                *local,
                *crossed,
                *(f"under={tag}" for tag in sorted(element.tags)),
            ]
        )
    return features


def _flag_comment_section_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the blocks from a heading such as "12 comments" to the end of that heading's container."""
    section_ends = (
        block.container.end if _is_comments_heading(block) else 0 for block in blocks
    )
    return [index < end for index, end in enumerate(accumulate(section_ends, max))]


def _is_comments_heading(block: Block) -> bool:
    is_heading = (
        block.element.tag in ("h2", "h3", "h4", "h5", "h6")
        and len(block.text) <= _MAX_HEADING_CHARS
    )
    return is_heading and _COMMENTS_HEADING.fullmatch(block.text) is not None


def _extract_name_tokens(tag: str, attributes: Attributes) -> set[str]:
    """Tokenize an element's tag and its class, id, role and itemprop attributes."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    return {*tag.split("-"), *(_STEM.match(word.lower())[0] for word in words)}


def _infer_role_hint(tokens: set[str]) -> tuple[str, ...]:
    return next(((hint,) for hint, keywords in _HINTS.items() if keywords & tokens), ())


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level or a custom element whose name implies a role, such as site-footer."""
    return (
        tag in _BLOCK_TAGS
        or "-" in tag
        and bool(_infer_role_hint(_extract_name_tokens(tag, {})))
    )


def _is_hidden(attributes: Attributes) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


def _is_invisible(tag: str, attributes: Attributes) -> bool:
    if tag in _INLINE_WRAPPERS and attributes.keys() - {"href"}:
        return _is_hidden(attributes) or bool(
            _ADVERTS & _extract_name_tokens(tag, attributes)
        )
    return tag in _INVISIBLE_TAGS


def _find_title_container(blocks: list[Block]) -> Element | None:
    """Find the title's nearest ancestor with enough prose. The title is the h1 followed by the most prose."""
    prefix_sums = [0, *accumulate(block.prose for block in blocks)]

    def sum_prose(start: int, end: int) -> float:
        return prefix_sums[min(end, len(blocks))] - prefix_sums[start]

    # An h1 in a header outside any content element is the site name.
    title_ids = [
        i
        for i, (_, element, _) in enumerate(blocks)
        if element.tag == "h1" and element.hints != (HEADER,)
    ]
    if not title_ids:
        return None
    title_id = max(title_ids, key=lambda i: sum_prose(i + 1, i + 4))
    element, min_prose = blocks[title_id].element.parent, min(
        _MIN_PROSE_CHARS, prefix_sums[-1] / 4
    )
    while (
        element.parent
        and sum_prose(element.first, element.end) - blocks[title_id].prose < min_prose
    ):
        element = element.parent
    return element


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._blocks: list[Block] = []
        self._element = Element("body", None, frozenset(), (), False)
        self._open: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._open_unseen: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

    def finish(self) -> list[Block]:
        """Flush and return the blocks. For a truncated page, keep trailing text but drop an incomplete tag."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            self.handle_data(unescape(self.rawdata))
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self._unseen or _is_invisible(tag, attributes):
            self._unseen.append(tag)
            self._open_unseen[tag] += 1
        elif _is_block(tag):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._element.tag, ()):
                self._leave()
            self._enter(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in ("br", "hr"):
            self._pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._open_unseen[tag]:
            while self._leave_unseen() != tag:
                pass
            return
        while (
            self._unseen and self._open[tag] and self._unseen[0] in _CLOSED_WITH_BLOCK
        ):
            self._leave_unseen()
        if tag == "a":
            self._in_link = False
        elif _is_block(tag) and not self._unseen:
            self._end_block()
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._element.hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def _enter(self, tag: str, attributes: Attributes) -> None:
        parent = self._element
        hint = _infer_role_hint(_extract_name_tokens(tag, attributes))
        hints = (
            parent.hints if hint == parent.hints[-1:] else (parent.hints + hint)[-3:]
        )
        hidden = parent.hidden or _is_hidden(attributes)
        first = len(self._blocks)
        self._element = Element(
            tag,
            parent,
            parent.tags | {tag},
            hints,
            hidden,
            first,
            classes=attributes.get("class"),
        )
        self._element.furniture = (
            self._element if hint == (FURNITURE,) else parent.furniture
        )
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open[closed_element.tag] -= 1
        closed_element.end = len(self._blocks)
        return closed_element.tag

    def _leave_unseen(self) -> str:
        self._open_unseen[self._unseen[-1]] -= 1
        return self._unseen.pop()

    def _end_block(self) -> None:
        if text := _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip(" "):
            self._blocks.append(
                Block(text, self._element, min(self._linked / len(text), 1))
            )
        self._pieces, self._linked = [], 0
