"""Parse an HTML page into a flat list of text blocks and their classification features.

The parser tolerates any malformed markup: unclosed elements end with their parent, and unmatched end tags are ignored.
It makes a single pass over the page, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# "in_article" and "beside_title" are 1 or -1, or 0 if the page has no article markup or no title, respectively.
FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_furniture",
    "in_article",
    "heading_rank",
    "is_prose",
    "container_weight",
    "beside_title",
    "before_title",
    "has_copyright",
)

# Standard HTML tag names, grouped by how the parser treats them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY_SIBLING_TAGS = frozenset("dd dt li td th tr".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_RANKS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}

# Keywords in class names, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disclaimer foot footer header legal login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing "
    "side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_KEYWORD_SCORES = {
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
_MAX_MASTHEAD_LENGTH = 40

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_STATE_CLASS_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element.

    ``block`` is the nearest enclosing block-level element, or the element itself. ``grade`` scores how strongly its
    markup indicates an article. ``words_inside`` counts the non-link words in its subtree, and ``weight`` counts those
    in the blocks for which it is the container.
    """

    tag: str
    parent: _Element | None
    depth: int = 0
    block: _Element | None = None
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    grade: int = 0
    weight: float = 0
    has_title: bool = False
    holds_h1: bool = False
    words_inside: float = 0
    wraps_article: bool = False


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def extract_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the visible blocks in order, with entities decoded and whitespace collapsed, and their ``FEATURES``."""
    parser = _PageParser(html)
    blocks, elements = parser.blocks, parser.elements
    _propagate_roles(blocks, elements)

    # A block's container is the block-level element enclosing its own. Weight and title flag propagate to descendants.
    max_grade, title_indices = 0, []
    for index, block in enumerate(blocks):
        if not block.element.furniture:
            container = (block.element.parent or block.element).block
            container.weight += block.words * (1 - block.link_density)
            max_grade = max(max_grade, block.element.grade)
            if block.element.tag == "h1" and block.link_density < 1:
                container.has_title = True
                title_indices.append(index)
    max_weight = max(element.weight for element in elements) or 1
    for element in elements[1:]:
        element.weight = max(element.weight, element.parent.weight)
        element.has_title |= element.parent.has_title

    sentinel = _Block("", 0, 0.0, elements[0])
    features = [
        (
            block.words,
            block.link_density,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
            block.element.furniture,
            0 if not max_grade else 1 if block.element.grade >= max_grade else -1,
            _HEADING_RANKS.get(block.element.tag, 0),
            block.element.tag in _PROSE_TAGS,
            block.element.weight / max_weight,
            0 if not title_indices else 1 if block.element.has_title else -1,
            bool(title_indices) and index < title_indices[0],
            "©" in block.text,
        )
        for index, (prev_block, block, next_block) in enumerate(
            zip([sentinel, *blocks], blocks, [*blocks[1:], sentinel])
        )
    ]
    return [block.text for block in blocks], features


def _propagate_roles(blocks: list[_Block], elements: list[_Element]) -> None:
    """Propagate boilerplate flags and article scores from parents to children.

    An element that wraps the article, or the title and most of the text, is treated as a layout wrapper rather than
    boilerplate, regardless of its tag or attributes.
    """
    for block in blocks:
        block.element.words_inside += block.words * (1 - block.link_density)
    for element in reversed(elements[1:]):
        element.parent.words_inside += element.words_inside
        element.parent.holds_h1 |= element.holds_h1 or element.tag == "h1"
        element.parent.wraps_article |= element.wraps_article
    word_threshold = max(elements[0].words_inside / 2, _MAX_MASTHEAD_LENGTH)
    for element in elements[1:]:
        is_layout = element.wraps_article or (
            element.holds_h1 and element.words_inside > word_threshold
        )
        element.furniture = (
            element.furniture and not is_layout
        ) or element.parent.furniture
        element.grade = max(element.grade, element.parent.grade)


class _PageParser:
    """Parser that splits a page into ``blocks`` and ``elements``, listing parents before their children."""

    def __init__(self, html: str) -> None:
        self._current = _Element("", None)
        self._current.block = self._current
        self._open: defaultdict[str, list[_Element]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False
        self.elements, self.blocks = [self._current], []
        position = 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._current.unseen:
            return
        if "&" in text:
            # Truncate numeric references to avoid Python's int parsing limit; eight digits already exceed Unicode's range.
            text = unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._current.link:
            self._link_chars += len("".join(text.split()))

    def _end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                _Block(text, len(words), link_density, self._current.block)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS:
            enclosing_tag = self._current.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _CLOSED_BY_SIBLING_TAGS
            ):
                self._end(enclosing_tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _IGNORED_TAGS):
            return
        parent = self._current
        element = _Element(
            tag,
            parent,
            parent.depth + 1,
            parent.block,
            parent.unseen or tag in _IGNORED_TAGS,
            parent.link,
        )
        element.furniture, element.grade = (
            tag in _BOILERPLATE_TAGS,
            _ARTICLE_KEYWORD_SCORES.get(tag, 0),
        )
        if tag in _BLOCK_TAGS:
            element.block = element
        if attributes and tag not in ("html", "body"):
            _apply_attributes(element, attributes)
        if tag == "main":
            element.wraps_article = True
        elif tag == "h1":
            self._mark_wrappers()
        self._current = element
        self._open[tag].append(element)
        self.elements.append(element)

    def _mark_wrappers(self) -> None:
        """Mark the title's enclosing form, and the parent of its enclosing article, as layout rather than boilerplate."""
        if self._open["article"]:
            self._open["article"][-1].parent.wraps_article = True
        if self._open["form"]:
            self._open["form"][-1].wraps_article = True

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not self._open[tag] or (
            tag not in _BLOCK_TAGS and self._ends_outside_block(self._open[tag][-1])
        ):
            return
        element_to_close = self._open[tag][-1]
        while self._current is not element_to_close.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _ends_outside_block(self, inline_element: _Element) -> bool:
        return (
            inline_element.depth < self._current.block.depth
            and not inline_element.unseen
        )


def _apply_attributes(element: _Element, attributes: str) -> None:
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "href":
            element.link |= element.tag == "a"
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_RE.search(value)):
            element.unseen = True
        elif name in ("class", "id", "role", "itemprop"):
            words = [
                part.lower()
                for part in _NAME_PART_RE.findall(_STATE_CLASS_RE.sub("", value))
            ]
            element.furniture |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            element.grade = max(
                [
                    element.grade,
                    *(_ARTICLE_KEYWORD_SCORES.get(word, 0) for word in words),
                ]
            )
