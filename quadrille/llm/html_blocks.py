"""Parse HTML into a flat list of text blocks, each with features describing its position in the page."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import Self

# Metrics computed for each block; see parse_text_blocks for definitions.
BLOCK_METRICS = (
    *(
        "words",
        "link_density",
        "heading_rank",
        "is_paragraph",
        "is_item",
        "has_notice",
        "opens",
        "closes",
    ),
    *("sibling_link_density", "sibling_share", "is_typical"),
    *("article", "title", "title_depth", "closed_after_title", "mark", "in_header"),
)
# Tags grouped by their role in text extraction. All other tags are treated as inline.
_RAW_TEXT_TAGS = ("script", "style", "title", "noscript", "iframe", "textarea")
_IGNORED_TAGS = {*_RAW_TEXT_TAGS, "template", "svg", "object", "select", "button"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = {"p", "pre", "blockquote", "figcaption", "caption"}
_ITEM_TAGS = {"li", "dd", "dt", "td", "th"}
_BOILERPLATE_TAGS = {"nav", "aside", "header", "footer", "form", "dialog", "menu"}
_LIST_TAGS = {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "figure"}
_CONTAINER_TAGS = {
    "div",
    "section",
    "article",
    "main",
    "center",
    "address",
    "details",
    "summary",
    "fieldset",
    "hgroup",
}
_BLOCK_LEVEL_TAGS = (
    _HEADING_TAGS
    | _PARAGRAPH_TAGS
    | _ITEM_TAGS
    | _BOILERPLATE_TAGS
    | _LIST_TAGS
    | _CONTAINER_TAGS
)
_NON_CONTAINER_TAGS = _LIST_TAGS | {"li", "blockquote", "p"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_LEVEL_TAGS}
# Words in a class, id or role that indicate boilerplate, and generic layout words that carry no signal.
_BOILERPLATE_WORD = re.compile(
    r"ads?|advert\w*|adsbygoogle|alert|banner|breadcrumbs?|byline|comments?|complementary|consent|contentinfo|"
    r"cookies?|copyright|dialog|discussion|disqus|foot(er)?|gdpr|header|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|pager|pagination|popup|promo|recommended|related|repl(y|ies)|respond|share|side(bar)?|"
    r"signup|social|sponsor(ed)?|subscribe|teaser|toolbar|topbar|widget"
)
_LAYOUT_WORD = re.compile(
    r"(area|article|bar|block|body|bottom|box|button|container|entry|form|icon|inner|item|left|link|list|main|page|"
    r"panel|post|reader|right|section|site|slot|stories|text|thread|top|unit|user|wrap|wrapper)s?"
)
# Phrases that are typical of notices, adverts and footers.
_NOTICE_PHRASES = ("©", "cookies", "rights reserved", "privacy policy", "terms of")
_NOTICE_PHRASES += ("newsletter", "subscribe", "advertisement", "sponsored")
# Maximum number of words in a byline or tagline that accompanies a title.
_HEADER_WORDS = 15
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning blocks ``[first, end)``. ``words`` counts their non-link words, excluding ``h1``."""

    tag: str
    parent: Self | None
    mark: float
    first: int
    end: int = 0
    words: float = 0
    has_title: bool = False
    in_article: bool = False
    plain_marks: int = 0
    inherited_mark: float = 0
    header: Self | None = None
    box: Self | None = None
    depth: int = 0


def parse_text_blocks(html: str | None) -> list[tuple]:
    """Return the text and ``BLOCK_METRICS`` of each visible block, in document order.

    Malformed markup is parsed on a best-effort basis. This only extracts features; it does not classify blocks.

    A *container* is a non-list element with multiple blocks, and blocks directly inside the same container are
    *siblings*. ``opens`` and ``closes`` count the containers that start and end just before a block.
    ``sibling_share`` is the siblings' non-link word count relative to the page's largest sibling group.
    ``is_typical`` is true if the block's tag accounts for the most such words in its group, including ties.

    ``article`` is 1 inside an article element, and -1 outside if the page has one. The *titles* are the ``h1``
    blocks, falling back to the first block of the largest sibling group with the fewest boilerplate ancestors.
    ``title`` is 1 from the last title onwards. ``title_depth`` is a block's container depth relative to the most
    recent title, and ``closed_after_title`` is true once a container enclosing that title and more than a byline
    has closed.

    ``mark`` is a boilerplate score from 0 to 1, based on the tags and attributes of enclosing elements. An element
    that contains a title may be the main content, so its score is ignored. If it has a nonzero score and little
    other text, its blocks are flagged ``in_header``.
    """
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    root = parser.elements[0]
    elements = [element for *_, element in parser.blocks]
    _propagate_containers(parser.elements)
    total_words = Counter()
    non_link_words = Counter()
    words_by_tag = defaultdict(Counter)
    for _, word_count, link_density, element in parser.blocks:
        total_words[element.box] += word_count
        non_link_words[element.box] += word_count * (1 - link_density)
        words_by_tag[element.box][element.tag] += (
            0 if element.tag in _HEADING_TAGS else word_count * (1 - link_density)
        )
    has_article = any(element.in_article for element in elements)
    titles = [element for element in elements if element.tag == "h1"]
    titles = titles or [
        min(
            elements,
            key=lambda element: (element.plain_marks, -non_link_words[element.box]),
            default=root,
        )
    ]
    _propagate_boilerplate_scores(parser.elements, titles)
    max_words = max(
        [
            1,
            *(
                word_count * (1 - container.inherited_mark)
                for container, word_count in non_link_words.items()
            ),
        ]
    )

    blocks = []
    open_container = root
    title = root
    words_since_title = 0
    words_at_close = 0
    for index, (text, word_count, link_density, element) in enumerate(parser.blocks):
        container, tag, prev_depth = element.box, element.tag, open_container.depth
        while open_container.end <= index:
            words_at_close = (
                words_since_title if open_container.has_title else words_at_close
            )
            open_container = open_container.parent.box
        depth_changes = (
            container.depth - open_container.depth,
            prev_depth - open_container.depth,
        )
        open_container = container
        if element is not title and (tag == "h1" or element is titles[0]):
            title = element
            words_since_title = 0
            words_at_close = 0
        words_since_title += 0 if tag == "h1" else word_count * (1 - link_density)
        tag_metrics = (
            int(tag[1]) if tag in _HEADING_TAGS else 0,
            tag in _PARAGRAPH_TAGS or element is container,
            tag in _ITEM_TAGS,
        )
        base_metrics = (
            word_count,
            link_density,
            *tag_metrics,
            any(map(text.lower().__contains__, _NOTICE_PHRASES)),
            *depth_changes,
        )
        is_typical = words_by_tag[container][tag] == max(
            words_by_tag[container].values()
        )
        sibling_metrics = (
            1 - non_link_words[container] / total_words[container],
            min(1, non_link_words[container] / max_words),
            is_typical,
        )
        title_metrics = (
            index >= titles[-1].first,
            container.depth - title.depth,
            words_at_close > _HEADER_WORDS,
        )
        boilerplate_metrics = (
            element.inherited_mark,
            element.header.mark > 0 and element.header.words <= _HEADER_WORDS,
        )
        blocks.append(
            (
                text,
                *base_metrics,
                *sibling_metrics,
                element.in_article or -has_article,
                *title_metrics,
                *boilerplate_metrics,
            )
        )
    return blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None, 0, 0)]
        self.blocks: list[tuple[str, int, float, _Element]] = []
        self._box = self.elements[0]
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags = Counter()
        self._unseen = self._linked_chars = 0
        self._parts: list[str] = []
        self._is_after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._is_after_break):
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._is_after_break = True
            return
        if tag == "a":
            self.handle_endtag("a")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._box.tag, ()):
            self.handle_endtag(self._box.tag)
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style", "")) is not None
        )
        is_ignored = tag in _IGNORED_TAGS or (is_hidden and tag != "body")
        # Ids are often slugs of heading text, so partial matches are down-weighted.
        names = f"{attr_map.get('class', '')} {attr_map.get('role', '')}"
        id_score = _boilerplate_ratio(attr_map.get("id", "")) ** 2
        score = tag not in ("html", "body") and max(
            tag in _BOILERPLATE_TAGS, id_score, *map(_boilerplate_ratio, names.split())
        )
        is_block_level = tag in _BLOCK_LEVEL_TAGS or (
            score == 1 and not is_ignored and self._box.tag in _CONTAINER_TAGS
        )
        if is_block_level:
            self._end_block()
            self._box = _Element(tag, self._box, score, len(self.blocks))
            self.elements.append(self._box)
        self._open.append((tag, is_block_level, is_ignored))
        self._open_tags[tag] += 1
        self._unseen += is_ignored

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._is_after_break &= data.isspace()
            if self._open_tags["a"]:
                self._linked_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any tag or comment truncated by the end of the input."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()
        self._box.end = len(self.blocks)

    def _close_innermost(self) -> None:
        tag, is_block_level, is_ignored = self._open.pop()
        self._open_tags[tag] -= 1
        self._unseen -= is_ignored
        if is_block_level:
            self._end_block()
            closed_element, self._box = self._box, self._box.parent
            closed_element.end = len(self.blocks)
            self._box.words += closed_element.words

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            # Estimate the word count from the byte length for languages written without spaces.
            word_count = max(len(words), len(text.encode(errors="replace")) // 12)
            self.blocks.append((text, word_count, link_density, self._box))
            self._box.words += (
                0 if self._box.tag == "h1" else word_count * (1 - link_density)
            )
        self._parts, self._linked_chars = [], 0


@lru_cache(maxsize=1 << 12)
def _boilerplate_ratio(name: str) -> float:
    """Return the fraction of non-layout words that indicate boilerplate: 1 for ``comment-list``, 0.5 for ``market-share``."""
    words = [
        word
        for word in map(str.lower, _NAME_WORD.findall(name))
        if not _LAYOUT_WORD.fullmatch(word)
    ]
    return sum(_BOILERPLATE_WORD.fullmatch(word) is not None for word in words) / max(
        1, len(words)
    )


def _propagate_containers(elements: list[_Element]) -> None:
    elements[0].box = elements[0]
    for element in elements[1:]:
        parent = element.parent
        is_container = (
            element.end - element.first > 1 and element.tag not in _NON_CONTAINER_TAGS
        )
        element.box, element.depth = (
            element if is_container else parent.box
        ), parent.depth + is_container
        element.in_article = parent.in_article or element.tag == "article"
        element.plain_marks = parent.plain_marks + (
            element.mark >= 0.5 and element.tag != "article"
        )


def _propagate_boilerplate_scores(
    elements: list[_Element], titles: list[_Element]
) -> None:
    """Propagate boilerplate scores down the element tree.

    Across an element and its ancestors, ``inherited_mark`` is the highest score among those without a title, and
    ``header`` is the nearest one with both a title and a nonzero score.
    """
    for element in titles:
        while element and not element.has_title:
            element.has_title, element = True, element.parent
    elements[0].header = elements[0]
    for element in elements[1:]:
        element.inherited_mark = max(
            element.parent.inherited_mark, 0 if element.has_title else element.mark
        )
        element.header = (
            element if element.mark and element.has_title else element.parent.header
        )
