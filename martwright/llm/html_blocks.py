"""A single-pass parser that flattens HTML into text blocks and tolerates malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that do not end a text block.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
# Void elements, and elements implicitly closed by the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)

# Tag names, roles and class name keywords that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert alertdialog aside banner
    breadcrumb breadcrumbs button comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr legal login
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search select share sharing side sidebar signup social
    sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
# Keywords that indicate boilerplate but are also used to wrap an article or its headline.
_WRAPPER_KEYWORDS = frozenset("form head header".split())
# Keywords that indicate article content.
_ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Class name prefixes that describe a state or a topic, as in "has-sidebar".
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())

_PLAIN, _IN_ARTICLE, _IN_WRAPPING, _IN_FURNITURE = range(4)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s/>])
             (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Block:
    """A text block, with the fractions of its characters in links, articles and boilerplate."""

    text: str
    element: str
    container: int
    link_density: float
    article_share: float
    furniture_share: float


class _OpenElement(NamedTuple):
    """An open element and the context that applies to the text inside it."""

    name: str = ""
    element: str = ""
    container: int = 0
    inner_container: int = 0
    zone: int = _PLAIN
    below_article: bool = False
    is_link: bool = False


def parse_text_blocks(html: str) -> list[Block]:
    """Parse HTML into text blocks in document order, decoding entities and collapsing whitespace.

    Scripts, styles and comments are skipped. One `<br>` becomes a space; two in a row end a block.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_OpenElement()]
        self._depths: Counter[str] = Counter()
        self._runs: list[tuple[str, _OpenElement]] = []
        self._containers = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._runs.append((text, self._stack[-1]))
        self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self.add_text(" ")
            self._after_break = True
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            self._pop_through("p")
            if tag in _OPTIONAL_END_TAGS and self._stack[-1].element == tag:
                self._pop_through(tag)
        if tag not in _VOID_TAGS:
            self._stack.append(self._opened(tag, attributes))
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        self._pop_through(tag)

    def end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        text = " ".join("".join([run for run, _ in runs]).split())
        if not text:
            return
        total_chars, link_chars, zone_chars = 0, 0, [0, 0, 0, 0]
        for run, parent in runs:
            length = len(run.strip())
            total_chars += length
            link_chars += length * parent.is_link
            zone_chars[parent.zone] += length
        counts = (
            link_chars,
            zone_chars[_IN_ARTICLE],
            zone_chars[_IN_WRAPPING] + zone_chars[_IN_FURNITURE],
        )
        fractions = (count / total_chars for count in counts)
        self.blocks.append(Block(text, parent.element, parent.container, *fractions))

    def _pop_through(self, tag: str) -> None:
        closed_tag = None if self._depths.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._stack.pop().name
            self._depths[closed_tag] -= 1

    def _opened(self, tag: str, attributes: str) -> _OpenElement:
        _, element, container, inner_container, zone, below_article, is_link = (
            self._stack[-1]
        )
        if tag not in _INLINE_TAGS:
            element, container = tag, inner_container
        if tag in _CONTAINER_TAGS:
            inner_container = self._containers = self._containers + 1
        if zone != _IN_FURNITURE and tag not in ("html", "body"):
            is_headline = below_article and tag == "h1"
            zone = _classify_zone(tag, attributes) or (
                _IN_ARTICLE if is_headline else zone
            )
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        below_article = below_article or zone == _IN_ARTICLE
        return _OpenElement(
            tag, element, container, inner_container, zone, below_article, is_link
        )


def _classify_zone(tag: str, attributes: str) -> int:
    keywords = {tag}
    for attribute, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        attribute = attribute.lower()
        value = "".join(values)
        if attribute == "hidden" or (
            attribute == "style" and _HIDDEN_STYLE.search(value)
        ):
            return _IN_FURNITURE
        if attribute in ("class", "id", "role", "itemprop"):
            for token in value.split():
                parts = [word.lower() for word in _NAME_WORD.findall(token)]
                keywords.update(
                    parts if _MODIFIER_KEYWORDS.isdisjoint(parts[:-1]) else ()
                )
    if not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
        return _IN_FURNITURE
    if not _WRAPPER_KEYWORDS.isdisjoint(keywords) and tag not in HEADING_TAGS:
        return _IN_WRAPPING
    return _PLAIN if _ARTICLE_KEYWORDS.isdisjoint(keywords) else _IN_ARTICLE
