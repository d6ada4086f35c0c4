"""Tokenize HTML into tags and text nodes in linear time, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import product
from typing import NamedTuple

# HTML element categories.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
PROSE = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre table tbody td tfoot "
    "th thead tr ul".split()
)
_LAYOUT = frozenset(
    "address article body center details div head header html main section summary".split()
)
_BOILERPLATE = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
CONTROLS = frozenset("button label select svg".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_KNOWN = INLINE | PROSE | _LAYOUT | _BOILERPLATE
_BLOCKS = _KNOWN - INLINE - {"br"}
# Elements that are not closed by a trailing slash in their start tag.
_NON_SELF_CLOSING = _KNOWN - {"svg"}
# Elements whose end tag may be omitted before a sibling with the same tag name.
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())

# Keywords in a class, id or role that indicate boilerplate (menus, notices, ads, comments) or article content.
_BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr login masthead menu "
    "menubar modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_ARTICLE_HINTS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <(?:[!?]|/[^a-z])[^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Only these attributes affect classification, so attribute parsing is skipped for tags without them.
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style")
# Skip names such as has-sidebar, which describe the page layout rather than the element.
_HINT_WORD = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]\S*|([a-z]+)")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _UNRENDERED
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?:0++(?=[0-9])|([0-9]{8})[0-9]++)")

# Token zones: candidate content (OPEN), boilerplate (FURNITURE), and boilerplate within an article (INSET).
OPEN = "open"
FURNITURE = "furniture"
INSET = "inset"
WORDS, LINK_WORDS = "#words", "#link"


class Token(NamedTuple):
    """A tag such as ``p`` or ``/p``, or a ``text`` node. ``marked`` names the enclosing article or main element."""

    name: str
    zone: str
    text: str
    marked: str


# Tag tokens carry no text, so identical tags can share one precomputed instance.
_TAGS = {
    (slash, name, zone, container): Token(slash + name, zone, "", container)
    for slash, name in product(("", "/"), (*_KNOWN, "other"))
    for zone, container in product((OPEN, FURNITURE, INSET), ("", "article", "main"))
}


@dataclass(slots=True)
class _Element:
    name: str
    zone: str
    in_article: bool
    marked: str
    has_paragraphs: bool = False


class _OpenElementStack:
    """The stack of open elements. An end tag also closes any unclosed descendants of its element."""

    def __init__(self) -> None:
        self.stack = [_Element("", OPEN, False, "")]
        self.counts = defaultdict(int)

    def open(self, name: str, attributes: str) -> _Element:
        if name in _BLOCKS:
            self._end_implied(name)
        parent = self.stack[-1]
        element = _classify(name, attributes, parent)
        if name == "p" and parent.name not in ("", "html", "body"):
            parent.has_paragraphs = True
        if name not in _VOID and (
            name in _NON_SELF_CLOSING or not attributes.endswith("/")
        ):
            self.stack.append(element)
            self.counts[name] += 1
        return element

    def close(self, name: str) -> _Element:
        element = self.stack[-1]
        while self.counts[name]:
            element = self.stack.pop()
            self.counts[element.name] -= 1
            if element.name == name:
                break
        return element

    def _end_implied(self, block_tag: str) -> None:
        if self.counts["p"] and block_tag not in CONTROLS:
            self.close("p")
        if block_tag in _OPTIONAL_END_TAGS and self.stack[-1].name == block_tag:
            self.close(block_tag)


def _read_attributes(attributes: str) -> tuple[Sequence[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    attributes = attributes.lower()
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return (), False
    values = dict(_ATTRIBUTE.findall(attributes))
    hints = _HINT_WORD.findall(
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    return hints, "hidden" in values or (
        "style" in values and bool(_HIDING_STYLE.search(values["style"]))
    )


def _classify(name: str, attributes: str, parent: _Element) -> _Element:
    # Within boilerplate, attributes matter only on the main element.
    should_parse = (
        attributes
        and (parent.zone == OPEN or name == "main")
        and name not in ("html", "body")
    )
    hints, is_hidden = _read_attributes(attributes) if should_parse else ((), False)
    # Some sites wrap the whole page in a form or a misnamed element, so a visible main element resets the zone.
    if name == "main" and not is_hidden:
        return _Element(name, OPEN, True, name)
    if parent.zone != OPEN:
        return _Element(
            name, parent.zone, parent.in_article, parent.marked, parent.has_paragraphs
        )
    in_article = parent.in_article
    is_boilerplate = is_hidden or name in _BOILERPLATE
    if hints:
        in_article = in_article or not _ARTICLE_HINTS.isdisjoint(hints)
        is_boilerplate = is_boilerplate or not _BOILERPLATE_HINTS.isdisjoint(hints)
    is_page_header = not in_article and (name == "header" or "header" in hints)
    if is_boilerplate or is_page_header:
        zone = INSET if parent.in_article or parent.has_paragraphs else FURNITURE
        return _Element(
            name, zone, parent.in_article, parent.marked, parent.has_paragraphs
        )
    return _Element(
        name,
        OPEN,
        in_article or name == "article",
        name if name == "article" else parent.marked,
    )


def tokenize(html: str) -> list[Token]:
    """Split a page into tags and decoded text nodes, skipping comments, scripts, styles and the title."""
    tokens = []
    elements = _OpenElementStack()
    position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    while position < len(html):
        markup = _MARKUP.search(html, position)
        start, end = markup.span() if markup else (len(html), len(html))
        if start > position:
            text = html[position:start]
            parent = elements.stack[-1]
            text = (
                unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            tokens.append(
                Token(
                    LINK_WORDS if elements.counts["a"] else WORDS,
                    parent.zone,
                    text,
                    parent.marked,
                )
            )
        if not markup:
            break
        position, (slash, name, attributes) = end, markup.groups("")
        name = name.lower()
        if name in _UNRENDERED and not slash:
            position = _RAW_TEXT_END[name].search(html, position).end()
        elif name:
            element = elements.close(name) if slash else elements.open(name, attributes)
            tokens.append(
                _TAGS[
                    slash,
                    name if name in _KNOWN else "other",
                    element.zone,
                    element.marked,
                ]
            )
    return tokens
