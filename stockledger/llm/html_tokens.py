"""Tokenize possibly malformed HTML into a flat sequence of tags and text nodes.

No content classification happens here. Only content that is not rendered as page text is dropped:
the head, hidden elements, scripts, styles, iframes, textareas and HTML comments.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag names, grouped by parsing behaviour.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE, MAIN = "article", "main"
_FIELDS = frozenset(("button", "input", "select"))
_HEAD_CONTENT = frozenset("base link meta noscript template".split())
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" describe an element's contents or topic, not its purpose.
_DESCRIPTIVE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# These references are outside the Unicode range and can exceed Python's int parsing limit.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[a-z]+")


class Name(NamedTuple):
    """A single class, id or role value, split into words.

    ``is_free`` marks free-form names: those on an article, which may describe its state
    ("comments-open"), and heading or article section ids, which may be topics ("related-work").
    """

    words: tuple[str, ...]
    is_free: bool


@dataclass(slots=True)
class Element:
    """An HTML element, with its ``parent`` index and nearest ``block`` tag (possibly its own).

    ``role`` is set on article and main elements; ``in_role`` also covers their descendants.
    """

    tag: str = ""
    parent: int = 0
    block: str = ""
    names: tuple[Name, ...] = ()
    role: str = ""
    in_role: bool = False
    linked: bool = False
    is_field: bool = False
    is_skipped: bool = False


class Token(NamedTuple):
    """Either a ``tag`` or a direct ``text`` child of the element at index ``element``."""

    tag: str
    text: str
    element: int


class Page(NamedTuple):
    """A page's tokens and elements in document order. Element 0 is the document root."""

    tokens: list[Token]
    elements: list[Element]

    def blocks(self) -> Iterator[tuple[str, list[int]]]:
        """Yield the text of each non-blank block and the indices of its non-blank text tokens."""
        fragments, text_indices = [], []
        for index, (tag, text, _) in enumerate([*self.tokens, Token("html", "", 0)]):
            if not tag:
                fragments.append(text)
                if text.strip():
                    text_indices.append(index)
            elif fragments and tag not in INLINE:
                if text_indices:
                    yield " ".join("".join(fragments).split()), text_indices
                fragments, text_indices = [], []


def tokenize(page_html: str) -> Page:
    """Tokenize an HTML page in linear time."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(page_html):
        if match.start() > offset:
            parser.text(page_html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    if offset < len(page_html):
        parser.text(page_html[offset:])
    return parser.page


class _PageParser:
    """Tracks the stack of open elements and implicitly closes those missing an end tag."""

    def __init__(self):
        self.page = Page([], [Element()])
        self._stack = [0]
        self._inside = self.page.elements[0]
        self._open = Counter()

    def text(self, raw_text: str) -> None:
        if self._inside.tag == "head" and not raw_text.isspace():
            self.end("head")
        if not self._inside.is_skipped:
            decoded = html.unescape(_HUGE_REFERENCE.sub("\ufffd", raw_text))
            self.page.tokens.append(Token("", decoded, self._stack[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if self._inside.tag == "head" and tag not in _HEAD_CONTENT:
            self.end("head")
        if tag not in INLINE and self._inside.block == "p":
            self.end("p")
        if self._inside.block in _SIBLINGS.get(tag, ()):
            self.end(self._inside.block)
        index = len(self.page.elements)
        element = _build_element(tag, attributes, self._inside, self._stack[-1])
        self.page.elements.append(element)
        if not self._inside.is_skipped:
            self.page.tokens.append(Token(tag, "", index))
        if tag not in VOID and not (attributes.endswith("/") and tag not in INLINE):
            self._stack.append(index)
            self._inside = element
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag in ("p", "br") and not self._inside.is_skipped:
                self.page.tokens.append(Token(tag, "", self._stack[-1]))
            return
        while True:
            closed, index = self._inside, self._stack.pop()
            self._inside = self.page.elements[self._stack[-1]]
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break
        if not closed.is_skipped:
            self.page.tokens.append(Token(tag, "", index))


def _build_element(
    tag: str, attributes: str, parent: Element, parent_index: int
) -> Element:
    block = parent.block if tag in INLINE else tag
    if parent.is_skipped:
        return Element(tag, parent_index, block, is_skipped=True)
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    role = next(
        (name for name in (tag, attrs.get("role")) if name in (ARTICLE, MAIN)), ""
    )
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    return Element(
        tag,
        parent_index,
        block,
        names=tuple(_parse_names(tag, attrs, role, parent)) if attrs else (),
        role=role,
        in_role=bool(role) or parent.in_role,
        linked=tag == "a" or (parent.linked and tag in INLINE),
        is_field=tag in _FIELDS and attrs.get("type") != "hidden",
        is_skipped=bool(tag == "head" or is_hidden),
    )


def _parse_names(
    tag: str, attrs: dict[str, str], role: str, parent: Element
) -> Iterator[Name]:
    """Yield class, id and role names. Page-level elements identify no region and are skipped."""
    if tag in ("html", "body", MAIN):
        return
    is_anchor = tag in HEADINGS or (tag == "section" and parent.in_role)
    for key in ("class", "id", "role"):
        for name in _DESCRIPTIVE.sub("", attrs.get(key, "")).split():
            if words := tuple(_NAME_WORD.findall(name)):
                yield Name(words, is_free=bool(role) or (is_anchor and key == "id"))
