"""Parse HTML, including malformed markup, into a tree of layout boxes containing text blocks.

Only structural elements become boxes. Inline markup is flattened into its block, and plain paragraphs, headings and
list items become blocks of the enclosing box. An article of any length therefore produces only a few boxes, which
keeps trees from the same site similar and cheap to align.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements nested deeper than this reuse an existing box. No text is lost.
_MAX_DEPTH = 60

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_PROSE = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li p pre summary tbody tfoot "
    "thead".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_LINE_BREAKS = frozenset(("br", "hr"))
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "audio canvas iframe noscript object script select style svg template textarea title video".split()
}

_ARTICLE_WORDS = frozenset("article entry post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?|<\Z""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    order: int
    text: str
    link_chars: int
    is_title: bool


@dataclass(eq=False, slots=True)
class Box:
    tag: str
    names: frozenset[str] = frozenset()  # tokens from the id, class and role attributes
    is_furniture: bool = (
        False  # boilerplate: hidden, or marked up as a menu, advert, comment, etc.
    )
    depth: int = 0
    children: list["Box"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def descend(self) -> Iterator["Box"]:
        """Yield this box and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.descend()


def parse(markup: str | None) -> Box:
    """Parse a page into its root box, skipping scripts, styles and comments and decoding character references."""
    builder = _TreeBuilder()
    markup = markup or ""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        builder.add_text(markup[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in _LINE_BREAKS:
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif tag not in _NON_RENDERED_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _NON_RENDERED_END_PATTERNS[tag].search(markup, pos).end()
    builder.add_text(markup[pos:])
    builder.end_block()
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root = Box("html")
        self._stack = [
            ("html", self.root)
        ]  # open elements, each paired with the box that receives its text
        self._open = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_chars = self._blocks = 0

    def add_text(self, text: str) -> None:
        if text:
            self._pieces.append(_decode_char_references(text))
            if self._in_link:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(
                self._blocks,
                text,
                min(self._link_chars, len(text)),
                self._open["h1"] > 0,
            )
            self._stack[-1][1].blocks.append(block)
            self._blocks += 1
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            return
        if tag != "button":
            while self._stack[-1][0] in ("p", "h1", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._stack[-1][0])
        self.end_block()
        names, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        in_article = (
            self._open["article"]
            or self._open["main"]
            or not names.isdisjoint(_ARTICLE_WORDS)
        )
        is_page_header = (tag == "header" or "header" in names) and not in_article
        is_boilerplate = (
            is_hidden
            or is_page_header
            or tag in _BOILERPLATE_TAGS
            or not names.isdisjoint(_BOILERPLATE_WORDS)
        )
        box = self._stack[-1][1]
        if is_boilerplate or tag not in _PROSE:
            box = _append_child(box, Box(tag, names, is_boilerplate, box.depth + 1))
        self._stack.append((tag, box))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, _ = self._stack.pop()
                self._open[closed_tag] -= 1
        elif tag == "p":
            self.end_block()


def _decode_char_references(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects very long integer strings, and an eight-digit value is already outside the Unicode range.
    """
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the tokens in an element's id, class and role attributes, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = _STATE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("id", "class", "role"))
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return frozenset(re.findall("[a-z]+", identifiers)), is_hidden


def _append_child(parent: Box, box: Box) -> Box:
    """Append ``box`` to ``parent`` and return it. Beyond the depth limit, reuse an existing box where possible."""
    if box.depth > _MAX_DEPTH:
        if parent.is_furniture or not box.is_furniture:
            return parent
        if parent.children and parent.children[-1].is_furniture:
            return parent.children[-1]
    parent.children.append(box)
    return box
