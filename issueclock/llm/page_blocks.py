"""Lenient HTML parser that splits a page into text blocks linked to their DOM elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Element categories from the HTML standard.
RAW_TEXT_TAGS = set(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "template svg canvas object video audio select datalist button".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark"
    " math nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u"
    " var wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = set("nav menu aside footer form dialog".split())
BOILERPLATE_WORDS = set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar"
    " masthead footer foot contentinfo copyright legal sidebar side aside rail complementary widget"
    " related recommended trending popular share sharing social cookie cookies consent gdpr notice"
    " alert banner popup modal dialog ad ads advert adverts advertisement advertising sponsor"
    " sponsored promo newsletter subscribe signup login search comment comments reply replies"
    " respond discussion disqus".split()
)


@dataclass(eq=False)
class Element:
    """A DOM element. ``box`` is its nearest block-level ancestor, or itself if block-level.

    ``header`` flags a header outside any article. It is treated as a site header unless its
    position shows that it belongs to the main content.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None
    depth: int = 0
    classes: str = ""
    marked: bool = False
    header: bool = False
    hidden: bool = False
    linked: bool = False


@dataclass
class Block:
    """A text block. ``parts`` lists each contributing element with its character count."""

    text: str
    box: Element
    parts: list[tuple[Element, int]]


class Page:
    """A parsed page: its title, elements (parents first) and visible blocks in document order."""

    def __init__(self, html: str):
        self._open = Element("")
        self._open.box = self._open
        self._open_tags: Counter[str] = Counter()
        self._pending: list[tuple[Element, str]] = []
        self._after_break = False
        self.title = ""
        self.elements = [self._open]
        self.blocks: list[Block] = []

        pos = 0
        while match := MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : match.start()])
            closing = match[1]
            tag = (match[2] or "").lower()
            attributes = match[3]
            pos = match.end()
            if tag in ("", "html", "head", "body"):
                continue
            if closing:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}\b|\Z", re.IGNORECASE).search(
                    html, pos
                )
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_entities(html[pos : end_match.start()]).split()
                    )
                pos = end_match.start()
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._open.hidden:
            self._pending.append((self._open, _decode_entities(raw_text)))
            self._after_break &= raw_text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif (
            tag not in INLINE_TAGS
            and not self._open_tags["svg"]
            and not self._open_tags["math"]
        ):
            self._end_block()
            while (
                self._open.box.tag == "p"
                or self._open.box.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.box.tag)
        if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._open = _create_child_element(self._open, tag, attributes)
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        in_foreign_content = self._open_tags["svg"] or self._open_tags["math"]
        if tag not in INLINE_TAGS and not in_foreign_content:
            self._end_block()
        # A misnested formatting end tag must not close block elements opened inside it.
        can_close = (
            tag not in INLINE_TAGS
            or tag in IGNORED_TAGS
            or tag == "a"
            or self._open.tag in INLINE_TAGS
        )
        if self._open_tags[tag] and (can_close or in_foreign_content):
            self._close(tag)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1

    def _line_break(self) -> None:
        if self._after_break:
            self._end_block()
        self._text(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(part for _, part in self._pending).split()):
            parts = [
                (element, size)
                for element, part in self._pending
                if (size := len(part.strip()))
            ]
            self.blocks.append(Block(text, parts[0][0].box, parts))
        self._pending = []


def _create_child_element(parent: Element, tag: str, raw_attributes: str) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
    # Per the HTML standard, a nested article represents a comment or related content.
    is_nested_article = (
        tag == "article" and parent.article is not None and parent.article.tag == tag
    )
    child = Element(
        tag,
        parent,
        depth=parent.depth + 1,
        classes=attributes.get("class", ""),
        marked=is_nested_article
        or tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS),
        header=(tag == "header" or "header" in words) and parent.article is None,
        hidden=parent.hidden
        or tag in IGNORED_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))),
        linked=parent.linked or tag == "a" and "href" in attributes,
    )
    is_article = tag in ("article", "main") or attributes.get("role") in (
        "article",
        "main",
    )
    child.article = child if is_article else parent.article
    child.box = parent.box if tag in INLINE_TAGS else child
    return child


def _decode_entities(raw_text: str) -> str:
    if "&" not in raw_text:
        return raw_text
    # Very long numeric references can exceed Python's integer parsing limit. Treat them as invalid.
    return unescape(re.sub(r"&#\d{20,};?", "�", raw_text))
