"""Parse a web page into a tree of block elements and a list of text blocks.

Elements that the markup identifies as boilerplate (scripts, menus, forms, ads, comments and so on) produce
no text blocks. They remain in the tree because they help align it with the trees of other pages.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements nested deeper than this are flattened into their ancestor, as in browsers. No text is lost.
MAX_DEPTH = 100

# Tags grouped by their effect on text extraction.
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended "
    "related replies reply responses search share side sidebar signup social sponsor sponsored subscribe teaser "
    "toolbar topbar trending widget".split()
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+")
# Modifier classes such as has-sidebar and tag-social describe a property of an element, not its role.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_SERIAL_NUMBER_RE = re.compile(r"\d{3,}")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_RE = re.compile(r"<[A-Za-z/!?]")
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# An element's label and the shapes of its children, with repeated children deduplicated.
Shape = tuple[str, tuple["Shape", ...]]


class Element:
    """A block element. ``number`` is its preorder index in the page's shape, shared by repeated elements."""

    def __init__(
        self,
        tag: str,
        label: str,
        parent: Element | None,
        maybe_boilerplate: bool = False,
    ):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.suspect = maybe_boilerplate
        self.article = self if tag == "article" else parent and parent.article
        self.children: list[Element] = []
        self.distinct: list[Element] = []
        self.shape: Shape = (label, ())
        self.twin = self
        self.number = 0
        self.size = 1
        self.repeats = 1
        self.chars = 0
        self.has_headline = tag == "h1"
        self.has_main = tag == "main"
        self.excluded = False

    def container(self) -> tuple[Element, int]:
        """Return this element's candidate article container and the repeat count of its enclosing section."""
        if self.article:
            return self.article, self.article.repeats
        element, repeats = self, 1
        while element.parent and (element.tag in _PROSE_TAGS or element.repeats > 1):
            repeats *= (
                element.repeats
                if element.children and element.tag not in _PROSE_TAGS
                else 1
            )
            element = element.parent
        return element, repeats


class Block(NamedTuple):
    """A run of text with its enclosing element and its count of non-link characters."""

    element: Element
    text: str
    unlinked: int


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, starting with the root."""

    elements: list[Element]
    blocks: list[Block]

    @property
    def shape(self) -> Shape:
        return self.elements[0].shape

    @property
    def layout(self) -> str:
        """The label path from the headline to the root. Distinguishes a host's templates even if other elements vary."""
        element = next(
            (block.element for block in self.blocks if block.element.tag == "h1"), None
        )
        labels = []
        while element:
            labels.append(element.label)
            element = element.parent
        return " ".join(labels)


def parse(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace in each block."""
    parser = _PageParser()
    parser.feed(_repair_html(html))
    parser.close()
    parser.end_block()
    elements = parser.elements
    for block in parser.blocks:
        block.element.chars += block.unlinked
    for element in reversed(elements):
        if element.children:
            _aggregate_children(element)
    for element in elements:
        next_index = element.number + 1
        for child in element.distinct:
            child.number, next_index = next_index, next_index + child.size
        for child in element.children:
            child.number = child.twin.number
            child.excluded = element.excluded or _is_boilerplate(
                child, elements[0].chars
            )
    return Page(
        elements,
        [
            block
            for block in parser.blocks
            if not block.element.excluded or _is_headline(block)
        ],
    )


def _repair_html(html: str) -> str:
    """Repair markup that the parser would reject, or rescan from every angle bracket.

    Drops a truncated tag at the end of the page and turns unknown marked sections into comments. Overlong
    numeric character references are shortened, keeping enough digits to tell if they exceed the Unicode range.
    """
    if truncated_tag := _TAG_START_RE.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _LONG_CHAR_REF_RE.sub(r"&#\1", html.replace("<![", "<! ["))


def _aggregate_children(element: Element) -> None:
    """Roll up child statistics and detect repeated children, such as paragraphs, list items and sections."""
    shape_counts = Counter(child.shape for child in element.children)
    label_counts = Counter(child.label for child in element.children)
    first_by_shape: dict[Shape, Element] = {}
    for child in element.children:
        element.chars += child.chars
        element.has_headline |= child.has_headline
        element.has_main |= (
            child.has_main or child.tag == "article" and child.has_headline
        )
        if child.label not in ("div", "td"):
            child.repeats = label_counts[child.label]
        if child.tag in _PROSE_TAGS or child.repeats > 1:
            child.twin = first_by_shape.setdefault(child.shape, child)
        elif child.shape == ("div", ()) and shape_counts[child.shape] > 2:
            # Bare divs and table cells may be layout columns. Only repeated leaf divs count as paragraphs.
            child.repeats = shape_counts[child.shape]
    element.distinct = [child for child in element.children if child.twin is child]
    element.shape = (element.label, tuple(child.shape for child in element.distinct))
    element.size += sum(child.size for child in element.distinct)


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate.

    Elements that wrap the article and much of the page's text, such as a form or an unclosed menu, are exempt.
    """
    is_large = 3 * element.chars >= page_chars
    if element.tag in _BOILERPLATE_TAGS:
        return not (is_large and element.has_main)
    return element.suspect and not (
        is_large and (element.has_main or element.has_headline)
    )


def _is_headline(block: Block) -> bool:
    """Return whether a block is an article's title, which is kept even inside the article's own header."""
    return (
        block.element.tag == "h1"
        and block.element.article is not None
        and not block.element.article.excluded
    )


class _OpenTag(NamedTuple):
    """An open tag, its nearest block element (possibly itself), and whether its text is hidden or in a link."""

    tag: str
    element: Element
    hidden: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", "body", None)]
        self.blocks = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._text: list[str] = []
        self._unlinked = 0

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(self._open[-1].element, text, min(self._unlinked, len(text)))
                )
            self._text, self._unlinked = [], 0

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._unlinked += 0 if self._open[-1].linked else len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block:
            if (
                self._open[-1].element.tag == "p"
                or tag == "p"
                and self._open[-1].element.tag in _HEADING_TAGS
            ):
                self._close({"p", *_HEADING_TAGS}, _HIDDEN_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if not self._open[-1].hidden:
                self.end_block()
        if (
            tag in _BREAK_TAGS
            or len(self._open) > MAX_DEPTH
            and tag not in ("script", "style")
        ):
            return

        _, element, hidden, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        label = tag
        maybe_boilerplate = tag == "form"
        if names := " ".join(
            attributes[name]
            for name in ("class", "id", "role")
            if attributes.get(name, "").strip()
        ):
            label = f"{tag}.{_SERIAL_NUMBER_RE.sub('', names.split()[0])}"
            maybe_boilerplate |= not _BOILERPLATE_NAMES.isdisjoint(
                map(
                    str.lower, _NAME_TOKEN_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
                )
            )
        hidden |= (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
        )
        if is_block:
            element = Element(tag, label, element, maybe_boilerplate)
            element.parent.children.append(element)
            self.elements.append(element)
        self._open.append(
            _OpenTag(
                tag,
                element,
                hidden or maybe_boilerplate and not is_block,
                in_link or "href" in attributes,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS and tag != "a":
            self._close({tag}, {self._open[-1].element.tag})
        elif tag not in _IGNORED_TAGS:
            self._close({tag}, ())

    def _close(self, tags, boundary_tags) -> None:
        """Close the innermost of ``tags`` and its descendants, unless one of ``boundary_tags`` is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            open_tag = self._open[depth]
            if open_tag.tag in tags:
                if (
                    self._open[-1].element is not self._open[depth - 1].element
                    and not open_tag.hidden
                ):
                    self.end_block()
                del self._open[depth:]
            if open_tag.tag in tags or open_tag.tag in boundary_tags:
                return
