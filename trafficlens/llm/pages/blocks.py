"""Parse an HTML page into leaves: the runs of text between block-level tags."""

from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from trafficlens.llm.pages import markup

# HTML element categories that determine block boundaries.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Attributes whose values describe an element's purpose.
NAMING_ATTRIBUTES = "class id role itemprop aria-label data-component data-module data-role data-testid data-type".split()

# Maps each start tag to the open list or table elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_STRUCTURE_TAGS = frozenset({"ul", "ol", "dl", "table", "select", *_IMPLIED_ENDS})
_PARAGRAPH_CONTENT_TAGS = (
    INLINE_TAGS
    | INVISIBLE_TAGS
    | {"br", "button", "input", "label", "select", "textarea"}
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element at index ``number`` in the page. ``names`` holds its class, id, role and similar values."""

    number: int
    tag: str
    names: str = ""
    parent: int = 0
    depth: int = 0
    structure: int = 0
    label: bool | None = None


class Leaf(NamedTuple):
    """A text block with the index of its block-level element and its link density."""

    text: str
    element: int
    innermost: int
    link_share: float


@dataclass
class Page:
    """A parsed page: elements in start-tag order under a synthetic root, and leaves in reading order."""

    elements: list[Element] = field(default_factory=lambda: [Element(0, "root")])
    leaves: list[Leaf] = field(default_factory=list)
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse any string as HTML, implicitly closing unclosed elements as browsers do.

    Character references are decoded and whitespace is collapsed. Scripts, styles and comments yield no text.
    The ``data-main`` attribute labels an element and its descendants for training; it is never a feature.
    """
    builder = _PageBuilder()
    for kind, value, raw_attributes in markup.tokenize_html(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if kind == markup.START:
            builder.start_tag(value, markup.parse_attributes(raw_attributes))
        elif kind == markup.END:
            builder.end_tag(value)
        else:
            builder.add_text(value)
    builder.end_leaf()
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._stack = [self.page.elements[0]]
        self._blocks = [self.page.elements[0]]
        self._open = Counter()
        self._unseen = 0
        self._parts: list[str] = []
        self._link_chars = 0
        self._innermost: Element | None = None

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "body":
            self._close("head")
        if not self._unseen:
            self._end_implied(tag)
        if tag in VOID_TAGS:
            return
        parent = self._stack[-1]
        element = Element(
            len(self.page.elements),
            tag,
            _extract_element_names(attributes),
            parent.number,
            parent.depth + 1,
        )
        element.structure = (
            element.number if tag in _STRUCTURE_TAGS else parent.structure
        )
        element.label = (
            attributes["data-main"] == "1"
            if "data-main" in attributes
            else parent.label
        )
        self.page.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1
        self._unseen += tag in INVISIBLE_TAGS
        if tag not in INLINE_TAGS and not self._unseen:
            self._blocks.append(element)

    def end_tag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._blocks[-1].tag in HEADING_TAGS:
            tag = self._blocks[-1].tag
        if tag in ("p", "br") and not self._unseen:
            self.end_leaf()
        if tag not in INLINE_TAGS:
            self._close(tag)
        elif self._open[tag]:
            # An inline end tag never closes a block.
            while self._stack[-1] is not self._blocks[-1] and self._pop().tag != tag:
                pass

    def add_text(self, data: str) -> None:
        if self._unseen:
            if self._stack[-1].tag == "title" and not self.page.title:
                self.page.title = " ".join(data.split())
            return
        self._parts.append(data)
        if stripped_length := len(data.strip()):
            self._link_chars += stripped_length if self._open["a"] else 0
            self._innermost = self._blocks[-1] if self._innermost else self._stack[-1]

    def end_leaf(self) -> None:
        if self._innermost:
            text = " ".join("".join(self._parts).split())
            link_density = min(self._link_chars / len(text), 1.0)
            self.page.leaves.append(
                Leaf(
                    text, self._blocks[-1].number, self._innermost.number, link_density
                )
            )
        self._parts, self._link_chars, self._innermost = [], 0, None

    def _end_implied(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self.end_leaf()
        if tag not in _PARAGRAPH_CONTENT_TAGS:
            self._close("p")
        while (
            open_tag := self.page.elements[self._stack[-1].structure].tag
        ) in _IMPLIED_ENDS.get(tag, ()):
            self._close(open_tag)

    def _close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        element = self._stack.pop()
        if element is self._blocks[-1]:
            self.end_leaf()
            self._blocks.pop()
        self._open[element.tag] -= 1
        self._unseen -= element.tag in INVISIBLE_TAGS
        return element


def _extract_element_names(attributes: dict[str, str]) -> str:
    if not attributes:
        return ""
    style = attributes.get("style", "").replace(" ", "").lower()
    is_css_hidden = "display:none" in style or "visibility:hidden" in style
    is_hidden = (
        is_css_hidden
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
    is_ad = any(name == "data-ad" or name.startswith("data-ad-") for name in attributes)
    attribute_values = map(attributes.get, NAMING_ATTRIBUTES)
    return " ".join(
        filter(None, (*attribute_values, "hidden" * is_hidden, "ad" * is_ad))
    )
