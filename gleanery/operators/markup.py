"""HTML parsing and CSS selector queries, built on the standard library's parser."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that have no end tag, and elements whose content is not visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = ("script", "style")

# Map each table start tag to the open elements it implicitly closes.
_CELL_TAGS = ("td", "th")
_TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": ("caption", "tr", *_CELL_TAGS),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, ("caption", *_TABLE_SECTION_TAGS, "tr", *_CELL_TAGS)
    ),
}

_SELECTOR_STEP_PATTERN = re.compile(r"\s*(>)?\s*(\w*)((?:[.#][\w-]+|\[[\w-]+\])*)")


class Element:
    """An HTML element, stored as index ranges into the page's elements and text nodes."""

    __slots__ = "page parent tag attrs classes start end text_start text_end".split()

    def __init__(self, page: "_Page", tag: str, attrs: dict, parent: "Element | None"):
        self.page = page
        self.parent = parent
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        page.elements.append(self)
        self.start = self.end = len(page.elements)
        self.text_start = self.text_end = len(page.pieces)

    def descendants(self) -> list["Element"]:
        return self.page.elements[self.start : self.end]

    def first(self, tag: str) -> "Element | None":
        return next(
            (descendant for descendant in self.descendants() if descendant.tag == tag),
            None,
        )

    def closest(self, tag: str) -> "Element | None":
        """Return the nearest ancestor with the given tag, or None."""
        ancestor = self.parent
        while ancestor is not None and ancestor.tag != tag:
            ancestor = ancestor.parent
        return ancestor

    def pieces(self, start: int | None = None, end: int | None = None) -> list[str]:
        """Return the decoded text nodes. ``start`` and ``end`` are optional page-level indexes."""
        start = self.text_start if start is None else start
        return self.page.pieces[start : self.text_end if end is None else end]


class Selector(NamedTuple):
    """A CSS selector of tags, ``.class``, ``#id`` and ``[attribute]``, joined by space or ``>``."""

    tag: str
    classes: frozenset[str]
    attributes: frozenset[str]
    element_id: str | None
    outer: "Selector | None"
    direct: bool

    def matches(self, element: Element, scope: Element) -> bool:
        if (
            (self.tag and self.tag != element.tag)
            or not self.classes <= element.classes
            or (self.attributes and not self.attributes.issubset(element.attrs))
            or (self.element_id and self.element_id != element.attrs.get("id"))
        ):
            return False
        if self.outer is None:
            return True
        while element is not scope:
            element = element.parent
            if self.outer.matches(element, scope):
                return True
            if self.direct:
                break
        return False

    def find(self, scope: Element) -> Iterator[Element]:
        """Yield the matching descendants of ``scope`` in document order."""
        tag, classes = self.tag, self.classes
        for descendant in scope.descendants():
            if (descendant.tag == tag or not tag) and classes <= descendant.classes:
                if self.matches(descendant, scope):
                    yield descendant


def parse_selector(css: str) -> Selector:
    steps = [
        step
        for step in _SELECTOR_STEP_PATTERN.finditer(css.strip())
        if step[2] or step[3]
    ]
    if not steps or "".join(step[0] for step in steps) != css.strip():
        raise ValueError(f"unsupported selector: {css!r}")
    selector = None
    for step in steps:
        child_combinator, tag, qualifiers = step.groups()
        classes = frozenset(re.findall(r"\.([\w-]+)", qualifiers))
        attributes = frozenset(re.findall(r"\[([\w-]+)", qualifiers.lower()))
        element_id = next(iter(re.findall(r"#([\w-]+)", qualifiers)), None)
        selector = Selector(
            tag.lower(),
            classes,
            attributes,
            element_id,
            selector,
            bool(child_combinator),
        )
    return selector


def parse(html: str | None) -> Element:
    """Parse HTML and return a synthetic root element. Unclosed tags close with their parent."""
    try:
        return _root(html or "")
    except AssertionError:
        # HTMLParser rejects unrecognized ``<![`` sections, which browsers treat as comments.
        return _root(html.replace("<![", "<! ["))


def _root(html: str) -> Element:
    page = _Page()
    page.feed(html)
    page.close()
    page.end_from(0)
    return page.elements[0]


class _Page(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self._open = [Element(self, "", {}, None)]
        # Index the depths of open elements by tag to avoid scanning the stack.
        self._depths: defaultdict[str, list[int]] = defaultdict(list, {"": [0]})
        self._in_text = False

    def end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end, element.text_end = len(self.elements), len(self.pieces)
            self._depths[element.tag].pop()

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        for implied_end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self._depths[implied_end_tag][-1:] > self._depths["table"][-1:]:
                self.handle_endtag(implied_end_tag)
        element = Element(self, tag, dict(reversed(attrs)), self._open[-1])
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag):
        self._in_text = False
        if depths := self._depths[tag]:
            self.end_from(depths[-1])

    def handle_data(self, data):
        if self._open[-1].tag in _NON_TEXT_TAGS:
            return
        if self._in_text:
            self.pieces[-1] += data
        else:
            self.pieces.append(data)
            self._in_text = True

    def handle_comment(self, data):
        self._in_text = False
