"""A lenient HTML parser that keeps only what text extraction needs."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Groups of element names from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
CONTAINERS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr main
    menu nav ol section table tbody td tfoot thead tr ul""".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node with character and tag counts aggregated over its subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    in_link: bool = False
    is_prose: bool = True
    children: "list[Element | str]" = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_html(html: str) -> list[Element]:
    """Parse HTML into elements in document order, starting with the body. Skips scripts, styles, controls, etc."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    for element in reversed(builder.elements[1:]):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags + (element.in_link and not parent.in_link)
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open_blocks = [self._current]
        self._open_tags: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS or tag in ("meta", "link", "base"):
            return
        if tag in BLOCKS and self._current.is_prose:
            while (
                (block := self._open_blocks[-1].tag) == "p"
                or block in HEADINGS
                or block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(block)
        parent, attributes = self._current, dict(attrs)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag,
            attributes,
            parent,
            in_link,
            parent.is_prose and tag not in _SKIPPED_TAGS,
        )
        if element.is_prose:
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open_tags[tag] += 1
            if tag in BLOCKS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._current.tag in BLOCKS:
                self._open_blocks.pop()
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment, whereas the standard library may raise an error.
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        element = self._current
        element.children.append(data)
        chars = len(data.strip())
        element.chars += chars
        element.link_chars += chars * element.in_link
