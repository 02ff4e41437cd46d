"""Split the visible text of an HTML page into blocks at block-level elements.

Real-world pages have unclosed tags, unmatched end tags and truncated markup. The parser tolerates
all of these, and runs in time linear in the page length.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

# Block-level elements, void elements (no content), raw text elements (content is not markup), and
# elements whose content is not readable text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Matches a comment, tag or declaration. An unterminated one consumes the rest of the page.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")

# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# A predicate on a tag's name and attributes.
TagPredicate = Callable[[str, dict[str, str]], bool]


@dataclass(eq=False)
class Element:
    """A node in a page's element tree. The root has an empty tag and depth 0."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int


@dataclass(frozen=True)
class Block:
    """A contiguous run of visible text.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed. Never empty.
        link_density: The fraction of its non-whitespace characters that are inside links.
        element: The innermost enclosing block-level element.
        shared_depth: The depth of the lowest block-level ancestor shared with the previous block.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


def split_blocks(
    page: str, is_excluded: TagPredicate
) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and its block-level elements, both in document order.

    The text of inline elements matching ``is_excluded`` is dropped without splitting their block.
    """
    parser = _BlockParser(is_excluded)
    for text, tag, attributes in _tokenize(page):
        parser.add_text(text)
        if attributes is None:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.cut()
    return parser.blocks, parser.elements


def _tokenize(page: str) -> Iterator[tuple[str, str, dict[str, str] | None]]:
    """Yield the preceding text, name and attributes of each tag. End tags have None attributes."""
    position = 0
    while markup := MARKUP.search(page, position):
        text = page[position : markup.start()]
        position = markup.end()
        tag, attrs = (markup["tag"] or "").lower(), markup["attributes"]
        if markup["end"] or not tag:
            yield text, tag, None
            continue
        is_self_closing = (
            tag in VOID_TAGS or attrs == "/" or attrs.endswith((" /", '"/', "'/"))
        )
        if tag in RAW_TAGS and not is_self_closing:
            end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
        yield text, tag, {
            name.lower(): "".join(rest) for name, *rest in ATTRIBUTE.findall(attrs)
        }
        if is_self_closing:
            yield "", tag, None
    yield page[position:], "", None


@dataclass(frozen=True)
class _OpenTag:
    """An open tag, and the state that applies to the text inside it."""

    tag: str
    element: Element
    in_link: bool
    is_hidden: bool


class _BlockParser:
    """Tracks a page's stack of open elements and accumulates its text into blocks."""

    def __init__(self, is_excluded: TagPredicate) -> None:
        self.is_insert = is_excluded
        self.elements = [Element("", {}, None, 0)]
        self.blocks = []
        self.stack = [_OpenTag("", self.elements[0], False, False)]
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.after_break = False
        self.shared_depth = 0

    def add_text(self, text: str) -> None:
        if not text or self.stack[-1].is_hidden:
            return
        if "&" in text:
            text = html.unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.pieces.append(text)
        self.after_break &= text.isspace()
        if self.stack[-1].in_link:
            self.linked += sum(map(len, text.split()))

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._break_line()
            return
        is_link = tag == "a" and "href" in attributes
        is_hidden = _is_hidden(tag, attributes)
        if tag in BLOCK_TAGS:
            self.cut()
            while (open_tag := self.stack[-1].element.tag) in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self.close(open_tag)
        else:
            is_hidden = is_hidden or self.is_insert(tag, attributes)
            if tag == "a":
                self.close(tag)

        parent = self.stack[-1]
        element = parent.element
        if tag in BLOCK_TAGS:
            element = Element(tag, attributes, element, element.depth + 1)
            self.elements.append(element)
        elif not (is_link or is_hidden or self.open_tags[tag]):
            return
        self.stack.append(
            _OpenTag(
                tag, element, parent.in_link or is_link, parent.is_hidden or is_hidden
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            if self.stack[-1].tag in BLOCK_TAGS:
                self.cut()
            self.open_tags[self.stack.pop().tag] -= 1
            self.shared_depth = min(self.shared_depth, self.stack[-1].element.depth)

    def cut(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            element = self.stack[-1].element
            link_density = self.linked / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, element, self.shared_depth))
            self.shared_depth = element.depth
        self.pieces, self.linked, self.after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat one ``<br>`` as whitespace, and two consecutive ones as the end of a block."""
        if self.after_break:
            self.cut()
        self.add_text(" ")
        self.after_break = not self.stack[-1].is_hidden


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Exempt <html> and <body>, which a page may hide until its scripts have run.
    return tag not in ("html", "body") and (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower()))
    )
