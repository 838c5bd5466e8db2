"""Parses real-world HTML into a tree in linear time and without recursion, even if the markup is malformed."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories, based on the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes noembed iframe".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to the open elements it implicitly closes, provided only inline elements lie between them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element whose children are elements or decoded text. ``parent`` is an index in document order."""

    tag: str
    attribute_text: str
    number: int
    parent: int
    children: list["Element | str"] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        """Return the attributes keyed by lowercase name. Attributes without a value map to an empty string."""
        return {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(self.attribute_text)
        }


def parse(html: str) -> list[Element]:
    """Parse a page and return its elements in pre-order. The first element is the body, the root of the tree.

    Comments and the contents of raw text elements such as scripts and styles are skipped. Optional end tags are
    inferred, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if markup[1]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
        else:
            builder.open(tag, markup[3])
    builder.add_text(html[pos:])
    return builder.elements


class _TreeBuilder:
    """Builds the tree incrementally, using stacks of open elements and open block tags."""

    def __init__(self) -> None:
        body = Element("body", "", 0, 0)
        self.elements = [body]
        self._open = [body]
        self._open_blocks = ["body"]
        self._open_tags = Counter()

    def add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric references: eight digits exceed any code point, and Python rejects very long integers.
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if text:
            self._open[-1].children.append(text)

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                (inner := self._open_blocks[-1]) == "p"
                or inner in HEADING_TAGS
                or inner in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(inner)
        elif tag == "a":
            self.close("a")
        element = Element(
            tag, attribute_text, len(self.elements), self._open[-1].number
        )
        self._open[-1].children.append(element)
        self.elements.append(element)
        if (
            tag in VOID
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attribute_text.endswith("/")
        ):
            return
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)
        self._open_tags[self._scoped(tag)] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[self._scoped(tag)]:
            if tag in ("p", "br"):
                self.open("br", "")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[self._scoped(closed_tag)] -= 1
            if closed_tag in BLOCK_TAGS:
                self._open_blocks.pop()

    def _scoped(self, tag: str) -> tuple[str, int]:
        """Return the tag's counter key, scoped so an inline element can only be closed in the block that opened it."""
        return tag, 0 if tag in BLOCK_TAGS else len(self._open_blocks)
