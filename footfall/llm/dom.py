"""Single-pass HTML parser that builds a flat DOM of elements and text runs without hanging or failing on bad markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from footfall.functions.markup import VOID_ELEMENTS, decode_references

# Element categories from the HTML standard.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set(
    "address caption dd dt figcaption hr legend li p pre summary".split()
)
CONTAINERS = set(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main menu
    nav ol section table tbody td tfoot th thead tr ul""".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS
RAW_TEXT = set("iframe noscript script style textarea title".split())
IGNORED_TAGS = set("audio canvas object svg template video".split())

# Optional end tags: start tag -> (open tags it implicitly closes, scope boundaries that prevent this if nested deeper).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Matches a comment, declaration or tag. Unterminated markup consumes the rest of the page to avoid rescanning.
_MARKUP = re.compile(
    r"""
    <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element.

    ``number`` is its index in document order. ``block`` is the index of its nearest block-level ancestor, or its own
    index if it is a block.
    """

    tag: str
    number: int
    parent: int
    block: int
    attributes: dict[str, str] = field(default_factory=dict)


@dataclass(slots=True)
class TextRun:
    """Text directly inside an element. Runs with the same ``paragraph`` number have no block boundary between them."""

    element: int
    paragraph: int
    text: str


class Page:
    """A parsed page with ``elements`` and ``runs`` in document order. Element 0 is the body, explicit or implied."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", 0, 0, 0)]
        self.runs = []
        self._open = self.elements[:]
        self._paragraph = 0
        self._n_unread = 0
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)

        pos = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end(tag)
            elif tag in RAW_TEXT:
                pos = (
                    pos
                    if markup[0].endswith("/>")
                    else _RAW_TEXT_ENDS[tag].search(html, pos).start()
                )
            elif tag and not (tag in IGNORED_TAGS and markup[0].endswith("/>")):
                attribute_pairs = _ATTRIBUTE.findall(markup["attributes"])
                self._start(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in attribute_pairs
                    },
                )
        self._text(html[pos:])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in IMPLIED_END_TAGS:
            close_index, scope_index = map(self._nearest, IMPLIED_END_TAGS[tag])
            if close_index > scope_index and (
                tag in BLOCKS or close_index > self._open[-1].block
            ):
                self._close(close_index)
        if tag in BLOCKS:
            parent_block = self.elements[self._open[-1].block]
            if not self._n_unread and (
                parent_block.tag == "p"
                or (parent_block.tag in HEADINGS and tag in HEADINGS)
            ):
                self._close(parent_block.number)
            self._paragraph += not self._n_unread
        if tag == "br":
            self._text(" ")
        if tag not in VOID_ELEMENTS and tag not in ("html", "head", "body"):
            parent, index = self._open[-1], len(self.elements)
            block_index = index if tag in BLOCKS else parent.block
            self.elements.append(
                Element(tag, index, parent.number, block_index, attributes)
            )
            self._open.append(self.elements[-1])
            self._open_by_tag[tag].append(index)
            self._n_unread += tag in IGNORED_TAGS

    def _end(self, tag: str) -> None:
        close_index = self._nearest(HEADINGS if tag in HEADINGS else [tag])
        if close_index and (
            tag in BLOCKS or tag in IGNORED_TAGS or close_index > self._open[-1].block
        ):
            self._close(close_index)
        self._paragraph += tag in BLOCKS and not self._n_unread

    def _text(self, text: str) -> None:
        if text and not self._n_unread:
            self.runs.append(
                TextRun(self._open[-1].number, self._paragraph, decode_references(text))
            )

    def _nearest(self, tags: set[str] | list[str]) -> int:
        """Return the index of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (indices[-1] for tag in tags if (indices := self._open_by_tag.get(tag))),
            default=0,
        )

    def _close(self, index: int) -> None:
        while self._open[-1].number >= index:
            tag = self._open.pop().tag
            self._open_by_tag[tag].pop()
            self._n_unread -= tag in IGNORED_TAGS
