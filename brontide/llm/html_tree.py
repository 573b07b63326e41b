"""Parse an HTML page into an element tree, inserting implied tags.

Implements the HTML standard's tree construction rules that affect visible text. Any string is
accepted: invalid markup is treated as text, and unclosed elements end at the end of the input.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, each of which implicitly closes an open paragraph.
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre search section summary
    table ul xmp""".split()
)
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
CELLS = frozenset({"td", "th"})

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is read as raw text up to the end tag, even if it looks like markup.
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_FOREIGN = frozenset({"svg", "math"})
_DOCUMENT_WRAPPER_TAGS = frozenset({"html", "head"})
_TABLE_PARTS = ROW_GROUPS | CELLS | {"tr", "caption", "colgroup"}

# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPES = CELLS | {"table", "caption", "template", "object"}
_TABLE_SCOPES = frozenset({"table", "template"})
_ITEM_SCOPES = _SCOPES | BLOCKS - {"address", "div", "p"}
# Maps a start tag to (elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "option": ({"option"}, _SCOPES | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "a": ({"a"}, _SCOPES | BLOCKS),
}

_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_NUMBER = re.compile(r"&#0*+\d{8,};?|(?<=&#)0{8,}(?=\d)")


class Element:
    """An HTML element with a tag, attributes and children (elements and text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str] | None = None) -> None:
        self.tag, self.attributes = tag, attributes or {}
        self.children: list[Element | str] = []

    def elements(self) -> Iterator["Element"]:
        """Iterate over child elements, skipping text nodes."""
        return (child for child in self.children if not isinstance(child, str))


class TreeBuilder:
    """Parses a page into :attr:`root` and collects its :attr:`style_sheets`."""

    def __init__(self, page: str) -> None:
        self.root = Element("body")
        self.style_sheets: list[str] = []
        self._open = [self.root]
        # Stack depths of open elements by tag, to avoid scanning the stack on deeply nested pages.
        self._depths: dict[str, list[int]] = defaultdict(list)
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._open[-1].children.append(_decode(page[pos : markup.start()]))
            pos, (slash, name, attributes) = markup.end(), markup.groups()
            if name is None or (tag := name.lower()) in _DOCUMENT_WRAPPER_TAGS:
                continue
            if tag == "body":
                self.root.attributes = self.root.attributes or _read_attributes(
                    attributes
                )
            elif slash:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not self._closes_itself(tag, attributes):
                end_tag = _RAW_TEXT_ENDS[tag].search(page, pos)
                content = page[pos : end_tag.start() if end_tag else None]
                self._add_raw_text(tag, attributes, content)
                pos += len(content)
            else:
                self._start(tag, attributes)
        self._open[-1].children.append(_decode(page[pos:]))

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PARTS and not self._make_room_in_table(tag):
            return
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close(_FOREIGN, _ITEM_SCOPES)
            self._close(("p",), _SCOPES)
            if tag in HEADINGS and self._open[-1].tag in HEADINGS:
                self._pop()
        element = Element(tag, _read_attributes(attributes) if attributes else None)
        self._open[-1].children.append(element)
        if tag not in _VOID and not self._closes_itself(tag, attributes):
            self._push(element)

    def _end(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self._pop()
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag == "li":
            self._close((tag,), _SCOPES | {"ul", "ol"})
        elif tag == "template":
            self._close((tag,), ())
        elif tag in BLOCKS or tag in _SCOPES:
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPES)
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif tag == "br":
            self._start(tag)
        elif depth := self._find((tag,), _SCOPES):
            # Blocks opened inside an inline element stay open after it closes.
            blocks = [
                element for element in self._open[depth:] if element.tag in BLOCKS
            ]
            self._close_from(depth)
            for block in blocks:
                self._push(block)

    def _add_raw_text(self, tag: str, attributes: str, content: str) -> None:
        self._start(tag, attributes)
        element = self._open[-1]
        element.children.append(_decode(content) if tag == "textarea" else content)
        if tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.style_sheets.append(content)

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        """Return whether a tag is self-closing. A trailing slash only counts in SVG and MathML."""
        return attributes.endswith("/") and (
            tag in _FOREIGN or bool(self._find(_FOREIGN, ()))
        )

    def _make_room_in_table(self, tag: str) -> bool:
        """Close the elements that a table tag implicitly ends, and open a row if a cell needs one.

        Return False if no table is in scope.
        """
        parents = {"table"} | (ROW_GROUPS if tag == "tr" or tag in CELLS else set())
        depth = self._find(parents | {"tr"} if tag in CELLS else parents, _TABLE_SCOPES)
        if depth:
            self._close_from(depth + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self._start("tr")
        return bool(depth)

    def _close(self, tags: Collection[str], scopes: Collection[str]) -> bool:
        depth = self._find(tags, scopes)
        if depth:
            self._close_from(depth)
        return bool(depth)

    def _find(self, tags: Collection[str], scopes: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        is_out_of_scope = (
            0 < depth < len(self._open) - 1 and self._innermost(scopes) > depth
        )
        return 0 if is_out_of_scope else depth

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        self._depths[self._open.pop().tag].pop()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._pop()


def _read_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of a duplicated name."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _decode(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _decode(text: str) -> str:
    """Decode character references, including those that exceed Python's integer digit limit."""
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_NUMBER.sub(lambda match: "&#0;" if match[0][0] == "&" else "", text)
    )
