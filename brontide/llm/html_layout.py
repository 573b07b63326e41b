"""Render the visible content of HTML pages as plain text with a browser-like layout."""

import re
from collections.abc import Generator, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brontide.llm.batches import apply_text_udf
from brontide.llm.html_style import UNRENDERED, Style, StyleSheet
from brontide.llm.html_tables import MAX_SPAN, Cell, render_table
from brontide.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    ROW_GROUPS,
    Element,
    TreeBuilder,
)

BULLET = "- "
INDENT = "  "

_LISTS = frozenset({"ul", "ol", "menu", "dir"})
# Number of line breaks between an element and its neighbours; two produce a blank line.
_MARGINS = dict.fromkeys(
    BLOCKS | CELLS | {"caption", "option", "tr"}, 1
) | dict.fromkeys(
    HEADINGS | _LISTS | {"p", "pre", "blockquote", "dl", "figure", "hr", "table"}, 2
)
_PREFORMATTED = frozenset({"pre", "textarea", "xmp"})
_INHERITED = ("visibility", "white-space", "list-style")
_LABELLED_INPUTS = frozenset({"button", "email", "reset", "search", "submit", "text"})
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_SPACES = re.compile(r"  +")
_NUMBER = re.compile(r"\s*+([+-]?\d{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all the visible text in ``html``, using :func:`render`.

    Null or empty pages produce an empty string. Handles malformed HTML and pages of any length or
    nesting depth.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array([render(page or "") for page in batch.to_pylist()], batch.type)

    return pages.withColumn("text", apply_text_udf(render_batch, col("html"), "string"))


def render(page: str) -> str:
    """Return a page's visible text, including navigation and footers.

    Blocks start new lines, and blank lines surround paragraphs and headings. List items get
    bullets or numbers, nested blocks are indented, and table cells are padded into columns.
    Scripts, comments and content hidden by attributes or the page's own CSS are omitted.
    """
    tree = TreeBuilder(page.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    renderer = _Renderer(StyleSheet(tree.style_sheets, tree.root))
    lines = []

    def render_root() -> Iterator:
        lines.extend((yield from renderer.lines_of(tree.root, {})))

    stack = [render_root()]
    while stack:
        if child_generator := next(stack[-1], None):
            stack.append(child_generator)
        else:
            stack.pop()
    return "\n".join(lines)


class _TextFlow:
    """Buffers inline text into lines, collapsing whitespace and the margins between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self._owes_empty_line = False

    def add_preformatted(self, text: str) -> None:
        """Append text, preserving its line breaks and spaces."""
        for i, line in enumerate(text.expandtabs().split("\n")):
            if i:
                self.end_line(even_if_empty=True)
            self.inline.append(line.replace(" ", "\N{NO-BREAK SPACE}"))

    def end_line(self, even_if_empty: bool = False) -> None:
        """Flush the buffered inline text as a line."""
        line = (
            "".join(self.inline)
            .replace("\n", " ")
            .replace("\t", " ")
            .replace("\f", " ")
        )
        self.inline.clear()
        line = (_SPACES.sub(" ", line) if "  " in line else line).lstrip(" ")
        line = (
            line.replace("\N{NO-BREAK SPACE}", " ")
            .replace("\N{SOFT HYPHEN}", "")
            .rstrip(" ")
        )
        if line or even_if_empty and self.lines:
            self.add_lines([line])

    def add_margin(self, line_breaks: int) -> None:
        """End the current line. Two line breaks also put a blank line before any further text."""
        if self.inline:
            self.end_line()
        self._owes_empty_line |= line_breaks > 1

    def add_lines(self, lines: list[str]) -> None:
        """Append lines that are already rendered."""
        if lines:
            if self._owes_empty_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self._owes_empty_line = False
            self.lines += lines


class _Renderer:
    """Renders elements using generators that :func:`render` runs as a trampoline.

    Each generator yields a child's generator and resumes once it is exhausted. This keeps the
    Python call stack shallow regardless of nesting depth.
    """

    def __init__(self, sheet: StyleSheet) -> None:
        self._sheet = sheet
        # Stack of open lists as (element, next item number, step).
        self._lists: list[tuple[Element, int, int]] = []

    def lines_of(
        self, element: Element, style: Style
    ) -> Generator[Iterator, None, list[str]]:
        """Render an element's content as a standalone block of lines."""
        flow = _TextFlow()
        yield from self._add_children(element, style, flow)
        flow.add_margin(1)
        while flow.lines and not flow.lines[-1]:
            flow.lines.pop()
        return flow.lines

    def _style_of(self, element: Element, parent_style: Style) -> Style | None:
        """Return the element's own and inherited properties, or None if it is not displayed."""
        style = self._sheet.style_of(element)
        if element.tag in UNRENDERED or style.get("display") == "none":
            return None
        if element.tag in _PREFORMATTED:
            style.setdefault("white-space", "pre")
        return (
            {key: parent_style[key] for key in _INHERITED if key in parent_style}
            | style
            if parent_style
            else style
        )

    def _add_children(
        self, element: Element, style: Style, flow: _TextFlow
    ) -> Iterator:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in element.elements() if child.tag == "summary"
            ][:1]
        elif element.tag in _PREFORMATTED and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        for child in children:
            if isinstance(child, str):
                _add_text(child, style, flow)
            else:
                yield self._add(child, style, flow)

    def _add(
        self, node: Element | str, parent_style: Style, flow: _TextFlow
    ) -> Iterator:
        if isinstance(node, str):
            _add_text(node, parent_style, flow)
        elif (style := self._style_of(node, parent_style)) is not None:
            margin = (
                1 if node.tag in _LISTS and self._lists else _MARGINS.get(node.tag, 0)
            )
            if display := style.get("display"):
                margin = (
                    0 if display.startswith(("inline", "contents")) else max(margin, 1)
                )
            if margin:
                flow.add_margin(margin)
                yield from self._add_block(node, style, flow)
                flow.add_margin(margin)
            else:
                yield from self._add_inline(node, style, flow)

    def _add_inline(self, element: Element, style: Style, flow: _TextFlow) -> Iterator:
        if element.tag == "br":
            flow.end_line(even_if_empty=True)
        elif element.tag == "input":
            if element.attributes.get("type", "text").lower() in _LABELLED_INPUTS:
                _add_text(f" {element.attributes.get('value', '')} ", style, flow)
        else:
            yield from self._add_children(element, style, flow)
            if element.tag in _MARGINS or element.tag == "button":
                flow.inline.append(" ")

    def _add_block(self, element: Element, style: Style, flow: _TextFlow) -> Iterator:
        if element.tag == "li":
            marker = self._next_marker(element, style)
            flow.add_lines(
                _apply_hanging_indent(
                    marker, (yield from self.lines_of(element, style))
                )
            )
        elif element.tag in _LISTS:
            step = -1 if "reversed" in element.attributes else 1
            default_start = (
                sum(child.tag == "li" for child in element.elements())
                if step < 0
                else 1
            )
            self._lists.append(
                (element, _parse_int_attribute(element, "start", default_start), step)
            )
            yield from self._add_children(element, style, flow)
            self._lists.pop()
        elif element.tag in ("blockquote", "dd"):
            flow.add_lines(
                _apply_hanging_indent(
                    INDENT, (yield from self.lines_of(element, style))
                )
            )
        elif element.tag == "table":
            rows = yield from self._rows(element, style, flow)
            flow.add_margin(1)
            flow.add_lines(render_table(rows))
        else:
            yield from self._add_children(element, style, flow)

    def _next_marker(self, item: Element, style: Style) -> str:
        marker = BULLET
        if self._lists and self._lists[-1][0].tag == "ol":
            parent_list, number, step = self._lists[-1]
            number = _parse_int_attribute(item, "value", number)
            self._lists[-1] = parent_list, number + step, step
            marker = f"{_format_list_number(number, parent_list.attributes.get('type', '1'))}. "
        return (
            "" if style.get("list-style") == "none" or _is_invisible(style) else marker
        )

    def _rows(
        self, element: Element, style: Style, flow: _TextFlow
    ) -> Generator[Iterator, None, list[list[Cell]]]:
        """Collect the rows of a table, row group or row.

        Captions and content outside cells are written to ``flow`` and appear above the table.
        """
        rows, cells = [], []
        for child in sorted(element.children, key=_row_group_sort_key):
            tag = None if isinstance(child, str) else child.tag
            if not (tag in CELLS or tag in ROW_GROUPS or tag == "tr"):
                yield self._add(child, style, flow)
            elif (child_style := self._style_of(child, style)) is not None:
                if tag in CELLS:
                    cells.append((yield from self._cell(child, child_style)))
                else:
                    rows += yield from self._rows(child, child_style, flow)
        if cells or element.tag == "tr":
            rows.append(cells)
        return rows

    def _cell(self, element: Element, style: Style) -> Generator[Iterator, None, Cell]:
        spans = (
            _parse_int_attribute(element, name, 1) for name in ("colspan", "rowspan")
        )
        colspan, rowspan = (min(max(span, 1), MAX_SPAN) for span in spans)
        align = (
            style.get("text-align") or element.attributes.get("align", "left").lower()
        )
        return Cell((yield from self.lines_of(element, style)), colspan, rowspan, align)


def _add_text(text: str, style: Style, flow: _TextFlow) -> None:
    if style and _is_invisible(style):
        flow.inline.append(" ")
    elif style and style.get("white-space", "").startswith("pre"):
        flow.add_preformatted(text)
    else:
        flow.inline.append(text)


def _row_group_sort_key(node: Element | str) -> int:
    return 0 if isinstance(node, str) else {"thead": -1, "tfoot": 1}.get(node.tag, 0)


def _is_invisible(style: Style) -> bool:
    return style.get("visibility") in ("hidden", "collapse")


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with ``marker`` and indent the remaining lines to match."""
    indent = " " * len(marker)
    return (
        [marker + lines[0], *(line and indent + line for line in lines[1:])]
        if lines
        else []
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list number as digits, letters (``a``, ``A``) or Roman numerals (``i``, ``I``)."""
    if list_type not in ("a", "A", "i", "I") or not 0 < number < 4000:
        return str(number)
    text = ""
    if list_type in ("a", "A"):
        while number:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    else:
        for symbol, value in _ROMAN.items():
            count, number = divmod(number, value)
            text += symbol * count
    return text.upper() if list_type.isupper() else text
