"""Render table cells as aligned columns of plain text."""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

COLUMN_GAP = 2
# Longer lines are rendered in full but don't widen their column; otherwise page-layout tables
# would consist mostly of padding. Spans are capped for the same reason.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 100
# Columns beyond this offset are appended unaligned, since padding could grow quadratically.
MAX_TABLE_WIDTH = 400


@dataclass
class Cell:
    """A table cell with its text lines, column span, row span and alignment."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as two and combining ones as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )


def render_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines of text with aligned columns."""
    # Fast path: a single cell needs no padding and may hold every line of deeply nested tables.
    if len(rows) == 1 and len(rows[0]) == 1 and rows[0][0].align == "left":
        return list(map(str.rstrip, rows[0][0].lines))
    grid = _assign_columns(rows)
    edges = _column_edges([entry for row in grid for entry in row])
    lines = []
    for row in grid:
        parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for column, cell in row:
            cell_width = edges[column + cell.columns] - edges[column] - COLUMN_GAP
            for i, line in enumerate(cell.lines):
                width = display_width(line)
                padding = max(cell_width - width, 0)
                start = edges[column] + {"right": padding, "center": padding // 2}.get(
                    cell.align, 0
                )
                min_start = line_widths[i] + COLUMN_GAP if line_widths[i] else 0
                start = max(min(start, MAX_TABLE_WIDTH), min_start)
                parts[i] += " " * (start - line_widths[i]), line
                line_widths[i] = start + width
        lines += ["".join(line).rstrip() for line in parts.values()]
    return lines


def _assign_columns(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Assign each cell to the next column not occupied by a row span from an earlier row."""
    next_free_row: dict[int, int] = {}
    grid = []
    for row_index, row in enumerate(rows):
        column, entries = 0, []
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            entries.append((column, cell))
            for spanned_column in range(column, column + cell.columns):
                next_free_row[spanned_column] = row_index + cell.rows
            column += cell.columns
        grid.append(entries)
    return grid


def _column_edges(entries: list[tuple[int, Cell]]) -> list[int]:
    """Return the column boundary offsets. A spanning cell widens its last column if needed."""
    widths = [0] * max((column + cell.columns for column, cell in entries), default=0)
    for column, cell in sorted(entries, key=lambda entry: entry[1].columns):
        if cell.lines:
            required_width = (
                min(max(map(display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            last = column + cell.columns - 1
            widths[last] = max(widths[last], required_width - sum(widths[column:last]))
    return [0, *accumulate(widths)]
