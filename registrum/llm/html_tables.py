"""Render table cells as lines of text, with cost proportional to the number of cells."""

import heapq
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

CELL_SEPARATOR = " | "
# Cells that are followed by another column wrap at this many characters.
WRAP_WIDTH = 80
# Alignment budget: the larger of a fixed allowance and a multiple of the table's unpadded size.
_FREE_PADDING = 1 << 16
_PADDING_PER_CHARACTER = 30
_LINE_WRAP_PATTERN = re.compile(rf"(.{{1,{WRAP_WIDTH}}}(?= |\Z)|.{{{WRAP_WIDTH}}}) *")


@dataclass(slots=True)
class Cell:
    """A cell's text `lines` and its span in `columns` and `rows`; 0 rows span to the group end."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    wraps: bool = True
    first_column: int = 0


Row = list[Cell]


def render_table_lines(groups: Sequence[Sequence[Row]]) -> Iterator[str]:
    """Yield the text lines of a table's row groups, with each cell aligned to its column.

    If the output would be almost all padding, as with staggered row spans, alignment is skipped:
    cells stay in the same order and on the same lines, joined by a single separator.
    """
    rows = [row for group in groups for row in _assign_cell_columns(group)]
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = [
        (row, line_idx, indices)
        for row in rows
        for line_idx, indices in enumerate(_group_cells_by_line(row))
    ]

    text_size = sum(
        len(CELL_SEPARATOR) + sum(map(len, cell.lines)) for row in rows for cell in row
    )
    padded_size = sum(
        offsets[row[indices[-1]].first_column] for row, _, indices in lines if indices
    )
    for row, line_idx, indices in lines:
        if not indices or padded_size > max(
            _FREE_PADDING, _PADDING_PER_CHARACTER * text_size
        ):
            yield CELL_SEPARATOR.join(
                row[cell_idx].lines[line_idx] for cell_idx in indices
            )
            continue
        parts, line_width = [], 0
        for cell in row[: indices[-1] + 1]:
            text = cell.lines[line_idx] if line_idx < len(cell.lines) else ""
            prefix = (
                CELL_SEPARATOR.rjust(offsets[cell.first_column] - line_width)
                if parts
                else ""
            )
            parts.append(prefix + text)
            line_width += len(prefix) + _width(text)
        yield "".join(parts)


def _assign_cell_columns(rows: Sequence[Row]) -> Iterator[Row]:
    """Set each cell's first column, adding one placeholder per range covered by row spans."""
    # Alternating start and stop columns of the covered ranges, and the spans that end at each row.
    bounds, spans_by_end_row = [], defaultdict(list)

    def toggle_bounds(*columns: int) -> None:
        for column in columns:
            index = bisect_left(bounds, column)
            if bounds[index : index + 1] == [column]:
                del bounds[index]
            else:
                bounds.insert(index, column)

    for row_idx, row in enumerate(rows):
        toggle_bounds(*spans_by_end_row.pop(row_idx, ()))
        output_row, column = [], 0
        for cell in row:
            if (bound_idx := bisect_right(bounds, column)) % 2:
                output_row.append(
                    Cell([], bounds[bound_idx] - column, first_column=column)
                )
                column, bound_idx = bounds[bound_idx], bound_idx + 1
            cell.first_column, column = column, column + cell.columns
            output_row.append(cell)
            if cell.rows != 1:
                span = cell.first_column, min(
                    [column, *bounds[bound_idx : bound_idx + 1]]
                )
                toggle_bounds(*span)
                spans_by_end_row[row_idx + cell.rows] += span
        yield output_row


def _compute_column_offsets(cells: Sequence[Cell]) -> dict[int, int]:
    """Wrap cell text in place and return the offset of each column in which a cell starts.

    A spanning cell's width is divided evenly among those of the columns that it spans.
    """
    columns = sorted({cell.first_column for cell in cells})
    width_constraints = defaultdict(list)
    for cell in cells:
        first = bisect_left(columns, cell.first_column)
        stop = bisect_left(columns, cell.first_column + cell.columns)
        if stop < len(columns):
            if cell.wraps:
                cell.lines = [part for line in cell.lines for part in _wrap_line(line)]
            required_width = max(map(_width, cell.lines), default=0) + len(
                CELL_SEPARATOR
            )
            width_constraints[first].append((-required_width // (stop - first), stop))

    widths = []
    max_heap = [(-len(CELL_SEPARATOR), len(columns))]
    for column in range(len(columns)):
        for constraint in width_constraints[column]:
            heapq.heappush(max_heap, constraint)
        while max_heap[0][1] <= column:
            heapq.heappop(max_heap)
        widths.append(-max_heap[0][0])
    return dict(zip(columns, accumulate(widths, initial=0)))


def _group_cells_by_line(row: Row) -> list[list[int]]:
    """Return, for each line of a row, the indices of the cells that have text on that line."""
    lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
    for cell_idx, cell in enumerate(row):
        for indices, text in zip(lines, cell.lines):
            if text:
                indices.append(cell_idx)
    return lines


def _wrap_line(line: str) -> list[str]:
    return [line] if len(line) <= WRAP_WIDTH else _LINE_WRAP_PATTERN.findall(line)


def _width(text: str) -> int:
    """Return the display width of `text` in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )
