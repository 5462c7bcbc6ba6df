"""Extract the visible text of web pages, laid out as a text browser would render it."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from registrum.llm.batches import make_text_udf
from registrum.llm.html_styles import apply_styles
from registrum.llm.html_tables import (
    CELL_SEPARATOR,
    WRAP_WIDTH,
    Cell,
    render_table_lines,
)
from registrum.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    HtmlTree,
)

# Elements that are never rendered, that preserve whitespace, and that have vertical margins.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc metadata rp template video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
BLANK_LINE_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
# Input types whose value is not rendered as text.
NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
# Roman numerals and their values, in descending order.
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Each table re-pads every line of its nested tables, so padding is skipped beyond this depth.
_MAX_TABLE_DEPTH = 12
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# A layout task: a generator that yields the subtasks that must finish before it resumes.
Work = Iterator["Work"]


def with_visible_text(pages_df: DataFrame) -> DataFrame:
    """Add `title` and visible `text` columns extracted from the full `html`, without a shuffle.

    Block elements start a new line, and paragraphs, headings, lists and tables are surrounded by
    blank lines. List items are prefixed with a dash or number, table cells are aligned in columns
    and wrapped if wide, and form fields show their values. Scripts, templates, comments, and closed
    dialogs and details are omitted, as is anything hidden on screen by the `hidden` attribute or
    the page's own CSS cascade.

    Nesting depth and cell spans are unlimited, and output size stays linear in page size. To
    guarantee this, only excessive padding is dropped: indentation is capped at the line width, and
    cells are separated but not aligned in tables that are very sparse or nested inside twelve
    others.

    Malformed markup is repaired, never rejected. A null or empty page gives empty text, and a
    missing title gives null. All rows are preserved, including duplicates. Existing `title` and
    `text` columns are overwritten.
    """
    rendered = make_text_udf(
        pages_df.sparkSession,
        lambda chunk: list(map(render_page, chunk)),
        "title string, text string",
    )("html")
    return pages_df.withColumns({"title": rendered["title"], "text": rendered["text"]})


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    tree = HtmlTree(html)
    apply_styles(tree)
    flow = _TextFlow()
    task_stack = [
        flow.place([tree.root], _Style(block=True, visible=True, verbatim=False))
    ]
    while task_stack:
        if subtask := next(task_stack[-1], None):
            task_stack.append(subtask)
        else:
            task_stack.pop()
    return tree.title, "\n".join(flow.finish())


class _Style(NamedTuple):
    block: bool
    visible: bool
    verbatim: bool

    def of(self, child: Element) -> "_Style | None":
        """Return the computed style of a child, or None if it is excluded from layout."""
        tag = child.tag
        attributes = child.attributes
        style = child.style
        default_display = "block" if tag in _LINE_BREAK_TAGS else "inline"
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            default_display = "none"
        if (
            tag in HIDDEN_TAGS
            or (display := style.get("display", default_display)) == "none"
        ):
            return None
        visibility_map = {"visible": True, "hidden": False, "collapse": False}
        default_whitespace = (
            "pre" if self.verbatim or tag in PREFORMATTED_TAGS else "normal"
        )
        return _Style(
            not display.startswith(("inline", "contents")),
            visibility_map.get(style.get("visibility"), self.visible),
            style.get("white-space", default_whitespace).startswith("pre"),
        )


@dataclass
class _Numbering:
    """Counter for an ordered list: the `next` number, the `step` and the numeral `kind`."""

    next: int
    step: int
    kind: str

    @classmethod
    def of(cls, ordered_list: Element, style: _Style) -> "_Numbering":
        kind = ordered_list.attributes.get("type", "1")
        if "reversed" not in ordered_list.attributes:
            return cls(_parse_int_attribute(ordered_list, "start", 1), 1, kind)
        items = [
            item
            for item in ordered_list.children
            if _get_tag(item) == "li" and style.of(item)
        ]
        return cls(_parse_int_attribute(ordered_list, "start", len(items)), -1, kind)

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return (
            f"{_format_list_number(number, item.attributes.get('type', self.kind))}. "
        )


class _TextFlow:
    """Accumulates the rendered lines of a page, or of a cell nested in `table_depth` tables."""

    def __init__(self, table_depth: int = 0):
        self._grids = table_depth
        self._has_grid = False
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blank_due = False
        self._numbering: _Numbering | None = None
        # Total marker width of the open list items, and the markers pending until text is written.
        self._indent = 0
        self._markers: list[str] = []

    def finish(self) -> list[str]:
        """Flush the current line, strip trailing blank lines and return all lines."""
        self._gap(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        self._blank_due = False
        return self._lines

    def place(self, nodes: list[Element | str], parent_style: _Style) -> Work:
        """Lay out the children of an element."""
        for node in nodes:
            if isinstance(node, str):
                self._text(node, parent_style)
            elif style := parent_style.of(node):
                has_margin = node.tag in BLANK_LINE_TAGS and not (
                    node.tag in LIST_TAGS and self._indent
                )
                if style.block:
                    self._gap(has_margin)
                yield self._content(node, style)
                if style.block:
                    self._gap(has_margin)

    def _content(self, element: Element, style: _Style) -> Work:
        tag, attributes, children = element.tag, element.attributes, element.children
        if tag == "table":
            return self._table(element, style)
        if tag in LIST_TAGS:
            return self._list(element, style)
        if tag == "li" and style.block:
            return self._item(element, style)
        if tag == "br":
            self._break()
        elif (
            tag == "input"
            and attributes.get("type", "").lower() not in NON_TEXT_INPUT_TYPES
        ):
            children = [f" {value} "] if (value := attributes.get("value")) else []
        elif tag == "details" and "open" not in attributes:
            children = [child for child in children if _get_tag(child) == "summary"]
        return self.place(children, style)

    def _text(self, text: str, style: _Style) -> None:
        if not style.visible:
            return
        if style.verbatim:
            first_line, *remaining_lines = text.split("\n")
            self._write(first_line)
            for line in remaining_lines:
                self._break()
                self._write(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._write(
                text.lstrip(" ")
                if not self._line or self._line[-1][-1] == " "
                else text
            )

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._blank_due and self._lines and self._lines[-1]:
            self._lines.append("")
        self._blank_due = False
        if self._indent and not self._line:
            self._line.append(
                "".join(self._markers).rjust(min(self._indent, WRAP_WIDTH))
            )
            self._markers.clear()
        self._line.append(text)

    def _break(self) -> None:
        if self._line or (self._lines and not self._markers):
            self._lines.append("".join(self._line).replace("\xa0", " ").rstrip(" "))
            self._line.clear()

    def _gap(self, add_blank_line: bool) -> None:
        if self._line:
            self._break()
        self._blank_due |= add_blank_line and not self._markers

    def _list(self, element: Element, style: _Style) -> Work:
        outer_numbering = self._numbering
        self._numbering = _Numbering.of(element, style) if element.tag == "ol" else None
        yield self.place(element.children, style)
        self._numbering = outer_numbering

    def _item(self, item: Element, style: _Style) -> Work:
        marker = self._numbering.marker(item) if self._numbering else "- "
        self._markers.append(marker)
        self._indent += len(marker)
        yield self._list(item, style)
        if self._markers:
            self._markers.pop()
        else:
            self.finish()
        self._indent -= len(marker)

    def _table(self, table: Element, style: _Style) -> Work:
        """Lay out a table, with captions and other non-cell content above it.

        A single-cell table is rendered as just its content.
        """
        non_cell_tasks = []

        def iter_parts(
            parent: Element, inherited: _Style, tags: frozenset | set
        ) -> Iterator[tuple]:
            for child in parent.children:
                if _get_tag(child) not in tags:
                    verbatim = inherited.verbatim and not isinstance(child, str)
                    non_cell_tasks.append(
                        self.place([child], inherited._replace(verbatim=verbatim))
                    )
                elif child_style := inherited.of(child):
                    yield child, child_style

        row_groups = [
            [list(iter_parts(*row, CELL_TAGS)) for row in iter_parts(*group, {"tr"})]
            for group in iter_parts(table, style, ROW_GROUP_TAGS)
        ]
        yield from non_cell_tasks
        self._gap(False)
        rows = [row for group in row_groups for row in group]
        if sum(map(len, rows)) > 1 and self._grids < _MAX_TABLE_DEPTH:
            yield self._grid(row_groups)
            return
        for row in rows:
            for index, (cell, cell_style) in enumerate(row):
                self._write(CELL_SEPARATOR if index and self._line else "")
                yield self._list(cell, cell_style)
            self._gap(False)

    def _grid(self, row_groups: list[list[list]]) -> Work:
        for row in (row for group in row_groups for row in group):
            for index, (cell, style) in enumerate(row):
                cell_flow = _TextFlow(self._grids + 1)
                yield cell_flow.place(cell.children, style)
                colspan = _parse_int_attribute(cell, "colspan", 1)
                rowspan = _parse_int_attribute(cell, "rowspan", 1)
                spans = max(colspan, 1), rowspan if rowspan >= 0 else 1
                row[index] = Cell(
                    cell_flow.finish(), *spans, wraps=not cell_flow._has_grid
                )
        self._has_grid = True
        for line in render_table_lines(row_groups):
            self._write(line)
            self._break()


def _get_tag(node: Element | str) -> str | None:
    return getattr(node, "tag", None)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per `list_type`, falling back to digits."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            text += numeral * count
    return (text.upper() if list_type.isupper() else text) or str(number)
