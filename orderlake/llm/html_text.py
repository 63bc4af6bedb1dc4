"""Extract visible text from HTML, with a layout similar to a text browser's.

Blocks start on new lines. Paragraphs, headings, lists and tables are separated by a blank line.
List items get a bullet or number with a hanging indent. Table cells are padded into columns.
Tables too wide for that are treated as layout tables, and their cells are rendered sequentially.

Visibility depends on the element's tag, the ``hidden`` attribute and the page's own styles.
No resources are fetched and no scripts are run. Rendering is row-wise and requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate, groupby
from string import ascii_lowercase
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import Column

from orderlake.llm.corpus import apply_text_udf
from orderlake.llm.html_style import PageStyles
from orderlake.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    TABLE_PARTS,
    Element,
    parse_html,
)

# Tags grouped by default browser rendering: hidden, with margins, on new lines, or preformatted.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))

# Layout limits that keep padding proportional to the page size. Text is never truncated.
_MAX_INDENT = 64
_MAX_TABLE_WIDTH = 200
_MAX_TABLE_DEPTH = 8
_CELL_GAP = 2

# The Roman numerals from 0 to 9, and the letters for one, five and ten at each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("m??", "cdm", "xlc", "ivx")

_COLLAPSIBLE = re.compile(r"[ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*(-?\d{1,9})", re.ASCII)


def extract_visible_text(html: Column | str) -> Column:
    """Extract each page's visible text. Null or textless pages give an empty string; never raises."""
    return apply_text_udf(
        lambda pages: pa.array(map(render, pages.to_pylist()), pa.string()),
        "string",
        html,
    )


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    buffer, body = _TextBuffer(), parse_html(html)
    # Use a stack of generators, one per element, to avoid recursion on deeply nested pages.
    stack = [_render_element(body, _RenderContext(buffer, PageStyles(body)))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return "\n".join(buffer.finish())


class _TextBuffer:
    """A buffer that accumulates rendered text line by line."""

    def __init__(self):
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._owes_blank = False
        self.indent = 0
        # Pending list markers (bullets and numbers) that replace the next line's indent.
        self.markers = ""

    def write(self, text: str) -> None:
        """Append inline text, collapsing whitespace and stripping it at the start of a line."""
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE.sub(" ", text)
        if not self._parts or self._parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._parts.append(text)

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.new_line()
            if line:
                self._parts.append(line)

    def new_line(self) -> None:
        """End the current line, even if it is empty."""
        text = "".join(self._parts).rstrip()
        self._parts.clear()
        if text:
            if self._owes_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append(self.markers.ljust(self.indent) + text)
            self._owes_blank, self.markers = False, ""
        elif self._lines:
            self._lines.append("")

    def set_off(self, needs_blank_line: bool) -> None:
        """Mark a block boundary. Adjacent boundaries share one line break and blank line."""
        if self._parts:
            self.new_line()
        self._owes_blank |= needs_blank_line

    def finish(self) -> list[str]:
        self.set_off(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


@dataclass
class _Cell:
    row: int
    columns: range
    align: str
    canvas: _TextBuffer = field(default_factory=_TextBuffer)


class _TableGrid:
    """A grid that positions table cells, accounting for ``rowspan`` and ``colspan``."""

    def __init__(self):
        self._cells: list[_Cell] = []
        self._row = self._column = 0
        self._taken_until: dict[int, int] = {}

    def new_row(self) -> None:
        self._row, self._column = self._row + 1, 0

    def new_cell(self, element: Element, align: str) -> _TextBuffer:
        while self._taken_until.get(self._column, 0) > self._row:
            self._column += 1
        columns = range(
            self._column,
            self._column + max(1, _parse_int_attribute(element, "colspan", 1)),
        )
        for column in range(columns.start, min(columns.stop, _MAX_TABLE_WIDTH)):
            self._taken_until[column] = self._row + _parse_int_attribute(
                element, "rowspan", 1
            )
        self._column = columns.stop
        self._cells.append(_Cell(self._row, columns, align))
        return self._cells[-1].canvas

    def lines(self) -> Iterator[str]:
        non_empty_cells = [
            (cell, lines) for cell in self._cells if (lines := cell.canvas.finish())
        ]
        offsets = _compute_column_offsets(non_empty_cells)
        if not offsets:
            yield from (line for _, lines in non_empty_cells for line in lines)
            return
        for _, cells in groupby(non_empty_cells, lambda entry: entry[0].row):
            row_lines: dict[int, str] = {}
            for cell, lines in cells:
                left = offsets[cell.columns.start]
                right = offsets[cell.columns.stop] - _CELL_GAP
                for line_index, line in enumerate(lines):
                    prefix = row_lines.get(line_index, "")
                    padding = right - left - _display_width(line)
                    start = left + {"right": padding, "center": padding // 2}.get(
                        cell.align, 0
                    )
                    row_lines[line_index] = (
                        prefix + " " * (start - _display_width(prefix)) + line
                    )
            yield from row_lines.values()


@dataclass
class _ListCounter:
    """List numbering state. ``upcoming`` is the next item number, or ``None`` for bullets."""

    upcoming: int | None
    step: int = 1
    kind: str = "1"

    def marker(self, item: Element) -> str:
        if self.upcoming is None:
            return "* "
        number = _parse_int_attribute(item, "value", self.upcoming)
        self.upcoming = number + self.step
        return f"{_format_list_number(number, self.kind)}. "


@dataclass(frozen=True)
class _RenderContext:
    """Rendering state that an element inherits from its ancestors."""

    canvas: _TextBuffer
    styles: PageStyles
    is_visible: bool = True
    is_verbatim: bool = False
    numbering: _ListCounter | None = None
    grid: _TableGrid | None = None
    table_depth: int = 0


def _render_element(
    element: Element, parent_context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Render an element, yielding each child element for the caller to render before resuming."""
    tag, attributes = element.tag, element.attributes
    style = parent_context.styles.of(element)
    display = style.get("display") or ("none" if "hidden" in attributes else None)
    if (
        tag in _NON_RENDERED_TAGS
        or display == "none"
        or tag == "dialog"
        and "open" not in attributes
    ):
        return
    context = _derive_context(element, style, parent_context)
    buffer = context.canvas
    indent = context.canvas.indent
    is_block = (
        not display.startswith(("inline", "contents"))
        if display
        else tag in _LINE_BREAK_TAGS
    )
    needs_blank_line = tag in _BLANK_LINE_TAGS and not (
        tag in LISTS and parent_context.numbering
    )
    if is_block:
        buffer.set_off(needs_blank_line)
        if tag == "li" and indent < _MAX_INDENT:
            marker = (parent_context.numbering or _ListCounter(None)).marker(element)
            buffer.markers = buffer.markers.ljust(indent) + marker
            buffer.indent += len(marker)
        elif tag in ("blockquote", "dd") and indent < _MAX_INDENT:
            buffer.indent += 2

    for child in _get_visible_children(element):
        if not isinstance(child, str):
            yield child, context
        elif context.is_visible:
            (buffer.write_verbatim if context.is_verbatim else buffer.write)(child)

    if tag == "br":
        buffer.new_line()
    elif tag == "table" and context.grid:
        buffer.set_off(False)
        buffer.write_verbatim("\n".join(context.grid.lines()))
    if is_block:
        buffer.set_off(needs_blank_line)
        buffer.indent, buffer.markers = indent, buffer.markers[:indent]


def _derive_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    """Return the rendering context for an element's children."""
    tag = element.tag
    if style.get("visibility") in ("collapse", "hidden", "visible"):
        context = replace(context, is_visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = replace(
            context, is_verbatim=style.get("white-space", "pre").startswith("pre")
        )
    if tag in LISTS:
        return replace(context, numbering=_create_list_counter(element))
    if tag == "table":
        grid = _TableGrid() if context.table_depth < _MAX_TABLE_DEPTH else None
        return replace(context, grid=grid, table_depth=context.table_depth + 1)
    if context.grid and tag == "tr":
        context.grid.new_row()
    elif context.grid and tag in CELLS:
        align = style.get("text-align") or element.attributes.get("align", "").lower()
        return replace(
            context, canvas=context.grid.new_cell(element, align), numbering=None
        )
    return context


def _get_visible_children(element: Element) -> list[Element | str]:
    """Return children to render: only the summary of closed details, no leading preformatted newline."""
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child for child in children if getattr(child, "tag", None) == "summary"
        ][:1]
    if element.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _compute_column_offsets(cells: list[tuple[_Cell, list[str]]]) -> list[int] | None:
    """Return each column's start offset plus the end offset, or ``None`` if the table is too wide."""
    if any(cell.columns.stop > _MAX_TABLE_WIDTH for cell, _ in cells):
        return None
    widths = [0] * _MAX_TABLE_WIDTH
    for cell, lines in sorted(cells, key=lambda entry: len(entry[0].columns)):
        available_width = sum(widths[cell.columns.start : cell.columns.stop])
        widths[cell.columns[-1]] += max(
            0, max(map(_display_width, lines)) + _CELL_GAP - available_width
        )
    return (
        list(accumulate(widths, initial=0)) if sum(widths) <= _MAX_TABLE_WIDTH else None
    )


def _create_list_counter(element: Element) -> _ListCounter:
    """Create a list element's counter. Reversed lists count down to 1 unless ``start`` is set."""
    if element.tag != "ol":
        return _ListCounter(None)
    start, step = 1, 1
    if "reversed" in element.attributes:
        start = sum(getattr(child, "tag", None) == "li" for child in element.children)
        step = -1
    return _ListCounter(
        _parse_int_attribute(element, "start", start),
        step,
        element.attributes.get("type", "1"),
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (types a, A) or Roman numerals (i, I), falling back to digits."""
    letters = ""
    if list_type in ("i", "I") and 0 < number < 4000:
        for digit, symbols in zip(f"{number:04}", _ROMAN_PLACES, strict=True):
            letters += _ROMAN_DIGITS[int(digit)].translate(
                str.maketrans("ivx", symbols)
            )
    elif list_type in ("a", "A"):
        while number > 0:
            number, remainder = divmod(number - 1, len(ascii_lowercase))
            letters = ascii_lowercase[remainder] + letters
    return (letters.upper() if list_type.isupper() else letters) or str(number)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return a line's width in terminal columns, approximated for lines too long for a table."""
    if line.isascii() or len(line) > 4 * _MAX_TABLE_WIDTH:
        return len(line)
    return sum(
        2 if east_asian_width(char) in "WF" else 1
        for char in line
        if not combining(char)
    )
