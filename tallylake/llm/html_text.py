"""Extract the visible text of web pages, laid out as in a text browser.

Paragraphs and headings are separated by a blank line and other blocks by a line break. List items get a bullet or
number and a hanging indent, block quotes are indented, preformatted text keeps its whitespace, and table cells are
aligned in columns. No boilerplate removal is applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from string import ascii_lowercase
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallylake.llm.batches import bounded_slices
from tallylake.llm.frames import valid_text
from tallylake.llm.html_styles import Styles
from tallylake.llm.html_tree import HEADINGS, LISTS, Element, parse, tags

BULLET = "* "
INDENT = "  "
COLUMN_GAP = 2

# Wider cells are rendered in full without widening the column further, so one long cell cannot pad every other row.
MAX_COLUMN_WIDTH = 80
# Cell spans are clamped to this column, which bounds the padding that a few bytes of markup can generate.
MAX_SPANNED_COLUMNS = 100

SPACED = HEADINGS | LISTS | tags("blockquote dl figure hr p pre table")
INDENTED = tags("blockquote dd")

# Input types that do not render their value as text.
TEXTLESS_INPUTS = tags("checkbox color file hidden image password radio range")

# Lookup tables for list markers: the list style for each "type" attribute value, and Roman numeral values.
LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}

_COLLAPSIBLE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*([-+]?[0-9]{1,9})")
_MARKER_STYLE = re.compile(
    r"\b(?:decimal|(lower|upper)-(alpha|latin|roman)|(circle|disc|square))\b"
)
_SECTION_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}


class _LineBuffer:
    """A buffer of rendered lines. Spaces and blank lines are deferred until more text follows, so repeats collapse."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space_due = self._blank_due = False

    def _add(self, text: str) -> None:
        if self._blank_due and self._lines and self._lines[-1]:
            self._lines.append("")
        self._parts.append(" " + text if self._space_due and self._parts else text)
        self._space_due = self._blank_due = False

    def write(self, text: str, white_space: str = "normal") -> None:
        if white_space.startswith(("pre", "break")):
            for index, line in enumerate(text.split("\n")):
                if index:
                    self.break_line()
                if white_space == "pre-line":
                    self.write(line)
                elif line:
                    self._add(line)
            return
        text = _COLLAPSIBLE.sub(" ", text)
        self._space_due |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._add(stripped)
            self._space_due = text.endswith(" ")

    def break_line(self) -> None:
        self._lines.append(
            "".join(self._parts).replace("\xa0", " ").replace("\xad", "").rstrip()
        )
        self._parts = []

    def separate(self, blank_line: bool) -> None:
        if self._parts:
            self.break_line()
        self._blank_due |= blank_line

    def add_block(self, lines: Iterable[str], first_prefix: str = "") -> None:
        self.separate(False)
        for index, line in enumerate(lines):
            self._add((" " * len(first_prefix) if index else first_prefix) + line)
            self.break_line()

    def finish(self) -> list[str]:
        self.separate(False)
        nonempty_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[nonempty_indices[0] : nonempty_indices[-1] + 1]
            if nonempty_indices
            else []
        )


def _format_numeral(number: int, system: str | None) -> str:
    """Format a number as letters or Roman numerals, falling back to decimal if the system cannot represent it."""
    numeral = ""
    if system == "roman" and 0 < number < 4000:
        for symbol, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    while system in ("alpha", "latin") and number > 0:
        number, letter_index = divmod(number - 1, len(ascii_lowercase))
        numeral = ascii_lowercase[letter_index] + numeral
    return numeral or str(number)


def _list_style(element: Element, style: dict[str, str], default: str) -> str:
    return style.get("list-style") or LIST_TYPES.get(
        element.attributes.get("type"), default
    )


@dataclass
class _ListState:
    """A list's marker style and next item number."""

    style: str = "disc"
    number: int = 1
    step: int = 1

    def marker(self, item: Element, style: dict[str, str]) -> str:
        number = _get_int_attribute(item, "value", self.number)
        list_style = _list_style(item, style, self.style)
        self.number = number + self.step
        match = _MARKER_STYLE.search(list_style)
        if not match:
            return "" if "none" in list_style.split() else BULLET
        case, system, is_bullet = match.groups()
        marker = BULLET if is_bullet else f"{_format_numeral(number, system)}. "
        return marker.upper() if case == "upper" else marker


@dataclass(frozen=True)
class _RenderContext:
    """Rendering state inherited by an element's children."""

    styles: Styles
    visibility: str = "visible"
    white_space: str = "normal"
    within: _ListState | None = None

    def enter(self, element: Element) -> tuple[dict[str, str], _RenderContext]:
        """Return the element's own properties and the context for its children."""
        style, child_styles = self.styles.enter(element)
        if len(style) == 1 and child_styles is self.styles:
            return style, self
        properties = {
            name.replace("-", "_"): style.get(name, "inherit")
            for name in ("visibility", "white-space")
        }
        overrides = {
            name: value
            for name, value in properties.items()
            if value not in ("inherit", "unset")
        }
        return style, replace(self, styles=child_styles, **overrides)


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    align: str
    lines: list[str]


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 1 + (east_asian_width(char) in "WF") for char in line
    )


def _align_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        min_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            min_width - sum(widths[cell.column : cell.column + cell.span]), 0
        )
    offsets = list(accumulate(widths, initial=0))
    for row in rows:
        for line_index in range(max((len(cell.lines) for cell in row), default=0)):
            row = [cell for cell in row if line_index < len(cell.lines)]
            parts, cursor = [], 0
            for cell in row:
                text = cell.lines[line_index]
                text_width = _display_width(cell.lines[line_index])
                slack = max(
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - COLUMN_GAP
                    - text_width,
                    0,
                )
                align_offset = {"right": slack, "center": slack // 2}.get(cell.align, 0)
                text_start = (
                    offsets[min(cell.column, MAX_SPANNED_COLUMNS)] + align_offset
                )
                padding = max(text_start - cursor, COLUMN_GAP if parts else 0)
                parts.append(" " * padding + text)
                cursor += padding + text_width
            yield "".join(parts)


def _iter_displayed_elements(
    elements: Iterable[Element], context: _RenderContext
) -> Iterator[tuple[Element, dict[str, str], _RenderContext]]:
    for element in elements:
        style, child_context = context.enter(element)
        if style["display"] != "none":
            yield element, style, child_context


def _section_rows(section: Element, context: _RenderContext) -> Iterator[list[_Cell]]:
    rowspan_ends: dict[int, int] = {}
    for row_index, (row, _, row_context) in enumerate(
        _iter_displayed_elements(section.children, context)
    ):
        cells, column = [], 0
        for cell, style, cell_context in _iter_displayed_elements(
            row.children, row_context
        ):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            colspan = max(
                min(
                    _get_int_attribute(cell, "colspan", 1), MAX_SPANNED_COLUMNS - column
                ),
                1,
            )
            if column < MAX_SPANNED_COLUMNS:
                rowspan = _get_int_attribute(cell, "rowspan", 1) or len(
                    section.children
                )
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), row_index + rowspan)
                )
            if lines := _block(cell.children, cell_context):
                align = (
                    style.get("text-align") or cell.attributes.get("align", "").lower()
                )
                cells.append(_Cell(column, colspan, align, lines))
            column += colspan
        yield cells


def _render_table(table: Element, context: _RenderContext, out: _LineBuffer) -> None:
    context = replace(context, within=None)
    rows = []
    for section, _, section_context in _iter_displayed_elements(
        sorted(table.children, key=lambda child: _SECTION_ORDER[child.tag]), context
    ):
        if section.tag == "caption":
            out.add_block(_block(section.children, section_context))
        else:
            rows.extend(_section_rows(section, section_context))
    out.add_block(_align_rows(rows))


def _create_list_state(element: Element, style: dict[str, str]) -> _ListState:
    if element.tag != "ol":
        return _ListState(_list_style(element, style, "disc"))
    list_style = _list_style(element, style, "decimal")
    if "reversed" not in element.attributes:
        return _ListState(list_style, _get_int_attribute(element, "start", 1))
    item_count = sum(
        isinstance(child, Element) and child.tag == "li" for child in element.children
    )
    return _ListState(list_style, _get_int_attribute(element, "start", item_count), -1)


def _render_content(
    element: Element,
    style: dict[str, str],
    is_block: bool,
    context: _RenderContext,
    out: _LineBuffer,
) -> None:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "br":
        out.break_line()
    elif tag == "table":
        _render_table(element, context, out)
    elif tag in LISTS:
        _render_nodes(
            children, replace(context, within=_create_list_state(element, style)), out
        )
    elif tag == "li" and is_block:
        marker = (context.within or _ListState()).marker(element, style)
        out.add_block(_block(children, context), marker)
    elif tag in INDENTED and is_block:
        out.add_block(_block(children, context), INDENT)
    elif tag == "details" and "open" not in attributes:
        _render_nodes(
            [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1],
            context,
            out,
        )
    elif tag == "input" and attributes.get("type", "").lower() not in TEXTLESS_INPUTS:
        _render_nodes([f" {attributes.get('value', '')} "], context, out)
    else:
        _render_nodes(children, context, out)


def _render_nodes(
    nodes: Iterable[Element | str], context: _RenderContext, out: _LineBuffer
) -> None:
    for node in nodes:
        if isinstance(node, str):
            out.write(
                " " if context.visibility in ("hidden", "collapse") else node,
                context.white_space,
            )
            continue
        if node.strays:
            _render_nodes(node.strays, context, out)
        style, child_context = context.enter(node)
        if style["display"].startswith(("inline", "contents")):
            _render_content(node, style, False, child_context, out)
        elif style["display"] != "none":
            blank_line = node.tag in SPACED and not (
                node.tag in LISTS and context.within
            )
            out.separate(blank_line)
            _render_content(node, style, True, child_context, out)
            out.separate(blank_line)


def _block(nodes: Iterable[Element | str], context: _RenderContext) -> list[str]:
    out = _LineBuffer()
    _render_nodes(nodes, context, out)
    return out.finish()


def visible_text(html: str) -> str:
    root, stylesheets = parse(html)
    return "\n".join(_block([root], _RenderContext(Styles.of(stylesheets))))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``, without shuffling or reading other columns.

    Null pages, empty pages and pages with no visible content produce an empty string. Malformed markup is repaired,
    truncated tags are dropped, and pages are rendered in full regardless of length or depth. Duplicate rows are
    preserved, and empty input returns no rows.
    """

    @arrow_udf("string")
    def render(html: pa.Array) -> pa.Array:
        chunks = [
            pa.array(map(visible_text, html[rows].to_pylist()), pa.string())
            for rows in bounded_slices(html)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return pages.withColumn("text", render(valid_text("html")))
