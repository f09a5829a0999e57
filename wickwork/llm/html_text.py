"""Extract the visible text of web pages, with a layout similar to a text browser's."""

import re
from itertools import accumulate, zip_longest
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import make_text_udf
from wickwork.llm.html_styles import StyleSheet
from wickwork.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    TreeBuilder,
)
from wickwork.llm.tables import pack_rows, unpack_rows
from wickwork.operators.frames import evaluate_once

# Tags that start a new line, tags also surrounded by blank lines, and tags that preserve whitespace.
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

_INDENT = _GUTTER = "  "
# Wider cells overflow their column instead of adding padding to every other cell. Text is never truncated.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMNS = 100
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and visible ``text`` extracted from each page's ``html``.

    Excludes scripts, styles, templates, comments, closed dialogs and details, and anything hidden by the ``hidden``
    attribute, an inline style or a simple rule in an embedded style sheet; external style sheets are not
    fetched. Block elements start a new line, and blank lines surround paragraphs, headings, lists and tables. List
    items get a bullet or a number and are indented by depth, table cells are padded into columns, and
    ``pre`` preserves whitespace.

    Returns one row per input row, regardless of id, without a shuffle. ``text`` is null for null HTML and
    empty for HTML with no visible text; ``title`` is null if missing. Malformed, very long and deeply
    nested markup is parsed in full. Invalid UTF-8 bytes become replacement characters.
    """
    page = make_text_udf(_render_pages, "title string, text string")(
        F.make_valid_utf8("row.html")
    )
    return unpack_rows(
        evaluate_once(pack_rows(pages), page=page).select("row", "page.*"),
        "title",
        "text",
    )


def _render_pages(pages: pa.Array) -> dict:
    titles, texts = zip(
        *(
            (None, None) if html is None else render_page(html)
            for html in pages.to_pylist()
        )
    )
    return {
        "title": pa.array(titles, pa.string()),
        "text": pa.array(texts, pa.string()),
    }


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    tree = TreeBuilder(html)
    if (stylesheet := StyleSheet("\n".join(tree.css))).rules:
        tree = TreeBuilder(html, stylesheet)
    return tree.title, "\n".join(_LayoutBox(tree.root).lines)


class _LayoutBox:
    """An element's content rendered as ``lines``. Blank lines between adjacent blocks collapse into one."""

    def __init__(self, element: Element, preformatted: bool = False):
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._gap = False
        self._flow(element, preformatted)
        self._break()

    def _flow(self, parent: Element, preformatted: bool) -> None:
        step = -1 if "reversed" in parent.attributes else 1
        item_number = _get_int_attribute(
            parent, "start", len(_find_children(parent, {"li"})) if step < 0 else 1
        )
        for child in parent.children:
            if isinstance(child, str):
                self._write(child, preformatted)
            elif child.tag == "br":
                self._break(gap=not self._pieces)
            elif child.tag == "li" and _is_block(child):
                item_number = _get_int_attribute(child, "value", item_number)
                self._break()
                self._add(
                    _indent_lines(
                        _LayoutBox(child, preformatted).lines,
                        f"{item_number}. " if parent.tag == "ol" else "* ",
                    )
                )
                item_number += step
            else:
                whitespace_mode = child.style.get(
                    "white-space",
                    "pre" if preformatted or child.tag in _PREFORMATTED_TAGS else "",
                )
                self._element(
                    child,
                    whitespace_mode.startswith("pre"),
                    nested=parent.tag == "li" and child.tag in LIST_TAGS,
                )

    def _element(self, element: Element, preformatted: bool, nested: bool) -> None:
        if not _is_block(element):
            self._flow(element, preformatted)
            return
        gap = element.tag in _BLANK_LINE_TAGS and not nested
        self._break(gap)
        if element.tag == "table":
            self._add(_render_table(element, preformatted))
        elif element.tag in ("blockquote", "dd"):
            self._add(_indent_lines(_LayoutBox(element, preformatted).lines, _INDENT))
        else:
            self._flow(element, preformatted)
        self._break(gap)

    def _write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                if line or self._pieces or (self.lines and not self._gap):
                    self._add(["".join([*self._pieces, line])])
                    self._pieces = []
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _break(self, gap: bool = False) -> None:
        if line := "".join(self._pieces).rstrip():
            self._add([line])
        self._pieces, self._gap = [], self._gap or gap

    def _add(self, lines: list[str]) -> None:
        if lines:
            self.lines += ["", *lines] if self._gap and self.lines else lines
            self._gap = False


def _render_table(table: Element, preformatted: bool) -> list[str]:
    """Render the caption and any content misplaced outside the cells, then the rows in aligned columns."""
    sections = sorted(
        _find_children(table, TABLE_SECTION_TAGS),
        key=lambda section: ("thead", "tbody", "tfoot").index(section.tag),
    )
    rows = [row for section in sections for row in _find_children(section, {"tr"})]
    non_cell_content = Element("div")
    structural_tags = TABLE_SECTION_TAGS | CELL_TAGS | {"tr"}
    for parent in (table, *sections, *rows):
        non_cell_content.children += [
            child
            for child in parent.children
            if isinstance(child, str) or child.tag not in structural_tags
        ]

    grid = [
        cells
        for section in sections
        for cells in _layout_cells(_find_children(section, {"tr"}), preformatted)
    ]
    cells = sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell[1] - cell[0]
    )
    widths = [0] * max((end_col for _, end_col, _, _ in cells), default=0)
    for start_col, end_col, _, lines in cells:
        if lines:
            required_width = min(
                max(map(_display_width, lines)), _MAX_COLUMN_WIDTH
            ) + len(_GUTTER)
            widths[end_col - 1] += max(
                required_width - sum(widths[start_col:end_col]), 0
            )

    offsets = [0, *accumulate(widths)]
    result = _LayoutBox(non_cell_content).lines
    for row in grid:
        for texts in zip_longest(*(lines for *_, lines in row), fillvalue=""):
            fragments, line_width = [], 0
            for (start_col, end_col, align, _), text in zip(row, texts):
                if text:
                    padding = max(
                        offsets[end_col]
                        - offsets[start_col]
                        - len(_GUTTER)
                        - _display_width(text),
                        0,
                    )
                    text_offset = offsets[start_col] + {
                        "right": padding,
                        "center": padding // 2,
                    }.get(align, 0)
                    fragments.append(
                        " "
                        * max(
                            text_offset - line_width, len(_GUTTER) if fragments else 0
                        )
                        + text
                    )
                    line_width += _display_width(fragments[-1])
            result.append("".join(fragments))
    return result


def _layout_cells(
    rows: list[Element], preformatted: bool
) -> list[list[tuple[int, int, str, list[str]]]]:
    """Return each cell's start column, exclusive end column, alignment and lines, grouped by row."""
    grid, next_free_row = [], {}
    for row_index, row in enumerate(rows):
        grid.append([])
        start_col = 0
        for cell in _find_children(row, CELL_TAGS):
            while next_free_row.get(start_col, 0) > row_index:
                start_col += 1
            end_col = start_col + max(
                min(_get_int_attribute(cell, "colspan", 1), _MAX_COLUMNS - start_col), 1
            )
            end_row = row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            next_free_row.update(
                dict.fromkeys(range(start_col, min(end_col, _MAX_COLUMNS)), end_row)
            )
            align = cell.style.get("text-align") or cell.attributes.get("align", "")
            grid[-1].append(
                (start_col, end_col, align, _LayoutBox(cell, preformatted).lines)
            )
            start_col = end_col
    return grid


def _is_block(element: Element) -> bool:
    if element.tag != "table" and (display := element.style.get("display")):
        return not display.startswith(("inline", "contents"))
    return element.tag in _LINE_BREAK_TAGS


def _find_children(parent: Element, tags: set[str]) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r" *-?[0-9]{1,9} *", value) else default


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )
