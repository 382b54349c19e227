"""Extract fields from fetched HTML pages into DataFrame columns.

Python only locates elements and returns their raw text, parsing each page once for all of its
fields. Trimming, casting, filtering and flattening are left to Spark expressions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    flatten,
    posexplode_outer,
    transform,
    when,
)

from gleanery.functions.text import WHITESPACE
from gleanery.operators.apply import apply_to_column, expand_column
from gleanery.operators.markup import Element, parse, parse_selector

# Schema of a parsed table row. Cells are run-length encoded as (text, width) pairs.
_ROW_COLUMNS = """
    row_pos int, body_pos int, is_header boolean, runs array<struct<text: string, width: int>>
"""
# Spark's maximum row size, and the overhead of each array element on top of its text.
_ROW_BYTES, _CELL_BYTES = 2**31 - 16, 16


class Field(NamedTuple):
    """A function that extracts a value from an element, paired with the value's Spark type."""

    read: Callable[[Element], Any]
    data_type: str = "string"


def scrape(pages: DataFrame, html: str, fields: Mapping[str, Field]) -> DataFrame:
    """Replace the ``html`` column with one column per field, plus ``error`` for parse failures."""
    page_field = record(fields)
    parsed_df = apply_to_column(
        pages,
        html,
        lambda text: page_field.read(parse(text)),
        page_field.data_type,
        name="_page",
    )
    return parsed_df.select("*", "_page.*").drop("_page")


def scrape_table(pages: DataFrame, html: str, css: str) -> DataFrame:
    """Replace the ``html`` column with the rows of the first table that matches ``css``.

    ``cells`` repeats each cell's raw text in every position covered by its colspan and rowspan.
    ``row_pos`` numbers all rows from 1, and ``body_pos`` numbers non-header rows from 0. Rows are
    generated lazily, so table size is not limited.

    A page with no matching table yields one row with a null ``row_pos``. A page that fails to
    parse does the same and also sets ``error``. A row that exceeds Spark's row size limit has an
    ``error`` instead of ``cells``.
    """
    selector = parse_selector(css)

    def extract_rows(text: str | None) -> Iterator[tuple]:
        table = next(selector.find(parse(text)), None)
        return parse_table_rows(table) if table else iter([(None,) * 4])

    cells = transform("runs", lambda run: array_repeat(run["text"], run["width"]))
    is_too_wide = col("row_pos").isNotNull() & col("runs").isNull()
    error = when(is_too_wide, "more cells than a row can hold").otherwise(col("error"))
    encoded_df = expand_column(pages, html, extract_rows, _ROW_COLUMNS)
    return encoded_df.withColumns({"cells": flatten(cells), "error": error}).drop(
        "runs"
    )


def explode_items_with_errors(
    scraped_df: DataFrame, items: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``items`` with a 1-based ``pos``, keeping one ``error`` row per failed page."""
    exploded_df = scraped_df.select(
        *keep_cols, "error", posexplode_outer(items).alias("_index", "_item")
    )
    filtered_df = exploded_df.filter(
        col("_index").isNotNull() | col("error").isNotNull()
    )
    return filtered_df.select(
        *keep_cols, (col("_index") + 1).alias("pos"), "_item.*", "error"
    )


def drop_failed_pages(rows: DataFrame) -> DataFrame:
    """Filter out rows that have an ``error``, then drop that column."""
    return rows.filter(col("error").isNull()).drop("error")


def _extract_text(element: Element) -> str:
    return "".join(element.pieces())


def _extract_lines(element: Element) -> str:
    return "\n".join(
        filter(None, (fragment.strip(WHITESPACE) for fragment in element.pieces()))
    )


def _extract_link_text(element: Element) -> str:
    next_anchor = element.first("a")
    return "".join(element.pieces(end=next_anchor and next_anchor.text_start))


def _find_row_cells(row: Element) -> list[Element]:
    return [
        e for e in row.descendants() if e.tag in ("td", "th") and e.closest("tr") is row
    ]


def _parse_span(cell: Element, name: str) -> int:
    raw_value = (cell.attrs.get(name) or "").strip()
    return max(int(raw_value), 1) if raw_value.isdecimal() else 1


class _CellSpan(NamedTuple):
    """Adjacent columns covered by one cell, in the current row and the next ``height - 1`` rows."""

    column: int
    width: int
    height: int
    text: str


def _layout_cells(cells: list[Element], prev_spans: list[_CellSpan]) -> list[_CellSpan]:
    """Assign a row's cells to the columns not occupied by rowspans from the previous row."""
    occupied = [
        span._replace(height=span.height - 1)
        for span in reversed(prev_spans)
        if span.height > 1
    ]
    spans, column = [], 0
    for cell in cells:
        remaining = _parse_span(cell, "colspan")
        height = _parse_span(cell, "rowspan")
        text = _extract_text(cell)
        while remaining:
            free_width = (
                min(remaining, occupied[-1].column - column) if occupied else remaining
            )
            spans.append(
                _CellSpan(column, free_width, height, text)
                if free_width
                else occupied.pop()
            )
            column = column + spans[-1].width
            remaining = remaining - free_width
    return spans + occupied[::-1]


def parse_table_rows(table: Element) -> Iterator[tuple]:
    """Yield ``(row_pos, body_pos, is_header, runs)`` for each row, excluding nested tables' rows."""
    table_rows = (
        e for e in table.descendants() if e.tag == "tr" and e.closest("table") is table
    )
    spans, body_positions = [], count()
    for row_pos, cells in enumerate(map(_find_row_cells, table_rows), 1):
        spans, is_header = _layout_cells(cells, spans), all(
            cell.tag == "th" for cell in cells
        )
        size_bytes = sum(
            span.width * (len(span.text.encode()) + _CELL_BYTES) for span in spans
        )
        runs = (
            [(span.text, span.width) for span in spans]
            if size_bytes < _ROW_BYTES
            else None
        )
        yield row_pos, None if is_header else next(body_positions), is_header, runs


# All text inside an element, concatenated without separators at tag boundaries.
TEXT = Field(_extract_text)
# The trimmed, non-empty text fragments between tags, one per line.
LINES = Field(_extract_lines)
# An anchor's text. An unclosed anchor ends at the next anchor.
LINK_TEXT = Field(_extract_link_text)
# The text of each cell that belongs directly to a table row.
CELLS = Field(
    lambda row: [_extract_text(cell) for cell in _find_row_cells(row)], "array<string>"
)


def attribute_field(name: str) -> Field:
    """Build a field for an attribute's decoded value: ``''`` if valueless, null if absent."""
    return Field(
        lambda element: (element.attrs[name] or "") if name in element.attrs else None
    )


def text_field_excluding(tag: str) -> Field:
    """Build a field for an element's text, excluding the text of its first ``tag`` descendant."""

    def read(element: Element) -> str:
        excluded = element.first(tag)
        if excluded is None:
            return _extract_text(element)
        return "".join(
            element.pieces(end=excluded.text_start)
            + element.pieces(start=excluded.text_end)
        )

    return Field(read)


def first(css: str, field: Field = TEXT) -> Field:
    """Build a field that reads the first element matching ``css``, or null if there is none."""
    selector = parse_selector(css)
    return Field(
        lambda scope: next(map(field.read, selector.find(scope)), None), field.data_type
    )


def repeated_field(css: str, fields: Mapping[str, Field]) -> Field:
    """Build an array field with one struct per element matching ``css``, in document order."""
    selector = parse_selector(css)
    item_field = record(fields)
    return Field(
        lambda scope: list(map(item_field.read, selector.find(scope))),
        f"array<{item_field.data_type}>",
    )


def record(fields: Mapping[str, Field]) -> Field:
    """Build a struct field that reads several fields from the same element."""
    fields_ddl = ", ".join(
        f"`{name}`: {field.data_type}" for name, field in fields.items()
    )
    readers = [field.read for field in fields.values()]
    return Field(
        lambda scope: tuple(read(scope) for read in readers), f"struct<{fields_ddl}>"
    )
