"""Extract links and tables from web pages. A page that fails to parse yields one ``error`` row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform

from gleanery.functions.text import squeeze, trim
from gleanery.operators.scrape import (
    LINK_TEXT,
    attribute_field,
    repeated_field,
    explode_items_with_errors,
    scrape,
    scrape_table,
)


def extract_links(pages: DataFrame, selector: str = "a[href]") -> DataFrame:
    """Extract the href and text of each matching anchor in ``html``, numbered per ``page_id``."""
    links = repeated_field(
        selector, {"href": attribute_field("href"), "text": LINK_TEXT}
    )
    scraped = scrape(pages.select("page_id", "html"), "html", {"links": links})
    return explode_items_with_errors(scraped, col("links"), ["page_id"]).select(
        "page_id", "pos", "href", trim(col("text")).alias("link_text"), "error"
    )


def extract_table_rows(
    pages: DataFrame, key_col: str, html_col: str, table_class: str
) -> DataFrame:
    """Extract the rows of each page's first ``table_class`` table, expanding row and column spans.

    Cells contain their visible text, with each run of whitespace collapsed to one space.
    """
    rows = scrape_table(
        pages.select(key_col, html_col), html_col, f"table.{table_class}"
    )
    cells = transform("cells", squeeze).alias("cells")
    rows_and_errors = rows.dropna(how="all", subset=["row_pos", "error"])
    return rows_and_errors.select(key_col, "row_pos", "is_header", cells, "error")
