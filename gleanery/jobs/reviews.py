"""Scrape course reviews from a site's paginated tables and export them as deduplicated CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, lit

from gleanery.functions.text import trim
from gleanery.jobs.fetches import filter_successful_fetches
from gleanery.operators.ranking import latest_per_key, top_n_per_group
from gleanery.operators.relational import posexplode_structs
from gleanery.operators.scrape import (
    CELLS,
    repeated_field,
    first,
    scrape,
    text_field_excluding,
)
from gleanery.operators.terms import top_nouns
from gleanery.sources.files import read_csv, write_csv
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import (
    BatchDirectories,
    BatchLog,
    AppendOnlyTable,
    SnapshotTable,
)

CSV_SCHEMA = "teacher_name string, no string, text string, date string"

_KEY = ["teacher_id", "review_no"]
_LEDGER_SCHEMA = """
    teacher_id string, review_no string, review_text string, review_date string, batch bigint
"""
_NAME_SCHEMA = "teacher_id string, teacher_name string, page_id bigint"
_BROKEN_SCHEMA = "page_id bigint, teacher_id string, page_no int, error string"


@dataclass(frozen=True)
class ReviewSite:
    """CSS selectors and zero-based cell indexes for scraping a review page."""

    teacher_name: str = "div#TeacherLeftGnbEach a.tit"
    row: str = "tbody > tr"
    text: str = "td.wr_tit p.tit"
    badge_tag: str = "span"
    number_cell: int = 0
    date_cell: int = 4
    pinned_mark: str = "BEST"


class ReviewExport:
    """An incremental CSV export in ``<path>/csv``, with the state needed to append to it.

    The CSV has no teacher ids, so each run first commits its new reviews, with their ids, as a
    ledger batch. The CSV files are derived from the ledger, so an interrupted run can recover.
    Only page 1 has the teacher's name; if it arrives late, the affected batches are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, site: ReviewSite = ReviewSite()):
        self._spark = spark
        self._site = site
        self._csv = BatchDirectories(spark, f"{path}/csv")
        self._ledger = BatchLog(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self._names = SnapshotTable(spark, f"{path}/teachers", _NAME_SCHEMA)
        self._names_in_csv = SnapshotTable(
            spark, f"{path}/teachers_in_csv", _NAME_SCHEMA
        )
        self.broken_pages = AppendOnlyTable(
            spark, f"{path}/broken_pages", _BROKEN_SCHEMA
        )

    def add_pages(self, pages: DataFrame) -> None:
        """Append the reviews from ``pages`` that have not been exported yet."""
        scraped = materialize(_scrape_pages(pages, self._site))
        self.broken_pages.append_new(
            scraped.filter(col("error").isNotNull()), ["page_id"]
        )
        pages_with_name = scraped.filter(
            (col("page_no") == 1) & col("teacher_name").isNotNull()
        )
        names = self._names.read().union(
            pages_with_name.select("teacher_id", "teacher_name", "page_id")
        )
        self._names.write(latest_per_key(names, ["teacher_id"], ["page_id"]))
        new_reviews = _extract_latest_reviews(scraped, self._site).join(
            self._ledger.read(), _KEY, "left_anti"
        )
        batch = max(self._ledger.batches(), default=0) + 1
        self._ledger.write(new_reviews.withColumn("batch", lit(batch)), batch)
        self._update_csv()

    def reviews(self, *batches: int) -> DataFrame:
        """Return the reviews in ``batches`` (default: all) with teacher id and current name."""
        joined = self._ledger.read(*batches).join(
            self._names.read(), "teacher_id", "left"
        )
        return joined.select(*_KEY, "teacher_name", "review_text", "review_date")

    def read_csv(self) -> DataFrame:
        return read_csv(self._spark, list(self._csv.complete().values()), CSV_SCHEMA)

    def _update_csv(self) -> None:
        names = self._names.read()
        up_to_date_batches = set(self._csv.complete())
        if up_to_date_batches:
            changed_names = names.join(
                self._names_in_csv.read(), names.columns[:2], "left_anti"
            )
            stale_reviews = self._ledger.read().join(
                changed_names, "teacher_id", "left_semi"
            )
            up_to_date_batches -= {
                row.batch for row in stale_reviews.select("batch").distinct().collect()
            }
        columns = [col(f"review_{name}").alias(name) for name in ("no", "text", "date")]
        for batch in set(self._ledger.batches()) - up_to_date_batches:
            rows = self.reviews(batch).select("teacher_name", *columns)
            write_csv(rows, self._csv.renewal(batch))
        self._names_in_csv.write(names)


def get_top_nouns_by_teacher(
    reviews: DataFrame, word_lists: DataFrame, k: int = 200
) -> DataFrame:
    """Return the ``k`` most frequent nouns in the exported reviews per non-null teacher name."""
    reviews_with_name = reviews.filter(col("teacher_name").isNotNull())
    return top_nouns(reviews_with_name, "teacher_name", col("text"), word_lists, k)


def _scrape_pages(pages: DataFrame, site: ReviewSite) -> DataFrame:
    review_pages = filter_successful_fetches(pages, "review").withColumnRenamed(
        "request_key", "teacher_id"
    )
    valid_pages = review_pages.dropna(subset=["teacher_id"]).select(
        "page_id", "page_no", "teacher_id", "html"
    )
    row_fields = {
        "text": first(site.text, text_field_excluding(site.badge_tag)),
        "cells": CELLS,
    }
    fields = {
        "teacher_name": first(site.teacher_name),
        "rows": repeated_field(site.row, row_fields),
    }
    return scrape(valid_pages, "html", fields).withColumn(
        "teacher_name", trim(col("teacher_name"))
    )


def _extract_latest_reviews(scraped: DataFrame, site: ReviewSite) -> DataFrame:
    """Return each review from its latest page. Pinned rows are duplicates, so they are dropped."""
    rows = posexplode_structs(scraped, col("rows"), ["teacher_id", "page_id"]).select(
        "teacher_id",
        "page_id",
        "pos",
        trim(get("cells", site.number_cell)).alias("review_no"),
        trim(col("text")).alias("review_text"),
        trim(get("cells", site.date_cell)).alias("review_date"),
    )
    valid_reviews = rows.filter(
        col("review_text").isNotNull() & (col("review_no") != site.pinned_mark)
    )
    latest_reviews = top_n_per_group(
        valid_reviews, _KEY, 1, [desc("page_id"), "pos"], name="place"
    )
    return latest_reviews.select(*_KEY, "review_text", "review_date")
