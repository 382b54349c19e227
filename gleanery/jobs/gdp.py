"""GDP ETL job: scrape GDP tables from fetched HTML and join them to regions on country name."""

from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    replace,
    when,
    zeroifnull,
)

from gleanery.functions.numbers import parse_digits, parse_decimal, round_to_hundredths
from gleanery.functions.text import squeeze, strip_footnotes
from gleanery.jobs.fetches import (
    get_latest_documents,
    filter_successful_fetches,
    materialize_parsed,
)
from gleanery.jobs.stage_log import StageLog
from gleanery.operators.apply import apply_to_groups
from gleanery.operators.scrape import scrape_table
from gleanery.session import run_concurrently
from gleanery.sources.files import write_dataset
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import publish_snapshot

TABLE_CLASS = "wikitable"
LARGE_ECONOMY_THRESHOLD_BILLIONS = 100

# Sources of GDP estimates, in column order. Each has a value and a year cell after the country.
_ESTIMATE_SOURCES = ("fund", "bank", "league")


class GdpLoadResult(NamedTuple):
    """The scraped tables, written country records, pages without a table, and two reports."""

    tables: DataFrame
    countries: DataFrame
    skipped_pages: DataFrame

    @property
    def subregions(self) -> DataFrame:
        return build_subregion_report(self.countries)

    @property
    def unmatched_names(self) -> DataFrame:
        return unmatched_names(self.tables)


def load_gdp(
    fetches: DataFrame, output: str, table_class: str = TABLE_CLASS
) -> GdpLoadResult:
    """Parse raw fetches into JSON records and overwrite ``<output>/countries`` with them.

    Pages without the table are listed in ``<output>/skipped_pages``, timings in ``<output>/log``.
    """
    log = StageLog(fetches.sparkSession, f"{output}/log")
    with log.stage("extract"):
        tables = extract_latest_tables(fetches, table_class)
    with log.stage("transform_and_load"):
        pages_without_table = tables.where(col("row_pos").isNull()).select(
            "kind", "url", "fetch_id", "error"
        )
        countries_path = f"{output}/countries"
        countries, skipped = run_concurrently(
            fetches.sparkSession,
            lambda: write_dataset(
                parse_country_gdp(tables), countries_path, "json", "overwrite"
            ),
            lambda: publish_snapshot(
                pages_without_table, f"{output}/skipped_pages", "json"
            ),
        )
    return GdpLoadResult(tables, countries, skipped)


def extract_latest_tables(
    fetches: DataFrame, table_class: str = TABLE_CLASS
) -> DataFrame:
    """Scrape table rows from the latest page of each GDP URL and from the latest regions page."""
    source = when(col("kind") == "gdp", col("url"))
    pages = filter_successful_fetches(fetches, "gdp", "regions").withColumn(
        "source", source
    )
    latest_pages = get_latest_documents(pages, per="source")
    return materialize_parsed(
        scrape_table(latest_pages, "body", f"table.{table_class}")
    )


def parse_country_gdp(tables: DataFrame) -> DataFrame:
    """Parse GDP values into billions and add the subregion. Invalid values and years become 0."""
    rows = _filter_country_rows(tables)
    estimate_cols = []
    for index, source in enumerate(_ESTIMATE_SOURCES):
        value, year = (replace(_clean_cell(2 * index + n), lit(",")) for n in (1, 2))
        billions = zeroifnull(parse_decimal(value)) / 1000
        estimate_cols.append(round_to_hundredths(billions).alias(f"{source}_value"))
        estimate_cols.append(
            zeroifnull(parse_digits(year, "int")).alias(f"{source}_year")
        )
    regions = rows.where(col("kind") == "regions").select(
        "country", _clean_cell(1).alias("subregion")
    )
    return (
        rows.where(col("kind") == "gdp")
        # Materialize the regions so that Spark knows their size and can broadcast them.
        .join(materialize(regions.distinct()), "country", "left")
        .select("url", "row_no", "subregion", "country", *estimate_cols)
        .withColumn("over_100", col("fund_value") >= LARGE_ECONOMY_THRESHOLD_BILLIONS)
    )


def build_subregion_report(countries: DataFrame, k: int = 5) -> DataFrame:
    """Average the first ``k`` forecasts and count the large economies per page and subregion."""
    row_number = F.row_number().over(
        Window.partitionBy("url", "subregion").orderBy("row_no")
    )
    first_k_value = when(row_number <= k, col("fund_value"))
    return (
        countries.dropna(subset=["subregion"])
        .withColumn("leading", first_k_value)
        .groupBy("url", "subregion")
        .agg(
            count("leading").alias("country_count"),
            avg("leading").alias("mean_value"),
            count_if("over_100").alias("over_100_count"),
        )
    )


def apply_per_subregion(
    countries: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to the countries of each page and non-null subregion."""
    matched_countries = countries.dropna(subset=["subregion"])
    return apply_to_groups(matched_countries, ["url", "subregion"], func, schema)


def unmatched_names(tables: DataFrame) -> DataFrame:
    """Return the country names that appear on only one side of the GDP-to-regions join."""
    return (
        _filter_country_rows(tables)
        .groupBy("country")
        .agg(
            count_if(col("kind") == "gdp").alias("gdp_rows"),
            count("*").alias("row_count"),
        )
        .where((col("gdp_rows") == 0) | (col("gdp_rows") == col("row_count")))
        .withColumn(
            "side", when(col("gdp_rows") > 0, "gdp_only").otherwise("regions_only")
        )
        .select("country", "side", "row_count")
    )


def _filter_country_rows(tables: DataFrame) -> DataFrame:
    """Return the table body rows, excluding the world total at the top of each GDP table."""
    rows = tables.withColumnRenamed("body_pos", "row_no").dropna(subset="row_no")
    is_world_total = (col("kind") == "gdp") & (col("row_no") == 0)
    return rows.where(~is_world_total).withColumn("country", _clean_cell(0))


def _clean_cell(index: int) -> Column:
    return strip_footnotes(squeeze(get("cells", index)))
