"""Indicator ETL job: load yearly series per area from JSON and rank countries within regions.

A series is keyed by ``url`` and ``indicator``. It comes from one document and has one value per
area and year, so the groups ranked here are never larger than the countries table.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    try_sum,
    try_variant_get,
    when,
)

from gleanery.functions.documents import parse_json_number, parse_document
from gleanery.functions.text import empty_to_null
from gleanery.jobs.fetches import (
    get_latest_documents,
    filter_successful_fetches,
    materialize_parsed,
)
from gleanery.jobs.stage_log import StageLog
from gleanery.operators.ranking import top_n_per_group
from gleanery.operators.relational import with_column_evaluated_once
from gleanery.session import run_concurrently
from gleanery.sources.catalog import NamedTable
from gleanery.sources.files import read_csv
from gleanery.sources.stores import publish_snapshot

SERIES = ["url", "indicator"]
LEVELS = ("region", "sub_region", "intermediate_region")

# All columns are strings: codes have leading zeros, and one country's code is NA.
COUNTRY_SCHEMA = """
    alpha_3 string, country_name string, alpha_2 string, country_code string, iso_3166_2 string,
    region string, sub_region string, intermediate_region string,
    region_code string, sub_region_code string, intermediate_region_code string
"""


class IndicatorLoadResult(NamedTuple):
    """The stored tables, the report built from them, and the documents skipped as invalid JSON."""

    series: NamedTable
    countries: NamedTable
    report: DataFrame
    skipped_documents: DataFrame


def load_indicators(
    fetches: DataFrame,
    countries_csv: str,
    output: str,
    year: int,
    levels: Sequence[str] = LEVELS,
    table_prefix: str = "indicator",
) -> IndicatorLoadResult:
    """Overwrite the ``<table_prefix>_series`` and ``_countries`` tables, then build the report.

    The table data, report, skipped documents and timing log are written under ``output``.
    """
    spark = fetches.sparkSession
    log = StageLog(spark, f"{output}/log")
    series = NamedTable(spark, f"{table_prefix}_series", f"{output}/series")
    countries = NamedTable(spark, f"{table_prefix}_countries", f"{output}/countries")
    with log.stage("extract"):
        parsed = materialize_parsed(_parse_documents(get_series_documents(fetches)))
    with log.stage("load"):
        invalid = parsed.where(~col("is_json")).select("url", "fetch_id")
        *_, skipped = run_concurrently(
            spark,
            # Sort by year so that single-year reports can skip other Parquet row groups and pages.
            lambda: series.replace(
                _explode_values(parsed).sortWithinPartitions("year")
            ),
            lambda: countries.replace(read_countries(spark, countries_csv)),
            lambda: publish_snapshot(invalid, f"{output}/skipped_documents", "json"),
        )
    with log.stage("report"):
        means = compute_top_means(series.read(), countries.read(), year, levels)
        report = publish_snapshot(means, f"{output}/report")
    return IndicatorLoadResult(series, countries, report, skipped)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, COUNTRY_SCHEMA)


def get_series_documents(fetches: DataFrame) -> DataFrame:
    """Return the ``body`` of the latest series document for each URL."""
    return get_latest_documents(filter_successful_fetches(fetches, "series"))


def flatten_series(documents: DataFrame) -> DataFrame:
    """Return one row per number at ``values.<indicator>.<area>.<year>``, skipping anything else."""
    return _explode_values(_parse_documents(documents))


def _parse_documents(documents: DataFrame) -> DataFrame:
    values_schema = "map<string, map<string, map<string, variant>>>"
    return with_column_evaluated_once(
        documents, "body", parse_document(col("body"))
    ).select(
        "url",
        "fetch_id",
        col("body").isNotNull().alias("is_json"),
        try_variant_get("body", "$.values", values_schema).alias("indicators"),
    )


def _explode_values(parsed: DataFrame) -> DataFrame:
    exploded = (
        parsed.select("url", explode("indicators").alias("indicator", "areas"))
        .select(*SERIES, explode("areas").alias("area", "years"))
        .select(*SERIES, "area", explode("years").alias("year", "value"))
        .where(col("year").rlike(r"\A[0-9]{4}\z"))
        .withColumn("year", col("year").try_cast("int"))
    )
    numeric_values = with_column_evaluated_once(
        exploded, "value", parse_json_number(col("value"))
    )
    return numeric_values.where(col("value").isNotNull())


def pivot_by_year(series: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per series and area, with a ``y<year>`` column for each of ``years``."""
    return series.groupBy(*SERIES, "area").agg(
        *(F.max(when(col("year") == y, col("value"))).alias(f"y{y}") for y in years)
    )


def get_top_countries(
    series: DataFrame,
    countries: DataFrame,
    year: int,
    levels: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Return the countries with ``value_rank <= k`` in each group of each level, including ties.

    Countries with an empty or null group are ranked together under a null ``group_name``.
    """
    groups = [
        struct(lit(n).alias("level"), _group(n).alias("group_name")) for n in levels
    ]
    values = _join_country_values(series, countries, year)
    grouped = values.select(
        *SERIES, inline(array(*groups)), "area", "country_name", "value"
    )
    keys = [*SERIES, "level", "group_name"]
    return top_n_per_group(
        grouped, keys, k, [desc("value")], ties=True, name="value_rank"
    )


def compute_top_means(
    series: DataFrame,
    countries: DataFrame,
    year: int,
    levels: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Count and average each group's top values, rounding half away from zero to two decimals."""
    # Use decimals because a mean of exactly 1.005 rounds down in binary floating point. Only sums
    # of 1e22 or more overflow the widest decimal, and doubles that large have no fractional part.
    decimal_value = col("value").try_cast("decimal(38, 16)")
    exact_mean = when(
        count(decimal_value) == count("*"), try_sum(decimal_value) / count("*")
    )
    mean = coalesce(F.round(exact_mean, 2).cast("double"), avg("value"))
    return (
        get_top_countries(series, countries, year, levels, k)
        .groupBy(*SERIES, "level", "group_name")
        .agg(count("*").alias("country_count"), mean.alias("mean_value"))
    )


def compute_requested_means(
    series: DataFrame,
    countries: DataFrame,
    year: int,
    level: str,
    groups: Sequence[str],
) -> DataFrame:
    """Compute top means per series and requested group. Empty groups get count 0 and mean null."""
    members = countries.where(_group(level).isin(*groups))
    means = compute_top_means(series, members, year, [level]).withColumnRenamed(
        "group_name", level
    )
    requested_group = explode(array_distinct(lit(list(groups))))
    return (
        series.select(*SERIES)
        .distinct()
        .withColumn(level, requested_group)
        .join(means.drop("level"), [*SERIES, level], "left")
        .fillna({"country_count": 0})
    )


def get_countries_meeting_threshold(
    series: DataFrame, countries: DataFrame, year: int, threshold: float
) -> DataFrame:
    """Return the names of the countries whose value is at least ``threshold``, per series."""
    values = _join_country_values(series, countries, year)
    return (
        values.where(col("value") >= threshold)
        .select(*SERIES, "country_name")
        .distinct()
    )


def filter_complete_areas(series: DataFrame) -> DataFrame:
    """Keep the areas that have a value for every year present in their series."""
    series_year_count = size(collect_set("year").over(Window.partitionBy(*SERIES)))
    area_year_count = count("*").over(Window.partitionBy(*SERIES, "area"))
    with_counts = series.withColumn("_years", series_year_count).withColumn(
        "_own_years", area_year_count
    )
    return with_counts.where(col("_own_years") == col("_years")).drop(
        "_years", "_own_years"
    )


def compute_custom_means(
    series: DataFrame,
    countries: DataFrame,
    year: int,
    level: str,
    func: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's countries with complete data, then count and average.

    ``func`` takes one group's rows and returns rows with the same schema. By default, the five
    smallest values are selected without a Python UDF.
    """
    keys = [*SERIES, level]
    values = _join_country_values(filter_complete_areas(series), countries, year)
    rows = values.where(_group(level).isNotNull()).select(
        *keys, "area", "country_name", "value"
    )
    if func is None:
        selected = top_n_per_group(rows, keys, 5, ["value"])
    else:
        selected = rows.groupBy(*keys).applyInPandas(
            lambda group: func(group), rows.schema
        )
    return selected.groupBy(*keys).agg(
        count("*").alias("country_count"), avg("value").alias("mean_value")
    )


def _join_country_values(
    series: DataFrame, countries: DataFrame, year: int
) -> DataFrame:
    return series.where(col("year") == year).join(
        countries, col("area") == col("alpha_3")
    )


def _group(level: str) -> Column:
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, not {level!r}")
    return empty_to_null(col(level))
