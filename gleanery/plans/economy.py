"""Queries for economic indicators extracted from fetched JSON documents and HTML tables."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import gdp, indicators
from gleanery.plans.sql_parts import latest_fetch_sql
from gleanery.session import configure_session
from gleanery.sources.catalog import unique_name
from gleanery.sources.files import write_csv
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import conform_to_schema, read_table

_YEAR = 2024
_WIDE_YEARS = range(2020, 2027)

_SERIES_SQL = f"""
WITH series AS (
    SELECT url, i.key AS indicator, a.key AS area, y.key::INT AS year, y.value::DOUBLE AS value
    FROM (SELECT url, TRY_CAST(body AS JSON) -> 'values' AS v FROM {latest_fetch_sql("series")}),
         json_each(v) AS i, json_each(i.value) AS a, json_each(a.value) AS y
    WHERE json_type(v) = 'OBJECT' AND i.type = 'OBJECT' AND a.type = 'OBJECT'
      AND y.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND regexp_full_match(y.key, '[0-9]{{4}}')
),
this_year AS (FROM series JOIN countries ON area = alpha_3 WHERE year = {_YEAR})
"""

# Mean of ``value`` rounded half away from zero to two decimals, using exact integer arithmetic.
_EXACT_MEAN_SQL = """
sign(sum(value)) * (
    (abs(sum(value::VARCHAR::DECIMAL(24, 9)) * 1000000000)::HUGEINT + 5000000 * count(value))
    // (10000000 * count(value))
) / 100
"""


def indicator_series_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load series and countries into tables, then report 2024's top-five means per region level."""
    scratch_dir = create_scratch_dir(spark, "indicators")
    countries_df = conform_to_schema(
        read_table(spark, data_dir, "countries"), indicators.COUNTRY_SCHEMA
    )
    write_csv(countries_df, f"{scratch_dir}/countries_csv")
    load_result = indicators.load_indicators(
        _read_fetches(spark, data_dir),
        f"{scratch_dir}/countries_csv",
        scratch_dir,
        _YEAR,
        table_prefix=unique_name("indicator"),
    )
    load_result.series.drop()
    load_result.countries.drop()
    return load_result.report


INDICATOR_SERIES_ETL_SQL = f"""{_SERIES_SQL},
levels AS (
    SELECT url, indicator, value, unnest(['region', 'sub_region', 'intermediate_region']) AS level,
           nullif(unnest([region, sub_region, intermediate_region]), '') AS group_name
    FROM this_year
),
kept AS (
    FROM levels
    QUALIFY rank() OVER (PARTITION BY url, indicator, level, group_name ORDER BY value DESC) <= 5
)
SELECT url, indicator, level, group_name, count(*) AS country_count, {_EXACT_MEAN_SQL} AS mean_value
FROM kept GROUP BY url, indicator, level, group_name
"""


def indicator_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest indicator documents to one row per area and year."""
    documents_df = indicators.get_series_documents(_read_fetches(spark, data_dir))
    return indicators.flatten_series(documents_df)


INDICATOR_SERIES_LONG_SQL = f"{_SERIES_SQL} SELECT * FROM series"


def indicator_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest indicator series to one column per year from 2020 to 2026."""
    return indicators.pivot_by_year(indicator_series_long(spark, data_dir), _WIDE_YEARS)


INDICATOR_SERIES_WIDE_SQL = f"""{_SERIES_SQL}
SELECT url, indicator, area,
       {", ".join(f"max(value) FILTER (year = {year}) AS y{year}" for year in _WIDE_YEARS)}
FROM series GROUP BY url, indicator, area
"""


def indicator_threshold_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries whose 2024 indicator value is at least 100 billion."""
    return indicators.get_countries_meeting_threshold(
        *_load_series_and_countries(spark, data_dir), _YEAR, 100
    )


INDICATOR_THRESHOLD_COUNTRIES_SQL = f"""{_SERIES_SQL}
SELECT DISTINCT url, indicator, country_name FROM this_year WHERE value >= 100
"""


def indicator_one_region_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2024's top-five mean for two requested regions, one of which does not exist."""
    series_df, countries_df = _load_series_and_countries(spark, data_dir)
    return indicators.compute_requested_means(
        series_df, countries_df, _YEAR, "region", ["Norvara", "Nowhere"]
    )


INDICATOR_ONE_REGION_MEAN_SQL = f"""{_SERIES_SQL},
requests AS (SELECT DISTINCT url, indicator, unnest(['Norvara', 'Nowhere']) AS region FROM series),
kept AS (
    FROM this_year
    QUALIFY rank() OVER (PARTITION BY url, indicator, region ORDER BY value DESC) <= 5
)
SELECT url, indicator, region, count(value) AS country_count, {_EXACT_MEAN_SQL} AS mean_value
FROM requests LEFT JOIN kept USING (url, indicator, region) GROUP BY url, indicator, region
"""


def indicator_top_five_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five countries by 2024 value, including ties."""
    top_countries_df = indicators.get_top_countries(
        *_load_series_and_countries(spark, data_dir), _YEAR, ["region"]
    )
    with_region_df = top_countries_df.withColumnRenamed("group_name", "region").dropna(
        subset=["region"]
    )
    return with_region_df.select(
        "url", "indicator", "area", "region", "country_name", "value", "value_rank"
    )


INDICATOR_TOP_FIVE_MEMBERS_SQL = f"""{_SERIES_SQL}
SELECT url, indicator, area, region, country_name, value,
       (rank() OVER (PARTITION BY url, indicator, region ORDER BY value DESC))::INT AS value_rank
FROM this_year WHERE region <> '' QUALIFY value_rank <= 5
"""


def indicator_bottom_five_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average 2024's five smallest values per sub-region, among countries with no missing years."""
    return indicators.compute_custom_means(
        *_load_series_and_countries(spark, data_dir), _YEAR, "sub_region"
    )


INDICATOR_BOTTOM_FIVE_MEAN_SQL = f"""{_SERIES_SQL},
complete AS (
    FROM series
    QUALIFY count(*) OVER (PARTITION BY url, indicator, area)
        = count(DISTINCT year) OVER (PARTITION BY url, indicator)
),
smallest AS (
    FROM this_year SEMI JOIN complete USING (url, indicator, area) WHERE sub_region <> ''
    QUALIFY row_number() OVER (PARTITION BY url, indicator, sub_region ORDER BY value) <= 5
)
SELECT url, indicator, sub_region, count(*) AS country_count, avg(value) AS mean_value
FROM smallest GROUP BY ALL
"""


def gdp_page_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fetched GDP tables, join subregions, flag large economies and write JSON."""
    fetches_df = _read_fetches(spark, data_dir)
    return gdp.load_gdp(fetches_df, create_scratch_dir(spark, "gdp")).countries


def gdp_subregion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per subregion the first five countries' mean forecast and how many reach 100 billion."""
    tables = gdp.extract_latest_tables(_read_fetches(spark, data_dir))
    return gdp.build_subregion_report(gdp.parse_country_gdp(tables))


def gdp_group_rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subregion's five smallest economies and their mean, using a pandas function."""

    def select_bottom_five(group_pdf: pd.DataFrame) -> pd.DataFrame:
        # For small groups, creating a pandas DataFrame costs far more than sorting, so build only one.
        arrays = {
            name: group_pdf[name].to_numpy()
            for name in ("row_no", "country", "fund_value")
        }
        indices = np.lexsort((arrays["row_no"], arrays["fund_value"]))[:5]
        bottom_five = {name: values[indices] for name, values in arrays.items()}
        derived_cols = {
            "pos": np.arange(1, len(indices) + 1),
            "mean_value": bottom_five["fund_value"].mean(),
        }
        return pd.DataFrame(bottom_five | derived_cols, copy=False)

    countries_df = gdp.parse_country_gdp(
        gdp.extract_latest_tables(_read_fetches(spark, data_dir))
    )
    input_df = countries_df.select(
        "url", "subregion", "row_no", "country", "fund_value"
    )
    output_schema = (
        "pos int, row_no int, country string, fund_value double, mean_value double"
    )
    return gdp.apply_per_subregion(input_df, select_bottom_five, output_schema)


def gdp_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country names found in the GDP tables or the regions table, but not in both."""
    return gdp.unmatched_names(
        gdp.extract_latest_tables(_read_fetches(spark, data_dir))
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure_session(spark), data_dir, "source_fetches")


def _load_series_and_countries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return indicator_series_long(spark, data_dir), read_table(
        spark, data_dir, "countries"
    )
