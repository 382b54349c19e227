"""Queries for fetched pages of any kind and the logs of the jobs that fetch them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gleanery.jobs import fetches, gdp, stage_log, web_pages
from gleanery.jobs.extract import ExtractJob
from gleanery.operators.scrape import drop_failed_pages
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table

_LOG_SQL = """
WITH fields AS (SELECT *, string_split(line, ',') AS f FROM stage_log),
timed AS (
    SELECT *, try_strptime(f[1], '%Y-%B-%d-%H-%M-%S') AS logged_at FROM fields
    WHERE strftime(logged_at, '%Y-%B-%d-%H-%M-%S') = f[1]
)
"""


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target and text of every link in the web pages."""
    return drop_failed_pages(
        web_pages.extract_links(read_table(spark, data_dir, "pages", spread=True))
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data table rows from every successfully fetched GDP or regions page."""
    fetches_df = read_table(spark, data_dir, "source_fetches", spread=True)
    pages_df = fetches.filter_successful_fetches(fetches_df, "gdp", "regions")
    table_rows_df = web_pages.extract_table_rows(
        pages_df, "fetch_id", "body", gdp.TABLE_CLASS
    )
    return table_rows_df.dropna(subset="row_pos").drop("error")


def fetch_resolve_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each conditional fetch to its effective body and return the body's length and hash."""
    return fetches.compute_fetch_fingerprints(
        read_table(spark, data_dir, "source_fetches")
    )


FETCH_RESOLVE_SNAPSHOTS_SQL = """
WITH resolved AS (
    SELECT fetch_id, url, http_status,
           CASE WHEN http_status IN (200, 304)
                THEN last_value(if(http_status = 200, fetch_id, NULL) IGNORE NULLS)
                     OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) END AS body_fetch_id
    FROM source_fetches
)
SELECT resolved.*, length(coalesce(body, '')) AS body_chars,
       sha256(coalesce(body, '')) AS body_sha256
FROM resolved LEFT JOIN source_fetches AS saved ON saved.fetch_id = body_fetch_id
"""


def source_extract_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each URL's saved document and next request after each of two runs split at 2025-02-01."""
    fetches_df = read_table(spark, data_dir, "source_fetches")
    extract_job = ExtractJob(spark, create_scratch_dir(spark, "extract"))
    is_before_cutoff = col("fetched_at") < lit("2025-02-01").cast("timestamp_ntz")
    first_run_df, second_run_df = (
        extract_job.refresh(fetches_df.filter(run_filter)).select(
            lit(run_no).alias("run_no"), "*"
        )
        for run_no, run_filter in enumerate((is_before_cutoff, ~is_before_cutoff), 1)
    )
    return first_run_df.union(second_run_df)


SOURCE_EXTRACT_REFRESH_SQL = r"""
SELECT run_no, url, count(http_status) AS logged_fetches,
       strftime(max(fetched_at) FILTER (http_status IS NOT NULL) - INTERVAL 9 HOUR,
                '%a, %d %b %Y %H:%M:%S GMT') AS if_modified_since,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (http_status = 200) AS saved_fetch_id,
       arg_max(length(coalesce(body, '')), (fetched_at, fetch_id)) FILTER (http_status = 200)
           AS saved_chars
FROM source_fetches, (VALUES (1), (2)) AS runs(run_no)
WHERE kind IN ('series', 'gdp', 'regions') AND regexp_full_match(url, '[^\r\n]+')
  AND (run_no = 2 OR fetched_at < '2025-02-01')
GROUP BY run_no, url
"""


def address_list_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of every distinct ``address:port`` in the fetched address lists."""
    store_path = f"{create_scratch_dir(spark, 'addresses')}/known"
    return fetches.collect_addresses(
        read_table(spark, data_dir, "source_fetches"), store_path
    )


ADDRESS_LIST_COLLECT_SQL = f"""
SELECT address, min(fetch_id) AS first_fetch_id, count(*) AS mentions
FROM (
    SELECT fetch_id, unnest(regexp_extract_all(body, '{fetches.ADDRESS_PATTERN}')) AS address
    FROM source_fetches WHERE kind = 'addresses' AND http_status = 200
) GROUP BY address
"""


def stage_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run counts, unfinished runs and min, median and max duration per logged stage."""
    return stage_log.compute_stage_statistics(
        read_table(spark, data_dir, "stage_log", spread=True)
    )


STAGE_LOG_STATS_SQL = rf"""{_LOG_SQL},
valid AS (
    SELECT f[2] AS stage, f[3] AS status,
           lead(f[2:3]) OVER (PARTITION BY log_name ORDER BY line_id) AS following,
           CASE WHEN status = 'end' AND regexp_full_match(f[4], '\d+:\d\d:\d\d(\.\d+)?')
                THEN epoch(f[4]::INTERVAL) END AS seconds
    FROM timed WHERE stage <> '' AND status IN ('start', 'end')
)
SELECT stage, count(*) FILTER (status = 'start') AS starts,
       count(*) FILTER (status = 'end') AS ends,
       starts - count(*) FILTER (status = 'start' AND following = [stage, 'end']) AS unfinished,
       min(seconds) AS min_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM valid GROUP BY stage
"""


def stage_log_last_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's last fetch time as the ``If-Modified-Since`` value for its next request."""
    return stage_log.get_latest_fetches(
        read_table(spark, data_dir, "stage_log", spread=True)
    )


STAGE_LOG_LAST_FETCH_SQL = f"""{_LOG_SQL}
SELECT array_to_string(f[5:], ',') AS url, line_id, logged_at,
       strftime(logged_at - INTERVAL 9 HOUR, '%a, %d %b %Y %H:%M:%S GMT') AS if_modified_since
FROM timed WHERE url <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY url)
"""
