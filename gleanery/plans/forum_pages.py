"""Queries that parse fetched forum pages and run the forum monitor on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.jobs.forum import pages
from gleanery.jobs.forum.archive import (
    DAILY_PARTITION_COLUMNS,
    DAILY_KEYWORD_PARTITION_COLUMNS,
)
from gleanery.jobs.forum.crawl import crawl_keywords, failed_links
from gleanery.jobs.forum.frontier import compute_crawl_frontier
from gleanery.jobs.forum.monitor import ForumMonitor
from gleanery.jobs.forum.pages import ForumSite
from gleanery.operators.scrape import drop_failed_pages
from gleanery.session import configure_session
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table
from gleanery.streaming.files import replay_table
from gleanery.streaming.forum import start_monitor

_VIEW_THRESHOLD = 10


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two search page URLs per keyword for every keyword set, plus one unknown set."""
    word_lists_df = read_table(spark, data_dir, "word_lists")
    known_sets_df = word_lists_df.filter(col("kind") == "keyword_set").select(
        "list_name"
    )
    requests_df = spark.sql("SELECT 'no_such_set' AS set_name").union(known_sets_df)
    return pages.build_search_urls(requests_df, word_lists_df, [0, 1], ForumSite())


SEARCH_PAGE_URLS_SQL = """
WITH sets AS (SELECT list_name AS set_name, words FROM word_lists WHERE kind = 'keyword_set'),
keywords AS (SELECT DISTINCT set_name, unnest(words) AS keyword FROM sets),
paged AS (SELECT *, unnest([0, 1]) AS page_no FROM keywords WHERE keyword IS NOT NULL)
SELECT set_name, keyword, page_no,
       'https://forum.example/search?q=' || replace(url_encode(keyword), '%2F', '/')
           || '&sort=recency&p=' || page_no AS url
FROM (SELECT set_name FROM sets UNION SELECT 'no_such_set') LEFT JOIN paged USING (set_name)
"""


def search_page_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed observation per post listed on each search page."""
    return drop_failed_pages(
        pages.extract_search_results(_read_site_pages(spark, data_dir), ForumSite())
    )


def search_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where and why each search poll stopped, and the next page it must request."""
    return compute_crawl_frontier(_read_site_pages(spark, data_dir))


def post_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed article per post page, tolerating malformed HTML."""
    return pages.extract_articles(_read_site_pages(spark, data_dir), ForumSite()).drop(
        "error"
    )


def post_page_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post page's comments in page order, excluding blocked comments."""
    return drop_failed_pages(
        pages.extract_comments(_read_site_pages(spark, data_dir), ForumSite())
    )


def forum_keyword_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every result link of every search phrase and return the saved posts."""
    return crawl_keywords(
        _read_site_pages(spark, data_dir), create_scratch_dir(spark, "crawl")
    ).posts


def forum_crawl_failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result links to retry because their page is missing or every fetch was rejected."""
    links_df = pages.extract_result_links(
        _read_site_pages(spark, data_dir), ForumSite()
    )
    return failed_links(links_df, read_table(spark, data_dir, "site_pages"))


def forum_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's search step and return the tracked posts."""
    monitor = _create_monitor(spark)
    monitor.search(_read_site_pages(spark, data_dir), _VIEW_THRESHOLD)
    return monitor.tracker.posts()


def forum_monitor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's search and detail steps and return tracked posts with their archived data."""
    monitor = _create_monitor(spark, DAILY_KEYWORD_PARTITION_COLUMNS)
    pages_df = _read_site_pages(spark, data_dir)
    monitor.search(pages_df, _VIEW_THRESHOLD)
    monitor.detail(pages_df)
    posts_df = monitor.posts_with_latest_save()
    return posts_df.drop("created_at", "checked_at", "saves", "last_saved_page")


def stream_forum_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages through the monitor and return each tracked post with its save count."""
    monitor = _create_monitor(spark)
    scratch_dir = create_scratch_dir(spark, "pages")
    pages_df = read_table(spark, data_dir, "site_pages")
    page_source = replay_table(pages_df, f"{scratch_dir}/landing", "page_id")
    query = start_monitor(
        spark, page_source, monitor, _VIEW_THRESHOLD, f"{scratch_dir}/checkpoint"
    )
    query.awaitTermination()
    return monitor.posts_with_latest_save().drop("title", "sentiment", "comments_saved")


def _read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages", spread=True)


def _create_monitor(
    spark: SparkSession, folders: Sequence[str] = DAILY_PARTITION_COLUMNS
) -> ForumMonitor:
    return ForumMonitor(
        configure_session(spark), create_scratch_dir(spark, "forum"), folders=folders
    )
