"""One-off crawl of every post found by a search keyword, without a tracker or an age limit."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, when

from gleanery.jobs.fetches import filter_successful_fetches, is_successful_fetch
from gleanery.jobs.forum.pages import (
    ARTICLE_COLUMNS,
    ForumSite,
    get_latest_pages,
    parse_posts,
    extract_result_links,
)
from gleanery.jobs.forum.threads import count_record_comments
from gleanery.operators.relational import posexplode_structs
from gleanery.operators.scrape import drop_failed_pages
from gleanery.sources.files import write_dataset
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import publish_snapshot


class CrawlResult(NamedTuple):
    """Posts (one row per matching keyword), comments (once per post) and links that failed."""

    posts: DataFrame
    comments: DataFrame
    failed_links: DataFrame


def crawl_keywords(
    pages: DataFrame, output_path: str, site: ForumSite = ForumSite()
) -> CrawlResult:
    """Join each search result link to its latest successful fetch, parsing each page only once.

    Overwrites the ``posts`` and ``comments`` datasets and publishes a ``failed_links`` snapshot,
    all under ``output_path``.
    """
    links = materialize(extract_result_links(pages, site))
    linked_pages = get_latest_pages(
        filter_successful_fetches(pages, "post"), links
    ).select("url", "html")
    articles = materialize(parse_posts(linked_pages, site))
    posts = (
        drop_failed_pages(links)
        .join(articles, "url")
        .select(
            "keyword",
            "url",
            *ARTICLE_COLUMNS,
            count_record_comments().alias("comments_saved"),
        )
    )
    comments = posexplode_structs(articles, col("comments"), ["post_id", "url"])
    post_errors = articles.select("url", col("error").alias("of_post"))
    links_with_errors = links.join(post_errors, "url", "left").withColumn(
        "error", coalesce("error", "of_post")
    )
    return CrawlResult(
        write_dataset(posts, f"{output_path}/posts", mode="overwrite"),
        write_dataset(comments, f"{output_path}/comments", mode="overwrite"),
        publish_snapshot(
            failed_links(links_with_errors, pages), f"{output_path}/failed_links"
        ),
    )


def failed_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return links whose page is ``broken``, ``missing`` or was ``refused`` on every attempt."""
    attempts = pages.filter(col("kind") == "post").groupBy("url")
    has_successful_fetch = col("answered")
    return (
        links.join(
            attempts.agg(bool_or(is_successful_fetch()).alias("answered")),
            "url",
            "left",
        )
        .select(
            "keyword",
            "url",
            when(col("error").isNotNull(), "broken")
            .when(has_successful_fetch.isNull(), "missing")
            .when(~has_successful_fetch, "refused")
            .alias("problem"),
        )
        .dropna(subset=["problem"])
    )
