"""Parse a forum's raw search and post pages into typed records.

A page that fails to parse yields one row with null fields and the reason in ``error``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    lit,
    split,
    struct,
    transform,
    when,
)

from gleanery.functions.numbers import parse_abbreviated_count, parse_digits
from gleanery.functions.text import percent_encode, trim
from gleanery.functions.times import exact_time, extract_first_timestamp
from gleanery.jobs.fetches import filter_successful_fetches
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.scrape import (
    LINES,
    Field,
    attribute_field,
    repeated_field,
    first,
    explode_items_with_errors,
    scrape,
)
from gleanery.sources.scratch import materialize

PAGE_SCHEMA = """
    page_id bigint, kind string, url string, request_key string, page_no int,
    fetched_at timestamp_ntz, http_status int, html string, classifier_reply string
"""
ARTICLE_COLUMNS = [
    "post_id",
    "title",
    "content",
    "created_at",
    "view_count",
    "like_count",
    "comment_count",
]


@dataclass(frozen=True)
class ForumSite:
    """Forum configuration: platform name, base URL and CSS selectors."""

    platform: str = "forum"
    address: str = "https://forum.example"
    search_path: str = "/search?q=%s&sort=recency&p=%d"

    active_pager: str = "a.board-nav-page.active"
    item: str = "div.list_item.symph_row.jirum"
    item_id_attribute: str = "data-board-sn"
    item_link: str = "a.subject_fixed"
    item_views: str = "span.hit"
    item_comments: str = "span.rSymph05"
    item_time: str = "span.timestamp"

    post_id: str = "input#boardSn"
    title: str = "h3.post_subject span"
    content: str = "div.post_article"
    time: str = "span.view_count.date"
    views: str = "div.post_author span.view_count strong"
    likes: str = "a.symph_count strong"
    comment_counter: str = "a.post_reply span"

    comment: str = "div.comment_row"
    comment_blocked_class: str = "blocked"
    comment_content: str = "div.comment_view"
    comment_time: str = "span.timestamp"
    comment_likes: str = "div.comment_content_symph strong"

    def search_url(self, keyword_col: str, page_no_col: str) -> Column:
        """Build a search result page URL from the named keyword and page number columns."""
        path = format_string(
            self.search_path, percent_encode(col(keyword_col)), page_no_col
        )
        return concat(lit(self.address), path)


def get_latest_pages(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the latest page for each ``url`` in ``urls``. Pages are ranked without reading HTML."""
    latest_pages = latest_per_key(pages, ["url"], ["fetched_at", "page_id"])
    page_ids = materialize(
        latest_pages.join(urls.select("url"), "url", "left_semi").select("page_id")
    )
    return pages.join(page_ids, "page_id", "left_semi")


def build_search_urls(
    requests: DataFrame,
    word_lists: DataFrame,
    page_numbers: Sequence[int],
    site: ForumSite,
) -> DataFrame:
    """Build a search URL for each page number and each keyword of the requested ``set_name``.

    An unknown or empty keyword set yields one row of nulls, so it is not silently dropped.
    """
    keyword_sets = word_lists.filter(col("kind") == "keyword_set")
    keywords = explode_outer(array_distinct(array_compact("words")))
    has_keyword = col("keyword").isNotNull()
    return (
        requests.distinct()
        .join(keyword_sets, col("set_name") == col("list_name"), "left")
        .select("set_name", keywords.alias("keyword"))
        .withColumn(
            "page_no", explode_outer(when(has_keyword, lit(list(page_numbers))))
        )
        .withColumn("url", when(has_keyword, site.search_url("keyword", "page_no")))
    )


def parse_listings(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Replace ``html`` with ``items``, an array of the listed posts.

    ``items`` is null for pages past the last result page, which have no pager. Missing or
    unparseable fields are null, except that a missing comment count defaults to 0.
    """
    item_fields = {
        "href": first(site.item_link, attribute_field("href")),
        "post_id": attribute_field(site.item_id_attribute),
        "comments": first(site.item_comments),
        "views": first(site.item_views),
        "time": first(site.item_time),
    }

    def parse_item(item: Column) -> Column:
        return struct(
            concat(lit(site.address), item["href"]).alias("url"),
            item["post_id"].alias("post_id"),
            _parse_optional_count(item["comments"]).alias("comment_count"),
            parse_abbreviated_count(trim(item["views"])).alias("view_count"),
            exact_time(trim(item["time"])).alias("created_at"),
        )

    page_fields = {
        "pager": first(site.active_pager),
        "items": repeated_field(site.item, item_fields),
    }
    items = when(col("pager").isNotNull(), transform("items", parse_item))
    return scrape(pages, "html", page_fields).withColumn("items", items).drop("pager")


def extract_search_results(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Return one row per post listed on each successfully fetched search page."""
    renames = {"fetched_at": "checked_at", "request_key": "keyword"}
    listings = parse_listings(
        filter_successful_fetches(pages, "search").select("page_id", *renames, "html"),
        site,
    )
    rows = explode_items_with_errors(listings, col("items"), ["page_id", *renames])
    return rows.select(
        *(c for c in rows.columns if c not in renames), *renames
    ).withColumnsRenamed(renames)


def extract_result_links(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Return the distinct ``(keyword, url)`` of all result links, including pages without a pager.

    A page that fails to parse is reported under its own URL.
    """
    links = repeated_field(f"{site.item_link}[href]", {"href": attribute_field("href")})
    search_pages = filter_successful_fetches(pages, "search").selectExpr(
        "request_key AS keyword", "url", "html"
    )
    scraped = scrape(search_pages, "html", {"links": links})
    url = coalesce(concat(lit(site.address), "href"), "url").alias("url")
    hrefs = explode_items_with_errors(scraped, col("links"), ["keyword", "url"])
    return hrefs.select("keyword", url, "error").distinct()


def parse_posts(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Replace ``html`` with the ``ARTICLE_COLUMNS`` and a ``comments`` array."""
    scraped = scrape(pages, "html", _article_fields(site) | _comment_fields(site))
    return scraped.withColumns(
        _parse_article_columns() | {"comments": _parse_comments(site)}
    )


def extract_articles(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Return one article per successfully fetched post page. Missing like and comment counts are 0."""
    post_pages = filter_successful_fetches(pages, "post").select(
        "page_id", "url", "html"
    )
    return scrape(post_pages, "html", _article_fields(site)).withColumns(
        _parse_article_columns()
    )


def extract_comments(pages: DataFrame, site: ForumSite) -> DataFrame:
    """Return the non-blocked comments of each successfully fetched post page, in page order."""
    post_pages = filter_successful_fetches(pages, "post").select(
        "page_id", "url", "html"
    )
    scraped = scrape(post_pages, "html", _comment_fields(site))
    return explode_items_with_errors(
        scraped, _parse_comments(site), ["page_id", "url"]
    ).select(
        "page_id",
        "pos",
        "url",
        "content",
        "created_at",
        "like_count",
        "dislike_count",
        "error",
    )


def _article_fields(site: ForumSite) -> dict[str, Field]:
    return {
        "post_id": first(site.post_id, attribute_field("value")),
        "title": first(site.title),
        "content": first(site.content, LINES),
        "created_at": first(site.time),
        "view_count": first(site.views),
        "like_count": first(site.likes),
        "comment_count": first(site.comment_counter),
    }


def _parse_article_columns() -> dict[str, Column]:
    is_parsed = col("error").isNull()
    return {
        "title": trim(col("title")),
        "created_at": extract_first_timestamp(col("created_at")),
        "view_count": parse_digits(trim(col("view_count"))),
        "like_count": when(is_parsed, _parse_optional_count(col("like_count"))),
        "comment_count": when(is_parsed, _parse_optional_count(col("comment_count"))),
    }


def _comment_fields(site: ForumSite) -> dict[str, Field]:
    fields = {
        "classes": attribute_field("class"),
        "content": first(site.comment_content, LINES),
        "time": first(site.comment_time),
        "likes": first(site.comment_likes),
    }
    return {"comments": repeated_field(site.comment, fields)}


def _parse_comments(site: ForumSite) -> Column:
    def is_visible(comment: Column) -> Column:
        classes = split(coalesce(comment["classes"], lit("")), r"\s+")
        return ~array_contains(classes, site.comment_blocked_class)

    def parse_comment(comment: Column) -> Column:
        return struct(
            extract_first_timestamp(comment["time"]).alias("created_at"),
            comment["content"].alias("content"),
            _parse_optional_count(comment["likes"]).alias("like_count"),
            lit(None).cast("bigint").alias("dislike_count"),
        )

    return transform(F.filter("comments", is_visible), parse_comment)


def _parse_optional_count(text: Column) -> Column:
    """Parse a count, treating null as 0 because the site omits zero counts."""
    return when(text.isNull(), 0).otherwise(parse_digits(trim(text)))
