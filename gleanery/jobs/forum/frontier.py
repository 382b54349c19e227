"""Track search result pagination: each poll's progress and the next URL to request."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    nullifzero,
    nvl2,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from gleanery.jobs.fetches import is_successful_fetch
from gleanery.jobs.forum.pages import ForumSite, parse_listings
from gleanery.jobs.forum.sightings import MAX_AGE
from gleanery.operators.joins import join_aggregated
from gleanery.sources.scratch import materialize

_POLL_KEY = ["keyword", "checked_at"]


def compute_crawl_frontier(
    pages: DataFrame, site: ForumSite = ForumSite(), max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return the stop page of each poll (keyword and check time) and the post count up to it.

    Pagination stops at the first page that is ``missing``, was ``refused``, is past the ``end`` of
    the results, or lists a post that is ``too_old``. In the first two cases the poll is unfinished
    and gets a ``next_url``.
    """
    page_outcomes = materialize(_get_page_outcomes(pages, site, max_age))
    first_stop = F.min(when(col("outcome").isNotNull(), struct("page_no", "outcome")))
    stop_pages = page_outcomes.groupBy(*_POLL_KEY).agg(first_stop.alias("stop"))
    is_unfinished = col("outcome").isin("missing", "refused")
    return (
        join_aggregated(page_outcomes, stop_pages, _POLL_KEY)
        .filter(col("page_no") <= col("stop.page_no"))
        .withColumns({"stop_page": col("stop.page_no"), "outcome": col("stop.outcome")})
        .groupBy(struct(*_POLL_KEY, "stop_page", "outcome").alias("poll"))
        .agg(zeroifnull(F.sum("listed")).alias("posts_listed"))
        .select("poll.*", "posts_listed")
        .withColumn(
            "next_url", when(is_unfinished, site.search_url("keyword", "stop_page"))
        )
    )


def _get_page_outcomes(
    pages: DataFrame, site: ForumSite, max_age: timedelta
) -> DataFrame:
    """Return each poll's outcome for page 0, every fetched page and the page after each of those.

    A null outcome means that pagination continues.
    """
    search_pages = pages.filter(
        (col("kind") == "search") & col("request_key").isNotNull()
    ).select(
        col("request_key").alias("keyword"),
        col("fetched_at").alias("checked_at"),
        when(col("page_no") >= 0, col("page_no")).alias("page_no"),
        is_successful_fetch().alias("delivered"),
        "page_id",
        when(is_successful_fetch(), col("html")).alias("html"),
    )
    is_expired = transform(
        "items.created_at", lambda created_at: created_at < col("checked_at") - max_age
    )
    first_expired_pos = nullifzero(array_position(is_expired, True))
    outcome = (
        when(~col("delivered"), "refused")
        .when(col("items").isNull(), "end")
        .when(first_expired_pos.isNotNull(), "too_old")
    )
    post_count = coalesce(first_expired_pos - 1, array_size("items"))
    page = struct(
        "delivered", "page_id", outcome.alias("outcome"), post_count.alias("listed")
    )
    page_numbers = array_compact(array(lit(0), "page_no", try_add("page_no", lit(1))))
    return (
        parse_listings(search_pages, site)
        .select(
            *_POLL_KEY,
            col("page_no").alias("own"),
            page.alias("page"),
            page_numbers.alias("numbers")
        )
        .withColumn("page_no", explode("numbers"))
        .groupBy(*_POLL_KEY, "page_no")
        .agg(F.max(when(col("own") == col("page_no"), col("page"))).alias("page"))
        .select(*_POLL_KEY, "page_no", "page.*")
        .withColumn("outcome", nvl2("page_id", "outcome", lit("missing")))
    )
