"""Forum monitor: flag changed posts from search pages, then archive and acknowledge their post pages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from gleanery.jobs.fetches import is_successful_fetch
from gleanery.jobs.forum.archive import MINUTE_PARTITION_COLUMNS, Archive
from gleanery.jobs.forum.pages import (
    ForumSite,
    get_latest_pages,
    parse_posts,
    extract_search_results,
)
from gleanery.jobs.forum.rules import BANNED, CHANGED, FAILED, READING, SAVE, UNCHANGED
from gleanery.jobs.forum.sightings import (
    MAX_AGE,
    to_tracker_events,
    is_complete,
    is_recent,
    event_order_columns,
)
from gleanery.jobs.forum.tracker import EventBatch, Tracker
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import AppendOnlyTable

_COUNT_COLUMNS = ("view_count", "comment_count")
_ITEM_SCHEMA = """
    page_id bigint, pos int, url string, post_id string, comment_count bigint, view_count bigint,
    created_at timestamp_ntz, checked_at timestamp_ntz, keyword string, error string
"""


class ForumMonitor:
    """Manage the tracker, archive and quarantine tables of one forum, stored under ``path``.

    A post is acknowledged only after it is archived, and both steps are idempotent. An interrupted
    run can therefore be restarted without losing or duplicating data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_age: timedelta = MAX_AGE,
        site: ForumSite = ForumSite(),
        folders: Sequence[str] = MINUTE_PARTITION_COLUMNS,
    ):
        self.tracker = Tracker(spark, f"{path}/tracker")
        self.archive = Archive(spark, f"{path}/archive", folders)
        self.quarantine = AppendOnlyTable(spark, f"{path}/quarantine", _ITEM_SCHEMA)
        self._max_age = max_age
        self._site = site

    def search(self, pages: DataFrame, view_threshold: int) -> None:
        """Run the search step: merge recent posts from search result pages into the tracker."""
        self.tracker.merge([self._sightings(pages, by_time=True)], view_threshold)

    def detail(self, pages: DataFrame) -> None:
        """Run the detail step: archive the latest page of each pending post, then acknowledge it.

        An unsuccessful fetch marks the post as banned, and an unparseable page marks it as failed.
        A post without a page stays pending.
        """
        pending = self.tracker.pending()
        parsed_posts = self._readings(
            get_latest_pages(pages.filter(col("kind") == "post"), pending)
        )
        succeeded = col("status") == UNCHANGED
        tracked_posts = pending.select("url", struct("*").alias("tracked"))
        self._save(parsed_posts.filter(succeeded).join(tracked_posts, "url"))
        counts = (when(succeeded, col(name)).alias(name) for name in _COUNT_COLUMNS)
        self.tracker.acknowledge(parsed_posts.select("url", "status", *counts))

    def follow(self, pages: DataFrame, view_threshold: int) -> None:
        """Run the search and detail steps together, processing all pages in arrival order.

        A post page is archived only if its post is pending at that point in the sequence.
        """
        parsed_posts = self._readings(pages.filter(col("kind") == "post"))
        order_columns = event_order_columns("page_id", None, by_time=False)
        post_events = parsed_posts.select(
            "url", "status", *_COUNT_COLUMNS, lit(READING).alias("kind"), *order_columns
        )
        post_batch = EventBatch("post_pages", pages.select("page_id"), post_events)
        batches = [self._sightings(pages, by_time=False), post_batch]
        changes = self.tracker.changes(batches, view_threshold)
        save_changes = changes.filter(col("kind") == SAVE).select(
            col("arrival").alias("page_id"), struct("*").alias("tracked")
        )
        self._save(parsed_posts.join(save_changes, "page_id"))
        self.tracker.commit(batches, changes)

    def posts_with_latest_save(self) -> DataFrame:
        """Return tracked posts with their ``saves`` count and selected columns of the latest save."""
        save_fields = struct(
            col("record_id").alias("last_saved_page"),
            "title",
            "sentiment",
            "comments_saved",
        )
        save_summary = (
            self.archive.posts_with_comment_counts()
            .groupBy("url")
            .agg(count("*").alias("saves"), F.max(save_fields).alias("last"))
            .select("url", "saves", "last.*")
        )
        return (
            self.tracker.posts().join(save_summary, "url", "left").fillna({"saves": 0})
        )

    def _sightings(self, pages: DataFrame, by_time: bool) -> EventBatch:
        """Convert search results to tracker events, quarantining incomplete items and failed pages."""
        items = materialize(extract_search_results(pages, self._site)).withColumn(
            "status", lit(CHANGED)
        )
        invalid_items = items.filter(~is_complete()).fillna({"pos": 0})
        self.quarantine.append_new(invalid_items, ["page_id", "pos"])
        events = to_tracker_events(
            items.filter(is_recent(self._max_age)), "page_id", "pos", by_time
        )
        # Pages that failed to parse get no receipt, so they can be reprocessed.
        processed_ids = pages.select("page_id").join(
            items.dropna(subset="error"), "page_id", "left_anti"
        )
        return EventBatch("search_pages", processed_ids, events)

    def _readings(self, post_pages: DataFrame) -> DataFrame:
        """Parse post pages, derive each post's tracker ``status``, and quarantine parse errors."""
        html = when(is_successful_fetch(), col("html")).alias("html")
        passthrough_columns = (
            "page_id",
            "url",
            "fetched_at",
            "http_status",
            "classifier_reply",
        )
        is_unparseable = col("title").isNull() | col("content").isNull()
        status = (
            when(~is_successful_fetch(), BANNED)
            .when(is_unparseable, FAILED)
            .otherwise(UNCHANGED)
        )
        posts = parse_posts(post_pages.select(*passthrough_columns, html), self._site)
        parsed_posts = materialize(posts.withColumn("status", status))
        error_rows = parsed_posts.filter(col("error").isNotNull()).withColumn(
            "pos", lit(0)
        )
        if not error_rows.isEmpty():
            self.quarantine.append_new(error_rows, ["page_id", "pos"])
        return parsed_posts

    def _save(self, parsed_posts: DataFrame) -> None:
        """Archive parsed posts as thread records, filling missing values from the ``tracked`` struct."""
        fallback_columns = ("post_id", "created_at", *_COUNT_COLUMNS)
        columns = {
            "record_id": col("page_id"),
            "platform": lit(self._site.platform),
            "checked_at": col("fetched_at"),
            "keywords": col("tracked.keywords"),
            **{name: coalesce(name, f"tracked.{name}") for name in fallback_columns},
        }
        self.archive.append(parsed_posts.withColumns(columns))
