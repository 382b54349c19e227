"""Post tracker: a persistent state table with one row per post, recording which pages need crawling."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from gleanery.functions.numbers import signed_integer
from gleanery.jobs.forum.history import EventHistory, count_events_per_post
from gleanery.jobs.forum.rules import (
    CHANGED,
    EVENT_SCHEMA,
    FAILED,
    EVENT_ORDER,
    POST_SCHEMA,
    STATE_FIELDS,
    STATUSES,
    TIMESTAMP_FIELDS,
    UNCHANGED,
)
from gleanery.jobs.forum.sightings import (
    SIGHTING_SCHEMA,
    to_tracker_events,
    has_required_fields,
)
from gleanery.operators.ranking import latest_per_key
from gleanery.session import run_concurrently
from gleanery.sources import receipts
from gleanery.sources.heads import TopRowsView
from gleanery.sources.keyed import KeyedTable
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import AppendOnlyTable
from gleanery.sources.tables import conform_to_schema, create_single_row_df

SIGHTING_FEED = "sightings"


class EventBatch(NamedTuple):
    """A batch of ``events`` from one feed. Each event's ``arrival`` is one of the input ``ids``.

    ``ids`` also includes input that produced no events, so the receipts have no gaps.
    Providing the ID range as ``span`` saves the tracker one scan of the events.
    """

    feed: str
    ids: DataFrame
    events: DataFrame
    span: receipts.Span | None = None


class Tracker:
    """Post state table stored under ``path``. A missing table is treated as empty.

    Processed events are recorded, so loading a batch is idempotent. Unprocessed events are applied
    with their batch, however late they arrive. An update reads only the hash partitions of its
    URLs and writes only the affected posts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(
            spark, f"{path}/posts", POST_SCHEMA, ["url"], order=["status"]
        )
        self._unusable = AppendOnlyTable(spark, f"{path}/unusable", SIGHTING_SCHEMA)
        is_changed = col("status") == CHANGED
        self._queue = TopRowsView(
            spark, f"{path}/queue", self._table, is_changed, ["checked_at", "url"]
        )

    def posts(self) -> DataFrame:
        return self._table.read()

    def pending(self) -> DataFrame:
        """Return the posts that need a detail crawl. Failed and banned posts are retried."""
        return self.posts().filter(col("status") != UNCHANGED)

    def receipts(self) -> DataFrame:
        """Return the processed ID ranges for each feed. Gaps are input that has not yet arrived."""
        return self._table.receipts()

    def upsert(self, sightings: DataFrame, view_threshold: int) -> DataFrame:
        """Upsert a batch of sightings in check time order.

        A post is updated when its view count increases by more than ``view_threshold``, its comment
        count increases, or it matches a new keyword. Rows missing a URL, status or check time are
        skipped, written to ``<path>/unusable`` and returned.
        """
        invalid_rows = sightings.filter(~has_required_fields()).distinct()
        events = to_tracker_events(sightings, "seq", None, by_time=True)
        batch = EventBatch(SIGHTING_FEED, sightings.select("seq"), events)
        run_concurrently(
            self._spark,
            lambda: self._unusable.append_new(invalid_rows, ["seq"]),
            lambda: self.merge([batch], view_threshold),
        )
        return invalid_rows

    def merge(self, batches: Sequence[EventBatch], view_threshold: int) -> None:
        """Apply unprocessed events and upsert the resulting post states."""
        self._table.upsert(
            self._history(batches, view_threshold).final_states(), _receipts(batches)
        )

    def changes(self, batches: Sequence[EventBatch], view_threshold: int) -> DataFrame:
        """Return every change caused by unprocessed events without committing it; see ``commit``."""
        return materialize(self._history(batches, view_threshold).changes())

    def commit(self, batches: Sequence[EventBatch], changes: DataFrame) -> None:
        """Upsert each post's final state from ``changes``. Call after their side effects are complete."""
        self._table.upsert(
            latest_per_key(changes, ["url"], EVENT_ORDER), _receipts(batches)
        )

    def take(self, batch_size: int) -> DataFrame:
        """Dequeue the ``batch_size`` least recently checked changed posts and mark them as unchanged.

        One scan prefetches many batches. Later calls read only the rows changed in the meantime.
        """
        batch = self._queue.first(batch_size)
        self._table.patch(batch.withColumn("status", lit(UNCHANGED)))
        return batch

    def set_status(self, urls: DataFrame, status: str) -> None:
        """Set the status of the listed posts, and their ``checked_at`` if ``urls`` has that column."""
        updates = urls.select(
            *(name for name in ("url", "checked_at") if name in urls.columns)
        )
        self.acknowledge(updates.withColumn("status", lit(_validate_status(status))))

    def acknowledge(self, outcomes: DataFrame) -> None:
        """Update status, counts and timestamps by ``url``. Unknown URLs are ignored.

        Null values and columns missing from ``outcomes`` leave the stored values unchanged. If a
        URL has several outcomes, the most recently checked one is used.
        """
        update_columns = [
            name
            for name in (*STATE_FIELDS, *TIMESTAMP_FIELDS)
            if name in outcomes.columns
        ]
        latest_outcomes = latest_per_key(outcomes, ["url"], update_columns[::-1])
        updates = materialize(
            latest_outcomes.select("url", struct(*update_columns).alias("new"))
        )
        joined = self._table.matching(updates).join(updates, "url")
        self._table.upsert(
            joined.withColumns({c: coalesce(f"new.{c}", c) for c in update_columns})
        )

    def look_up(self, url: str) -> DataFrame:
        """Return the current row for ``url``, or an empty DataFrame if it is not tracked."""
        return self._table.matching(create_single_row_df(self._spark, url=url))

    def mark(self, url: str, status: str, checked_at: datetime | None = None) -> None:
        """Set one post's status and, if provided, its check time. An unknown URL is ignored."""
        self._change(url, status=_validate_status(status), checked_at=checked_at)

    def refresh(
        self, url: str, comment_count: int, view_count: int, created_at: datetime
    ) -> None:
        """Update one post with the values from its page and mark it as unchanged (no longer pending)."""
        counts = {"comment_count": comment_count, "view_count": view_count}
        self._change(url, status=UNCHANGED, created_at=created_at, **counts)

    def _change(self, url: str, **values: str | int | datetime | None) -> None:
        # Pass values as strings to avoid time zone conversion of timestamps.
        updates = {
            name: lit(str(value)) for name, value in values.items() if value is not None
        }
        self._table.patch(self.look_up(url).withColumns(updates))

    def _history(
        self, batches: Sequence[EventBatch], view_threshold: int
    ) -> EventHistory:
        new_events = (
            self._table.unseen(batch.events, "arrival", batch.feed, batch.span)
            for batch in batches
        )
        events = reduce(
            DataFrame.union, (conform_to_schema(df, EVENT_SCHEMA) for df in new_events)
        )
        event_counts = count_events_per_post(events)
        if self._table.version():
            # Materialize so the stored post lookup reads one row per post instead of rescanning all events.
            event_counts = materialize(event_counts)
        return EventHistory(
            events, self._table.matching(event_counts), view_threshold, event_counts
        )


def get_crawl_outcomes(threads: DataFrame) -> DataFrame:
    """Derive a tracker update from the latest detail record of each URL.

    A record with a creation time and parseable counts refreshes those fields. Any other record is
    marked as failed.
    """
    counts = {
        name: signed_integer(col(name)) for name in ("view_count", "comment_count")
    }
    records = latest_per_key(threads, ["url"], ["checked_at", "record_id"]).withColumns(
        counts
    )
    created_at = col("created_at")
    view_count = col("view_count")
    comment_count = col("comment_count")
    succeeded = (
        created_at.isNotNull() & view_count.isNotNull() & comment_count.isNotNull()
    )
    return records.select(
        "url",
        when(succeeded, UNCHANGED).otherwise(FAILED).alias("status"),
        *(when(succeeded, col(name)).alias(name) for name in ("created_at", *counts)),
        when(~succeeded, col("checked_at")).alias("checked_at"),
    )


def _receipts(batches: Sequence[EventBatch]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (receipts.build_receipts(batch.feed, batch.ids) for batch in batches),
    )


def _validate_status(status: str) -> str:
    if status not in STATUSES:
        raise ValueError(f"status must be one of {STATUSES}, not {status!r}")
    return status
