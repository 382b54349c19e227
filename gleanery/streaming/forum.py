"""Structured Streaming versions of the forum jobs.

Post state lives in the persisted tracker rather than Spark's state store. This lets other jobs
read and acknowledge it, and spreads a hot key (a pinned post) across tasks just as in batch mode.
Each micro-batch writes its output first and commits the tracker last, so a batch replayed after
a restart sees either the previous tracker state or that its events have already been applied.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from gleanery.jobs.forum.archive import Archive
from gleanery.jobs.forum.monitor import ForumMonitor
from gleanery.jobs.forum.pages import PAGE_SCHEMA
from gleanery.jobs.forum.rules import POST_SCHEMA
from gleanery.jobs.forum.sightings import (
    MAX_AGE,
    SIGHTING_SCHEMA,
    to_tracker_events,
    is_recent,
)
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.jobs.forum.tracker import SIGHTING_FEED, EventBatch, Tracker
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import BatchLog
from gleanery.streaming.files import Landing, start_foreach_batch


def get_change_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the change log that ``start_tracking`` appends to under ``path``."""
    return BatchLog(
        spark, f"{path}/changes", f"seq bigint, action string, {POST_SCHEMA}"
    )


def start_tracking(
    spark: SparkSession,
    sightings: Landing,
    path: str,
    view_threshold: int,
    max_age: timedelta = MAX_AGE,
) -> StreamingQuery:
    """Start a stream that applies observations of recent posts and logs every state change."""
    tracker = Tracker(spark, f"{path}/tracker")
    change_log = get_change_log(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seq_stats = Observation()
        observed_df = batch_df.observe(
            seq_stats, F.min("seq").alias("low"), F.max("seq").alias("high")
        )
        materialized_df = materialize(observed_df, reader=spark)
        seq_range = seq_stats.get["low"], seq_stats.get["high"]
        recent_df = materialized_df.filter(coalesce(is_recent(max_age), lit(True)))
        events_df = to_tracker_events(recent_df, "seq", None, by_time=False)
        event_batches = [
            EventBatch(
                SIGHTING_FEED, materialized_df.select("seq"), events_df, seq_range
            )
        ]
        changes_df = tracker.changes(event_batches, view_threshold)
        change_log.write(
            changes_df.withColumnsRenamed({"arrival": "seq", "kind": "action"}),
            batch_id,
        )
        tracker.commit(event_batches, changes_df)

    stream_df = sightings.read(spark, SIGHTING_SCHEMA)
    return start_foreach_batch(
        stream_df, process_batch, sightings, f"{path}/checkpoint"
    )


def start_monitor(
    spark: SparkSession,
    pages: Landing,
    monitor: ForumMonitor,
    view_threshold: int,
    checkpoint: str,
) -> StreamingQuery:
    """Start a stream that runs the monitor on search and post pages in arrival order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        monitor.follow(batch_df, view_threshold)

    return start_foreach_batch(
        pages.read(spark, PAGE_SCHEMA), process_batch, pages, checkpoint
    )


def start_archiving(
    spark: SparkSession, threads: Landing, archive: Archive, checkpoint: str
) -> StreamingQuery:
    """Start a stream that archives each thread record once. The archive handles deduplication."""
    stream_df = threads.read(spark, THREAD_SCHEMA)
    return start_foreach_batch(
        stream_df, lambda batch_df, _: archive.append(batch_df), threads, checkpoint
    )
