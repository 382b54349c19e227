"""Apply the tracker rules to each post's events in parallel, with exact results.

A typical post's events are collected into one row and folded with ``aggregate``. A skewed post with
too many events for one row, such as a pinned post, is split across tasks; see ``chains``.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from gleanery.functions.arrays import array_append_if_absent, array_scan
from gleanery.jobs.forum import rules
from gleanery.jobs.forum.chains import ChunkedHistories
from gleanery.jobs.forum.rules import CHANGE_SCHEMA, EVENT_SCHEMA, EVENT_ORDER, STORED
from gleanery.operators.ordered import get_min_slice_rows
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import conform_to_schema

# Maximum number of events collected into one row, as a multiple of the session's minimum slice size.
_SLICES_PER_ROW = 5


def count_events_per_post(events: DataFrame) -> DataFrame:
    """Return the event ``count`` for each ``url``."""
    return events.groupBy("url").count()


class EventHistory:
    """New events combined with the stored states of their posts.

    Stored states have null ordering columns, so they sort first. Pass ``event_counts`` to reuse an
    existing result of ``count_events_per_post``.
    """

    def __init__(
        self,
        events: DataFrame,
        stored_posts: DataFrame,
        view_threshold: int,
        event_counts: DataFrame | None = None,
    ):
        if view_threshold < 0:
            raise ValueError("the view threshold must not be negative")
        self._threshold = view_threshold
        stored_states = stored_posts.withColumn("kind", lit(STORED))
        rows = conform_to_schema(events, EVENT_SCHEMA).union(
            conform_to_schema(stored_states, EVENT_SCHEMA)
        )
        max_events = _SLICES_PER_ROW * get_min_slice_rows(events.sparkSession)
        event_counts = (
            count_events_per_post(events) if event_counts is None else event_counts
        )
        skewed_urls = materialize(
            event_counts.filter(col("count") > max_events).select("url")
        )
        self._long = None
        if not skewed_urls.isEmpty():
            skewed_rows, rows = (
                rows.join(skewed_urls, "url", how) for how in ("left_semi", "left_anti")
            )
            self._long = ChunkedHistories(
                skewed_rows, view_threshold, block_size=isqrt(max_events)
            )
        event = struct(*rows.drop("url").columns)
        # Repartition first: map-side aggregation would barely reduce the data and sort every row twice.
        by_post = rows.repartition("url").groupBy("url")
        self._short = by_post.agg(sort_array(collect_set(event)).alias("events"))

    def final_states(self) -> DataFrame:
        """Return the final state of each post changed by the events."""
        final_state = aggregate("events", _null_post(), self._advance)
        states = self._as_rows(array(final_state))
        return states.unionByName(self._long.final_states()) if self._long else states

    def changes(self) -> DataFrame:
        """Return the post state after each state-changing event, with the change type in ``kind``."""

        def state_if_changed(post: Column, index: Column) -> Column:
            event = get("events", index - 1)
            event_key, state_key = (
                struct(*(row[name] for name in EVENT_ORDER)) for row in (event, post)
            )
            return when(event_key == state_key, post)

        running_states = array_scan(col("events"), _null_post(), self._advance)
        states = self._as_rows(transform(running_states, state_if_changed))
        return states.unionByName(self._long.changes()) if self._long else states

    def _as_rows(self, states: Column) -> DataFrame:
        return self._short.select("url", inline(states)).filter(col("kind") != STORED)

    def _advance(self, post: Column, event: Column) -> Column:
        is_known_keyword = array_contains(post.keywords, event.keyword)

        def build_next_state(kind: str | None) -> Column:
            if kind is None:
                return post
            field_names = (
                "post_id",
                *rules.STATE_FIELDS,
                *rules.TIMESTAMP_FIELDS,
                "keywords",
            )
            *fields, keywords = rules.apply_change(kind, post, event, field_names)
            if "keyword" in rules.WRITTEN_FIELDS_BY_KIND[kind]:
                extended_keywords = array_append_if_absent(post.keywords, event.keyword)
                keywords = (
                    when(is_known_keyword, post.keywords)
                    .otherwise(extended_keywords)
                    .alias("keywords")
                )
            order_columns = (event[name].alias(name) for name in EVENT_ORDER)
            return struct(*order_columns, lit(kind).alias("kind"), *fields, keywords)

        has_new_keyword = (event.keyword != "") & ~is_known_keyword
        return rules.classify_change(
            post, event, has_new_keyword, self._threshold, build_next_state
        )


def _null_post() -> Column:
    fields = [
        field for field in StructType.fromDDL(CHANGE_SCHEMA) if field.name != "url"
    ]
    return lit(None).cast(StructType(fields))
