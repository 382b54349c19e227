"""Tracker state transition rules as Spark expressions: how one event changes one post's state.

A sighting is compared with the last *accepted* sighting rather than the previous one, so small
increases accumulate. This makes a post's history a fold, which window functions cannot express.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_add, when

CHANGED, UNCHANGED, FAILED, BANNED = STATUSES = (
    "CHANGED",
    "UNCHANGED",
    "FAILED",
    "BANNED",
)
BLOCKED_STATUSES = (FAILED, BANNED)

# Event types: a post's previously stored state, a complete sighting, a failed or banned sighting
# with missing fields, and the result of fetching and parsing the post page.
STORED = "stored"
SIGHTING = "sighting"
BARE_FAILURE = "bare_failure"
READING = "reading"

# Change types that an event can cause.
INSERT = "insert"
UPDATE = "update"
STATUS = "status"
SAVE = "save"

POST_SCHEMA = """
    url string, post_id string, status string, comment_count bigint, view_count bigint,
    created_at timestamp_ntz, checked_at timestamp_ntz, keywords array<string>
"""
# An event's ordering columns, the change type it caused, and the resulting post state.
CHANGE_SCHEMA = (
    f"tick timestamp_ntz, arrival bigint, item int, kind string, {POST_SCHEMA}"
)
EVENT_SCHEMA = f"{CHANGE_SCHEMA}, keyword string"

# Sort key for applying a post's events. Events with the same key are duplicates.
EVENT_ORDER = ["tick", "arrival", "item"]

# The state fields that the rules depend on, apart from keywords.
STATE_FIELDS = ("status", "comment_count", "view_count")
TIMESTAMP_FIELDS = ("created_at", "checked_at")

# Fields that each change type copies from its event. Nulls do not overwrite existing values.
WRITTEN_FIELDS_BY_KIND = {
    STORED: ("post_id", *STATE_FIELDS, *TIMESTAMP_FIELDS, "keywords"),
    INSERT: ("post_id", *STATE_FIELDS, *TIMESTAMP_FIELDS, "keyword"),
    UPDATE: (*STATE_FIELDS, *TIMESTAMP_FIELDS, "keyword"),
    STATUS: ("status", "checked_at"),
    SAVE: STATE_FIELDS,
}


def classify_change(
    post: Column,
    event: Column,
    has_new_keyword: Column,
    view_threshold: int,
    build_result: Callable[[str | None], Column],
) -> Column:
    """Return ``build_result(kind)`` for the change type the event causes, with ``None`` for no change.

    A null status means the post is not stored yet. Post page events apply only to pending posts.
    """
    is_post_page = event.kind == READING
    no_change = build_result(None)
    initial_result = when(event.kind == STORED, build_result(STORED))
    initial_result = initial_result.when(
        event.kind == SIGHTING, build_result(INSERT)
    ).otherwise(no_change)
    needs_update = has_activity_increased(post, event, view_threshold) | has_new_keyword
    return (
        when(post.status.isNull(), initial_result)
        .when(is_post_page & (post.status == UNCHANGED), no_change)
        .when(is_blocked(event), build_result(STATUS))
        .when(is_post_page, build_result(SAVE))
        .when(~is_blocked(post) & needs_update, build_result(UPDATE))
        .otherwise(no_change)
    )


def apply_change(
    kind: str, post: Column, event: Column, field_names: Sequence[str]
) -> list[Column]:
    """Return the named post fields after applying a change of type ``kind``."""
    return [
        (
            coalesce(event[name], post[name])
            if name in WRITTEN_FIELDS_BY_KIND[kind]
            else post[name]
        ).alias(name)
        for name in field_names
    ]


def is_blocked(row: Column) -> Column:
    return row.status.isin(*BLOCKED_STATUSES)


def has_activity_increased(post: Column, event: Column, view_threshold: int) -> Column:
    view_cutoff = try_add(post.view_count, lit(view_threshold))
    return (event.view_count > view_cutoff) | (event.comment_count > post.comment_count)
