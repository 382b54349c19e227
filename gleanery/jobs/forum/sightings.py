"""Validate and transform sightings: crawler observations of posts in search results."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gleanery.functions.arrays import array_extend_if_absent
from gleanery.jobs.forum.rules import BARE_FAILURE, BLOCKED_STATUSES, SIGHTING, STATUSES
from gleanery.operators.joins import join_aggregated

SIGHTING_SCHEMA = """
    seq bigint, url string, post_id string, status string, comment_count bigint, view_count bigint,
    created_at timestamp_ntz, checked_at timestamp_ntz, keyword string
"""

# Posts older than this at check time are no longer tracked.
MAX_AGE = timedelta(days=14)

# Required columns must never be null. Detail columns may be null only in failed or banned sightings.
_REQUIRED_COLUMNS = ("url", "status", "checked_at")
_DETAIL_COLUMNS = ("post_id", "comment_count", "view_count", "created_at", "keyword")

# 2**15 HyperLogLog registers give a standard error of 0.6%; small groups are counted almost exactly.
_SKETCH_BITS = 15


def has_required_fields() -> Column:
    return _all_not_null(_REQUIRED_COLUMNS)


def is_complete() -> Column:
    return _all_not_null(_REQUIRED_COLUMNS + _DETAIL_COLUMNS)


def is_recent(max_age: timedelta = MAX_AGE) -> Column:
    """Return whether the post was at most ``max_age`` old when checked; null if either time is null."""
    return col("created_at") >= col("checked_at") - max_age


def to_tracker_events(
    sightings: DataFrame, arrival_col: str, item_col: str | None, by_time: bool
) -> DataFrame:
    """Convert the sightings that can change a post's state to tracker events.

    Events are ordered by ``arrival_col``, then ``item_col``. If ``by_time`` is true, check time is
    the primary sort key.
    """
    kind = when(is_complete(), SIGHTING).otherwise(BARE_FAILURE)
    return sightings.filter(
        is_complete() | (has_required_fields() & col("status").isin(*BLOCKED_STATUSES))
    ).select(
        *_REQUIRED_COLUMNS,
        *_DETAIL_COLUMNS,
        kind.alias("kind"),
        *event_order_columns(arrival_col, item_col, by_time),
    )


def event_order_columns(
    arrival_col: str, item_col: str | None, by_time: bool
) -> list[Column]:
    """Return the sort key columns that order a post's events."""
    event_time = (
        col("checked_at") if by_time else lit("1970-01-01").cast("timestamp_ntz")
    )
    item_position = col(item_col) if item_col else lit(0)
    return [
        event_time.alias("tick"),
        col(arrival_col).alias("arrival"),
        item_position.alias("item"),
    ]


def build_validation_rules(max_age: timedelta = MAX_AGE) -> dict[str, Column]:
    """Return the conditions that a valid sighting must satisfy, keyed by violation name."""
    is_blocked = coalesce(col("status").isin(*BLOCKED_STATUSES), lit(False))
    return {
        **{f"missing_{name}": col(name).isNotNull() for name in _REQUIRED_COLUMNS},
        **{
            f"missing_{name}": col(name).isNotNull() | is_blocked
            for name in _DETAIL_COLUMNS
        },
        "bad_status": col("status").isin(*STATUSES),
        "negative_count": (col("comment_count") >= 0) & (col("view_count") >= 0),
        "created_after_check": col("created_at") <= col("checked_at"),
        "too_old": is_recent(max_age),
    }


def estimate_keyword_reach(sightings: DataFrame) -> DataFrame:
    """Estimate the number of distinct posts per keyword, for each day and as a ``total``.

    Only HyperLogLog sketches are shuffled, and the total is the union of the daily sketches.
    """
    return (
        sightings.filter(_all_not_null(("url", "checked_at")) & (col("keyword") != ""))
        .groupBy("keyword", col("checked_at").cast("date").alias("day"))
        # Hash the URL because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("url"), _SKETCH_BITS).alias("sketch"))
        .withColumn("period", explode(array(col("day").cast("string"), lit("total"))))
        .groupBy("keyword", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_posts"))
    )


def backfill_keywords(records: DataFrame, sightings: DataFrame) -> DataFrame:
    """Extend each record's ``keywords`` with any missing keywords from sightings of its ``url``.

    Keywords are appended in order of first arrival, and ``added`` counts them. Sightings are
    pre-aggregated to one row per post and keyword before the shuffle.
    """
    sorted_arrivals = sort_array(collect_list(struct("seq", "keyword")))
    keywords_by_url = (
        sightings.filter(col("keyword") != "")
        .groupBy("url", "keyword")
        .agg(F.min("seq").alias("seq"))
        .groupBy("url")
        .agg(sorted_arrivals["keyword"].alias("_phrases"))
    )
    return (
        join_aggregated(records, keywords_by_url, "url", "left")
        .withColumn("_own", zeroifnull(array_size("keywords")))
        .withColumn(
            "keywords", array_extend_if_absent(col("keywords"), col("_phrases"))
        )
        .withColumn("added", (size("keywords") - col("_own")).cast("bigint"))
        .select(*records.drop("added").columns, "added")
    )


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))
