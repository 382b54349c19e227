"""Thread records (snapshots of a post with its comments) and their sentiment labels.

Labels come from a hosted classifier, whose raw response is stored in ``classifier_reply``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    map_contains_key,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from gleanery.functions.documents import json_string, parse_document, strip_json_fence
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.relational import posexplode_structs, with_column_evaluated_once

THREAD_SCHEMA = """
    record_id bigint, platform string, url string, post_id string, title string, content string,
    view_count string, like_count string, dislike_count string, comment_count string,
    created_at timestamp_ntz, checked_at timestamp_ntz, keywords array<string>,
    comments array<struct<
        created_at: timestamp_ntz, content: string, like_count: string, dislike_count: string
    >>,
    classifier_reply string
"""

LABELS = ("positive", "negative", "neutral")

# JSON keys in the classifier response: the post label, the comment list, and each comment's label.
POST_LABEL_KEY = "게시글 감정"
COMMENTS_KEY = "comment_sentiments"
COMMENT_LABEL_KEY = "감정"


def deduplicate_records(threads: DataFrame) -> DataFrame:
    """Keep one row per ``record_id``."""
    # ``dropDuplicates`` would aggregate every column, which is slow for nested comments.
    return latest_per_key(threads, ["record_id"], ["record_id"])


def get_latest_records(threads: DataFrame) -> DataFrame:
    """Return the latest record for each post."""
    return latest_per_key(threads, ["url"], ["checked_at", "record_id"])


def count_record_comments() -> Column:
    """Count the entries in a record's ``comments`` array, ignoring the site-reported count."""
    return zeroifnull(array_size("comments")).cast("bigint")


def with_sentiment_labels(threads: DataFrame) -> DataFrame:
    """Add the post's ``sentiment`` and ``comment_labels``, matched to comments by position.

    A response that is not a non-empty JSON object yields no labels. Otherwise, a missing post label
    defaults to neutral. Trailing comments may be unlabelled, and surplus labels are ignored.
    """
    document = parse_document(strip_json_fence(col("classifier_reply")))
    response = col("_reply")
    comment_entries = try_variant_get(
        response[COMMENTS_KEY], "$", f"array<struct<`{COMMENT_LABEL_KEY}`: variant>>"
    )
    matched_labels = F.slice(
        comment_entries[COMMENT_LABEL_KEY], 1, count_record_comments().cast("int")
    )
    post_label = when(
        map_contains_key(response, POST_LABEL_KEY),
        json_string(response[POST_LABEL_KEY]),
    ).when(size(response) > 0, "neutral")
    parsed = threads.withColumn(
        "_reply", try_variant_get(document, "$", "map<string, variant>")
    )
    labelled = parsed.withColumn("sentiment", post_label)
    comment_labels = coalesce(transform(matched_labels, json_string), array())
    return with_column_evaluated_once(labelled, "comment_labels", comment_labels).drop(
        "_reply"
    )


def explode_labelled_texts(threads: DataFrame) -> DataFrame:
    """Return one row per post (at ``pos`` 0) and per comment, with its ``sentiment`` if labelled."""

    def build_text_struct(content: Column, created_at: Column, label: Column) -> Column:
        return struct(
            content.alias("content"),
            created_at.alias("created_at"),
            label.alias("sentiment"),
        )

    def build_comment_struct(comment: Column, index: Column) -> Column:
        return build_text_struct(
            comment["content"], comment["created_at"], get("comment_labels", index)
        )

    post = array(build_text_struct(col("content"), col("created_at"), col("sentiment")))
    texts = coalesce(concat(post, transform("comments", build_comment_struct)), post)
    return posexplode_structs(
        with_sentiment_labels(threads), texts, ["record_id", "post_id"], start=0
    ).select("record_id", "pos", "post_id", "content", "created_at", "sentiment")
