"""Sentiment reports over labelled threads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    size,
    try_divide,
    zeroifnull,
)

from gleanery.functions.numbers import signed_integer
from gleanery.functions.times import LOCAL_UTC_OFFSET, window_start
from gleanery.jobs.forum.threads import (
    LABELS,
    count_record_comments,
    deduplicate_records,
    explode_labelled_texts,
    get_latest_records,
    with_sentiment_labels,
)
from gleanery.operators.terms import top_nouns
from gleanery.sources.files import read_csv, write_csv
from gleanery.sources.folders import Folder
from gleanery.sources.stores import publish_snapshot
from gleanery.sources.tables import conform_to_schema

WINDOW_MINUTES = 5

SERIES_SCHEMA = """
    window_utc timestamp_ntz, total_views bigint, total_posts_comments bigint,
    positive bigint, negative bigint, neutral bigint
"""
# Intermediate aggregation schema. Views are widened to decimal so their sum cannot overflow.
WINDOW_SUMS_SCHEMA = SERIES_SCHEMA.replace(
    "total_views bigint", "total_views decimal(38, 0)"
)


def build_dashboard_series(threads: DataFrame) -> DataFrame:
    """Aggregate view, post-plus-comment and label counts by five-minute UTC window of check time.

    Records are projected to their metrics before deduplication to avoid shuffling text.
    """
    return to_dashboard_series(
        aggregate_by_window(deduplicate_records(compute_record_metrics(threads)))
    )


def compute_record_metrics(threads: DataFrame) -> DataFrame:
    """Compute each record's window and metrics. Supports batch and streaming DataFrames."""
    return with_sentiment_labels(threads).select(
        "record_id",
        (window_start(col("checked_at"), WINDOW_MINUTES) - LOCAL_UTC_OFFSET).alias(
            "window_utc"
        ),
        zeroifnull(signed_integer(col("view_count"))).alias("total_views"),
        (count_record_comments() + 1).alias("total_posts_comments"),
        *map(_count_label, LABELS),
    )


def aggregate_by_window(metrics: DataFrame) -> DataFrame:
    total_views = F.sum(col("total_views").cast("decimal(38, 0)")).alias("total_views")
    counts = (F.sum(name).alias(name) for name in ("total_posts_comments", *LABELS))
    return metrics.groupBy("window_utc").agg(total_views, *counts)


def to_dashboard_series(window_sums: DataFrame) -> DataFrame:
    """Cast ``total_views`` to bigint, yielding null on overflow."""
    return window_sums.withColumn("total_views", col("total_views").try_cast("bigint"))


def export_dashboard(threads: DataFrame, output_path: str) -> DataFrame:
    """Publish the series to ``<output_path>/series``, write a CSV copy, and return the CSV contents."""
    spark = threads.sparkSession
    series = publish_snapshot(
        conform_to_schema(build_dashboard_series(threads), SERIES_SCHEMA),
        f"{output_path}/series",
    )
    csv_path = Folder(spark, f"{output_path}/series_csv").next_version().path
    write_csv(series.orderBy("window_utc"), csv_path)
    return read_csv(spark, csv_path, SERIES_SCHEMA)


def count_sentiment_by_keyword(threads: DataFrame) -> DataFrame:
    """Count sentiment labels per keyword and post date, using the latest record of each post."""
    posts = with_sentiment_labels(get_latest_records(threads)).select(
        "keywords",
        col("created_at").cast("date").alias("post_date"),
        count_record_comments().alias("comment_total"),
        *map(_count_label, LABELS),
    )
    sums = (F.sum(name).alias(name) for name in ("comment_total", *LABELS))
    return (
        posts.withColumn("keyword", explode(array_distinct("keywords")))
        .filter(col("keyword") != "")
        .groupBy("keyword", "post_date")
        .agg(count("*").alias("post_count"), *sums)
        .withColumn("negative_share", try_divide("negative", sum(map(col, LABELS))))
    )


def get_top_nouns_by_sentiment(
    threads: DataFrame, word_lists: DataFrame, k: int = 200
) -> DataFrame:
    """Return the ``k`` most frequent nouns per label, using the latest record of each post."""
    texts = explode_labelled_texts(get_latest_records(threads)).filter(
        col("sentiment").isin(*LABELS)
    )
    return top_nouns(texts, "sentiment", col("content"), word_lists, k)


def _count_label(label: str) -> Column:
    """Count exact matches of ``label`` across a record's post and comments."""
    labels = concat(array("sentiment"), "comment_labels")
    return size(F.filter(labels, lambda x: x == label)).alias(label)
