"""Activity metrics for online communities, computed from a polled feed of posts and comments.

An item can be observed many times. Reports on posting times use its earliest observation, while
reports on counters use its latest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    lit,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from gleanery.functions.numbers import round_to_hundredths
from gleanery.functions.times import epoch_to_date, format_year_month
from gleanery.operators.joins import join_aggregated
from gleanery.operators.ranking import earliest_per_key, latest_per_key, top_n_per_group
from gleanery.operators.trees import find_roots
from gleanery.sources.keyed import IndexedRecords

FEED_SCHEMA = """
    seq bigint, item_id string, kind string, community string, post_id string, parent_id string,
    title string, created_utc double, num_comments bigint, score bigint, fetched_at timestamp_ntz
"""

_STORE_SCHEMA = "id string, community string, title string, created_utc double, month string, run string"


class PostStore:
    """Append-only JSON store of posts, indexed by id. Keeps each post's earliest observation."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = IndexedRecords(spark, path, _STORE_SCHEMA, "id")

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, feed: DataFrame, run: str) -> None:
        """Append posts that are not yet stored, tagged with ``run``. Reruns are idempotent."""
        posts = _get_earliest_items(feed, "post").withColumnRenamed("item_id", "id")
        records = posts.withColumns(
            {"month": format_year_month(_created_date()), "run": lit(run)}
        )
        self._table.append_new(records)

    def monthly_counts(self, run: str) -> DataFrame:
        """Count posts per community and month: added by ``run``, added by other runs, and total."""
        return (
            self.read()
            .groupBy("community", "month")
            .agg(
                count_if(col("run") != run).alias("stored_before"),
                count_if(col("run") == run).alias("added"),
                F.count("*").alias("post_count"),
            )
        )


def count_daily_posts(feed: DataFrame) -> DataFrame:
    """Count posts per community and UTC day. Days without posts are omitted."""
    posts = _filter_valid_dates(_get_earliest_items(feed, "post"))
    grouped = posts.groupBy("community", _created_date().alias("post_date"))
    return grouped.agg(F.count("*").alias("post_count"))


def compute_monthly_engagement(feed: DataFrame) -> DataFrame:
    """Aggregate post and comment counts per community: ``total``, then months, newest first."""
    return (
        _filter_valid_dates(_get_latest_items(feed, "post"))
        .groupBy("community", format_year_month(_created_date()).alias("month"))
        .agg(
            F.count("num_comments").alias("posts"),
            F.sum("num_comments").alias("comments"),
        )
        .withColumn("month", explode(array("month", lit("total"))))
        .groupBy("community", "month")
        .agg(
            F.sum("posts").alias("post_count"),
            zeroifnull(F.sum("comments")).alias("comment_total"),
        )
        .withColumn(
            "mean_comments",
            round_to_hundredths(try_divide("comment_total", "post_count")),
        )
        .orderBy("community", desc("month"))
    )


def count_daily_comments(feed: DataFrame, post_limit: int = 10) -> DataFrame:
    """Count daily comments on each community's newest (``new``) and top-scoring (``hot``) posts."""
    sort_by = col("sort_by")
    order_by = [
        when(sort_by == "new", col("created_utc")).desc(),
        when(sort_by == "hot", col("score")).desc(),
        "item_id",
    ]
    exploded_posts = _filter_valid_dates(_get_latest_items(feed, "post")).withColumn(
        "sort_by", explode(lit(["new", "hot"]))
    )
    top_posts = top_n_per_group(
        exploded_posts, ["sort_by", "community"], post_limit, order_by
    ).select("sort_by", "community", col("item_id").alias("post_id"))
    return (
        _filter_valid_dates(_get_latest_items(feed, "comment"))
        # Pre-aggregate to avoid join skew: even the most commented post has one row per day.
        .groupBy("post_id", _created_date().alias("comment_date"))
        .count()
        .join(top_posts, "post_id")
        .groupBy("sort_by", "community", "comment_date")
        .agg(F.sum("count").alias("comment_count"))
    )


def compute_activity_ratios(
    feed: DataFrame, ranking: str = "new", limit: int = 1000
) -> DataFrame:
    """Divide the time span of the newer half of each community's posts by that of the older half.

    Uses the ``limit`` newest (``new``) or top-scoring (``hot``) posts. A ratio below 1 means the
    posts are skewed towards the present. The ratio is null for fewer than three posts.
    """
    rankings = {
        "new": (_get_earliest_items, [desc("created_utc")]),
        "hot": (_get_latest_items, [desc("score"), "item_id"]),
    }
    if ranking not in rankings:
        raise ValueError(f"ranking must be one of {tuple(rankings)}, not {ranking!r}")
    get_items, order_by = rankings[ranking]
    posts = _filter_valid_dates(get_items(feed, "post"))
    created_utc = col("created_utc")
    count = F.count("*")
    oldest = col("oldest_utc")
    middle = col("mid_utc")
    newest = col("newest_utc")
    ratio = when(col("post_count") >= 3, try_divide(newest - middle, middle - oldest))
    return (
        top_n_per_group(posts, ["community"], limit, order_by)
        .groupBy("community")
        .agg(
            count.alias("post_count"),
            F.min(created_utc).alias("oldest_utc"),
            get(sort_array(collect_list(created_utc)), (count / 2).cast("int")).alias(
                "mid_utc"
            ),
            F.max(created_utc).alias("newest_utc"),
        )
        .withColumn("activity_ratio", ratio)
    )


def build_reply_trees(feed: DataFrame) -> DataFrame:
    """Return each comment's depth and root comment, and whether the root replies to a known post.

    Depth and root are null if the comment's parent chain contains a cycle.
    """
    comments = _get_earliest_items(feed, "comment").select(
        "item_id", "post_id", "parent_id"
    )
    posts = feed.filter(col("kind") == "post").select(
        col("item_id").alias("known_post")
    )
    roots = find_roots(comments, "item_id", "parent_id")
    join_condition = col("top_parent") == col("known_post")
    return join_aggregated(roots, posts.distinct(), join_condition, "left").select(
        "item_id",
        "post_id",
        "top_id",
        "depth",
        col("known_post").isNotNull().alias("attached"),
    )


def _get_earliest_items(feed: DataFrame, kind: str) -> DataFrame:
    return earliest_per_key(feed.filter(col("kind") == kind), ["item_id"], ["seq"])


def _get_latest_items(feed: DataFrame, kind: str) -> DataFrame:
    return latest_per_key(feed.filter(col("kind") == kind), ["item_id"], ["seq"])


def _created_date() -> Column:
    return epoch_to_date(col("created_utc"))


def _filter_valid_dates(items: DataFrame) -> DataFrame:
    return items.filter(_created_date().isNotNull())
