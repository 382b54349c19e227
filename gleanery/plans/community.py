"""Queries for online community activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gleanery.jobs import community
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import read_table
from gleanery.streaming.community import get_first_seen_log, start_first_seen_items
from gleanery.streaming.files import replay_table

_FEED_SQL = """
WITH RECURSIVE feed AS (
    SELECT *, CASE WHEN created_utc >= 0 AND created_utc < 253402300800
                   THEN make_timestamp(floor(created_utc)::BIGINT * 1000000)::DATE END AS day,
           strftime(day, '%Y-%m') AS month
    FROM community_feed
),
earliest AS (FROM feed QUALIFY seq = min(seq) OVER (PARTITION BY kind, item_id)),
latest AS (FROM feed QUALIFY seq = max(seq) OVER (PARTITION BY kind, item_id))
"""
_RATIO_SQL = """
SELECT community, len(times) AS post_count, times[1] AS oldest_utc,
       times[post_count // 2 + 1] AS mid_utc, times[-1] AS newest_utc,
       CASE WHEN post_count >= 3 THEN (newest_utc - mid_utc) / nullif(mid_utc - oldest_utc, 0) END
           AS activity_ratio
FROM chosen
"""


def community_post_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts in two runs, split at 2024-10-15, and count the posts each run stored."""
    feed_df = read_table(spark, data_dir, "community_feed")
    is_before_cutoff = col("fetched_at") < lit("2024-10-15").cast("timestamp_ntz")
    store = community.PostStore(
        spark, f"{create_scratch_dir(spark, 'community')}/posts"
    )
    store.add(feed_df.filter(is_before_cutoff), run="first")
    store.add(feed_df.filter(~is_before_cutoff), run="second")
    return store.monthly_counts(run="second")


COMMUNITY_POST_COLLECT_SQL = f"""{_FEED_SQL},
stored AS (
    SELECT *, fetched_at >= '2024-10-15' AS second_run FROM feed WHERE kind = 'post'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY second_run, seq) = 1
)
SELECT community, month, count(*) FILTER (NOT second_run) AS stored_before,
       count(*) FILTER (second_run) AS added, count(*) AS post_count
FROM stored GROUP BY community, month
"""


def community_monthly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, comments and comments per post by community and month, with subtotals."""
    return community.compute_monthly_engagement(
        read_table(spark, data_dir, "community_feed")
    )


COMMUNITY_MONTHLY_ENGAGEMENT_SQL = f"""{_FEED_SQL}
SELECT community, coalesce(month, 'total') AS month, count(num_comments) AS post_count,
       coalesce(sum(num_comments), 0)::BIGINT AS comment_total,
       round_even(comment_total / nullif(post_count, 0) * 100, 0) / 100 AS mean_comments
FROM latest WHERE kind = 'post' AND day IS NOT NULL GROUP BY community, ROLLUP (latest.month)
"""


def community_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per community and UTC day."""
    return community.count_daily_posts(read_table(spark, data_dir, "community_feed"))


COMMUNITY_POSTS_PER_DAY_SQL = f"""{_FEED_SQL}
SELECT community, day AS post_date, count(*) AS post_count
FROM earliest WHERE kind = 'post' AND day IS NOT NULL GROUP BY ALL
"""


def community_comments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily comments on each community's ten newest and ten highest-scoring posts."""
    return community.count_daily_comments(read_table(spark, data_dir, "community_feed"))


COMMUNITY_COMMENTS_PER_DAY_SQL = f"""{_FEED_SQL},
posts AS (FROM latest WHERE kind = 'post' AND day IS NOT NULL),
chosen AS (
    SELECT 'new' AS sort_by, community, item_id FROM posts
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY created_utc DESC, item_id) <= 10
    UNION ALL
    SELECT 'hot', community, item_id FROM posts
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY score DESC NULLS LAST, item_id) <= 10
)
SELECT sort_by, chosen.community, day AS comment_date, count(*) AS comment_count
FROM chosen JOIN latest ON latest.post_id = chosen.item_id
WHERE kind = 'comment' AND day IS NOT NULL GROUP BY ALL
"""


def community_activity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each community's growth or decline from the timing of its latest 1,000 posts."""
    return community.compute_activity_ratios(
        read_table(spark, data_dir, "community_feed")
    )


COMMUNITY_ACTIVITY_RATIO_SQL = f"""{_FEED_SQL},
chosen AS (
    SELECT community, list_sort(list(created_utc ORDER BY created_utc DESC)[:1000]) AS times
    FROM earliest WHERE kind = 'post' AND day IS NOT NULL GROUP BY community
) {_RATIO_SQL}"""


def community_hot_activity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each community's 1,000 highest-scoring posts skew recent or old."""
    return community.compute_activity_ratios(
        read_table(spark, data_dir, "community_feed"), "hot"
    )


COMMUNITY_HOT_ACTIVITY_RATIO_SQL = f"""{_FEED_SQL},
chosen AS (
    SELECT community, list_sort(list(created_utc ORDER BY score DESC, item_id)[:1000]) AS times
    FROM latest WHERE kind = 'post' AND day IS NOT NULL GROUP BY community
) {_RATIO_SQL}"""


def community_reply_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and root comment, for reply trees of any depth."""
    return community.build_reply_trees(read_table(spark, data_dir, "community_feed"))


COMMUNITY_REPLY_TREES_SQL = f"""{_FEED_SQL},
replies AS (FROM earliest WHERE kind = 'comment'),
branches AS (
    SELECT item_id, item_id AS top_id, 1 AS depth,
           EXISTS (FROM feed WHERE kind = 'post' AND feed.item_id = r.parent_id) AS attached
    FROM replies AS r WHERE NOT EXISTS (FROM replies AS p WHERE p.item_id = r.parent_id)
    UNION ALL
    SELECT r.item_id, top_id, depth + 1, attached
    FROM branches JOIN replies AS r ON r.parent_id = branches.item_id
)
SELECT item_id, post_id, top_id, depth, coalesce(attached, false) AS attached
FROM replies LEFT JOIN branches USING (item_id)
"""


def stream_community_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and deduplicate posts and comments, keeping the first seen."""
    scratch_dir = create_scratch_dir(spark, "community")
    feed_source = replay_table(
        read_table(spark, data_dir, "community_feed"), f"{scratch_dir}/landing", "seq"
    )
    start_first_seen_items(spark, feed_source, scratch_dir).awaitTermination()
    return get_first_seen_log(spark, scratch_dir).read()


STREAM_COMMUNITY_DEDUP_SQL = """
SELECT item_id, seq, kind, community, created_utc, num_comments, fetched_at
FROM community_feed QUALIFY seq = min(seq) OVER (PARTITION BY item_id)
"""
