"""Query plans for the post state tracker, which is loaded from crawler observations."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gleanery.jobs.forum.sightings import backfill_keywords, estimate_keyword_reach
from gleanery.jobs.forum.tracker import Tracker, get_crawl_outcomes
from gleanery.sources.scratch import create_scratch_dir
from gleanery.sources.tables import create_single_row_df, read_table
from gleanery.streaming.files import replay_table
from gleanery.streaming.forum import get_change_log, start_tracking

_VIEW_THRESHOLD = 10


def tracker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all observations and return post states, accepting only changes worth a recrawl."""
    return _load_tracker(spark, data_dir).posts()


def tracker_pending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked posts that need a detail crawl, including failed ones."""
    return _load_tracker(spark, data_dir).pending().drop("comment_count")


def tracker_take_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dequeue the 100 longest-waiting changed posts for a worker and return the tracker state."""
    tracker = _load_tracker(spark, data_dir)
    batch_df = tracker.take(100).select("url", lit(True).alias("taken"))
    posts_df = tracker.posts().select("url", "status", "checked_at")
    return posts_df.join(batch_df, "url", "left").fillna({"taken": False})


def tracker_acknowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh or mark each post as failed from its latest crawl, and return the tracker state."""
    tracker = _load_tracker(spark, data_dir)
    tracker.acknowledge(
        get_crawl_outcomes(read_table(spark, data_dir, "forum_threads"))
    )
    return tracker.posts()


def tracker_change_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five single-post updates; return a lookup after each, plus the final tracker state."""
    tracker = _load_tracker(spark, data_dir)
    min_url, max_url = tracker.posts().agg(F.min("url"), F.max("url")).first()
    counts = {"comment_count": 0, "view_count": 7}
    updates = [
        (min_url, partial(tracker.mark, status="BANNED")),
        (
            max_url,
            partial(tracker.mark, status="FAILED", checked_at=datetime(2025, 4, 1)),
        ),
        (min_url, partial(tracker.refresh, **counts, created_at=datetime(2025, 3, 1))),
        (max_url, partial(tracker.mark, status="CHANGED")),
        (f"{max_url}#", partial(tracker.mark, status="FAILED")),
    ]
    lookup_dfs = []
    for call_no, (url, apply_update) in enumerate(
        updates if min_url is not None else (), 1
    ):
        apply_update(url)
        request_df = create_single_row_df(spark, call_no=call_no, url=url)
        lookup_dfs.append(request_df.join(tracker.look_up(url), "url", "left"))
    final_state_df = tracker.posts().select(lit(len(updates) + 1).alias("call_no"), "*")
    return reduce(DataFrame.unionByName, lookup_dfs, final_state_df)


def tracker_feed_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested sequence number ranges after an initial and a late-arriving batch."""
    tracker = Tracker(spark, create_scratch_dir(spark, "tracker"))
    observations_df = read_table(spark, data_dir, "post_observations")
    is_before_cutoff = coalesce(col("checked_at") < "2025-03-17", lit(False))
    for batch_filter in (~is_before_cutoff, is_before_cutoff):
        tracker.upsert(observations_df.filter(batch_filter), _VIEW_THRESHOLD)
    return tracker.receipts()


TRACKER_FEED_RECEIPTS_SQL = """
SELECT 'sightings' AS feed, min(seq) AS first, max(seq) AS last
FROM (SELECT seq, seq::HUGEINT - dense_rank() OVER (ORDER BY seq) AS island FROM post_observations)
GROUP BY island, seq >> 20
"""


def thread_keyword_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each saved post's keywords with every search keyword that ever returned it."""
    records_df = read_table(spark, data_dir, "forum_threads").select(
        "record_id", "url", "keywords"
    )
    return backfill_keywords(
        records_df.distinct(), read_table(spark, data_dir, "post_observations")
    )


THREAD_KEYWORD_BACKFILL_SQL = """
WITH records AS (SELECT DISTINCT record_id, url, coalesce(keywords, []) AS own FROM forum_threads),
phrases AS (
    SELECT url, keyword, min(seq) AS seq FROM post_observations WHERE keyword <> '' GROUP BY ALL
),
absent AS (
    SELECT record_id, list(keyword ORDER BY seq) AS new FROM records JOIN phrases USING (url)
    WHERE NOT list_contains(own, keyword) GROUP BY record_id
)
SELECT record_id, url, own || coalesce(new, []) AS keywords, coalesce(len(new), 0) AS added
FROM records LEFT JOIN absent USING (record_id)
"""


def stream_tracker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations into the tracker and return the change log of post states."""
    scratch_dir = create_scratch_dir(spark, "tracker")
    observations_df = read_table(spark, data_dir, "post_observations")
    landing = replay_table(observations_df, f"{scratch_dir}/landing", "seq")
    start_tracking(spark, landing, scratch_dir, _VIEW_THRESHOLD).awaitTermination()
    return get_change_log(spark, scratch_dir).read()


def keyword_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct post count for each search keyword, per day and overall."""
    return estimate_keyword_reach(read_table(spark, data_dir, "post_observations"))


def _load_tracker(spark: SparkSession, data_dir: str) -> Tracker:
    tracker = Tracker(spark, create_scratch_dir(spark, "tracker"))
    tracker.upsert(read_table(spark, data_dir, "post_observations"), _VIEW_THRESHOLD)
    return tracker
