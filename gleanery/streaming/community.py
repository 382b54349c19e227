"""Deduplicate posts and comments from overlapping polls, emitting each exactly once."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.jobs.community import FEED_SCHEMA
from gleanery.sources.stores import BatchLog
from gleanery.sources.tables import conform_to_schema
from gleanery.streaming.dedup import start_deduplication
from gleanery.streaming.files import Landing

_ITEM_SCHEMA = """
    item_id string, seq bigint, kind string, community string, created_utc double,
    num_comments bigint, fetched_at timestamp_ntz
"""


def get_first_seen_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the batch log that ``start_first_seen_items`` appends to under ``path``."""
    return BatchLog(spark, f"{path}/items", _ITEM_SCHEMA)


def start_first_seen_items(
    spark: SparkSession, source: Landing, path: str
) -> StreamingQuery:
    """Emit each item in the first batch that contains it, using its row with the lowest ``seq``."""
    items_df = conform_to_schema(source.read(spark, FEED_SCHEMA), _ITEM_SCHEMA)
    batch_log = get_first_seen_log(spark, path)
    return start_deduplication(
        items_df, "item_id", batch_log.write, source, f"{path}/checkpoint"
    )
