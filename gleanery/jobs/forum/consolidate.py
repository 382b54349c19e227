"""Consolidate the archive's repeated readings into one row per post and one per comment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from gleanery.jobs.forum.archive import Archive
from gleanery.sources import receipts
from gleanery.sources.keyed import KeyedTable
from gleanery.sources.scratch import materialize

# Each item references the source rows of its text and label, so late-arriving records can be merged.
_ROW_REF_FIELDS = "checked_at: timestamp_ntz, record_id: bigint, pos: int"
_ITEM_SCHEMA = f"""
    url string, created_at timestamp_ntz, content string, readings bigint,
    first_checked_at timestamp_ntz, latest struct<{_ROW_REF_FIELDS}>, label struct<{_ROW_REF_FIELDS}, sentiment: string>
"""
_ITEM_KEYS = {"post": ["url"], "comment": ["url", "created_at", "content"]}
_FEED_NAME = "records"


class ConsolidatedTables:
    """The tables ``<path>/posts`` and ``<path>/comments``, with ``url`` as the join key.

    Within a post, a comment is identified by its timestamp and text, regardless of position. Each
    table tracks the records it has ingested, so ingestion is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files_read = f"{path}/files_read"
        self._tables = {
            kind: KeyedTable(spark, f"{path}/{kind}s", _ITEM_SCHEMA, keys)
            for kind, keys in _ITEM_KEYS.items()
        }

    def take_in(self, archive: Archive) -> None:
        """Upsert the records archived since the last run, reading only new files."""
        # The archive writes comments first, so listing them after the posts ensures that every
        # listed post has all its comments.
        post_feed = archive.changes("posts", self._files_read)
        comment_feed = archive.changes("comments", self._files_read)
        if not post_feed.paths and not comment_feed.paths:
            comment_feed.acknowledge()
            post_feed.acknowledge()
            return
        rows_by_kind = {
            "post": post_feed.rows.withColumn("pos", lit(0)),
            "comment": comment_feed.rows,
        }
        post_records = post_feed.rows.select("record_id", "url")
        for kind, table in self._tables.items():
            new_records = table.unseen(post_records, "record_id", _FEED_NAME)
            new_rows = rows_by_kind[kind].drop("url").join(new_records, "record_id")
            new_items = materialize(_extract_items(new_rows, _ITEM_KEYS[kind]))
            merged = _merge_items(
                table.matching(new_items).unionByName(new_items), _ITEM_KEYS[kind]
            )
            table.upsert(
                merged,
                receipts.build_receipts(_FEED_NAME, new_records.select("record_id")),
            )
        # Leave a file unacknowledged if it has comments whose post has not been written yet.
        unmatched_comments = comment_feed.rows.select("record_id", "file").join(
            post_records, "record_id", "left_anti"
        )
        comment_feed.acknowledge(
            self._tables["comment"].unseen(
                unmatched_comments.dropna(), "record_id", _FEED_NAME
            )
        )
        post_feed.acknowledge()

    def items(self) -> DataFrame:
        """Return posts and comments with their latest label.

        ``still_shown`` is true if the item appears in the latest reading of its post.
        """
        posts, comments = (
            table.read().withColumn("kind", lit(kind))
            for kind, table in self._tables.items()
        )
        latest_record_ids = posts.select("url", col("latest.record_id").alias("newest"))
        return (
            posts.union(comments)
            .join(latest_record_ids, "url")
            .select(
                *(
                    "url",
                    "kind",
                    "created_at",
                    "content",
                    "label.sentiment",
                    "readings",
                ),
                "first_checked_at",
                col("latest.checked_at").alias("last_checked_at"),
                (col("latest.record_id") == col("newest")).alias("still_shown"),
            )
        )


def _extract_items(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate archived rows into items. Duplicates within a record count as one reading."""
    row_ref_columns = ["checked_at", "record_id", "pos"]
    item_columns = {
        "readings": lit(1),
        "first_checked_at": col("checked_at"),
        "latest": struct(*row_ref_columns),
        "label": when(
            col("sentiment").isNotNull(), struct(*row_ref_columns, "sentiment")
        ),
    }
    per_record = _merge_items(rows.withColumns(item_columns), [*keys, "record_id"])
    return _merge_items(per_record.withColumn("readings", lit(1)), keys)


def _merge_items(items: DataFrame, keys: list[str]) -> DataFrame:
    return items.groupBy(*keys).agg(
        *(
            max_by(c, "latest").alias(c)
            for c in ("created_at", "content")
            if c not in keys
        ),
        F.sum("readings").alias("readings"),
        F.min("first_checked_at").alias("first_checked_at"),
        F.max("latest").alias("latest"),
        F.max("label").alias("label"),
    )
