"""Archive thread records as partitioned Parquet datasets of posts and comments, with a manifest."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    hour,
    left,
    length,
    lit,
    lpad,
    minute,
    now,
    regexp_replace,
    struct,
    transform,
    translate,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gleanery.functions.numbers import signed_integer
from gleanery.jobs.forum.threads import (
    THREAD_SCHEMA,
    deduplicate_records,
    with_sentiment_labels,
)
from gleanery.operators.ranking import latest_per_key
from gleanery.operators.relational import posexplode_structs
from gleanery.session import run_concurrently
from gleanery.sources.daily import ChangeFeed, DailyDataset
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import conform_to_schema

# Partition layouts. Partitioning by minute and keyword list suits a high-volume archive; a
# low-volume one would end up with one file per post.
MINUTE_PARTITION_COLUMNS = (
    "check_date",
    "check_hour",
    "check_minute",
    "keyword_dir",
    "platform_dir",
)
DAILY_KEYWORD_PARTITION_COLUMNS = ("check_date", "keyword_dir", "platform_dir")
DAILY_PARTITION_COLUMNS = ("check_date", "platform_dir")
DATE_PARTITION_COLUMNS = ("check_date",)

TARGET_FILE_BYTES = 128 << 20

MANIFEST_KEY = ["checked_at", "keyword_key", "platform"]

_SCHEMAS = {
    "posts": """
        record_id bigint, platform string, url string, post_id string, title string, content string,
        view_count bigint, like_count bigint, dislike_count bigint, comment_count bigint,
        created_at timestamp_ntz, checked_at timestamp_ntz, keyword_label string,
        keyword_key string, sentiment string
    """,
    "comments": """
        record_id bigint, post_id string, pos int, content string, created_at timestamp_ntz,
        like_count bigint, dislike_count bigint, sentiment string,
        checked_at timestamp_ntz, keyword_key string, platform string
    """,
    "manifest": """
        checked_at timestamp_ntz, keyword_key string, platform string, posts_saved bigint,
        comments_saved bigint, location string, comments_location string, entered_at timestamp
    """,
}
_ROW_KEYS = {"posts": ["record_id"], "comments": ["record_id", "pos"]}
# Also store the check time as a number, because Parquet filter pushdown skips timestamp_ntz.
_CHECK_SECOND_COLUMN = "check_second"
_POST_COUNT_COLUMNS = ("view_count", "like_count", "dislike_count", "comment_count")
_NO_KEYWORD = "no_keyword"
_MAX_PARTITION_NAME_LENGTH = 48
_RECORDS_PER_TASK = 200_000
# Even a tiny partition requires writing a file, so allocate one core per this many partitions.
_PARTITION_DIRS_PER_CORE = 16


class _WriteBatch(NamedTuple):
    """Records ready to write. Comments are written first, so no post is visible without them."""

    datasets: dict[str, DataFrame]
    days: list[str]
    is_in_span: Column
    tasks: int


class Archive:
    """An archive of posts and comments stored under ``path``.

    ``folders`` lists the partition columns: ``check_date``, then any of the other
    ``MINUTE_PARTITION_COLUMNS``. Always open an archive with the same partition layout. The
    manifest is written after the data and is derived from the stored datasets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folders: Sequence[str] = MINUTE_PARTITION_COLUMNS,
    ):
        if tuple(folders[:1]) != MINUTE_PARTITION_COLUMNS[:1] or not set(
            folders
        ) <= set(MINUTE_PARTITION_COLUMNS):
            raise ValueError(
                f"folders must be 'check_date' and then any of {MINUTE_PARTITION_COLUMNS[1:]}"
            )
        self._spark = spark
        partition_values = _build_partition_values()
        self._folders = {name: partition_values[name] for name in folders}
        self._datasets = {
            name: DailyDataset(
                spark,
                f"{path}/{name}",
                f"{schema}, {_CHECK_SECOND_COLUMN} bigint",
                (
                    self._folders
                    if name in _ROW_KEYS
                    else {"check_date": partition_values["check_date"]}
                ),
                [*MANIFEST_KEY, *_ROW_KEYS.get(name, ())],
            )
            for name, schema in _SCHEMAS.items()
        }

    def posts(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return all posts, or those checked on the given ``yyyy-MM-dd`` days."""
        return self._read("posts", days)

    def comments(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return all comments, or those checked on ``days``. Join to posts on ``record_id``."""
        return self._read("comments", days)

    def posts_with_comment_counts(self) -> DataFrame:
        counts = (
            self.comments().groupBy("record_id").agg(count("*").alias("comments_saved"))
        )
        return (
            self.posts().join(counts, "record_id", "left").fillna({"comments_saved": 0})
        )

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per check time, keyword list and platform.

        ``location`` and ``comments_location`` are the directories of the posts and their comments.
        """
        return _get_latest_manifest_entries(self._read("manifest"))

    def contents(self) -> DataFrame:
        """Count the rows, records and content characters per ``dataset`` and ``check_date``."""
        day = col("checked_at").cast("date")
        content_length = zeroifnull(length("content"))
        columns = day.alias("check_date"), "record_id", content_length.alias("chars")
        datasets = (
            self._read(n).select(lit(n).alias("dataset"), *columns) for n in _ROW_KEYS
        )
        return (
            DataFrame.union(*datasets)
            .groupBy("dataset", "check_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("record_id").alias("record_count"),
                F.sum("chars").alias("content_chars"),
            )
        )

    def files(self) -> DataFrame:
        """Count the data ``files`` and their total ``bytes`` per ``dataset`` and ``check_date``."""
        listings = (
            self._datasets[n].files().withColumn("dataset", lit(n)) for n in _ROW_KEYS
        )
        data_files = DataFrame.union(*listings).withColumn(
            "check_date", col("day").cast("date")
        )
        totals = count("*").alias("files"), F.sum("bytes").alias("bytes")
        return data_files.groupBy("dataset", "check_date").agg(*totals)

    def changes(self, name: str, checkpoint_path: str) -> ChangeFeed:
        """Return the change feed of ``posts`` or ``comments`` for a consumer's checkpoint path."""
        return ChangeFeed(
            self._spark, self._datasets[name], f"{checkpoint_path}/{name}"
        )

    def append(self, threads: DataFrame) -> None:
        """Append the posts and comments that are not yet archived. A rerun fills in missing rows.

        Deduplication reads only the stored rows between the batch's first and last check time.
        """
        batch = self._prepare(threads)
        for name, rows in batch.datasets.items():
            existing = self._read(name, batch.days, batch.is_in_span)
            self._write(
                name,
                rows.join(existing, _ROW_KEYS[name], "left_anti"),
                batch.tasks,
                "append",
            )
        self._enter(batch.days, batch.tasks, batch.is_in_span)

    def replace(self, threads: DataFrame) -> None:
        """Upsert records, overwriting only the affected partitions.

        Other records in those partitions are preserved.
        """
        batch = self._prepare(threads)
        partition_columns = list(self._folders)
        posts = batch.datasets["posts"]
        for name, rows in batch.datasets.items():
            existing = self._read(name, batch.days).withColumns(self._folders)
            affected = existing.join(
                posts.select(*partition_columns).distinct(),
                partition_columns,
                "left_semi",
            )
            merged = rows.unionByName(affected.join(posts, "record_id", "left_anti"))
            # Dynamic overwrite skips partitions with no rows, so give emptied ones a placeholder.
            empty_partitions = affected.select(*partition_columns).subtract(
                merged.select(*partition_columns).distinct()
            )
            with_placeholders = merged.unionByName(
                empty_partitions, allowMissingColumns=True
            )
            self._write(name, with_placeholders, batch.tasks, "overwrite")
        self._enter(batch.days, batch.tasks)

    def compact(
        self, days: Sequence[str] | None = None, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact the small files of the given days (default: all) to about ``target_bytes`` each.

        Rows are unchanged, and days that are already compacted are skipped. If interrupted, every
        row still exists exactly once and is reachable from the manifest; a rerun finishes the work.
        Replaced files remain until you expire them; see ``superseded``.
        """
        compactions = (
            partial(self._datasets[name].compact, days, target_bytes)
            for name in _ROW_KEYS
        )
        run_concurrently(self._spark, *compactions)
        self._enter(days, self._spark.sparkContext.defaultParallelism)
        self._datasets["manifest"].compact(days, target_bytes)

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction, which are safe to delete."""
        return [
            path for dataset in self._datasets.values() for path in dataset.superseded()
        ]

    def _prepare(self, threads: DataFrame) -> _WriteBatch:
        records = materialize(_normalize_records(threads).withColumns(self._folders))
        parent_columns = ["record_id", "post_id", *MANIFEST_KEY, *self._folders]
        comments = posexplode_structs(records, col("comments"), parent_columns)
        partition_ddl = "".join(f", {name} string" for name in self._folders)
        datasets = {
            name: conform_to_schema(rows, _SCHEMAS[name] + partition_ddl)
            for name, rows in (("comments", comments), ("posts", records))
        }
        counts = count("*").alias("records"), count_distinct(*self._folders).alias(
            "folders"
        )
        time_bounds = F.min(_checked_at_seconds()).alias("first"), F.max(
            _checked_at_seconds()
        ).alias("last")
        daily_stats = records.groupBy("check_date").agg(*counts, *time_bounds).collect()
        seconds = [
            second for day in daily_stats for second in (day.first, day.last)
        ] or [0]
        cores = self._spark.sparkContext.defaultParallelism
        tasks_by_records = sum(day.records for day in daily_stats) // _RECORDS_PER_TASK
        days = [day.check_date for day in daily_stats]
        tasks_by_partitions = max(
            len(days),
            sum(day.folders for day in daily_stats) // _PARTITION_DIRS_PER_CORE,
        )
        is_in_span = col(_CHECK_SECOND_COLUMN).between(min(seconds), max(seconds))
        return _WriteBatch(
            datasets,
            days,
            is_in_span,
            max(min(tasks_by_partitions, cores), tasks_by_records, 1),
        )

    def _read(
        self,
        name: str,
        days: Sequence[str] | None = None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        rows = self._datasets[name].read(days)
        return (
            rows.filter(predicate)
            .filter(col("checked_at").isNotNull())
            .drop(_CHECK_SECOND_COLUMN)
        )

    def _write(self, name: str, rows: DataFrame, num_tasks: int, mode: str) -> None:
        self._datasets[name].write(
            rows.withColumn(_CHECK_SECOND_COLUMN, _checked_at_seconds()),
            num_tasks,
            mode,
        )

    def _enter(
        self,
        days: Sequence[str] | None,
        num_tasks: int,
        predicate: Column | str = "true",
    ) -> None:
        """Append a manifest entry for each key in ``days`` whose entry is missing or stale."""
        posts, comments = (
            self._read(name, days, predicate).select(
                *MANIFEST_KEY, lit(name).alias("dataset")
            )
            for name in _ROW_KEYS
        )
        entries = (
            posts.union(comments)
            .groupBy(*MANIFEST_KEY)
            .agg(
                *(count_if(col("dataset") == n).alias(f"{n}_saved") for n in _ROW_KEYS)
            )
            .withColumn("location", self._datasets["posts"].location())
            .withColumn("comments_location", self._datasets["comments"].location())
        )
        existing_entries = _get_latest_manifest_entries(
            self._read("manifest", days, predicate)
        )
        new_entries = entries.join(existing_entries, entries.columns, "left_anti")
        self._write(
            "manifest", new_entries.withColumn("entered_at", now()), num_tasks, "append"
        )


def _get_latest_manifest_entries(entries: DataFrame) -> DataFrame:
    return latest_per_key(entries, MANIFEST_KEY, ["entered_at"]).drop("entered_at")


def _checked_at_seconds() -> Column:
    """Convert the check time to epoch seconds, independent of the session time zone."""
    time = col("checked_at")
    hours = unix_date(time.cast("date")).cast("bigint") * 24 + hour(time)
    return (hours * 60 + minute(time)) * 60 + F.second(time)


def _normalize_records(threads: DataFrame) -> DataFrame:
    """Deduplicate records, parse counts (null if unknown) and add labels and keyword keys."""

    def normalize_comment(comment: Column, index: Column) -> Column:
        return struct(
            *(comment[name].alias(name) for name in ("content", "created_at")),
            *(
                signed_integer(comment[n]).alias(n)
                for n in ("like_count", "dislike_count")
            ),
            get("comment_labels", index).alias("sentiment"),
        )

    keywords = coalesce("keywords", array(lit(_NO_KEYWORD)))
    columns = {
        **{name: signed_integer(col(name)) for name in _POST_COUNT_COLUMNS},
        "keyword_label": translate(array_join(keywords, "|"), " ", "_"),
        "keyword_key": array_join(keywords, "-"),
        "comments": transform("comments", normalize_comment),
    }
    records = with_sentiment_labels(
        deduplicate_records(threads.to(StructType.fromDDL(THREAD_SCHEMA)))
    )
    return records.withColumns(columns).drop(
        "keywords", "comment_labels", "classifier_reply"
    )


def _build_partition_values() -> dict[str, Column]:
    checked_at = col("checked_at")
    return {
        "check_date": checked_at.cast("date").cast("string"),
        "check_hour": lpad(hour(checked_at), 2, "0"),
        "check_minute": lpad(minute(checked_at), 2, "0"),
        "keyword_dir": _sanitize_partition_name(col("keyword_key")),
        "platform_dir": _sanitize_partition_name(col("platform")),
    }


def _sanitize_partition_name(text: Column) -> Column:
    """Return ``text`` if it is a safe directory name, else a sanitized prefix plus its hash."""
    sanitized = left(
        regexp_replace(text, r"[^\p{L}\p{N}-]", "_"), lit(_MAX_PARTITION_NAME_LENGTH)
    )
    with_hash = concat(sanitized, lit("~"), F.hex(xxhash64(text)))
    return when((sanitized == text) & (text != ""), text).otherwise(with_hash)
