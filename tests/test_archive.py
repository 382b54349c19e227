import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, sha2, when

from gleanery.jobs.forum.archive import (
    DAILY_PARTITION_COLUMNS,
    DAILY_KEYWORD_PARTITION_COLUMNS,
    DATE_PARTITION_COLUMNS,
    Archive,
)
from gleanery.jobs.forum.consolidate import ConsolidatedTables
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.sources.daily import ChangeFeed, DailyDataset
from gleanery.sources.folders import Folder
from gleanery.sources.keyed import KeyedTable
from tests.samples import START_TIME, at, thread
from tests.support import fail_once, final_plan, create_df, collect_sorted_tuples


def create_threads_df(spark, *rows):
    return create_df(spark, THREAD_SCHEMA, rows)


def test_posts_and_comments_are_partitioned_by_minute_keywords_and_platform(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    edge_case_keywords = [[], ["A/S 100%"], ["A/S_100%"], ["x" * 500], None]
    edge_case_rows = (
        thread(n, keywords=keywords) for n, keywords in enumerate(edge_case_keywords, 2)
    )
    archive.replace(
        create_threads_df(spark, thread(1, keywords=["a", "b"]), *edge_case_rows)
    )
    minute_dir = "check_date=2025-03-09/version=0/check_hour=01/check_minute=51"
    partition_dir = f"{minute_dir}/keyword_dir=a-b/platform_dir=north"
    for dataset in ("posts", "comments"):
        (path,) = (tmp_path / dataset / partition_dir).glob("*.parquet")
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"
    manifest_entries = collect_sorted_tuples(
        archive.manifest(), "keyword_key", "location"
    )
    assert len(manifest_entries) == 6
    for key, location in manifest_entries:
        (path,) = Path(location).glob("*.parquet")
        assert pq.ParquetFile(path).read()["keyword_key"].to_pylist() == [key]
    comments_df = archive.comments().filter("record_id = 1")
    assert collect_sorted_tuples(
        comments_df, "post_id", "pos", "content", "like_count", "sentiment"
    ) == [
        ("1", 1, "one", 1, "negative"),
        ("1", 2, "two", 1, "neutral"),
    ]


def test_records_are_conformed_to_declared_schemas(spark, tmp_path):
    schema = """record_id int, platform string, checked_at timestamp_ntz, view_count int,
                extra string, comments array<struct<extra: int, content: string>>"""
    archive = Archive(spark, str(tmp_path))
    archive.append(
        create_df(spark, schema, [(1, "north", START_TIME, 5, "x", [{"content": "c"}])])
    )
    assert "extra" not in archive.posts().columns + archive.comments().columns
    posts = collect_sorted_tuples(archive.posts(), "title", "view_count", "keyword_key")
    assert posts == [(None, 5, "no_keyword")]
    assert collect_sorted_tuples(archive.comments(), "content", "like_count") == [
        ("c", None)
    ]


def test_replace_rewrites_only_affected_partitions_and_preserves_other_records(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path), DAILY_PARTITION_COLUMNS)
    archive.replace(
        create_threads_df(spark, thread(1), thread(2), thread(3, checked_at=at(1500)))
    )
    next_day_files = sorted(
        (tmp_path / "posts" / "check_date=2025-03-10").rglob("*.parquet")
    )
    archive.replace(
        create_threads_df(spark, thread(1, ("new", "text"), title="corrected"))
    )
    assert collect_sorted_tuples(archive.posts(), "record_id", "title") == [
        (1, "corrected"),
        (2, "title"),
        (3, "title"),
    ]
    assert archive.comments().count() == 6
    assert next_day_files and all(path.exists() for path in next_day_files)
    assert spark.read.parquet(str(tmp_path / "manifest")).count() == 3


def test_replace_deletes_existing_comments_when_new_record_has_none(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.replace(create_threads_df(spark, thread(1)))
    archive.replace(create_threads_df(spark, thread(1, ())))
    assert archive.comments().isEmpty()
    assert collect_sorted_tuples(
        archive.manifest(), "posts_saved", "comments_saved"
    ) == [(1, 0)]


def test_append_after_partial_failure_writes_missing_rows(spark, tmp_path, monkeypatch):
    archive = Archive(spark, str(tmp_path))
    threads_df = create_threads_df(spark, thread(1), thread(2))
    with fail_once(monkeypatch, Archive, "_write", call=2):
        archive.append(threads_df.filter(col("record_id") == 1))
    assert archive.manifest().isEmpty()
    archive.append(threads_df)
    assert collect_sorted_tuples(
        archive.posts_with_comment_counts(), "record_id", "comments_saved"
    ) == [
        (1, 2),
        (2, 2),
    ]


def test_append_reads_only_check_times_of_incoming_batch(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    archive = Archive(spark, str(tmp_path), DAILY_PARTITION_COLUMNS)
    original_read = Archive._read
    read_dfs = []
    archive.append(create_threads_df(spark, thread(1)))
    monkeypatch.setattr(
        Archive,
        "_read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    archive.append(create_threads_df(spark, thread(20)))
    # Posts and comments are each read before and after the write; the manifest is read once.
    assert len(read_dfs) == 5
    for df in read_dfs:
        assert df.filter(hour("checked_at") == at(1).hour).isEmpty()
        assert "GreaterThanOrEqual(check_second" in final_plan(df)
    assert collect_sorted_tuples(archive.manifest(), "checked_at", "posts_saved") == [
        (at(1), 1),
        (at(20), 1),
    ]


@pytest.mark.parametrize("days", [1, 5])
def test_many_keyword_partitions_need_one_listing_job_per_dataset(
    spark, tmp_path, days
):
    archive = Archive(spark, str(tmp_path), DAILY_KEYWORD_PARTITION_COLUMNS)
    sc = spark.sparkContext
    checks = [(at(1440 * day), f"phrase{n}") for day in range(days) for n in range(34)]
    rows = (
        thread(n, checked_at=checked_at, keywords=[keyword])
        for n, (checked_at, keyword) in enumerate(checks)
    )
    archive.append(create_threads_df(spark, *rows))
    original_conf = spark.conf.getAll
    status_tracker = sc.statusTracker()
    for read_fn, num_datasets, expected_count in (
        (archive.posts, 1, len(checks)),
        (archive.files, 2, 2 * days),
    ):
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{tmp_path}/{read_fn.__name__}"
        )
        df = read_fn()
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert df.count() == expected_count
        job_ids = status_tracker.getJobIdsForGroup(job_group)
        assert len(job_ids) == num_datasets
        for job_id in job_ids:
            (stage_id,) = status_tracker.getJobInfo(job_id).stageIds
            assert (
                status_tracker.getStageInfo(stage_id).numTasks <= sc.defaultParallelism
            )
    assert spark.conf.getAll == original_conf


def test_keyword_partitions_of_one_day_are_distributed_across_tasks(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), DAILY_KEYWORD_PARTITION_COLUMNS)
    archive.append(
        create_threads_df(
            spark, *(thread(n, keywords=[f"phrase{n}"]) for n in range(32))
        )
    )
    files = list((tmp_path / "posts").rglob("*.parquet"))
    assert len(files) == len({path.parent for path in files}) == 32
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(task_ids) == min(2, spark.sparkContext.defaultParallelism)


def test_partition_columns_must_start_with_check_date(spark, tmp_path):
    with pytest.raises(ValueError, match="check_date"):
        Archive(spark, str(tmp_path), ["platform_dir"])


def test_consolidation_ingests_late_records_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path / "archive"), DAILY_PARTITION_COLUMNS)
    consolidated_tables = ConsolidatedTables(spark, str(tmp_path / "items"))
    archive.append(
        create_threads_df(
            spark, thread(5, ("two", "two"), url="u", classifier_reply=None)
        )
    )
    consolidated_tables.take_in(archive)
    archive.append(
        create_threads_df(spark, thread(6, url="u", content="draft", checked_at=at(1)))
    )
    with fail_once(monkeypatch, KeyedTable, "upsert", call=2):
        consolidated_tables.take_in(archive)
    consolidated_tables.take_in(archive)
    assert collect_sorted_tuples(
        consolidated_tables.items().drop("url", "created_at")
    ) == [
        ("comment", "one", "negative", 1, at(1), at(1), False),
        ("comment", "two", "neutral", 2, at(1), at(5), True),
        ("post", "body", "positive", 2, at(1), at(5), True),
    ]


def test_consolidation_reads_only_new_files_and_defers_comments_with_missing_post(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path / "archive"), DATE_PARTITION_COLUMNS)
    consolidated_tables = ConsolidatedTables(spark, str(tmp_path / "items"))
    archive.append(create_threads_df(spark, thread(5, url="u")))
    consolidated_tables.take_in(archive)
    old_file_contents = {
        path: path.read_bytes() for path in tmp_path.glob("archive/[pc]*/**/*.parquet")
    }

    def ingest_with_old_files_corrupted():
        for path in old_file_contents:
            path.write_bytes(b"Corrupted for the test, so that reading it fails.")
        consolidated_tables.take_in(archive)
        for path, content in old_file_contents.items():
            path.write_bytes(content)
        return collect_sorted_tuples(consolidated_tables.items(), "content", "readings")

    late_df = create_threads_df(spark, thread(1, ("one",), url="u"))
    with fail_once(monkeypatch, Archive, "_write", call=2):
        archive.append(late_df)
    assert ingest_with_old_files_corrupted() == [("body", 1), ("one", 1), ("two", 1)]
    archive.append(late_df)
    assert ingest_with_old_files_corrupted() == [("body", 2), ("one", 2), ("two", 1)]
    archive.compact()
    assert ingest_with_old_files_corrupted() == [("body", 2), ("one", 2), ("two", 1)]
    assert (
        archive.changes("comments", str(tmp_path / "items" / "files_read")).paths == []
    )


def test_change_feed_skips_compacted_day_only_if_fully_consumed(
    spark, tmp_path, monkeypatch
):
    partition_exprs = {
        "day": when(col("id") % 2 == 0, "2025-03-09").otherwise("2025-03-10")
    }
    dataset = DailyDataset(
        spark, str(tmp_path / "rows"), "id bigint", partition_exprs, ["id"]
    )

    def append(*ids):
        dataset.write(create_df(spark, "id bigint", zip(ids)), tasks=1)

    def consume_changes(consumer="reader"):
        feed = ChangeFeed(spark, dataset, str(tmp_path / consumer))
        feed.acknowledge()
        return [row_id for (row_id,) in collect_sorted_tuples(feed.rows, "id")]

    append(0, 1)
    append(2, 3)
    assert consume_changes() == [0, 1, 2, 3]
    append(5)
    with fail_once(monkeypatch, Folder, "create_file"):
        dataset.compact(None, 1 << 20)
    assert dataset.compact(None, 1 << 20) == ["2025-03-09", "2025-03-10"]
    append(4)
    assert consume_changes() == [1, 3, 4, 5]
    assert dataset.compact(None, 1 << 20) == ["2025-03-09"]
    assert consume_changes() == []
    assert consume_changes("another reader") == [0, 1, 2, 3, 4, 5]


def test_change_feed_tracks_progress_across_multiple_compactions(spark, tmp_path):
    partition_exprs = {"day": lit("2025-03-09")}
    dataset = DailyDataset(
        spark, str(tmp_path / "rows"), "id bigint", partition_exprs, ["id"]
    )

    def consume_changes(consumer):
        feed = ChangeFeed(spark, dataset, str(tmp_path / consumer))
        feed.acknowledge()
        return [row_id for (row_id,) in collect_sorted_tuples(feed.rows, "id")]

    dataset.write(spark.range(30), tasks=3)
    assert consume_changes("behind") == list(range(30))
    dataset.write(spark.range(30, 40), tasks=1)
    assert consume_changes("current") == list(range(40))
    (total_bytes,) = dataset.files().agg(F.sum("bytes")).first()
    for target_bytes in (total_bytes // 2 + 1, total_bytes):
        assert dataset.compact(None, target_bytes) == ["2025-03-09"]
    assert consume_changes("current") == []
    assert consume_changes("behind") == list(range(40))


def test_compaction_merges_small_files_to_target_size(spark, tmp_path):
    partition_exprs = {"day": lit("2025-03-09"), "is_common": col("id") % 100 != 0}
    dataset = DailyDataset(
        spark, str(tmp_path), "id bigint, text string", partition_exprs, ["id"]
    )
    for batch in range(50):
        batch_df = spark.range(100 * batch, 100 * batch + 100, numPartitions=1)
        dataset.write(
            batch_df.withColumn("text", sha2(col("id").cast("string"), 512)), tasks=1
        )
    partition_stats_df = (
        dataset.files().groupBy("folder").agg(count("*"), F.sum("bytes"))
    )
    (_, *small_stats), (_, *large_stats) = collect_sorted_tuples(partition_stats_df)
    assert small_stats[0] == large_stats[0] == 50
    rows_before = collect_sorted_tuples(dataset.read())
    assert dataset.compact(None, target_bytes=large_stats[1] // 3 + 1) == ["2025-03-09"]
    assert collect_sorted_tuples(
        dataset.files().groupBy("folder").count(), "count"
    ) == [(1,), (3,)]
    assert collect_sorted_tuples(dataset.read()) == rows_before
    assert dataset.superseded() == [str(tmp_path / "day=2025-03-09" / "version=0")]


def test_compaction_recovers_from_failures_skips_compacted_days_and_allows_late_records(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path), DATE_PARTITION_COLUMNS)
    archive.append(create_threads_df(spark, thread(1), thread(1500), thread(3000)))
    archive.append(create_threads_df(spark, thread(2, ("same", "same")), thread(1501)))
    expected = collect_sorted_tuples(archive.posts()), collect_sorted_tuples(
        archive.comments()
    )

    def assert_archive_intact():
        assert (
            collect_sorted_tuples(archive.posts()),
            collect_sorted_tuples(archive.comments()),
        ) == expected
        for column, expected_rows in zip(("location", "comments_location"), expected):
            partition_dirs = {
                Path(location)
                for (location,) in collect_sorted_tuples(archive.manifest(), column)
            }
            files = [
                path
                for partition_dir in partition_dirs
                for path in partition_dir.glob("*.parquet")
            ]
            assert sum(pq.read_metadata(path).num_rows for path in files) == len(
                expected_rows
            )

    def count_post_files_per_day():
        daily_stats_df = archive.files().filter("dataset = 'posts'")
        return [
            num_files
            for _, num_files in collect_sorted_tuples(
                daily_stats_df, "check_date", "files"
            )
        ]

    for target_class, method_name in ((Folder, "create_file"), (Archive, "_enter")):
        with fail_once(monkeypatch, target_class, method_name):
            archive.compact(["2025-03-09"])
        assert_archive_intact()
    assert count_post_files_per_day() == [1, 2, 1]
    archive.compact()
    files_before = sorted(tmp_path.rglob("*.parquet"))
    archive.compact()
    assert (
        count_post_files_per_day() == [1, 1, 1]
        and sorted(tmp_path.rglob("*.parquet")) == files_before
    )
    assert not any("2025-03-11" in path for path in archive.superseded())
    for path in archive.superseded():
        shutil.rmtree(path)
    assert_archive_intact()

    archive.append(create_threads_df(spark, thread(1), thread(3)))
    archive.replace(create_threads_df(spark, thread(2, title="corrected")))
    assert collect_sorted_tuples(
        archive.posts(["2025-03-09"]), "record_id", "title"
    ) == [
        (1, "title"),
        (2, "corrected"),
        (3, "title"),
    ]
