from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, raise_error, sequence

from gleanery.jobs.forum.sightings import SIGHTING_SCHEMA
from gleanery.jobs.forum.tracker import Tracker
from tests import plain_tracker
from tests.samples import START_TIME, at, make_observation
from tests.support import assert_same_rows, create_df, records, collect_sorted_tuples


@pytest.fixture
def tracker(spark, tmp_path):
    return Tracker(spark, str(tmp_path / "tracker"))


@pytest.fixture
def load(spark, tracker):
    def upsert(*rows, threshold=10):
        return tracker.upsert(create_df(spark, SIGHTING_SCHEMA, rows), threshold)

    return upsert


def test_uninitialized_tracker_is_empty(tracker):
    assert tracker.posts().isEmpty() and tracker.pending().isEmpty()


def test_small_view_increases_accumulate_and_banned_post_ignores_updates(tracker, load):
    load(make_observation(1, 100), make_observation(2, 110))
    assert collect_sorted_tuples(tracker.posts(), "view_count", "checked_at") == [
        (100, at(1))
    ]
    load(
        make_observation(3, 111),
        make_observation(4, 105, keyword="b"),
        make_observation(5, 105, comments=2),
        {"seq": 6, "url": "u", "status": "BANNED", "checked_at": at(6)},
        make_observation(7, 999, comments=9, keyword="c"),
    )
    assert collect_sorted_tuples(tracker.posts()) == [
        ("u", "1", "BANNED", 2, 105, START_TIME, at(6), ["a", "b"])
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_incremental_and_repeated_loads_match_single_load(tracker, load):
    rng, keywords = Random(5), ["", *"aaab"]
    rows = [
        make_observation(
            n, rng.randrange(20), rng.randrange(3), rng.choice(keywords), url=url
        )
        for n, url in enumerate(rng.choices("hhhhhhabc", k=150))
    ]
    load(*rows[:70], threshold=4)
    load(*rows[40:], threshold=4)
    load(*rows, threshold=4)
    assert_same_rows(
        records(tracker.posts()), list(plain_tracker.upsert(rows, 4).values())
    )


@pytest.mark.usefixtures("tiny_slices")
def test_small_view_increases_accumulate_across_history_blocks(tracker, load):
    load(*(make_observation(n, 3 * n) for n in range(22)))
    assert collect_sorted_tuples(tracker.posts(), "view_count", "checked_at") == [
        (60, at(20))
    ]


def test_receipt_ranges_include_skipped_observations(tracker, load):
    load(
        make_observation(1),
        make_observation(2, url=None),
        make_observation(3, keyword=None),
        make_observation(5),
    )
    assert collect_sorted_tuples(tracker.receipts(), "first", "last") == [
        (1, 3),
        (5, 5),
    ]
    load(make_observation(4))
    assert collect_sorted_tuples(tracker.receipts(), "first", "last") == [(1, 5)]


def test_late_observation_is_applied_once_regardless_of_seq_and_timestamp(
    tracker, load
):
    late_row = make_observation(5, 90, keyword="b")
    load(make_observation(10))
    load(late_row)
    assert collect_sorted_tuples(tracker.posts(), "view_count", "keywords") == [
        (90, ["a", "b"])
    ]
    load(late_row, make_observation(10), threshold=0)
    assert collect_sorted_tuples(tracker.posts(), "view_count", "keywords") == [
        (90, ["a", "b"])
    ]


def test_updates_write_only_affected_posts(spark, tmp_path, tracker):
    def make_observations_df(seq_offset, count, views):
        template_df = create_df(spark, SIGHTING_SCHEMA, [make_observation(0, views)])
        numbered_df = template_df.withColumn("n", explode(sequence(lit(1), lit(count))))
        return numbered_df.withColumns(
            {"seq": col("n") + seq_offset, "url": col("n").cast("string")}
        )

    def count_rows_written():
        files = tmp_path.glob("tracker/posts/*/rows/*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    tracker.upsert(make_observations_df(0, 100_000, 100), 10)
    steps = [
        lambda: tracker.upsert(make_observations_df(100_000, 100, 200), 10),
        lambda: tracker.take(100),
        lambda: tracker.set_status(
            make_observations_df(0, 100, 0).select("url"), "FAILED"
        ),
    ]
    for step_number, step in enumerate(steps, 1):
        step()
        assert count_rows_written() == 100_000 + 100 * step_number
    assert tracker.posts().count() == 100_000
    assert (
        tracker.posts().filter("status = 'FAILED' AND view_count = 200").count() == 100
    )


def test_updating_post_reads_only_its_url_partition(spark, tmp_path, tracker, load):
    load(*(make_observation(n, url=f"u{n}") for n in range(100)))
    (target_file,) = tracker.look_up("u7").inputFiles()
    files = tmp_path.glob("tracker/posts/*/rows/*/*.parquet")
    other_files = {
        path: path.read_bytes() for path in files if not target_file.endswith(str(path))
    }
    assert len(other_files) >= 7
    for path in other_files:
        path.write_bytes(b"Corrupted for the test, so that reading it fails.")

    load(make_observation(200, 500, url="u7"))
    tracker.set_status(create_df(spark, "url string", [("u7",)]), "BANNED")
    tracker.mark("u7", "FAILED", checked_at=at(40))
    assert collect_sorted_tuples(tracker.look_up("u7"), "status", "view_count") == [
        ("FAILED", 500)
    ]
    tracker.refresh("u7", comment_count=0, view_count=7, created_at=at(30))

    for path, content in other_files.items():
        path.write_bytes(content)
    tracker.mark("unknown", "FAILED")
    assert tracker.look_up("unknown").isEmpty() and tracker.pending().count() == 99
    assert collect_sorted_tuples(tracker.look_up("u7")) == [
        ("u7", "1", "UNCHANGED", 0, 7, at(30), at(40), ["a"])
    ]


def test_invalid_rows_are_returned_and_quarantined_without_duplicates(
    spark, tmp_path, load
):
    invalid_rows = [
        make_observation(1, url=None),
        make_observation(2, status=None),
        make_observation(3, checked_at=None),
    ]
    load(*invalid_rows, *invalid_rows)
    skipped_df = load(*invalid_rows, make_observation(4))
    quarantined_df = spark.read.parquet(str(tmp_path / "tracker" / "unusable"))
    assert (
        collect_sorted_tuples(skipped_df, "seq")
        == collect_sorted_tuples(quarantined_df, "seq")
        == [(1,), (2,), (3,)]
    )


def test_take_returns_disjoint_batches_and_excludes_failed_posts(tracker, load):
    load(
        *(
            make_observation(n, url=f"u{n}", status="FAILED" if n == 0 else "CHANGED")
            for n in range(4)
        )
    )
    first_df = tracker.take(2)
    second_df = tracker.take(2)
    assert first_df.columns == tracker.posts().columns
    assert collect_sorted_tuples(first_df, "url", "status") == [
        ("u1", "CHANGED"),
        ("u2", "CHANGED"),
    ]
    assert collect_sorted_tuples(second_df, "url") == [("u3",)]
    assert collect_sorted_tuples(tracker.pending(), "url") == [("u0",)]


def test_subsequent_batches_read_only_incremental_changes(tmp_path, tracker, load):
    load(*(make_observation(n, url=f"u{n}") for n in range(1, 100)))
    assert collect_sorted_tuples(tracker.take(2), "url") == [("u1",), ("u2",)]
    tracker.mark("u3", "BANNED")
    tracker.mark("u99", "CHANGED", checked_at=at(0))
    for path in tmp_path.glob("tracker/posts/commit=1/rows/*/*.parquet"):
        path.write_bytes(b"Corrupted for the test, so that reading it fails.")
    assert collect_sorted_tuples(tracker.take(2), "url") == [("u4",), ("u99",)]
    assert collect_sorted_tuples(tracker.take(2), "url") == [("u5",), ("u6",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tracker.posts().count()


def test_set_status_updates_by_url_with_optional_checked_at(spark, tracker, load):
    load(make_observation(1))
    url_rows = [("u", at(8)), ("u", at(9)), ("unknown", at(9))]
    urls_df = create_df(spark, "url string, checked_at timestamp_ntz", url_rows)
    tracker.set_status(urls_df.select("url"), "BANNED")
    assert collect_sorted_tuples(tracker.posts(), "url", "status", "checked_at") == [
        ("u", "BANNED", at(1))
    ]
    tracker.set_status(urls_df, "CHANGED")
    assert collect_sorted_tuples(tracker.posts(), "url", "status", "checked_at") == [
        ("u", "CHANGED", at(9))
    ]
    with pytest.raises(ValueError, match="status"):
        tracker.set_status(urls_df, "changed")


def test_repeated_load_does_not_overwrite_acknowledgement(spark, tracker, load):
    rows = [make_observation(1, 100), make_observation(2, 105)]
    load(*rows)
    outcome_df = create_df(
        spark, "url string, status string, view_count bigint", [("u", "UNCHANGED", 5)]
    )
    tracker.acknowledge(outcome_df)
    load(*rows)
    assert collect_sorted_tuples(tracker.posts(), "status", "view_count") == [
        ("UNCHANGED", 5)
    ]


def test_failed_merge_preserves_previous_state(spark, tracker, load):
    load(make_observation(1))
    failing_df = tracker.posts().select(
        "url", raise_error("url").cast("string").alias("status")
    )
    with pytest.raises(PySparkException):
        tracker.acknowledge(failing_df)
    assert collect_sorted_tuples(tracker.posts(), "url", "status") == [("u", "CHANGED")]
