"""Streaming results are consistent across micro-batch boundaries, restarts and partial failures."""

import os

import pyarrow.parquet as pq
import pytest

from gleanery.jobs.community import FEED_SCHEMA
from gleanery.jobs.forum.archive import Archive
from gleanery.jobs.forum.monitor import ForumMonitor
from gleanery.jobs.forum.opinion import build_dashboard_series
from gleanery.jobs.forum.pages import PAGE_SCHEMA
from gleanery.jobs.forum.sightings import SIGHTING_SCHEMA
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.jobs.forum.tracker import Tracker
from gleanery.jobs.taxi import TRIP_SCHEMA, compute_daily_metrics
from gleanery.sources.scratch import get_scratch_root
from gleanery.sources.stores import BatchLog, SnapshotTable
from gleanery.streaming import aggregates, community, forum
from gleanery.streaming.files import Landing, replay_table, start_foreach_batch
from tests import plain_tracker
from tests.samples import (
    at,
    make_feed_item,
    item,
    make_post_page,
    make_search_page,
    make_observation,
    thread,
    make_trip,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    with_read_counter,
    fail_once,
    create_df,
    records,
    collect_sorted_tuples,
)


@pytest.fixture
def landing(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "landing").mkdir()
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def write_landing_file(landing, schema, *rows):
    file_index = len(os.listdir(landing.path))
    file_path = f"{landing.path}/{file_index}.parquet"
    pq.write_table(create_arrow_table(schema, rows), file_path)
    os.utime(file_path, (0, os.path.getmtime(file_path) + file_index))


def test_replay_preserves_order_and_cleans_up_scratch_space(spark, path):
    source_df = spark.range(500).repartition(3)
    replay = replay_table(source_df, f"{path}/landing", "id", batches=3)
    scratch_before = set(os.listdir(get_scratch_root(spark)))
    batches = []
    stream_df = replay.read(spark, "id bigint")
    query = start_foreach_batch(
        stream_df,
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        replay,
        path,
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert [n for batch in batches for (n,) in batch] == list(range(500))
    assert set(os.listdir(get_scratch_root(spark))) == scratch_before


def test_daily_totals_include_late_trips_without_double_counting(
    spark, landing, path, monkeypatch
):
    write_landing_file(
        landing,
        TRIP_SCHEMA,
        make_trip(10.0),
        make_trip(1.0, minutes=10**7),
        make_trip(None),
    )
    with fail_once(monkeypatch, SnapshotTable, "upsert", afterwards=True):
        aggregates.start_daily_taxi_totals(spark, landing, path).awaitTermination()
    write_landing_file(landing, TRIP_SCHEMA, make_trip(-5.0), make_trip(0.0))
    aggregates.start_daily_taxi_totals(spark, landing, path).awaitTermination()
    daily_totals = collect_sorted_tuples(aggregates.read_daily_taxi_totals(spark, path))
    assert daily_totals == collect_sorted_tuples(
        compute_daily_metrics(spark.read.parquet(landing.path))
    )
    assert daily_totals[0][1:3] == (3, 5.0)


def test_dashboard_deduplicates_and_includes_late_records(
    spark, landing, path, monkeypatch
):
    write_landing_file(landing, THREAD_SCHEMA, thread(1), thread(90_000))
    for afterwards in (False, True):
        with fail_once(monkeypatch, SnapshotTable, "upsert", afterwards=afterwards):
            aggregates.start_dashboard(spark, landing, path).awaitTermination()
    write_landing_file(landing, THREAD_SCHEMA, thread(1), thread(2))
    aggregates.start_dashboard(spark, landing, path).awaitTermination()
    series = collect_sorted_tuples(aggregates.read_dashboard(spark, path))
    assert series == collect_sorted_tuples(
        build_dashboard_series(spark.read.parquet(landing.path))
    )
    assert series[0] == (at(-540), 20, 6, 2, 2, 2)


def test_dashboard_matches_batch_report_on_overflow(spark, landing, path):
    write_landing_file(
        landing, THREAD_SCHEMA, *(thread(n, view_count=str(2**63 - 1)) for n in (1, 2))
    )
    write_landing_file(landing, THREAD_SCHEMA, thread(3, view_count="7"))
    aggregates.start_dashboard(spark, landing, path).awaitTermination()
    series = collect_sorted_tuples(aggregates.read_dashboard(spark, path))
    assert series == collect_sorted_tuples(
        build_dashboard_series(spark.read.parquet(landing.path))
    )
    assert series[0][1] is None


def test_state_store_holds_only_ids_and_respects_shuffle_partitions(
    spark, landing, path
):
    feed_df = create_df(
        spark, FEED_SCHEMA, [make_feed_item(n, f"p{n}") for n in range(12)]
    )
    replay = replay_table(feed_df.repartition(12), f"{path}/landing", batches=1)
    community.start_first_seen_items(spark, replay, path).awaitTermination()
    state_df = spark.read.format("statestore").load(f"{path}/checkpoint")
    assert state_df.select("key.*", "value.*").columns == ["item_id", "count"]
    assert set(collect_sorted_tuples(state_df, "partition_id")) == {(0,), (1,)}


def test_emits_only_first_occurrence_of_each_item(spark, landing, path, monkeypatch):
    write_landing_file(
        landing,
        FEED_SCHEMA,
        make_feed_item(2, "a"),
        make_feed_item(1, "a"),
        make_feed_item(3, "b"),
    )
    with fail_once(monkeypatch, BatchLog, "write"):
        community.start_first_seen_items(spark, landing, path).awaitTermination()
    community.start_first_seen_items(spark, landing, path).awaitTermination()
    write_landing_file(
        landing, FEED_SCHEMA, make_feed_item(4, "a"), make_feed_item(5, "A")
    )
    community.start_first_seen_items(spark, landing, path).awaitTermination()
    emitted_df = community.get_first_seen_log(spark, path).read()
    assert collect_sorted_tuples(emitted_df, "seq", "item_id") == [
        (1, "a"),
        (3, "b"),
        (5, "A"),
    ]


@pytest.mark.parametrize(
    "afterwards", [False, True], ids=["before the commit", "after it"]
)
def test_each_change_is_logged_exactly_once(
    spark, landing, path, monkeypatch, afterwards
):
    banned_row = make_observation(4, url="v", status="BANNED")
    first_batch = [
        make_observation(1, 100),
        make_observation(2, 108),
        make_observation(3, url="v"),
        banned_row,
    ]
    second_batch = [
        banned_row,
        make_observation(5, 111, checked_at=at(0)),
        make_observation(6, 999, checked_at=at(10**5)),
    ]
    write_landing_file(landing, SIGHTING_SCHEMA, *first_batch)
    with fail_once(monkeypatch, Tracker, "commit", afterwards=afterwards):
        forum.start_tracking(spark, landing, path, 10).awaitTermination()
    write_landing_file(landing, SIGHTING_SCHEMA, *second_batch)
    forum.start_tracking(spark, landing, path, 10).awaitTermination()
    change_log_df = forum.get_change_log(spark, path).read()
    actions = dict(collect_sorted_tuples(change_log_df, "seq", "action"))
    assert actions == {1: "insert", 3: "insert", 4: "status", 5: "update"}
    assert_same_rows(
        records(change_log_df),
        plain_tracker.build_change_log(first_batch + second_batch),
    )


def test_batch_is_scanned_only_for_count_fold_and_receipts(
    spark, landing, path, monkeypatch
):
    original_materialize = forum.materialize
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        forum,
        "materialize",
        lambda *args, **kwargs: with_read_counter(
            original_materialize(*args, **kwargs), rows_read
        ),
    )
    observations = [make_observation(n, 20 * n, url=f"u{n % 3}") for n in range(12)]
    write_landing_file(landing, SIGHTING_SCHEMA, *observations[:6])
    write_landing_file(landing, SIGHTING_SCHEMA, *observations[6:])
    forum.start_tracking(spark, landing, path, 10).awaitTermination()
    assert forum.get_change_log(spark, path).read().count() == len(observations)
    assert rows_read.value == 3 * len(observations)


def test_tracking_handles_empty_duplicate_and_invalid_batches(spark, landing, path):
    first_batch = [
        make_observation(1, 100),
        make_observation(1, 100),
        make_observation(2, url=None),
        make_observation(3, url=""),
    ]
    invalid_batch = [
        make_observation(4, status=None),
        make_observation(5, checked_at=None),
    ]
    last_batch = [
        invalid_batch[0],
        make_observation(6, 200),
        make_observation(7, url="", status="FAILED", created_at=None),
    ]
    for batch in (first_batch, [], invalid_batch, first_batch, last_batch):
        write_landing_file(landing, SIGHTING_SCHEMA, *batch)
    forum.start_tracking(spark, landing, path, 10).awaitTermination()
    change_log_df = forum.get_change_log(spark, path).read()
    assert collect_sorted_tuples(change_log_df, "seq") == [(1,), (3,), (6,), (7,)]
    assert_same_rows(
        records(change_log_df),
        plain_tracker.build_change_log(first_batch + invalid_batch + last_batch),
    )
    assert collect_sorted_tuples(Tracker(spark, f"{path}/tracker").receipts()) == [
        ("sightings", 1, 7)
    ]


def test_monitor_archives_post_once_per_change(spark, landing, path, monkeypatch):
    monitor = ForumMonitor(spark, path)
    checkpoint = f"{path}/checkpoint"
    write_landing_file(
        landing,
        PAGE_SCHEMA,
        make_post_page(1, 7),
        make_search_page(2, item(7)),
        make_post_page(3, 7),
    )
    with fail_once(monkeypatch, Tracker, "commit"):
        forum.start_monitor(spark, landing, monitor, 10, checkpoint).awaitTermination()
    write_landing_file(
        landing,
        PAGE_SCHEMA,
        make_post_page(4, 7),
        make_search_page(5, item(7, "511")),
        make_post_page(6, 7),
    )
    forum.start_monitor(spark, landing, monitor, 10, checkpoint).awaitTermination()
    assert collect_sorted_tuples(monitor.archive.posts(), "record_id") == [(3,), (6,)]
    assert collect_sorted_tuples(monitor.archive.comments(), "record_id") == [
        (3,),
        (6,),
    ]
    assert collect_sorted_tuples(monitor.tracker.posts(), "status", "view_count") == [
        ("UNCHANGED", 500)
    ]


def test_manifest_includes_late_records_and_ignores_duplicates(
    spark, landing, path, monkeypatch
):
    archive = Archive(spark, path)
    checkpoint = f"{path}/checkpoint"
    write_landing_file(landing, THREAD_SCHEMA, thread(1), thread(1))
    with fail_once(monkeypatch, Archive, "_enter"):
        forum.start_archiving(spark, landing, archive, checkpoint).awaitTermination()
    write_landing_file(
        landing, THREAD_SCHEMA, thread(1), thread(2, ("only",), checked_at=at(1))
    )
    forum.start_archiving(spark, landing, archive, checkpoint).awaitTermination()
    manifest_df = archive.manifest().drop("location", "comments_location")
    assert collect_sorted_tuples(manifest_df) == [(at(1), "a", "north", 2, 3)]
