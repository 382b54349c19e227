"""Tests that single-row and chunked history processing both match the sequential reference."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from gleanery.jobs.forum import chains
from gleanery.jobs.forum.history import EventHistory
from gleanery.jobs.forum.rules import (
    BARE_FAILURE,
    EVENT_SCHEMA,
    POST_SCHEMA,
    READING,
    SIGHTING,
)
from gleanery.operators.ordered import MIN_SLICE_ROWS_KEY
from gleanery.operators.trees import find_reachable_nodes
from tests import plain_tracker
from tests.samples import START_TIME, at, make_observation
from tests.support import (
    assert_same_rows,
    with_read_counter,
    final_plan,
    create_df,
    records,
    collect_sorted_tuples,
)


def make_observation_event(n, views, comments=1, keyword="a", status="CHANGED"):
    row = make_observation(
        n, views, comments, keyword, status=status, post_id=str(n), created_at=at(-n)
    )
    return row | {"kind": SIGHTING}


def make_failure_event(n, status="FAILED"):
    null_row = dict.fromkeys(make_observation(n))
    return null_row | {
        "seq": n,
        "kind": BARE_FAILURE,
        "status": status,
        "checked_at": at(n),
    }


def page(n, views=None, comments=None, status="UNCHANGED"):
    counts = {"view_count": views, "comment_count": comments}
    return {"seq": n, "kind": READING, "status": status, **counts}


def make_random_events(seed):
    """Return a function that generates random events, with event type weights set by the seed."""
    rng = Random(seed)
    weights = [8, *(rng.choice([0, 0.1, 1, 3]) for _ in range(4))]
    view_growth = rng.choice([0, 1, 3])

    def make_event(n):
        views = view_growth * n + rng.randrange(-1, 25)
        comments = rng.choice([-1, 1, 1, 1, 1, 2])
        keyword = rng.choice(["", "a", "a", "a", "a", "b", f"k{n // 20}"])
        blocked_status = rng.choice(plain_tracker.BLOCKED_STATUSES)
        candidates = [
            make_observation_event(
                n,
                views,
                comments,
                keyword,
                rng.choice(["CHANGED", "UNCHANGED", "other"]),
            ),
            make_observation_event(n, views, comments, keyword, blocked_status),
            make_failure_event(n, blocked_status),
            page(n, views, comments, blocked_status),
            page(n, rng.choice([views, None]), rng.choice([comments, None])),
        ]
        return rng.choices(candidates, weights)[0]

    return make_event


EVENT_PATTERNS = {
    "creeping": lambda n: make_observation_event(n, 3 * n),
    "commented": lambda n: make_observation_event(n, 3 * n, n // 50, "abc"[n % 3]),
    "still, then one rise": lambda n: make_observation_event(n, 100 + 11 * (n == 117)),
    "falling": lambda n: make_observation_event(n, 1000 - n % 70 * 9 + n // 70 * 11),
    "read in turn": lambda n: (
        page(n, 3 * n, 1) if n % 2 else make_observation_event(n, 3 * n)
    ),
    "read far ahead": lambda n: (
        page(n, 10**9 + n, 1) if n % 2 else make_observation_event(n, 3 * n)
    ),
    "read without views": lambda n: (
        page(n, None, 1) if n % 2 else make_observation_event(n, 2 * n)
    ),
    "ever new keywords": lambda n: (
        page(n, n) if n % 2 else make_observation_event(n, n, 1, f"k{n // 6}")
    ),
    "failing again and again": lambda n: (
        make_failure_event(n) if n % 10 == 5 else make_observation_event(n, 20 * n)
    ),
    "never stored": lambda n: make_failure_event(n) if n % 2 else page(n, n, n),
    "stored late": lambda n: (
        make_failure_event(n) if n < 90 else make_observation_event(n, 4 * n)
    ),
    "at the end of the numbers": lambda n: make_observation_event(n, 2**63 - 120 + n),
    **{f"mixed {seed}": make_random_events(seed) for seed in range(60)},
}
EVENTS = [
    pattern(n) | {"url": url, "tick": START_TIME, "arrival": n, "item": 0}
    for url, pattern in EVENT_PATTERNS.items()
    for n in range(120)
]
STORED_POSTS = [
    (f"mixed {seed}", "old", status, 1, 12, START_TIME, START_TIME, ["b", "z", "k1"])
    for seed, status in enumerate(["CHANGED", "UNCHANGED", "BANNED"] * 6)
]


def apply_events_sequentially(stored_posts, events):
    posts = {post["url"]: post for post in stored_posts}
    change_log = []
    for event in events:
        if event["kind"] != READING:
            change_type = plain_tracker.apply_observation(posts, event)
        else:
            is_pending = (
                posts.get(event["url"], {}).get("status", "UNCHANGED") != "UNCHANGED"
            )
            is_saved = plain_tracker.read(posts, event["url"], event["status"], event)
            change_type = is_pending and ("save" if is_saved else "status")
        if change_type:
            change_log.append(
                posts[event["url"]] | {"arrival": event["arrival"], "kind": change_type}
            )
    return change_log


@pytest.mark.parametrize("slice_rows", [1000, 8], ids=["folded", "chained"])
def test_changes_and_final_states_match_sequential_reference(
    spark, configure, slice_rows
):
    configure(
        {MIN_SLICE_ROWS_KEY: str(slice_rows), "spark.sql.shuffle.partitions": "2"}
    )
    stored_posts_df = create_df(spark, POST_SCHEMA, STORED_POSTS)
    expected_changes = apply_events_sequentially(records(stored_posts_df), EVENTS)
    history = EventHistory(
        create_df(spark, EVENT_SCHEMA, EVENTS + EVENTS[::7]), stored_posts_df, 10
    )
    assert_same_rows(records(history.changes().drop("tick", "item")), expected_changes)
    latest_by_url = {change["url"]: change for change in expected_changes}
    assert_same_rows(
        records(history.final_states().drop("tick", "item")),
        list(latest_by_url.values()),
    )


def test_unskewed_histories_use_one_shuffle_and_no_python_udfs(spark):
    history = EventHistory(
        create_df(spark, EVENT_SCHEMA, EVENTS[:300]),
        create_df(spark, POST_SCHEMA, []),
        10,
    )
    for plan in map(final_plan, (history.final_states(), history.changes())):
        assert (
            plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
        )


def test_hot_key_detection_scans_events_once(spark, tiny_slices, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    hot_key_dfs = []
    monkeypatch.setattr(
        chains.ChunkedHistories,
        "__init__",
        lambda *args, **kwargs: hot_key_dfs.append(args[1]),
    )
    events = [{"url": "pinned" if n else "other", "arrival": n} for n in range(40)]
    events_df = with_read_counter(create_df(spark, EVENT_SCHEMA, events), rows_read)
    EventHistory(events_df, create_df(spark, POST_SCHEMA, []), 10)
    assert rows_read.value == len(events)
    assert collect_sorted_tuples(hot_key_dfs[0], "url") == [("pinned",)] * 39


@pytest.mark.parametrize("starts", [[0, 100, 100, 500, None], [500], []])
def test_reachable_nodes_are_materialized_in_one_table(spark, starts):
    edges_df = create_df(
        spark, "node int, next int", [*((n, n + 1) for n in range(20)), (100, 101)]
    )
    reachable_df = find_reachable_nodes(
        create_df(spark, "node int", [(n,) for n in starts]), edges_df
    )
    paths_by_start = {0: range(21), 100: [100, 101]}
    expected = [
        {"node": node}
        for start in starts
        for node in paths_by_start.get(start, [start])
    ]
    assert_same_rows(records(reachable_df), expected)
    assert len({file.rpartition("/")[0] for file in reachable_df.inputFiles()}) == 1


def test_max_task_size_stays_bounded_when_history_grows_tenfold(
    spark, configure, monkeypatch
):
    """Page reads are interleaved with observations, and every chunk introduces a new keyword."""
    original_materialize = chains.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )

    def measure_max_rows_per_task(num_events, num_tasks):
        configure(
            {
                MIN_SLICE_ROWS_KEY: "300",
                "spark.sql.shuffle.partitions": str(num_tasks),
                "spark.sql.files.minPartitionNum": str(num_tasks),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        materialized_dfs.clear()
        events = [
            (
                page(n, None, 1)
                if n % 5 == 4
                else make_observation_event(n, 3 * n, 1, f"k{n // 30}")
            )
            | {"url": "pinned", "tick": START_TIME, "arrival": n, "item": 0}
            for n in range(num_events)
        ]
        history = EventHistory(
            create_df(spark, EVENT_SCHEMA, events),
            create_df(spark, POST_SCHEMA, []),
            10,
        )
        final_states = records(history.final_states().drop("tick", "item"))
        assert final_states == apply_events_sequentially([], events)[-1:]
        max_count_dfs = (
            df.groupBy(input_file_name()).count().agg(F.max("count"))
            for df in materialized_dfs
        )
        return max(max_count_df.first()[0] or 0 for max_count_df in max_count_dfs)

    assert measure_max_rows_per_task(
        20_000, num_tasks=20
    ) < 2.5 * measure_max_rows_per_task(2_000, num_tasks=2)
