"""Tests that the materialized top-N view of a keyed table matches a full sort of its rows."""

from random import Random

import pytest
from pyspark.sql.functions import col

from gleanery.sources import heads, keyed
from gleanery.sources.folders import Folder
from gleanery.sources.heads import TopRowsView
from gleanery.sources.keyed import KeyedTable
from tests.support import fail_once, create_df, collect_sorted_tuples

SCHEMA = "key int, due int, is_open boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def head(spark, tmp_path, table):
    return TopRowsView(
        spark, str(tmp_path / "head"), table, col("is_open"), ["due", "key"]
    )


def test_random_updates_with_ties_and_nulls_need_few_full_scans(
    spark, table, head, monkeypatch
):
    monkeypatch.setattr(heads, "_BATCHES_PER_SCAN", 3)
    monkeypatch.setattr(keyed, "_MAX_UPSERTS", 3)
    original_read, scans, rng, expected_state = table.read, [], Random(0), {}
    monkeypatch.setattr(table, "read", lambda: scans.append(1) or original_read())

    def make_random_row(key):
        return (
            key,
            rng.choice([None, *range(12)]),
            rng.choice([True, True, True, False, None]),
        )

    changes = {key: make_random_row(key) for key in range(60)}
    for _ in range(8):
        table.patch(create_df(spark, SCHEMA, changes.values()))
        expected_state |= changes
        open_rows = [row for row in expected_state.values() if row[2]]
        expected_top_rows = sorted(
            open_rows, key=lambda row: (-1 if row[1] is None else row[1], row[0])
        )[:4]
        assert collect_sorted_tuples(head.first(4)) == sorted(expected_top_rows)
        changes = {key: make_random_row(key) for key in rng.sample(range(70), 6)}
        changes |= {key: (key, due, False) for key, due, _ in expected_top_rows}
    assert 2 <= len(scans) <= 4


def test_view_covering_all_rows_accepts_new_rows_up_to_capacity(
    spark, table, head, monkeypatch
):
    monkeypatch.setattr(heads, "_BATCHES_PER_SCAN", 2)
    assert head.first(2).isEmpty()
    table.patch(create_df(spark, SCHEMA, [(1, 1, True)]))
    snapshot_df = head.first(2)
    table.patch(create_df(spark, SCHEMA, [(key, key, True) for key in range(2, 9)]))
    assert collect_sorted_tuples(head.first(2), "key") == [(1,), (2,)]
    assert head.first(7).count() == 7 and head.first(0).isEmpty()
    assert collect_sorted_tuples(snapshot_df, "key") == [(1,)]


def test_view_falls_back_to_full_scan_after_failure_or_new_snapshot(
    spark, table, head, monkeypatch
):
    table.upsert(create_df(spark, SCHEMA, [(1, 5, True), (2, 6, True)]))
    with fail_once(monkeypatch, Folder, "create_file"):
        head.first(1)
    assert collect_sorted_tuples(head.first(1), "key") == [(1,)]
    table.upsert(
        spark.range(3, 200_000).selectExpr("id AS key", "id AS due", "true AS is_open")
    )
    table.upsert(create_df(spark, SCHEMA, [(3, 3, False)]))
    assert table.with_changes_since(table.read(), 1) is None
    assert collect_sorted_tuples(head.first(2), "key") == [(1,), (4,)]
