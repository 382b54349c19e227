"""Tests for keyed tables, their receipts (processed ID ranges), and indexed JSON records."""

from random import Random

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from gleanery.sources import keyed, receipts
from gleanery.sources.keyed import IndexedRecords, KeyedTable
from tests.support import (
    fail_once,
    read_output_lines,
    final_plan,
    create_df,
    collect_sorted_tuples,
)

SCHEMA = "key int, text string"


def ids(spark, values):
    return create_df(spark, "id bigint", [(value,) for value in values])


def test_consecutive_ids_collapse_into_ranges_and_late_id_fills_gap(spark):
    initial_df = receipts.build_receipts(
        "feed", spark.range(500_000, 1_500_000).filter("id != 777777")
    )
    assert initial_df.count() == 3
    merged_df = receipts.merge(
        initial_df.union(
            receipts.build_receipts("feed", ids(spark, [777_777, 600_000]))
        )
    )
    assert collect_sorted_tuples(merged_df) == [
        ("feed", 500_000, 2**20 - 1),
        ("feed", 2**20, 1_499_999),
    ]


def test_filter_unprocessed_rows_returns_only_ids_without_receipt(spark):
    all_ids = [-(2**63), 2**63 - 1, *range(-40, 40), *range(2**20 - 40, 2**20 + 40)]
    processed_ids = all_ids[:2] + Random(0).sample(all_ids, 110)
    receipts_df = receipts.build_receipts(
        "feed", ids(spark, [*processed_ids, *processed_ids, None])
    )
    unprocessed_df = receipts.filter_unprocessed_rows(
        ids(spark, [None, *all_ids, *all_ids]), "id", receipts_df
    )
    assert [n for (n,) in collect_sorted_tuples(unprocessed_df)] == [
        None,
        *sorted(2 * list(set(all_ids) - set(processed_ids))),
    ]


def test_rows_and_receipts_survive_failures_merges_and_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "_MAX_UPSERTS", 1)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    def make_receipt(record_id):
        return receipts.build_receipts("feed", ids(spark, [record_id]))

    for record_id, key in enumerate([1, None, None, 2]):
        table.patch(
            create_df(spark, SCHEMA, [(key, f"v{record_id}")]), make_receipt(record_id)
        )
    assert [
        len(list(tmp_path.glob(f"*/_{kind}-*"))) for kind in ("full", "merged")
    ] == [1, 1]
    table.patch(
        spark.range(3, 9_000).selectExpr("id AS key", "sha(string(id)) AS text")
    )
    failing_df = spark.range(4, 5).selectExpr(
        "1 AS key", "string(raise_error(id)) AS text"
    )
    with pytest.raises(Exception, match="USER_RAISED"):
        table.upsert(failing_df, make_receipt(4))
    assert len(list(tmp_path.glob("*/_full-*"))) == 2
    assert table.read().count() == 9_000
    matched_df = table.matching(
        create_df(spark, "key bigint", [(None,), (1,), (2,), (-1,)])
    )
    assert collect_sorted_tuples(matched_df) == [(None, "v2"), (1, "v0"), (2, "v3")]
    assert collect_sorted_tuples(table.receipts()) == [("feed", 0, 3)]
    assert collect_sorted_tuples(table.unseen(spark.range(6), "id", "feed")) == [
        (4,),
        (5,),
    ]
    assert table.unseen(spark.range(6), "id", "another feed").count() == 6


def test_key_lookup_reads_only_matching_buckets(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.range(5_000).toDF("key"))
    for pushdown_threshold in (100, 1):
        monkeypatch.setattr(keyed, "_FEW_KEYS", pushdown_threshold)
        matched_df = table.matching(spark.range(7, 10).toDF("key"))
        assert (
            collect_sorted_tuples(matched_df, "key") == [(7,), (8,), (9,)]
            and len(matched_df.inputFiles()) <= 3
        )
        assert ("In(key" in final_plan(matched_df)) == (pushdown_threshold == 100)
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{tmp_path}/**/*.parquet') WHERE column_id = 0"
    )
    assert all(
        offset for (offset,) in column_chunks.select("bloom_filter_offset").fetchall()
    )


def test_append_new_deduplicates_without_reading_stored_records(spark, tmp_path):
    table = IndexedRecords(spark, str(tmp_path), SCHEMA, "key")
    assert table.read().isEmpty()
    table.append_new(create_df(spark, SCHEMA, [(1, "first"), (None, "no key")]))
    # Truncate the data files so that existing keys can only be found through the index.
    original_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.json")}
    for path in original_contents:
        path.write_bytes(b"")
    for _ in range(2):
        table.append_new(
            create_df(spark, SCHEMA, [(1, "again"), (None, "again"), (2, None)])
        )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(table.read()) == [
        (None, "no key"),
        (1, "first"),
        (2, None),
    ]


def test_keys_indexed_by_failed_run_are_appended_on_retry(spark, tmp_path, monkeypatch):
    table = IndexedRecords(spark, str(tmp_path), SCHEMA, "key")
    with fail_once(monkeypatch, DataFrameWriter, "json"):
        table.append_new(create_df(spark, SCHEMA, [(1, "stopped")]))
    table.append_new(create_df(spark, SCHEMA, [(2, "other")]))
    table.append_new(create_df(spark, SCHEMA, [(1, "rerun"), (2, "rerun")]))
    assert collect_sorted_tuples(table.read()) == [(1, "rerun"), (2, "other")]
    assert len(read_output_lines(tmp_path / "records")) == 2
