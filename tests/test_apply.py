"""Tests for applying user-defined functions to batches, chunks and groups of a DataFrame."""

import uuid
from collections import Counter

import pandas as pd
import pytest

from gleanery.operators.apply import (
    apply_to_batches,
    apply_to_chunks,
    apply_to_groups,
    expand_column,
)
from tests.support import final_plan, create_df, collect_sorted_tuples


def test_function_is_called_once_per_batch(spark):
    def tag_with_call_id(values):
        return [uuid.uuid4().hex] * len(values)

    df = spark.range(250, numPartitions=1)
    result_df = apply_to_batches(df, "id", tag_with_call_id, "string", batch_size=100)
    assert sorted(Counter(collect_sorted_tuples(result_df)).values()) == [50, 100, 100]


@pytest.mark.parametrize("fault", ["raises", "omits", "mistypes"])
def test_failing_row_is_isolated_with_few_extra_calls(spark, fault):
    call_count = spark.sparkContext.accumulator(0)

    def negate(values):
        call_count.add(1)
        if fault == "raises" and 37 in values:
            raise KeyError(37)
        return [
            -n if n != 37 else "text" for n in values if n != 37 or fault != "omits"
        ]

    df = spark.range(128, numPartitions=1).selectExpr("id", "id AS value")
    results = collect_sorted_tuples(
        apply_to_batches(df, "value", negate, "bigint", batch_size=64)
    )
    assert [(n, result, bool(error)) for n, result, error in results] == [
        (n, None if n == 37 else -n, n == 37) for n in range(128)
    ]
    assert call_count.value == 2 + (0 if fault == "mistypes" else 2 * 6)


def test_rows_are_split_into_bounded_single_key_chunks_without_shuffle(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def describe_chunk(chunk):
        num_keys = chunk["by"].nunique(dropna=False)
        return pd.DataFrame({"ids": [list(chunk["id"])], "kinds": num_keys})

    df = spark.range(100, numPartitions=1).selectExpr(
        "id", "nullif(least(id % 5, 2), 1) AS by"
    )
    result_df = apply_to_chunks(
        df, "by", describe_chunk, "kinds int, ids array<bigint>", 20
    )
    chunks = collect_sorted_tuples(result_df)
    assert [(key, num_keys, len(ids)) for key, num_keys, ids in chunks] == [
        (key, 1, 20) for key in (None, 0, 2, 2, 2)
    ]
    assert sorted(n for *_, ids in chunks for n in ids) == list(range(100))
    assert "Exchange" not in final_plan(result_df)


def test_chunk_function_can_return_any_number_of_rows(spark):
    df = create_df(spark, "by int", [(0,), (1,), (3,)])
    result_df = apply_to_chunks(
        df, "by", lambda c: pd.DataFrame({"n": range(c["by"][0])}), "n int", 5
    )
    assert collect_sorted_tuples(result_df) == [(1, 0), (3, 0), (3, 1), (3, 2)]
    assert apply_to_chunks(df.limit(0), "by", len, "n int", 5).isEmpty()


def test_groups_are_batched_to_python_without_being_split(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(3_000).selectExpr("id", "least(id DIV 3, 800) AS key")
    result_df = apply_to_groups(
        df, ["key"], lambda g: g.assign(n=len(g)), "id bigint, n int"
    )
    assert collect_sorted_tuples(result_df) == [
        (min(n // 3, 800), n, 3 if n < 2_400 else 600) for n in range(3_000)
    ]
    plan = final_plan(result_df)
    assert plan.count("Exchange") == 1 and "FlatMapGroups" not in plan
    assert apply_to_groups(df.where("id < 0"), ["key"], len, "n int").isEmpty()


@pytest.mark.parametrize(
    "key, value",
    [
        ("nullif(id % 2, 1)", "if(id = 5, NULL, 9007199254740993 + id)"),
        ("id > 20", "nullif(id > 3, false)"),
        ("1", "array(0.5D, NULL, double('NaN'))[id % 3]"),
        ("array(0D, double('-0.0'), double('NaN'))[id % 3]", "1"),
        ("1", "timestamp_seconds(id)"),
        ("1", "map('id', id)"),
    ],
)
def test_group_input_matches_apply_in_pandas_for_edge_cases(
    spark, configure, key, value
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def describe_group(group):
        snapshot = (
            list(group.index),
            list(group.dtypes),
            sorted(map(repr, group.to_dict("records"))),
        )
        return group.head(1)[["name", "key"]].assign(seen=repr(snapshot))

    name_expr = "array('', NULL, 'a', 'A', 'a ')[id % 5] AS name"
    df = spark.range(30).selectExpr(name_expr, f"{key} AS key", f"{value} AS value")
    df, group_keys = df.union(df), ["name", "key"]
    actual_df = apply_to_groups(df, group_keys, describe_group, "seen string")
    expected_df = df.groupBy(*group_keys).applyInPandas(
        describe_group, actual_df.schema
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_output_of_one_group_does_not_affect_other_groups(spark):
    group_outputs = [
        pd.DataFrame({"n": [2**53 + 1], "text": "a", "key": -1, "extra": 0}),
        pd.DataFrame({"n": [1.0, float("nan")]}),
        pd.DataFrame(),
        pd.DataFrame({"text": pd.Categorical(["b"]), "n": ["7"]}),
        pd.DataFrame({"n": pd.array([None], "Int64"), "text": float("nan")}),
    ]
    df = spark.range(len(group_outputs)).toDF("key")
    result_df = apply_to_groups(
        df, ["key"], lambda g: group_outputs[g["key"][0]], "n bigint, text string"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 2**53 + 1, "a"),
        (1, None, None),
        (1, 1, None),
        (3, 7, "b"),
        (4, None, None),
    ]


def test_expand_column_keeps_rows_yielded_before_an_exception(spark):
    def generate_shares(count):
        return ((6 // (2 - n),) for n in range(count))

    df = create_df(spark, "key int, count int", [(n, n) for n in (0, 1, 5)])
    results = collect_sorted_tuples(
        expand_column(df, "count", generate_shares, "share int")
    )
    assert [(key, share, bool(error)) for key, share, error in results] == [
        (1, 3, False),
        (5, None, True),
        (5, 3, False),
        (5, 6, False),
    ]
