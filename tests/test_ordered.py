"""Test that ordered operators match sequential results regardless of how groups are sliced."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from gleanery.operators.ordered import (
    MAX,
    MIN_SLICE_ROWS_KEY,
    SUM,
    RangeSlices,
    exact_quantiles,
    with_group_row_number,
    with_global_row_number,
    with_running_aggregate,
)
from gleanery.operators.ranking import top_n_per_group
from tests.support import create_df, collect_sorted_tuples


def test_only_skewed_groups_are_split_into_balanced_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(600_000).withColumn("key", key)
    sliced_df = RangeSlices(df, ["key"], ["id"]).numbered(df, "slice")
    slice_stats_df = sliced_df.groupBy(col("key") < 0, "slice").agg(
        F.min("id"), F.max("id"), count("*")
    )
    (_, unskewed_slice_id, *_), *skewed_slices = collect_sorted_tuples(slice_stats_df)
    assert unskewed_slice_id is None and all(
        is_skewed for is_skewed, *_ in skewed_slices
    )
    assert max(size for *_, size in skewed_slices) < 40_000
    assert all(
        prev[3] < curr[2] for prev, curr in zip(skewed_slices, skewed_slices[1:])
    )


def test_table_without_skew_is_not_sliced(spark):
    df = spark.range(100_000).withColumn("key", col("id") % 1000)
    assert not RangeSlices(df, ["key"], ["id"])


@pytest.mark.usefixtures("tiny_slices")
def test_running_aggregates_span_slices_including_null_keys(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice([None, None, "a", str(n)]), rng.randrange(-9, 99))
        for n in range(200)
    ]
    df = create_df(spark, "n int, key string, value int", rows)
    window_args = {"keys": ["key"], "order": ["n"]}
    running_sum_df = with_running_aggregate(df, "sum", SUM, col("value"), **window_args)
    following_max_df = with_running_aggregate(
        df,
        "max",
        MAX,
        col("value"),
        **window_args,
        descending=["n"],
        include_current=False,
    )
    assert collect_sorted_tuples(running_sum_df, "n", "sum") == [
        (n, sum(v for _, k, v in rows[: n + 1] if k == key)) for n, key, _ in rows
    ]
    assert collect_sorted_tuples(following_max_df, "n", "max") == [
        (n, max((v for _, k, v in rows[n + 1 :] if k == key), default=None))
        for n, key, _ in rows
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_global_row_number_supports_mixed_sort_directions_with_nulls_smallest(spark):
    rng = Random(2)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, 1, 2]), n) for n in range(150)]
    numbered_df = with_global_row_number(
        create_df(spark, "a int, b int, n int", rows), "pos", ["a", "b", "n"], ["b"]
    )
    rows.sort(key=lambda row: (row[0] or 0, -(row[1] or 0), row[2]))
    assert collect_sorted_tuples(numbered_df, "pos", "n") == [
        (pos, row[2]) for pos, row in enumerate(rows, 1)
    ]


def test_group_row_number_handles_skew_from_duplicate_rows(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(300_000).select(key.alias("key"), lit(7).alias("day"))
    numbered_df = with_group_row_number(df, "n", ["key"], ["day"]).filter("key < 0")
    assert collect_sorted_tuples(
        numbered_df.agg(count("*"), count_distinct("n"), F.min("n"), F.max("n"))
    ) == [(100_000, 100_000, 1, 100_000)]
    assert (
        max(
            n
            for _, n in collect_sorted_tuples(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 50_000
    )


@pytest.mark.usefixtures("tiny_slices")
def test_exact_quantiles_match_numpy_interpolation(spark):
    rng = Random(3)
    groups = {
        "few": [1, 2, 3, 4],
        "many": [rng.randrange(60) for _ in range(202)],
        "one": [5],
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = create_df(
        spark, "key string, value double", [*rows, ("few", None), ("none", None)]
    )
    probabilities = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "high": 1.0}
    assert collect_sorted_tuples(
        exact_quantiles(df, "key", "value", probabilities)
    ) == [
        (key, *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]


@pytest.mark.parametrize("threshold", ["1000", "2"], ids=["cut in each task", "salted"])
def test_top_n_per_group_keeps_ties_only_when_requested(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    values = list(accumulate([10, -1, -1, -1, -1, 0, -5]))
    df = create_df(
        spark,
        "key string, value int",
        [(key, v) for key in ("a", None) for v in values],
    )
    for ties, ranks in ((True, [1, 2, 3, 4, 5, 5]), (False, [1, 2, 3, 4, 5])):
        top_df = top_n_per_group(df, ["key"], 5, [desc("value")], ties=ties)
        assert Counter(collect_sorted_tuples(top_df, "value", "pos")) == Counter(
            list(zip(values, ranks)) * 2
        )


def test_query_planning_scales_to_hundreds_of_slices(spark, configure):
    configure({MIN_SLICE_ROWS_KEY: "40", "spark.sql.shuffle.partitions": "64"})
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id DIV 9 AS a", "id % 9 AS b", "id"
    )
    numbered_df = with_global_row_number(df, "n", ["a", "b", "id"])
    assert numbered_df.filter("n = id + 1").count() == 20_000
