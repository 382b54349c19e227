from itertools import product

import pytest
from pyspark.sql.functions import col

from gleanery.functions.times import exact_time
from gleanery.operators.joins import compare_with_set
from gleanery.operators.quality import (
    ForeignKey,
    PrimaryKey,
    find_field_violations,
    validate,
)
from tests.support import create_df, collect_sorted_tuples


def test_validate_deduplicates_and_splits_valid_and_invalid_rows(spark, tmp_path):
    values = list(product([None, -1, 1], repeat=2))
    rules = {"a_negative": col("a") >= 0, "b_negative": col("b") >= 0}
    valid_df, invalid_df = validate(
        create_df(spark, "a int, b int", values * 2), rules, str(tmp_path)
    )
    assert collect_sorted_tuples(valid_df) == [
        (None, None),
        (None, 1),
        (1, None),
        (1, 1),
    ]
    assert collect_sorted_tuples(invalid_df) == [
        (a, b, [name for name, value in zip(rules, (a, b)) if value == -1])
        for a, b in values
        if -1 in (a, b)
    ]


def test_field_violations_use_given_required_columns_and_types(spark):
    df = create_df(
        spark, "n int, name string, born string", [(1, "", None), (2, None, "soon")]
    )
    assert collect_sorted_tuples(
        find_field_violations(df, ["n"], ["name"], {"born": exact_time})
    ) == [
        (2, "born", "wrong_type", "soon"),
        (2, "name", "missing", None),
    ]


def test_primary_key_keeps_earliest_row_and_flags_duplicates_and_null_keys(spark):
    rows = [(1, None), (1, 5), (1, 3), (1, 3), (2, None), (None, 1)]
    df = create_df(spark, "key int, day int", rows)
    primary_key = PrimaryKey(["key"], ["day"])
    assert collect_sorted_tuples(primary_key.valid_rows(df)) == [(1, 3), (2, None)]
    assert collect_sorted_tuples(
        primary_key.violations(df), "occurrence", "day", "problem"
    ) == [
        (None, 1, "null_key"),
        (2, 3, "duplicate"),
        (3, 5, "duplicate"),
        (4, None, "duplicate"),
    ]


def test_foreign_key_finds_orphans_despite_null_and_duplicate_parent_keys(spark):
    children_df = create_df(
        spark, "n int, parent int", [(1, 7), (2, 8), (3, 8), (4, None)]
    )
    foreign_key = ForeignKey(
        children_df,
        "parent",
        create_df(spark, "id int", [(7,), (7,), (9,), (None,)]),
        "id",
    )
    assert collect_sorted_tuples(foreign_key.missing_keys()) == [(8, 2)]
    assert collect_sorted_tuples(foreign_key.orphans()) == [(2, 8), (3, 8)]


@pytest.mark.parametrize(
    ("members", "for_null", "for_one"),
    [
        ([], (False, True), (False, True)),
        ([1, 1], (None, None), (True, True)),
        ([1, 2], (None, None), (True, False)),
        ([1, None], (None, None), (True, None)),
        ([2, None], (None, None), (None, False)),
        ([None], (None, None), (None, None)),
    ],
)
def test_any_and_all_follow_three_valued_logic(spark, members, for_null, for_one):
    df = create_df(spark, "key int", [(None,), (1,)])
    values_df = create_df(spark, "v int", zip(members))
    assert collect_sorted_tuples(compare_with_set(df, "key", values_df)) == [
        (None, *for_null),
        (1, *for_one),
    ]
