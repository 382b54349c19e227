import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from gleanery.sources.catalog import NamedTable, NamedView, SavedQuery, unique_name
from tests.support import fail_once, create_df, collect_sorted_tuples

SCHEMA = "id bigint, a string, b string"


@pytest.fixture
def table(spark, tmp_path):
    named_table = NamedTable(spark, unique_name("test"), str(tmp_path))
    named_table.create(StructType.fromDDL(SCHEMA), {"b": "it's default"})
    named_table.insert(create_df(spark, SCHEMA, [(1, "x", "y"), (5, None, "z")]))
    yield named_table
    named_table.drop()


def test_defaults_apply_only_to_omitted_columns_and_survive_schema_change(table):
    table.insert_values(["b", "id"], [(None, 6)])
    table.alter(add={"c": "int"}, retype={"id": "string"}, rename={"a": "first"})
    table.insert_values(["id"], [("7",)])
    assert table.read().columns == ["id", "first", "b", "c"]
    assert collect_sorted_tuples(table.read().filter("id > '5'"), "id", "b") == [
        ("6", None),
        ("7", "it's default"),
    ]


def test_reopening_table_completes_interrupted_schema_change(
    spark, tmp_path, table, monkeypatch
):
    with fail_once(monkeypatch, NamedTable, "drop", afterwards=True):
        table.alter(drop=["a", "b"])
    assert collect_sorted_tuples(
        NamedTable(spark, table.name, str(tmp_path)).read()
    ) == [(1,), (5,)]


def test_generated_ids_continue_from_max_id_or_start_at_one(spark, table):
    df = create_df(spark, "rank int, a string", [(20, "late"), (10, "early")])
    table.insert_with_ids(df, "id", ["rank"])
    assert collect_sorted_tuples(table.read(), "id", "a")[2:] == [
        (6, "early"),
        (7, "late"),
    ]
    table.delete()
    assert table.read().isEmpty() and table.read().columns == ["id", "a", "b"]
    table.insert_with_ids(df, "id", ["rank"])
    assert collect_sorted_tuples(table.read(), "id", "a") == [(1, "early"), (2, "late")]


def test_table_supports_relative_path_with_special_characters(spark, tmp_path):
    table = NamedTable(
        spark, unique_name("test"), os.path.relpath(tmp_path / "it's 100% 표")
    )
    for count in (1, 2):
        table.replace(spark.range(count))
        assert table.read().count() == count


def test_update_uses_old_values_and_null_condition_matches_no_rows(table):
    table.update(col("a") != "", {"a": col("b"), "b": col("a")})
    assert collect_sorted_tuples(table.read()) == [(1, "y", "x"), (5, None, "z")]
    table.delete(col("a") != "")
    assert collect_sorted_tuples(table.read()) == [(5, None, "z")]


def test_failed_update_or_alter_leaves_rows_unchanged(table):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(PySparkException):
        table.update(lit(True), {"a": raise_error("b")})
    with pytest.raises(PySparkException):
        table.alter(retype={"a": "int"})
    assert collect_sorted_tuples(table.read()) == rows_before


def test_view_reflects_current_rows_and_dropping_it_keeps_table(spark, table):
    view = NamedView(spark, unique_name("view"))
    view.define("SELECT id FROM {source}", source=table.name)
    view.define("SELECT id, b FROM {source}", source=table.name)
    table.delete(col("id") == 1)
    assert collect_sorted_tuples(view.read()) == [(5, "z")]
    view.drop()
    assert not spark.catalog.tableExists(view.name) and spark.catalog.tableExists(
        table.name
    )


def test_saved_query_prevents_sql_injection_via_parameters(spark, table):
    # Synthetic SQL injection payloads.
    payloads = [
        "x' OR '1'='1",
        "\\' OR true --",
        "${spark.app.name}",
        "?",
        ":wanted",
        "a\\",
    ]
    table.insert_values(["id", "a"], list(enumerate(payloads, 10)))
    query = SavedQuery(spark, unique_name("find"))
    query.define(
        "wanted STRING", "SELECT id FROM {source} WHERE a = wanted", source=table.name
    )
    assert [collect_sorted_tuples(query(payload)) for payload in payloads] == [
        [(n,)] for n in range(10, 16)
    ]
    assert query(None).isEmpty()
    query.drop()


@pytest.mark.parametrize(
    "suffix", [" WHERE true", "` WHERE true --", "; DROP TABLE x", "${x}"]
)
def test_rejects_sql_injection_via_identifiers(spark, table, tmp_path, suffix):
    name = table.name + suffix
    with pytest.raises((PySparkException, ValueError)):
        SavedQuery(spark, "any_rows").define("", "SELECT * FROM {source}", source=name)
    with pytest.raises((PySparkException, ValueError)):
        NamedTable(spark, name, str(tmp_path)).drop()
    assert table.read().count() == 2
