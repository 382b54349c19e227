"""Test each registered query against its reference SQL, brute-force version or invariants."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.operators.ordered import MIN_SLICE_ROWS_KEY
from gleanery.plans.registry import all_queries
from gleanery.session import temporary_settings
from tests import brute_force, guarantees
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SCHEMA_LINES = Path(__file__).with_name("result_schemas.txt").read_text().splitlines()


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, scope="module")


@pytest.fixture(scope="module")
def data_dir(request, spark, tables, tmp_path_factory):
    if tables in ("awkward", "empty"):
        return write_tables(tmp_path_factory.mktemp(tables), empty=tables == "empty")
    return str(request.getfixturevalue("data_root") / tables)


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Run the selected queries concurrently, since Spark overhead dominates on small tables."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_queries = {
        params["query"] for params in test_params if params.get("tables") == tables
    }

    def run_query(name):
        return QUERIES[name].run(spark, data_dir).toArrow()

    settings = {MIN_SLICE_ROWS_KEY: "5"} if tables == "awkward" else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_queries
        }


@pytest.mark.parametrize("query", QUERIES)
def test_result(query, results, data_dir):
    result = results[query].result()
    if sql := QUERIES[query].sql:
        expected = run_sql(data_dir, sql)
        assert result.column_names == expected.column_names
        assert_same_rows(result.to_pylist(), expected.to_pylist())
    elif hasattr(brute_force, query):
        assert_same_rows(result.to_pylist(), getattr(brute_force, query)(data_dir))
    else:
        getattr(guarantees, query)(result.to_pylist(), data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_column_names_and_types(query, results):
    schema = from_arrow_schema(
        results[query].result().schema, prefer_timestamp_ntz=True
    )
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert f"{query}: {columns}" in SCHEMA_LINES
