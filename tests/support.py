"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples in schema order or dicts (missing fields become null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def records(rows):
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def with_read_counter(rows, accumulator):
    """Wrap a DataFrame so that each evaluation adds the number of rows read to the accumulator."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema)


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_output_lines(output_dir, encoding="utf-8"):
    """Read the lines of all Spark part files under a directory, in path order."""
    paths = sorted(Path(output_dir).rglob("part-*"))
    return [line for path in paths for line in path.read_text(encoding).splitlines()]


@contextmanager
def fail_once(monkeypatch, owner, name, *, call=1, afterwards=False):
    """Inject a failure before or after the given call to ``owner.name`` and expect it to be raised."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def final_plan(rows):
    """Execute the query and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, allowing for floating-point error."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])
    # Put double columns last in the sort key so that rounding errors cannot change the row order.
    columns.sort(key=lambda name: any(isinstance(row[name], float) for row in actual))
    sorted_actual, sorted_expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return [value_key(value) for value in row]
