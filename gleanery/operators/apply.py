"""Apply Python functions to DataFrames, for logic that Spark expressions cannot handle.

Rows are transferred in Arrow batches, and only the columns that a function needs are converted to
Python objects.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby, pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from gleanery.session import get_shuffle_partitions

_OUTPUT_BATCH_ROWS = 1_000
_CONVERSION_ERRORS = (pa.ArrowException, TypeError, ValueError, OverflowError)
_ERROR_FIELD = StructField("error", StringType())
# Types for which Arrow matches Spark's equality semantics (keys) and pandas conversion (values).
_PRIMITIVE_KEY_TYPES = {"string", "boolean", "tinyint", "smallint", "int", "bigint"}
_PRIMITIVE_VALUE_TYPES = {*_PRIMITIVE_KEY_TYPES, "float", "double"}

# (result, None) on success, or (None, error message) on failure.
_Outcome = tuple[Any, str | None]


def apply_to_column(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    result_type: str,
    *,
    name: str = "result",
    threads: int = 1,
) -> DataFrame:
    """Apply ``func`` to each value of ``column``, replacing it with ``name`` and ``error`` columns.

    If the function raises or returns a value incompatible with ``result_type``, the result is null
    and ``error`` holds the message; other rows are unaffected. Each task runs up to ``threads``
    calls concurrently, which speeds up network-bound functions.
    """

    def try_apply(value: Any) -> _Outcome:
        try:
            return func(value), None
        except Exception as error:
            return None, _format_error(error)

    def compute_outcomes(values: list) -> list[_Outcome]:
        with ThreadPoolExecutor(threads) as pool:
            return list((pool.map if threads > 1 else map)(try_apply, values))

    return _map_with_error_column(df, column, compute_outcomes, result_type, name)


def apply_to_batches(
    df: DataFrame,
    column: str,
    func: Callable[[list], Iterable],
    result_type: str,
    *,
    name: str = "result",
    batch_size: int = 256,
) -> DataFrame:
    """Like ``apply_to_column``, but ``func`` takes a list and returns one result per value.

    The function is called once per batch of up to ``batch_size`` values. A failed batch is bisected
    and retried until the failing rows are isolated, so each one costs about
    ``2 * log2(batch_size)`` extra calls.
    """

    def try_apply(values: Sequence) -> list[_Outcome]:
        try:
            results = list(func(list(values)))
            if len(results) != len(values):
                raise ValueError(f"{len(results)} results for {len(values)} values")
            return [(result, None) for result in results]
        except Exception as error:
            if len(values) == 1:
                return [(None, _format_error(error))]
        return try_apply(values[: len(values) // 2]) + try_apply(
            values[len(values) // 2 :]
        )

    def compute_outcomes(values: list) -> list[_Outcome]:
        return [
            outcome
            for batch in batched(values, batch_size)
            for outcome in try_apply(batch)
        ]

    return _map_with_error_column(df, column, compute_outcomes, result_type, name)


def apply_to_chunks(
    df: DataFrame,
    key: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    result_ddl: str,
    max_rows: int,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, returning ``key`` plus the ``result_ddl`` columns.

    Every row belongs to exactly one chunk, and a chunk has 1 to ``max_rows`` rows with the same key.
    Chunks are formed within each partition, so there is no shuffle and hot keys cause no skew.
    """
    if max_rows < 1:
        raise ValueError("a chunk needs room for a row")
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, key, max_rows):
            result_pdf = func(chunk.to_pandas(integer_object_nulls=True))
            if len(result_pdf):
                table = pa.Table.from_pandas(
                    result_pdf, arrow_schema, preserve_index=False
                )
                yield from table.add_column(
                    0, key, pa.repeat(chunk[key][0], len(result_pdf))
                ).to_batches()

    return df.sortWithinPartitions(key).mapInArrow(
        process_partition, StructType([df.schema[key], *result_schema])
    )


def expand_column(
    df: DataFrame, column: str, func: Callable[[Any], Iterable[tuple]], result_ddl: str
) -> DataFrame:
    """Flat-map ``column`` through ``func``, replacing it with the ``result_ddl`` columns.

    Output is streamed, so a value may yield any number of tuples. If the generator raises, one
    extra row is emitted with null result columns and the message in ``error``.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    result_schema = StructType([*StructType.fromDDL(result_ddl), _ERROR_FIELD])
    arrow_types = to_arrow_schema(result_schema).types
    null_values = [None] * (len(result_schema) - 1)

    def generate_rows(values: list) -> Iterator[tuple]:
        for index, value in enumerate(values):
            try:
                yield from ((index, *item, None) for item in func(value))
            except Exception as error:
                yield index, *null_values, _format_error(error)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(column)
            for output_rows in batched(
                generate_rows(batch[column].to_pylist()), _OUTPUT_BATCH_ROWS
            ):
                indices, *result_columns = zip(*output_rows)
                arrays = [
                    *passthrough.take(list(indices)).columns,
                    *map(pa.array, result_columns, arrow_types),
                ]
                yield pa.record_batch(
                    arrays, [*passthrough.schema.names, *result_schema.names]
                )

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *result_schema])
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group, returning ``keys`` plus the ``result_ddl`` columns.

    The function receives a whole group at once, so each group must fit in a task's memory. With
    string, numeric and boolean columns, many groups are sent to Python per batch, because transfer
    overhead dominates for small groups. Other types need Spark's own grouping and conversion, and
    fall back to ``applyInPandas`` one group at a time.
    """
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*(df.schema[key] for key in keys), *result_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def process_group(key, group):
        return (
            func(group)
            .reindex(columns=result_schema.names)
            .assign(**dict(zip(keys, key)))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = _iter_groups(batches, keys)
        results = (
            (key, func(group.to_pandas(use_threads=False))) for key, group in groups
        )
        return _coalesce_batches(
            _build_keyed_table(key, pdf, arrow_schema)
            for key, pdf in results
            if len(pdf)
        )

    key_types = {df.schema[key].dataType.simpleString() for key in keys}
    column_types = {
        field.dataType.simpleString() for field in (*df.schema, *result_schema)
    }
    if (
        keys
        and key_types <= _PRIMITIVE_KEY_TYPES
        and column_types <= _PRIMITIVE_VALUE_TYPES
    ):
        # Fix the partition count: AQE coalesces by data size, which understates the function's cost.
        repartitioned_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        )
        return repartitioned_df.sortWithinPartitions(*keys).mapInArrow(
            process_partition, output_schema
        )
    return df.groupBy(*keys).applyInPandas(process_group, output_schema)


def _map_with_error_column(
    df: DataFrame,
    column: str,
    compute_outcomes: Callable[[list], list[_Outcome]],
    result_type: str,
    name: str,
) -> DataFrame:
    passthrough_fields = [field for field in df.schema if field.name != column]
    result_field = StructField(name, DataType.fromDDL(result_type))
    arrow_type = to_arrow_type(result_field.dataType)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, errors = _outcomes_to_arrays(
                compute_outcomes(batch[column].to_pylist()), arrow_type
            )
            output_batch = batch.append_column(name, results).append_column(
                "error", errors
            )
            yield output_batch.remove_column(batch.schema.get_field_index(column))

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, result_field, _ERROR_FIELD])
    )


def _chunks(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.Table]:
    """Split batches sorted by ``key`` into single-key tables of at most ``max_rows`` rows."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        _, starts, lengths = np.unique(codes, return_index=True, return_counts=True)
        return map(batch.slice, starts, lengths)

    runs = (run for batch in batches for run in split_by_key(batch))
    for _, group_runs in groupby(runs, lambda run: run[key][0].as_py()):
        buffer: list[pa.RecordBatch] = []
        for run in group_runs:
            while len(run) > (capacity := max_rows - sum(map(len, buffer))):
                yield pa.Table.from_batches([*buffer, run[:capacity]])
                buffer, run = [], run[capacity:]
            buffer.append(run)
        yield pa.Table.from_batches(buffer)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield each group's key values and rows from batches sorted by ``keys``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.RecordBatch]]:
        codes = [
            batch[key].dictionary_encode("encode").indices.to_numpy() for key in keys
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        slices = (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
        return zip(batch.select(keys).take(starts).to_pylist(), slices)

    keyed_runs = (run for batch in batches for run in split_by_key(batch))
    for key, group_runs in groupby(keyed_runs, lambda run: run[0]):
        yield key, pa.Table.from_batches([batch_slice for _, batch_slice in group_runs])


def _build_keyed_table(
    key: dict, result_pdf: pd.DataFrame, schema: pa.Schema
) -> pa.Table:
    """Combine a group's key with its result rows. Columns missing from the result are null."""

    def build_column(name: str, data_type: pa.DataType) -> pa.Array:
        if name in key or name not in result_pdf:
            return pa.array([key.get(name)] * len(result_pdf), data_type)
        values = result_pdf[name].values
        if isinstance(values, pd.Categorical):
            values = values.astype(values.categories.dtype)
        try:
            return pa.array(values, data_type, from_pandas=True)
        except pa.ArrowInvalid:
            return pa.array(values, from_pandas=True).cast(data_type)

    return pa.table(
        [build_column(field.name, field.type) for field in schema], schema=schema
    )


def _coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Convert tables to record batches, merging small tables into larger batches."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= _OUTPUT_BATCH_ROWS:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, num_rows = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _outcomes_to_arrays(
    outcomes: list[_Outcome], result_type: pa.DataType
) -> tuple[pa.Array, ...]:
    results = [result for result, _ in outcomes]
    errors = [error for _, error in outcomes]
    try:
        result_array = pa.array(results, result_type)
    except _CONVERSION_ERRORS:
        for index, result in enumerate(results):
            try:
                pa.array([result], result_type)
            except _CONVERSION_ERRORS as error:
                results[index], errors[index] = None, _format_error(error)
        result_array = pa.array(results, result_type)
    return result_array, pa.array(errors, pa.string())


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".encode(errors="replace").decode()
