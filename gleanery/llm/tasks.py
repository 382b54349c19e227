"""Helpers for running NumPy code in Spark tasks on bounded-size batches of a partition."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit

from gleanery.session import temporary_settings, get_unset_settings
from gleanery.sources.scratch import materialize

# Bytes of text processed at a time. Small enough that intermediate arrays with several machine
# words per input byte still fit in the CPU caches.
SLICE_BYTES = 1 << 20

_TARGET_PARTITION_BYTES = 128 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at a few MB, unless already configured.

    The default is up to 64 MB, and the JVM and each Python worker hold several copies of a batch.
    """
    return temporary_settings(spark, get_unset_settings(spark, _SMALL_BATCH_CONF))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(concat(text).cast("string"), lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as binary."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("text")
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table and clean up the resulting shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def coalesce_small_partitions(rows: DataFrame, table_bytes: int) -> DataFrame:
    """Coalesce small partitions, for operations that are cheaper when each task sees more data.

    Partitions of Spark's default size are unchanged, and the partition count is never reduced
    below the number of cores.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        min(max(table_bytes // _TARGET_PARTITION_BYTES, num_cores), 2**31 - 1)
    )


def slice_by_bytes(*texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``size`` bytes across the given columns. Rows are never split."""
    row_bytes = sum(
        pc.binary_length(text).fill_null(0).to_numpy().astype(int) for text in texts
    )
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(row_bytes)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_bytes(batch["text"], size=size)
        )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about ``size`` bytes of binary input."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        binary_columns = [
            column
            for column in columns
            if column.type in (pa.binary(), pa.large_binary())
        ]
        slices = slice_by_bytes(*binary_columns, size=size)
        return pa.concat_arrays(
            [func(*(column[s] for column in columns)) for s in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    Every batch but the last has at least ``rows`` rows. The caller must bound the group sizes.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        has_boundary = last_group_start or (
            buffered and buffered[-1][key][-1].as_py() != keys[0]
        )
        if has_boundary and sum(map(len, buffered)) + last_group_start >= rows:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], payload: Any
) -> Callable[[], Any]:
    """Broadcast ``payload`` and return a getter caching ``factory(payload)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"seed": payload})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["seed"])
        return cache["built"]

    return get_or_create
