"""Streaming Parquet file sources and ``foreachBatch`` helpers for processing micro-batches."""

import threading
import time
from collections.abc import Callable
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from gleanery.session import temporary_settings, get_unset_settings
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

_ROWS_PER_FILE = 5_000_000

# State never expires, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class Landing(NamedTuple):
    """A directory of incoming Parquet files, which are read oldest first.

    With a trigger ``interval`` such as ``"5 minutes"``, the query polls until it is stopped.
    Without one, it processes the available files and exits; the next run resumes from there.
    Stateful queries use ``state_partitions`` state stores, or one per shuffle partition by default.
    """

    path: str
    files_per_batch: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path)


def replay_table(
    df: DataFrame, path: str, order_col: str | None = None, batches: int = 2
) -> Landing:
    """Write ``df`` to a landing zone to be streamed in ``batches`` micro-batches, e.g. to backfill.

    With ``order_col``, files are range-partitioned by that column and their modification times are
    set so that they are read in ascending order.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if order_col:
        # Add a unique tiebreaker so that duplicate values do not skew the range partitions.
        indexed_df = df.withColumn("_place", monotonically_increasing_id())
        df = indexed_df.repartitionByRange(
            batches * num_cores, order_col, "_place"
        ).drop("_place")
        df = df.sortWithinPartitions(order_col)
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(path)
    folder = Folder(spark, path)
    file_names = folder.names()
    start_millis = time.time_ns() // 1_000_000 - len(file_names)
    for index, file_name in enumerate(file_names if order_col else ()):
        folder.set_modified(file_name, start_millis + index)
    return Landing(path, ceil(len(file_names) / batches))


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, source: Landing, checkpoint_dir: str
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last batch may replay on restart.

    Scratch directories created during a batch are deleted when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def start_stateful_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, source: Landing, checkpoint_dir: str
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but for the rows each batch updates in a stateful aggregation.

    The updates are materialized once to a scratch table, so ``handler`` can read them any number of
    times, or not at all, without affecting the state store.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, reader=spark), batch_id)

    settings = get_unset_settings(spark, _STATE_SETTINGS)
    if source.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(source.state_partitions)
    # A query captures the session config at startup, so the overrides can be reverted afterwards.
    with _QUERY_START_LOCK, temporary_settings(spark, settings):
        return start_foreach_batch(stream_df, process_batch, source, checkpoint_dir)
