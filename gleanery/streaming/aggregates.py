"""Streaming aggregations that keep report tables up to date.

No watermark is set, so late data always updates its day or window, however late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gleanery.jobs.forum.opinion import (
    WINDOW_SUMS_SCHEMA,
    to_dashboard_series,
    compute_record_metrics,
    aggregate_by_window,
)
from gleanery.jobs.forum.threads import THREAD_SCHEMA
from gleanery.jobs.taxi import TRIP_SCHEMA, compute_daily_metrics
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import SnapshotTable
from gleanery.streaming.dedup import start_deduplication
from gleanery.streaming.files import Landing, start_stateful_foreach_batch

_DAILY_SCHEMA = (
    "trip_date date, trip_count bigint, total_revenue double, total_distance double"
)


def start_daily_taxi_totals(
    spark: SparkSession, source: Landing, path: str
) -> StreamingQuery:
    """Aggregate each incoming trip file exactly once into daily trip, revenue and distance totals.

    Running totals are kept in Spark's state store. Each micro-batch upserts the changed totals,
    which is idempotent on replay.
    """
    table = _get_daily_table(spark, path)

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table.upsert(updates_df, ["trip_date"])

    daily_df = compute_daily_metrics(source.read(spark, TRIP_SCHEMA))
    return start_stateful_foreach_batch(
        daily_df, upsert_batch, source, f"{path}/checkpoint"
    )


def read_daily_taxi_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily totals that ``start_daily_taxi_totals`` maintains under ``path``."""
    return _get_daily_table(spark, path).read()


def start_dashboard(spark: SparkSession, source: Landing, path: str) -> StreamingQuery:
    """Deduplicate incoming thread records and aggregate them into the dashboard time series.

    Each window stores the ID of the last batch that updated it, so replays are not double-counted.
    """
    table = _series(spark, path)

    def merge_batch(new_records_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read()
        if stored_df.filter(col("batch") == batch_id).isEmpty():
            batch_sums_df = materialize(aggregate_by_window(new_records_df))
            prev_sums_df = stored_df.drop("batch").join(
                batch_sums_df, "window_utc", "left_semi"
            )
            merged_df = aggregate_by_window(prev_sums_df.unionByName(batch_sums_df))
            table.upsert(merged_df.withColumn("batch", lit(batch_id)), ["window_utc"])

    metrics_df = compute_record_metrics(source.read(spark, THREAD_SCHEMA))
    return start_deduplication(
        metrics_df, "record_id", merge_batch, source, f"{path}/checkpoint"
    )


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the five-minute time series that ``start_dashboard`` maintains under ``path``."""
    return to_dashboard_series(_series(spark, path).read().drop("batch"))


def _get_daily_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{path}/days", _DAILY_SCHEMA)


def _series(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{path}/series", f"{WINDOW_SUMS_SCHEMA}, batch bigint")
