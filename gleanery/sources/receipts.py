"""Track the inputs a job has processed as receipts: intervals of consecutive IDs.

A ``feed`` is a source with its own ID sequence. IDs may arrive out of order; a late ID fills its
gap between intervals. No interval crosses a multiple of 2 ** 20, so each such range bucket
(``zone``) forms a separate window partition of bounded size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright

from gleanery.sources.scratch import materialize

RECEIPT_SCHEMA = "feed string, first bigint, last bigint"

# The (min, max) of a set of IDs; both are ``None`` if the set is empty.
Span = tuple[int | None, int | None]

_ZONE_BITS = 20


def build_receipts(feed: str, ids: DataFrame) -> DataFrame:
    """Build receipts from the single-column DataFrame ``ids``, ignoring nulls."""
    return merge(
        _ids_to_intervals(ids).select(lit(feed).alias("feed"), "first", "last")
    )


def merge(receipts_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent intervals within each feed and range bucket."""
    window = _range_bucket_window("feed").orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_count = count_if(col("first") - col("reach") > 1)
    return (
        receipts_df.withColumn("zone", _range_bucket())
        .withColumn("reach", prev_max_end)
        .withColumn(
            "island", gap_count.over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("feed", "zone", "island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("zone", "island")
    )


def filter_unprocessed_rows(
    rows: DataFrame, column: str, receipts_df: DataFrame, id_range: Span | None = None
) -> DataFrame:
    """Return the rows whose ID in ``column`` is not covered by a single feed's ``receipts_df``.

    Only receipts that overlap the input's ID range are read. In-order input overlaps none and is
    returned unchanged. Pass an ``id_range`` containing all IDs to skip the min/max scan.
    """
    min_id, max_id = id_range or rows.agg(F.min(column), F.max(column)).first()
    overlap_df = receipts_df.filter(
        (col("last") >= min_id) & (col("first") <= max_id)
    ).select("first", "last")
    if overlap_df.isEmpty():
        return rows
    # Sort IDs with the intervals: an ID is covered if the running max interval end is >= the ID.
    input_ids_df = _ids_to_intervals(rows.select(column)).withColumn("last", lit(None))
    window = _range_bucket_window().orderBy("first")
    combined_df = overlap_df.union(input_ids_df).withColumn("zone", _range_bucket())
    combined_df = combined_df.withColumn("reach", F.max("last").over(window))
    covered_df = combined_df.filter(
        col("last").isNull() & (col("reach") >= col("first"))
    )
    processed_ids_df = materialize(covered_df.select(col("first").alias("_seen")))
    return rows.join(processed_ids_df, col(column) == col("_seen"), "left_anti")


def _ids_to_intervals(ids: DataFrame) -> DataFrame:
    distinct_ids_df = (
        ids.select(ids[0].cast("bigint").alias("first")).dropna().distinct()
    )
    return distinct_ids_df.withColumn("last", col("first"))


def _range_bucket() -> Column:
    return shiftright("first", _ZONE_BITS)


def _range_bucket_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys, "zone")
