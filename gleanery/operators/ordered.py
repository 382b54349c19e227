"""Skew-safe running aggregates over ordered groups of any size.

A window function processes each group in a single task. This module range-partitions oversized
groups into slices of consecutive rows. Each slice is its own window partition, and one summary row
per slice supplies the aggregate of the preceding slices. Smaller groups are not split, and if no
group is split, the plan is a plain window.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from gleanery.session import get_shuffle_partitions
from gleanery.sources.scratch import materialize

# Session config key: groups with fewer rows than this are never split.
MIN_SLICE_ROWS_KEY = "spark.gleanery.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 10_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32
_DUPLICATES_PER_BLOCK = 10_000


class Accumulator(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Accumulator(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = Accumulator(F.min, least)
MAX = Accumulator(F.max, greatest)


def get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS)))


class RangeSlices:
    """Range bounds that split large groups into roughly equal slices; falsy if no group is split.

    Null is the smallest value in ``order``. The bounds are computed eagerly and inlined as
    literals, so a row's slice depends only on its values and is stable across task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        descending: Collection[str] = (),
    ):
        self._group = f"xxhash64({', '.join(['0', *(f'`{key}`' for key in keys)])})"
        self._order, self._descending = order, descending
        sort_keys_df = rows.select(expr(self._group).alias("_group"), *order)
        self._cut_type = ArrayType(sort_keys_df.schema)
        self._cuts = _sample_range_bounds(sort_keys_df, _sort_order(order, descending))

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def is_cut(self) -> Column:
        """Return a condition that is true for rows in a split group."""
        # A SQL string needs one JVM call in total, rather than several for each of thousands of
        # literals.
        group_hashes = ", ".join(
            f"{group}L" for group in sorted({bound["_group"] for bound in self._cuts})
        )
        return (
            expr(f"{self._group} IN ({group_hashes})") if group_hashes else lit(False)
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice ID, which is non-decreasing in sort order and null if not split.

        This is a binary search, unrolled into one projection per step so that Spark compiles it.
        """
        bound_col = col("_cut")
        pairs = []
        for column in ("_group", *self._order):
            pair = (bound_col[column], col(column))
            pairs.append(pair[::-1] if column in self._descending else pair)
        left, right = (
            struct(*(field.alias(f"_{i}") for i, field in enumerate(side)))
            for side in zip(*pairs)
        )
        next_index = col(name) * 2 + (bound_col.isNotNull() & (left <= right)).cast(
            "int"
        )
        rows = rows.withColumns(
            {"_group": expr(self._group), name: when(self.is_cut(), 0)}
        )
        for power in reversed(range(len(self._cuts).bit_length())):
            pivots_json = ",".join(
                bound.point for bound in self._cuts[2**power - 1 :: 2 ** (power + 1)]
            )
            pivots = from_json(lit(f"[{pivots_json}]"), self._cut_type)
            pivot = try_element_at(pivots, col(name) + 1)
            rows = rows.withColumn("_cut", pivot).withColumn(name, next_index)
        # Catalyst pushes filters and join keys down through these projections, growing the
        # expression exponentially. The generator acts as an optimization barrier.
        return rows.drop("_cut", "_group").withColumn(name, explode(array(name)))


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    accumulator: Accumulator,
    value: Column,
    *,
    keys: Sequence[str] = (),
    order: Sequence[str],
    descending: Collection[str] = (),
    include_current: bool = True,
    total: str | None = None,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value`` within each group.

    If ``total`` is given, also add a column of that name with the aggregate over the whole group.
    ``rows`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    aggregate = accumulator.aggregate
    frame_start = Window.unboundedPreceding

    def build_window_aggregates(*partition_cols: str) -> dict[str, Column]:
        full_window = Window.partitionBy(*partition_cols)
        running_window = full_window.orderBy(*_sort_order(order, descending))
        running_window = running_window.rowsBetween(
            frame_start, 0 if include_current else -1
        )
        return {
            name: aggregate(value).over(running_window),
            "_total": aggregate(value).over(full_window),
        }

    if slices := RangeSlices(rows, keys, order, descending):
        sliced = slices.numbered(rows, "_slice")
        slice_key = struct(*keys, "_slice")
        group_window = Window.partitionBy(*keys)
        summary_agg = aggregate(col("_summary"))
        slice_summaries = (
            sliced.filter(slices.is_cut())
            .groupBy(*keys, "_slice")
            .agg(aggregate(value).alias("_summary"))
            .select(
                slice_key.alias("_part"),
                summary_agg.over(
                    group_window.orderBy("_slice").rowsBetween(frame_start, -1)
                ).alias("_before"),
                summary_agg.over(group_window).alias("_overall"),
            )
        )
        result = (
            sliced.withColumns(
                {**build_window_aggregates(*keys, "_slice"), "_part": slice_key}
            )
            # Safe to broadcast: at most two rows per range bound, and the bound count is capped.
            .join(broadcast(slice_summaries), "_part", "left")
            .withColumn(name, accumulator.combine(col("_before"), col(name)))
            .withColumn("_total", coalesce("_overall", "_total"))
            .drop("_part", "_slice", "_before", "_overall")
        )
    else:
        result = rows.withColumns(build_window_aggregates(*keys))
    return result.withColumnRenamed("_total", total) if total else result.drop("_total")


def with_global_row_number(
    rows: DataFrame, name: str, order: Sequence[str], descending: Collection[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based global row number without a single-partition sort."""
    return with_running_aggregate(
        rows, name, SUM, lit(1), order=order, descending=descending
    )


def with_group_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group, tolerating any number of duplicate rows.

    Range partitioning cannot split exact duplicates. In large groups, they are therefore counted
    before the shuffle and then exploded again in blocks distributed across all tasks.
    """
    slices = RangeSlices(rows, keys, order)
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    small_groups = rows.filter(~slices.is_cut()).withColumn(name, row_number)
    if not slices:
        return small_groups
    counts = (
        rows.filter(slices.is_cut())
        .groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
    )
    ranges = with_running_aggregate(
        materialize(counts), "_last", SUM, col("_copies"), keys=keys, order=order
    )
    block_starts = sequence(
        col("_last") - col("_copies") + 1, "_last", lit(_DUPLICATES_PER_BLOCK)
    )
    block_row_numbers = sequence(
        "_start", least(col("_start") + (_DUPLICATES_PER_BLOCK - 1), "_last")
    )
    large_groups = (
        ranges.withColumn("_start", explode(block_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession), *keys, "_start")
        .select(*rows.columns, explode(block_row_numbers))
    )
    return small_groups.union(large_groups)


def exact_quantiles(
    rows: DataFrame, key: str, value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named, linearly interpolated quantiles for each key with a non-null value.

    Spark's built-in ``percentile`` collects a group's values in a single task. This counts each
    distinct value instead and looks up the target ranks in the cumulative counts.
    """
    non_null_df = rows.filter(col(value).isNotNull())
    counts = materialize(
        non_null_df.groupBy(key, value).agg(count("*").alias("_copies"))
    )
    frequency = col("_copies")
    ranked = with_running_aggregate(
        counts, "_rank", SUM, frequency, keys=[key], order=[value], total="_size"
    )

    def interpolate_quantile(probability: float) -> Column:
        index = (col("_size") - 1) * probability
        low = F.min(when(col("_rank") > floor(index), col(value)))
        high = F.min(when(col("_rank") > ceil(index), col(value)))
        return low + (high - low) * (index - floor(index))

    quantiles = (
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked.groupBy(key, "_size").agg(*quantiles).drop("_size")


def _sort_order(order: Sequence[str], descending: Collection[str]) -> list[Column]:
    return [desc(column) if column in descending else asc(column) for column in order]


def _sample_range_bounds(sort_keys_df: DataFrame, order: Sequence[Column]) -> list[Row]:
    """Choose range bounds from a random sample, as Spark's range partitioner does.

    The bounds affect only load balancing, never the results.
    """
    spark = sort_keys_df.sparkSession
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
    min_slice_rows = get_min_slice_rows(spark)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    # A single scan samples enough rows for the minimum slice size and also estimates table size.
    sample_df = sort_keys_df.sample(
        samples_per_slice / min_slice_rows, seed=0
    ).persist()
    try:
        sample_count = sample_df.count()
        if sample_count < samples_per_slice:
            return []
        downsampled = sample_df.sample(
            min(samples_per_slice * num_slices / sample_count, 1.0), seed=1
        )
        row_number = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
        bound_json = to_json(
            struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        ranked = downsampled.select(
            "_group", row_number.alias("place"), bound_json.alias("point")
        )
        return sorted(ranked.filter(col("place") % samples_per_slice == 0).collect())
    finally:
        sample_df.unpersist()
