"""Data profiling for any DataFrame: column statistics, distributions and correlations.

The numeric operators treat null, NaN and infinite values as missing. They unpivot the columns to
long format, so the cost of a plan does not depend on the number of columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from gleanery.functions.numbers import finite_or_null, nan_to_null
from gleanery.functions.text import empty_to_null
from gleanery.operators.ordered import SUM, exact_quantiles, with_running_aggregate
from gleanery.operators.ranking import top_n
from gleanery.sources.scratch import materialize

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and count of values that are not null, NaN or empty."""

    def profile_field(position: int, field: StructField) -> Column:
        value = _quoted_col(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            value = nan_to_null(value)
        elif isinstance(field.dataType, StringType):
            value = empty_to_null(value)
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("pos"),
            lit(field.dataType.simpleString()).alias("type_name"),
            count("*").alias("row_count"),
            count(value).alias("filled_count"),
        )

    field_profiles = array(
        *(profile_field(position, field) for position, field in enumerate(df.schema, 1))
    )
    profile = df.agg(field_profiles.alias("entries")).select(inline("entries"))
    return profile.withColumn("missing_count", col("row_count") - col("filled_count"))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    values = _unpivot_values(df, columns)
    # Merging partial aggregates can give a constant column a nonzero stddev due to rounding error.
    is_constant = (F.min("value") == F.max("value")) & (count("*") > 1)
    moments = values.groupBy("column").agg(
        count("*").alias("value_count"),
        avg("value").alias("mean_value"),
        when(is_constant, 0.0).otherwise(stddev_samp("value")).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stats = moments.join(
        exact_quantiles(values, "column", "value", _QUARTILES), "column"
    )
    return _attach_column_names(stats, columns).select(
        "column_name",
        zeroifnull("value_count").alias("value_count"),
        "mean_value",
        "std_value",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles with a single-pass sketch.

    The rank error of each estimate is at most ``relative_error`` times the number of values.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        _unpivot_values(df, columns)
        .groupBy("column")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, int(1 / relative_error)).alias(
                "estimates"
            ),
        )
    )
    return (
        _attach_column_names(estimates, columns)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percent"))
        .select(
            "column_name",
            "percent",
            zeroifnull("value_count").alias("value_count"),
            get("estimates", "place").alias("estimate"),
        )
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram from each column's min to its max, inclusive.

    The range of a constant column is widened by 0.5 on each side. Empty bins have a count of 0,
    and a column with no values has no bins.
    """
    values = _unpivot_values(df, columns)
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("column").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low, high = col("low"), col("high")
    edges = [low + i * ((high - low) / num_bins) for i in range(num_bins)] + [high]
    # Compare with the edges instead of dividing by the bin width, so that a value exactly on an
    # edge falls in the bin that starts there.
    counts_at_or_above = [
        count("*"),
        *(count_if(col("value") >= e) for e in edges[1:-1]),
        lit(0),
    ]
    bin_structs = [
        struct(
            lit(i).alias("bin"),
            edges[i].alias("bin_low"),
            edges[i + 1].alias("bin_high"),
            (counts_at_or_above[i] - counts_at_or_above[i + 1]).alias("row_count"),
        )
        for i in range(num_bins)
    ]
    return (
        # Safe to broadcast: one row per column, regardless of input size.
        values.join(broadcast(ranges), "column")
        .groupBy("column", "low", "high")
        .agg(array(*bin_structs).alias("bins"))
        .select(get(lit(list(columns)), "column").alias("column_name"), inline("bins"))
    )


def scatter_grid(
    df: DataFrame, x: str, y: str, x_step: float, y_step: float
) -> DataFrame:
    """Count rows per non-empty cell of a 2D grid, for data too large to plot point by point."""
    lower_edges = (
        (floor(finite_or_null(_quoted_col(name)) / step) * float(step)).alias(
            f"{name}_from"
        )
        for name, step in ((x, x_step), (y, y_step))
    )
    binned = df.select(*lower_edges)
    return crosstab(binned, binned.columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, cast to strings, and rank them by frequency."""
    strings_df = df.select(*(_quoted_col(name).cast("string") for name in columns))
    values = strings_df.unpivot([], None, "column_name", "value").dropna()
    counts = values.groupBy("column_name", "value").agg(count("*").alias("row_count"))
    ranked = with_running_aggregate(
        materialize(counts),
        "pos",
        SUM,
        lit(1),
        keys=["column_name"],
        order=["row_count", "value"],
        descending=["row_count"],
    )
    return ranked.withColumn("pos", col("pos").cast("int"))


def crosstab(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each observed combination of values, excluding rows with a null in ``columns``."""
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )


def pivot_counts(
    df: DataFrame, index_col: str, pivot_col: str, aliases: Mapping[Any, str]
) -> DataFrame:
    """Count rows by ``index_col``, with one output column per ``pivot_col`` value in ``aliases``.

    Combinations that never occur are null. Listing the pivot values up front saves a scan and
    limits the number of output columns.
    """
    filtered = df.filter(col(index_col).isNotNull() & col(pivot_col).isin(*aliases))
    return filtered.groupBy(index_col).agg(
        *(
            F.sum(when(col(pivot_col) == value, 1)).alias(name)
            for value, name in aliases.items()
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for every ordered pair of columns.

    Only the upper triangle is computed; the rest is mirrored from it.
    """
    upper_triangle = _correlations(df, combinations_with_replacement(columns, 2))
    a, b = col("column_a"), col("column_b")
    mirrored = array(struct(a, b), struct(b.alias("column_a"), a.alias("column_b")))
    return upper_triangle.select(
        inline(array_distinct(mirrored)), "pair_count", "correlation"
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank the other columns by their absolute correlation with ``target``."""
    pairs = [(name, target) for name in columns if name != target]
    correlations = _correlations(df, pairs).drop("column_b")
    renamed = correlations.withColumnRenamed("column_a", "column_name")
    return top_n(renamed, len(pairs), [F.abs("correlation").desc(), "column_name"])


def _correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute each pair's correlation over rows with both values; null if either is constant."""
    left_cols, right_cols = map(list, zip(*pairs))
    names = list(dict.fromkeys(left_cols + right_cols))
    indexes = (
        lit([names.index(name) for name in side]) for side in (left_cols, right_cols)
    )
    x, y = (col("values")[side[col("column")]] for side in indexes)
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson_r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    stats = (
        df.select(
            array(*(finite_or_null(_quoted_col(name)) for name in names)).alias(
                "values"
            )
        )
        .withColumn("column", explode(sequence(lit(0), lit(len(left_cols) - 1))))
        .select("column", x.alias("x"), y.alias("y"))
        .filter(col("x").isNotNull() & col("y").isNotNull())
        .groupBy("column")
        .agg(count("*").alias("pair_count"), when(has_variance, pearson_r).alias("r"))
    )
    right_name = get(lit(right_cols), "column")
    is_perfect_correlation = (col("column_name") == right_name) | (F.abs("r") > 1)
    return _attach_column_names(stats, left_cols).select(
        col("column_name").alias("column_a"),
        right_name.alias("column_b"),
        zeroifnull("pair_count").alias("pair_count"),
        when(is_perfect_correlation, signum("r"))
        .otherwise(col("r"))
        .alias("correlation"),
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-missing ``value``, with ``column`` as its index in ``columns``."""
    stack_args = [
        arg
        for index, name in enumerate(columns)
        for arg in (lit(index), finite_or_null(_quoted_col(name)))
    ]
    values = df.select(stack(lit(len(columns)), *stack_args).alias("column", "value"))
    return values.filter(col("value").isNotNull())


def _attach_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each ``column`` index to its ``column_name``, adding rows for columns with no stats."""
    indexed_names = posexplode(lit(list(columns))).alias("column", "column_name")
    names_df = stats.sparkSession.range(1, numPartitions=1).select(indexed_names)
    return names_df.join(stats, "column", "left")


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, since source file headers often contain dots."""
    return col("`" + name.replace("`", "``") + "`")
