"""Top-N selection, globally or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, pmod, xxhash64

from gleanery.session import get_shuffle_partitions


def top_n(
    df: DataFrame, n: int, order: Sequence[Column | str], name: str = "pos"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn(name, row_number)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order: Sequence[Column | str],
    *,
    ties: bool = False,
    name: str = "pos",
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank; with ``ties``, all of rank <= ``n``.

    No task receives an entire skewed group. Up to the window group limit threshold, Spark limits
    each group to ``n`` rows per task before the shuffle. For a larger ``n``, groups are salted and
    each salt bucket is limited first.
    """
    rank = F.rank() if ties else F.row_number()

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        ranked = input_df.withColumn(
            name, rank.over(Window.partitionBy(*partition_cols).orderBy(*order))
        )
        return ranked.filter(col(name) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), get_shuffle_partitions(spark))
        )
    return limit_per_group(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Each task shuffles at most one row per key."""
    return top_n_per_group(df, keys, 1, [desc(c) for c in order], name="_place").drop(
        "_place"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order``. Each task shuffles at most one row per key."""
    ascending = [asc_nulls_last(c) for c in order]
    return top_n_per_group(df, keys, 1, ascending, name="_place").drop("_place")
