"""Joins that stay parallel when the join key is skewed.

Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
skewed partitions on the preserved side. These functions cover the cases where it can do neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when


def join_aggregated(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join key.

    Spark would reuse the aggregation's partitioning, but skew join optimization only applies when
    both sides come directly from a shuffle. Rebalancing the small side adds that shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def skew_safe_full_join(
    parents: DataFrame, parent_key: str, children: DataFrame, foreign_key: str
) -> DataFrame:
    """Full outer join parents to children, tolerating a skewed foreign key.

    Spark supports neither broadcasting nor skew handling for full outer joins. It supports both for
    left joins, so this left joins from the children and then unions in the unmatched parents.
    """
    join_condition = col(parent_key) == col(foreign_key)
    unmatched_parents = parents.join(
        children.select(foreign_key).distinct(), join_condition, "left_anti"
    )
    return children.join(parents, join_condition, "left").unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def compare_with_set(df: DataFrame, key: str, values_df: DataFrame) -> DataFrame:
    """Add ``equals_any`` and ``equals_all``: SQL's three-valued ``= ANY`` and ``= ALL``.

    ``values_df`` must have one column. ``IN`` is ``equals_any`` and ``NOT IN`` is its negation.
    Spark's built-in ``NOT IN`` broadcasts the subquery regardless of size; this needs only a join
    on the distinct values and a single-row summary of them.
    """
    members = values_df.toDF("_member").distinct()
    member_col, key_col = col("_member"), col(key)
    summary = members.agg(
        struct(
            F.min(member_col).alias("low"),
            F.max(member_col).alias("high"),
            (count("*") == 0).alias("is_empty"),
            (count("*") > count(member_col)).alias("has_null"),
        )
    ).scalar()
    is_unknown = ~col("_set.is_empty") & (col("_set.has_null") | key_col.isNull())
    has_mismatch = (key_col != col("_set.low")) | (key_col != col("_set.high"))
    return (
        df.join(members, key_col == member_col, "left")
        .withColumn("_set", summary)
        .withColumn(
            "equals_any", when(member_col.isNotNull(), True).when(~is_unknown, False)
        )
        .withColumn("equals_all", when(has_mismatch, False).when(~is_unknown, True))
        .drop("_member", "_set")
    )
