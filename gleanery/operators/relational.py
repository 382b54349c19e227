"""Helpers for tagging, flattening and updating rows that take more than one DataFrame call."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    when,
)

from gleanery.operators.ordered import with_global_row_number


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Unless a column comes from a generator, Catalyst inlines its expression into downstream
    filters, and even into lambdas that run for every array element.
    """
    return df.withColumn(name, explode(array(value)))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions a row satisfies. Null counts as false."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def tag_rows(df: DataFrame, name: str, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in column ``name``.

    This is equivalent to a union of filters, but scans the input only once.
    """
    tags = array(*(when(condition, lit(tag)) for tag, condition in conditions.items()))
    return df.select(explode(tags).alias(name), "*").filter(col(name).isNotNull())


def posexplode_structs(
    df: DataFrame,
    array_col: Column,
    keep_cols: Sequence[str],
    *,
    name: str = "pos",
    start: int = 1
) -> DataFrame:
    """Explode an array of structs into rows of ``keep_cols``, position and struct fields."""
    exploded = df.select(*keep_cols, posexplode(array_col).alias("_index", "_item"))
    return exploded.select(*keep_cols, (col("_index") + start).alias(name), "_item.*")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All assignments read the pre-update values."""
    fields = [df.schema[name] for name in assignments]
    return df.withColumns(
        {
            field.name: when(
                condition, assignments[field.name].cast(field.dataType)
            ).otherwise(col(field.name))
            for field in fields
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def assign_ids(
    df: DataFrame, name: str, order: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Assign consecutive IDs in column ``name``, starting after the max ID in ``existing_df``."""
    max_id = existing_df.agg(coalesce(F.max(name), lit(0))).scalar()
    return with_global_row_number(df, name, order).withColumn(name, col(name) + max_id)
