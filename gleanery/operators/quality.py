"""Data quality checks that report constraint violations instead of rejecting the write."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from gleanery.operators.joins import join_aggregated
from gleanery.operators.ordered import with_group_row_number
from gleanery.operators.ranking import earliest_per_key
from gleanery.operators.relational import matching_condition_names
from gleanery.sources.stores import publish_snapshot


class ValidationResult(NamedTuple):
    """Rows that pass every rule, and failing rows with their ``broken_rules``."""

    clean: DataFrame
    failing: DataFrame


def validate(
    df: DataFrame, rules: Mapping[str, Column], output_path: str
) -> ValidationResult:
    """Write distinct rows to ``<output_path>/clean`` or ``<output_path>/failing``; return both.

    Each rule is a condition that rows must satisfy. As in SQL's ``CHECK``, a null result passes.
    """
    failed_rules = matching_condition_names(
        {name: ~rule for name, rule in rules.items()}
    )
    is_invalid = coalesce(
        reduce(or_, (~rule for rule in rules.values()), lit(False)), lit(False)
    )
    valid_df = df.filter(~is_invalid).distinct()
    invalid_df = df.filter(is_invalid).distinct()
    return ValidationResult(
        publish_snapshot(valid_df, f"{output_path}/clean"),
        publish_snapshot(
            invalid_df.withColumn("broken_rules", failed_rules),
            f"{output_path}/failing",
        ),
    )


def find_field_violations(
    df: DataFrame,
    keys: Sequence[str],
    required_cols: Sequence[str],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per key and column with a ``missing`` or ``wrong_type`` violation.

    ``parsers`` maps a column name to a function that parses it and returns null for invalid input.
    """

    def check_field(name: str) -> Column:
        value = col(name)
        violation_type = when(
            value.isNull(), "missing" if name in required_cols else None
        )
        if name in parsers:
            violation_type = violation_type.when(
                parsers[name](value).isNull(), "wrong_type"
            )
        return struct(
            lit(name).alias("column_name"),
            violation_type.alias("problem"),
            value.cast("string").alias("raw_value"),
        )

    checks = array(*map(check_field, dict.fromkeys([*required_cols, *parsers])))
    return (
        df.select(*keys, inline(checks)).filter(col("problem").isNotNull()).distinct()
    )


class PrimaryKey(NamedTuple):
    """A non-null, unique key constraint. The first row per key by ``order`` is the valid one."""

    keys: Sequence[str]
    order: Sequence[str]

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per non-null key. Nulls sort last; ties break deterministically."""
        non_null_df = df.filter(~self._has_null()).withColumn(
            "_tie", xxhash64(*df.columns)
        )
        return earliest_per_key(non_null_df, self.keys, [*self.order, "_tie"]).drop(
            "_tie"
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the key and order columns of each invalid row, along with its ``problem``.

        ``problem`` is ``null_key`` or ``duplicate``. Duplicates also have an ``occurrence``, their
        row number within the key.
        """
        columns = [*self.keys, *self.order]
        null_flags = {f"_lacks_{name}": col(name).isNull() for name in self.order}
        nulls_last_order = [
            name for pair in zip(null_flags, self.order) for name in pair
        ]
        non_null_df = (
            df.filter(~self._has_null()).select(*columns).withColumns(null_flags)
        )
        duplicates = (
            with_group_row_number(
                non_null_df, "occurrence", self.keys, nulls_last_order
            )
            .filter(col("occurrence") > 1)
            .select(*columns, lit("duplicate").alias("problem"), "occurrence")
        )
        null_key_df = df.filter(self._has_null()).select(
            *columns, lit("null_key").alias("problem")
        )
        return duplicates.unionByName(null_key_df, allowMissingColumns=True)

    def _has_null(self) -> Column:
        return reduce(or_, (col(key).isNull() for key in self.keys))


class ForeignKey(NamedTuple):
    """Every non-null ``child_key`` of ``children`` must be a ``parent_key`` of ``parents``."""

    children: DataFrame
    child_key: str
    parents: DataFrame
    parent_key: str

    def missing_keys(self) -> DataFrame:
        """Return each ``missing_key`` with the number of ``child_rows`` that reference it.

        Both sides go through a single aggregation, so each task shuffles a key at most once.
        """

        def select_tagged_keys(
            df: DataFrame, key_name: str, is_child: bool
        ) -> DataFrame:
            key = col(key_name)
            tagged_cols = (key.alias("missing_key"), lit(is_child).alias("is_child"))
            return df.filter(key.isNotNull()).select(*tagged_cols)

        return (
            select_tagged_keys(self.children, self.child_key, True)
            .union(select_tagged_keys(self.parents, self.parent_key, False))
            .groupBy("missing_key")
            .agg(count("*").alias("child_rows"), every("is_child").alias("is_missing"))
            .filter("is_missing")
            .drop("is_missing")
        )

    def orphans(self) -> DataFrame:
        """Return the child rows whose non-null foreign key has no matching parent."""
        missing_keys_df = self.missing_keys().select(
            col("missing_key").alias("_missing")
        )
        join_condition = col(self.child_key) == col("_missing")
        return join_aggregated(
            self.children, missing_keys_df, join_condition, "left_semi"
        )
