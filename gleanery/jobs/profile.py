"""Exploratory data profiling of a table through a single entry point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import profiling
from gleanery.sources.files import read_csv
from gleanery.sources.scratch import materialize


class TableProfile:
    """Profiling reports for any table, each computed on demand."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.measures = profiling.numeric_columns(rows)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, path: str, names: Sequence[str | None] = (), **options
    ) -> "TableProfile":
        """Profile CSV files with a header, inferring the schema. ``names`` renames by position.

        ``options`` are passed to ``read_csv``; ``line_breaks=False`` gives the cheapest read.
        """
        return cls(read_csv(spark, path, names=names, **options))

    def columns(self) -> DataFrame:
        return profiling.profile_columns(self.rows)

    def statistics(self) -> DataFrame:
        return profiling.describe(self.rows, self.measures)

    def frequencies(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return value counts for the given columns, or for all columns by default."""
        return profiling.value_counts(self.rows, columns or self.rows.columns)

    def histograms(self, bins: int = 10) -> DataFrame:
        return profiling.histograms(self.rows, self.measures, bins)

    def correlations(self) -> DataFrame:
        return profiling.correlation_matrix(self.rows, self.measures)

    def reports(self) -> dict[str, DataFrame]:
        """Return all applicable reports by name. They share one Parquet copy of the input."""
        materialized = TableProfile(materialize(self.rows))
        report_methods = [materialized.columns, materialized.frequencies]
        if self.measures:
            report_methods += [
                materialized.statistics,
                materialized.histograms,
                materialized.correlations,
            ]
        return {method.__name__: method() for method in report_methods}
