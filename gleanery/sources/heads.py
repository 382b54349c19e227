"""Incrementally maintained top-k view of a keyed table that avoids repeated full scans.

This is a materialized top-k view with a buffer of extra rows (Yi et al., 2003). A full scan stores
more rows than requested. Each refresh then applies the table's upserts and drops rows that sort
after the last stored row, so the view holds exactly the matching rows up to that boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from gleanery.sources.files import write_dataset
from gleanery.sources.folders import Folder
from gleanery.sources.keyed import KeyedTable

_BATCHES_PER_SCAN = 32
_MAX_SPARE_ROWS = 100_000


class _ViewSnapshot(NamedTuple):
    """The view's rows. ``is_whole`` is true if they include every matching row in the table."""

    rows: DataFrame
    is_whole: bool


class TopRowsView:
    """Top-k view of the rows in ``table`` that match ``is_wanted``, sorted by ``order``.

    ``order`` must have no ties; nulls sort first. The view is stored in ``<path>/version=n`` and is
    only a cache: a full scan rebuilds it if it is missing, incomplete, has too few rows or predates
    the table's latest full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: KeyedTable,
        is_wanted: Column,
        order: Sequence[str],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._table = table
        self._is_wanted = is_wanted
        self._order = list(order)

    def first(self, size: int) -> DataFrame:
        """Return a snapshot of the top ``size`` rows, unaffected by later changes to the table."""
        depth = min(size * _BATCHES_PER_SCAN, size + _MAX_SPARE_ROWS)
        snapshot = self._caught_up()
        if snapshot is None or not (snapshot.is_whole or snapshot.rows.count() >= size):
            snapshot = _ViewSnapshot(
                self._table.read().filter(self._is_wanted), is_whole=True
            )
        return self._store(snapshot, depth).orderBy(*self._order).limit(size)

    def _caught_up(self) -> _ViewSnapshot | None:
        version_dir = self._folder.newest_version()
        markers = version_dir.glob("_as-of-*") if version_dir else []
        if not markers:
            return None
        _, table_version, coverage = markers[0].rsplit("-", 2)
        stored_df = self._spark.read.parquet(version_dir.path)
        current_df = self._table.with_changes_since(stored_df, int(table_version))
        if current_df is None:
            return None
        if coverage != "whole":
            sort_key = struct(*self._order)
            current_df = current_df.filter(
                sort_key <= stored_df.agg(F.max(sort_key)).scalar()
            )
        return _ViewSnapshot(current_df.filter(self._is_wanted), coverage == "whole")

    def _store(self, snapshot: _ViewSnapshot, depth: int) -> DataFrame:
        version_dir = self._folder.next_version()
        top_df = write_dataset(
            snapshot.rows.orderBy(*self._order).limit(depth), version_dir.path
        )
        coverage = "whole" if snapshot.is_whole and top_df.count() < depth else "part"
        version_dir.create_file(f"_as-of-{self._table.version()}-{coverage}", "")
        return top_df
