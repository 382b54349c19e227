"""Parquet datasets partitioned by day, with appends, compaction and incremental reads."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)

from gleanery.session import temporary_settings, get_unset_settings
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize
from gleanery.sources.stores import AppendOnlyTable
from gleanery.sources.tables import conform_to_schema, create_empty_df

_FILE_SCHEMA = "day string, folder string, file string, path string, bytes bigint"
# The input and output files of each compaction.
_LINEAGE_SCHEMA = "day string, version int, file string, is_source boolean"

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
# Listing this many days or fewer is not worth a separate Spark job.
_SERIAL_LISTING_MAX_DAYS = 3
# Partition discovery settings are session-wide, so listings are serialized across threads.
_LISTING_LOCK = Lock()


class DailyDataset:
    """A dataset partitioned as ``<day>=2025-03-09/version=0/<other>=x`` and sorted by ``order``.

    ``folders`` maps partition column names to expressions, starting with the day. Compaction
    rewrites a day as its next version and marks that version current once the write completes.
    Readers and writers use only the current version. Older versions are never deleted here;
    ``superseded`` lists them for the storage layer's retention policy.

    ``days`` arguments use the ``yyyy-MM-dd`` format, and ``None`` selects all days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folders: Mapping[str, Column],
        order: Sequence[str],
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = schema
        self._folders = dict(folders)
        self._order = list(order)
        self._day, *subpartition_columns = folders
        self._levels = [self._day, "version", *subpartition_columns]
        self._lineage = AppendOnlyTable(
            spark, f"{path}/_upkeep/lineage", _LINEAGE_SCHEMA
        )

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days without listing the files of other partitions."""
        return self._rows_in(self._homes(days)).drop("file")

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories, adding each row's source path as ``file``."""
        if not paths:
            return create_empty_df(self._spark, f"{self._schema}, file string")
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn("file", col("_metadata.file_path"))

    def files(self, days: Sequence[str] | None = None) -> DataFrame:
        """List each current data ``file`` with its ``day``, ``folder``, ``path`` and ``bytes``."""
        return self._files_in(self._homes(days))

    def copies_of(self, files_df: DataFrame) -> DataFrame:
        """Return each ``file`` derived solely from ``files_df`` by one or more compactions."""
        lineage_df = self._lineage.read()
        is_source = col("is_source")
        outputs_df = lineage_df.filter(~is_source)
        origins_df = outputs_df.select("file", col("version").alias("origin"))
        other_inputs_df = lineage_df.filter(is_source).join(
            files_df, "file", "left_anti"
        )

        # A version is mixed (has rows from outside ``files_df``) if one of its other inputs is an
        # appended file or the output of a mixed version.
        def append_if_mixed(acc: Column, edge: Column) -> Column:
            is_mixed = edge.origin.isNull() | array_contains(acc, edge.origin)
            return when(is_mixed, array_append(acc, edge.version)).otherwise(acc)

        lineage_edges = sort_array(collect_set(struct("version", "origin"))).alias(
            "steps"
        )
        daily_edges_df = (
            other_inputs_df.join(origins_df, "file", "left")
            .groupBy("day")
            .agg(lineage_edges)
        )
        mixed_versions = aggregate("steps", array().cast("array<int>"), append_if_mixed)
        mixed_df = daily_edges_df.select(
            "day", explode(mixed_versions).alias("version")
        )
        return outputs_df.join(mixed_df, mixed_df.columns, "left_anti").select("file")

    def location(self) -> Column:
        """Return an expression for a row's current partition directory."""
        partition_values = self._folders | {
            "version": _lookup_version(self._folders[self._day], self._versions())
        }
        segments = (
            concat(lit(f"{name}="), partition_values[name].cast("string"))
            for name in self._levels
        )
        return concat_ws("/", lit(self._root.path), *segments)

    def write(self, df: DataFrame, tasks: int, mode: str = "append") -> None:
        """Append rows to their partitions, or replace those partitions in ``overwrite`` mode.

        Partition columns already present in ``df`` are used as is.
        """
        output_df = self._placed(df, self._versions())
        # Range partitioning gives a small partition one file and splits a large one across tasks.
        self._write(
            output_df.repartitionByRange(tasks, *self._levels, *self._order), mode
        )

    def compact(self, days: Sequence[str] | None, target_bytes: int) -> list[str]:
        """Compact the days that have a partition with too many small files, and return those days.

        Each partition ends up with at most ``ceil(bytes / target_bytes)`` files, and never more
        than before. A failure leaves each day at either its old or its new version.
        """
        if target_bytes < 1:
            raise ValueError("the target size must be positive")
        target_file_count = least(count("*"), ceil(F.sum("bytes") / target_bytes))
        files_by_partition = self.files(days).groupBy("day", "folder")
        plan_df = materialize(
            files_by_partition.agg(
                count("*").alias("files"), target_file_count.alias("needed")
            )
        )
        daily_counts_df = plan_df.groupBy("day").agg(
            *(F.sum(name) for name in ("files", "needed"))
        )
        targets_by_day = {
            day: target
            for day, actual, target in daily_counts_df.collect()
            if actual > target
        }
        if not targets_by_day:
            return []
        new_versions = {
            day: max(self._day_folder(day).numbers("version")) + 1
            for day in targets_by_day
        }
        source_dirs = self._homes(list(targets_by_day))
        df = self._rows_in(source_dirs)
        df = df.withColumn("folder", _parent_dir(col("file"))).join(
            plan_df.drop("day"), "folder"
        )
        # Hash each directory's rows across consecutive tasks, each of which writes one file.
        num_tasks = sum(targets_by_day.values())
        task_id = pmod(F.hash("folder"), lit(num_tasks)) + pmod(
            F.hash(*self._order), "needed"
        )
        self._write(
            self._placed(
                df.repartitionById(num_tasks, task_id.cast("int")), new_versions
            ),
            "append",
        )
        self._record_lineage(source_dirs, new_versions)
        for day, version in new_versions.items():
            self._day_folder(day).create_file(f"_current-{version}", "")
        return sorted(new_versions)

    def superseded(self) -> list[str]:
        """List the version directories that compaction has replaced and that are no longer read."""
        return [
            (self._day_folder(day) / f"version={version}").path
            for day, current_version in sorted(self._versions().items())
            for version in self._day_folder(day).numbers("version")
            if version < current_version
        ]

    def _rows_in(self, homes: list[str]) -> DataFrame:
        with _parallel_listing(self._spark, homes):
            return self.read_paths(homes)

    def _files_in(self, homes: list[str]) -> DataFrame:
        if not homes:
            return create_empty_df(self._spark, _FILE_SCHEMA)
        with _parallel_listing(self._spark, homes):
            files_df = self._spark.read.load(
                homes, "binaryFile", recursiveFileLookup=True
            )
        file_path = col("_metadata.file_path")
        return files_df.select(
            regexp_extract("path", f".*/{self._day}=([^/]+)/version=", 1).alias("day"),
            _parent_dir(file_path).alias("folder"),
            file_path.alias("file"),
            "path",
            col("length").alias("bytes"),
        )

    def _record_lineage(
        self, homes: list[str], new_versions: Mapping[str, int]
    ) -> None:
        dirs_by_role = {
            True: homes,
            False: [self._home(day, version) for day, version in new_versions.items()],
        }
        file_dfs = (
            self._files_in(dirs).withColumn("is_source", lit(is_source))
            for is_source, dirs in dirs_by_role.items()
        )
        lineage_df = DataFrame.union(*file_dfs).withColumn(
            "version", _lookup_version(col("day"), new_versions)
        )
        self._lineage.append(lineage_df.hint("rebalance"))

    def _versions(self) -> dict[str, int]:
        """Return the current version of each day that has been compacted."""
        markers = self._root.glob(f"{self._day}=*/_current-*")
        day_versions = (
            re.search(r"=([^=/]+)/_current-(\d+)$", marker).groups()
            for marker in markers
        )
        return dict(sorted((day, int(version)) for day, version in day_versions))

    def _homes(self, days: Sequence[str] | None) -> list[str]:
        versions = self._versions()
        stored_days = (name.partition("=")[2] for name in self._root.names())
        selected_days = (day for day in stored_days if days is None or day in days)
        return [self._home(day, versions.get(day, 0)) for day in selected_days]

    def _home(self, day: str, version: int) -> str:
        return f"{self._root.path}/{self._day}={day}/version={version}"

    def _day_folder(self, day: str) -> Folder:
        return self._root / f"{self._day}={day}"

    def _placed(self, df: DataFrame, versions: Mapping[str, int]) -> DataFrame:
        missing_columns = {
            name: expr for name, expr in self._folders.items() if name not in df.columns
        }
        df = df.withColumns(missing_columns).withColumn(
            "version", _lookup_version(col(self._day), versions)
        )
        return conform_to_schema(
            df, self._schema + "".join(f", {name} string" for name in self._levels)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.sortWithinPartitions(*self._levels, *self._order).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._root.path, mode, self._levels, "snappy")


class ChangeFeed:
    """An incremental reader of the files added to a dataset since the checkpoint at ``path``.

    ``rows`` holds the rows of the new files across all days. A compacted day is skipped, however
    often it was compacted, if all of its input files were already processed. Otherwise its files
    count as new, as do files written by an overwrite, so the consumer must handle duplicate rows.
    """

    def __init__(self, spark: SparkSession, dataset: DailyDataset, path: str):
        self._done = AppendOnlyTable(spark, path, "file string")
        processed_df = self._done.read()
        copies_df = dataset.copies_of(processed_df).withColumn("is_copy", lit(True))
        unprocessed_df = dataset.files().join(processed_df, "file", "left_anti")
        self._new = materialize(unprocessed_df.join(copies_df, "file", "left"))
        # Collects one path per new file, which Spark also keeps on the driver for any read.
        new_files = self._new.select("path", "is_copy").collect()
        self._has_news = bool(new_files)
        self.paths = [path for path, is_copy in new_files if not is_copy]
        self.rows = dataset.read_paths(self.paths)

    def acknowledge(self, pending_df: DataFrame | None = None) -> None:
        """Mark the new files as processed, except the source files of rows in ``pending_df``."""
        if not self._has_news:
            return
        processed_df = self._new
        if pending_df:
            processed_df = processed_df.join(
                pending_df.select("file").distinct(), "file", "left_anti"
            )
        self._done.append(processed_df.hint("rebalance"))


@contextmanager
def _parallel_listing(spark: SparkSession, homes: Sequence[str]) -> Iterator[None]:
    """Make reads in this context list all days in one job, with at most one task per core.

    By default, Spark lists up to 32 days serially and starts a job for each day that has many
    subdirectories, with one task per directory. Explicit session settings take precedence.
    """
    settings = {
        f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    if len(homes) > _SERIAL_LISTING_MAX_DAYS:
        settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = str(
            _SERIAL_LISTING_MAX_DAYS
        )
    with _LISTING_LOCK, temporary_settings(spark, get_unset_settings(spark, settings)):
        yield


def _parent_dir(path: Column) -> Column:
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def _lookup_version(day: Column, versions: Mapping[str, int]) -> Column:
    version_map = from_json(lit(json.dumps(versions)), "map<string, int>")
    return zeroifnull(try_element_at(version_map, day))
