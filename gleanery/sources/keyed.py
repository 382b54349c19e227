"""Large keyed stores whose lookup, update and insert costs scale with the keys involved."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gleanery.operators.ranking import latest_per_key
from gleanery.session import run_concurrently
from gleanery.sources import receipts
from gleanery.sources.folders import Folder
from gleanery.sources.scratch import materialize
from gleanery.sources.tables import conform_to_schema, create_empty_df

# Commit types: a full snapshot, the compacted deltas since that snapshot, or one upsert's delta.
_FULL = "full"
_MERGED = "merged"
_CHANGES = "changes"
_MAX_UPSERTS = 32
_MIN_BUCKETS, _BUCKET_BYTES = 8, 64 << 20
# Maximum number of keys to push down to the Parquet reader for data skipping within a bucket.
_FEW_KEYS = 100


class _Commit(NamedTuple):
    number: int
    kind: str
    buckets: int


class KeyedTable:
    """A merge-on-read Parquet table with one row per key. Upserts write only the changed rows.

    Each upsert writes a delta to ``commit=n``, which readers merge with the latest full snapshot.
    Within a commit, rows are hash-partitioned by key into ``bucket=b`` directories and sorted by
    ``order`` and then by key, so filters on either can skip most of a file. Full snapshots scale
    their bucket count with the data size and have Bloom filters on the first key column.

    An upsert may include receipts (processed ID ranges) for its input. They are committed
    atomically with its rows, which lets a job process each input exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._order = list(order)

    def read(self) -> DataFrame:
        return self._rows(self._commits())

    def version(self) -> int:
        """Return the table version, which increases with every completed commit."""
        return max((commit.number for commit in self._all_commits()), default=0)

    def with_changes_since(self, rows: DataFrame, version: int) -> DataFrame | None:
        """Apply all later upserts to ``rows``, which were read at ``version``.

        Only those deltas are read. Return ``None`` if a full snapshot has since superseded them.
        """
        new_commits = [
            commit for commit in self._all_commits() if commit.number > version
        ]
        if any(commit.kind == _FULL for commit in new_commits):
            return None
        return self._overlaid(
            rows, [commit for commit in new_commits if commit.kind == _CHANGES]
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Look up the stored rows whose keys appear in ``rows``, reading only those keys' buckets.

        Key comparison is null-safe.
        """
        if not (commits := self._commits()):
            return create_empty_df(self._spark, self._schema)
        keys_df = (
            conform_to_schema(rows.select(*self._keys), self._schema)
            .select(*self._keys)
            .distinct()
        )
        first_key = col(self._keys[0])
        bucket = self._bucket(commits[0].buckets)
        sample = keys_df.select(first_key, bucket).limit(_FEW_KEYS + 1).collect()
        key_values, buckets = ({row[index] for row in sample} for index in (0, 1))
        if len(sample) > _FEW_KEYS and len(buckets) < commits[0].buckets:
            buckets = {
                bucket_id
                for (bucket_id,) in keys_df.select(bucket).distinct().collect()
            }
        stored_df = self._rows(
            commits, None if len(buckets) == commits[0].buckets else buckets
        )
        if len(sample) <= _FEW_KEYS and all(
            isinstance(value, str | int) for value in key_values
        ):
            stored_df = stored_df.filter(first_key.isin(list(key_values)))
        return self._by_key(stored_df, keys_df, "left_semi")

    def unseen(
        self,
        rows: DataFrame,
        column: str,
        feed: str,
        id_range: receipts.Span | None = None,
    ) -> DataFrame:
        """Return the unprocessed rows: those whose ID in ``column`` has no receipt for ``feed``."""
        if not (commits := self._commits()):
            return rows
        receipts_df = self._receipts(commits).filter(col("feed") == feed)
        return receipts.filter_unprocessed_rows(rows, column, receipts_df, id_range)

    def receipts(self) -> DataFrame:
        """Return the processed ID ranges, from ``first`` to ``last``, for each ``feed``."""
        return receipts.merge(self._receipts(self._commits()))

    def upsert(self, rows: DataFrame, receipts_df: DataFrame | None = None) -> None:
        """Upsert ``rows``, which must be unique by key.

        If the existing deltas are larger than the full snapshot, compact into a new one first.
        """
        commits = self._commits()
        commit_sizes = [
            (self._folder / f"commit={commit.number}").size() for commit in commits
        ]
        if sum(commit_sizes[1:]) > sum(commit_sizes[:1]):
            num_buckets = self._bucket_count(sum(commit_sizes))
            self._write(_FULL, num_buckets, self._rows(commits), self.receipts())
        self.patch(rows, receipts_df)

    def patch(self, rows: DataFrame, receipts_df: DataFrame | None = None) -> None:
        """Upsert without rewriting the full snapshot. Existing deltas may still be compacted."""
        if not (commits := self._commits()):
            return self._write(_FULL, self._bucket_count(0), rows, receipts_df)
        snapshot, *deltas = commits
        if len(deltas) > _MAX_UPSERTS:
            merged_receipts_df = receipts.merge(self._receipts(deltas))
            self._write(
                _MERGED, snapshot.buckets, self._latest(deltas), merged_receipts_df
            )
        self._write(_CHANGES, snapshot.buckets, rows, receipts_df)

    def _write(
        self,
        kind: str,
        num_buckets: int,
        rows: DataFrame,
        receipts_df: DataFrame | None,
    ) -> None:
        commit_id = max(self._folder.numbers("commit"), default=0) + 1
        commit_dir = self._folder / f"commit={commit_id}"
        first_key = self._keys[0]
        metadata_cols = {"_commit": lit(commit_id), "bucket": self._bucket(num_buckets)}
        writer = (
            conform_to_schema(rows, self._schema)
            .withColumns(metadata_cols)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", *self._order, *self._keys)
            .write.option(f"parquet.bloom.filter.enabled#{first_key}", kind == _FULL)
            .option("parquet.bloom.filter.adaptive.enabled", True)
        )
        run_concurrently(
            self._spark,
            lambda: writer.parquet((commit_dir / "rows").path, partitionBy="bucket"),
            lambda: receipts_df
            and receipts_df.write.parquet((commit_dir / "receipts").path),
        )
        commit_dir.create_file(f"_{kind}-in-{num_buckets}-buckets", "")

    def _commits(self) -> list[_Commit]:
        """Return the latest full snapshot, followed by the completed deltas to apply to it."""
        commits: list[_Commit] = []
        for commit in self._all_commits():
            num_retained = {_FULL: 0, _MERGED: 1, _CHANGES: None}[commit.kind]
            commits = [*commits[:num_retained], commit]
        return commits

    def _all_commits(self) -> list[_Commit]:
        markers = self._folder.glob("commit=*/_*-buckets")
        parsed = (
            re.search(r"=(\d+)/_(\w+)-in-(\d+)-buckets$", path).groups()
            for path in markers
        )
        return sorted(
            _Commit(int(n), kind, int(num_buckets)) for n, kind, num_buckets in parsed
        )

    def _rows(
        self, commits: list[_Commit], buckets: set[int] | None = None
    ) -> DataFrame:
        subpath = (
            "rows" if buckets is None else f"rows/bucket={_build_glob_pattern(buckets)}"
        )
        return self._overlaid(
            self._load(commits[:1], subpath, self._schema), commits[1:], subpath
        )

    def _overlaid(
        self, rows: DataFrame, commits: list[_Commit], part: str = "rows"
    ) -> DataFrame:
        if not commits:
            return rows
        changes_df = self._load(commits, part, self._schema)
        return self._by_key(rows, changes_df, "left_anti").union(
            self._latest(commits, part)
        )

    def _latest(self, commits: list[_Commit], part: str = "rows") -> DataFrame:
        versions_df = self._load(commits, part, f"{self._schema}, _commit int")
        return latest_per_key(versions_df, self._keys, ["_commit"]).drop("_commit")

    def _receipts(self, commits: list[_Commit]) -> DataFrame:
        return self._load(commits, "receipts", receipts.RECEIPT_SCHEMA)

    def _load(self, commits: list[_Commit], part: str, schema: str) -> DataFrame:
        paths = self._folder.glob(
            f"commit={_build_glob_pattern({c.number for c in commits})}/{part}"
        )
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(count))

    def _bucket_count(self, size: int) -> int:
        num_cores = self._spark.sparkContext.defaultParallelism
        return max(size // _BUCKET_BYTES if size else num_cores, _MIN_BUCKETS)

    def _by_key(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(*(col(key).alias(f"_{key}") for key in self._keys))
        join_conditions = (col(key).eqNullSafe(col(f"_{key}")) for key in self._keys)
        return rows.join(keys_df, reduce(and_, join_conditions), how)


class IndexedRecords:
    """JSON records, unique by ``key``, stored in ``<path>/records/batch=n`` directories.

    A narrow index table at ``<path>/index`` maps each key to its batch, so appends never scan the
    records. The index is written first, and an entry is valid only once its batch has committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._records = Folder(spark, f"{path}/records")
        key_type = dict(create_empty_df(spark, schema).dtypes)[key]
        self._index = KeyedTable(
            spark, f"{path}/index", f"`{key}` {key_type}, _batch int", [key]
        )

    def read(self) -> DataFrame:
        paths = [
            f"{self._records.path}/batch={batch_id}" for batch_id in self._complete()
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.json(paths, self._schema, recursiveFileLookup=True)

    def append_new(self, rows: DataFrame) -> None:
        """Idempotently append rows whose key is not yet stored. ``rows`` must be unique by key."""
        new_df = materialize(conform_to_schema(rows, self._schema))
        started_ids = self._records.numbers("batch")
        if started_ids:
            is_uncommitted = col("_batch").isin(
                list(set(started_ids) - self._complete())
            )
            existing_df = (
                self._index.matching(new_df)
                .filter(~is_uncommitted)
                .toDF("_known", "_batch")
            )
            join_condition = col(self._key).eqNullSafe(col("_known"))
            new_df = materialize(new_df.join(existing_df, join_condition, "left_anti"))
        if new_df.isEmpty():
            return
        batch_id = max(started_ids, default=0) + 1
        batch_dir = self._records / f"batch={batch_id}"
        batch_dir.create_file("_BEGUN", "")
        self._index.upsert(new_df.withColumn("_batch", lit(batch_id)))
        new_df.write.json(batch_dir.path, "append", ignoreNullFields=False)

    def _complete(self) -> set[int]:
        markers = self._records.glob("batch=*/_SUCCESS")
        return {int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in markers}


def _build_glob_pattern(numbers: set[int]) -> str:
    """Build a glob pattern that matches exactly the given numbers."""
    return "{" + ",".join(map(str, ["none", *sorted(numbers)])) + "}"
