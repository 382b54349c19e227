"""File-based stores that persist data between job runs.

A missing store reads as empty, and an interrupted run leaves existing data readable.
Each store assumes a single writer at a time and never deletes files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.files import write_dataset
from gleanery.sources.folders import Folder
from gleanery.sources.tables import conform_to_schema, create_empty_df


def publish_snapshot(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` as the next ``version=n`` under ``path`` and read it back."""
    return write_dataset(
        df, Folder(df.sparkSession, path).next_version().path, file_format
    )


class AppendOnlyTable:
    """An append-only dataset stored as Parquet or JSON."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format

    def read(self) -> DataFrame:
        if not self._folder.names():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.load(self._folder.path, self._format, self._schema)

    def append(self, df: DataFrame) -> None:
        writer = conform_to_schema(df, self._schema).write.option(
            "ignoreNullFields", False
        )
        writer.save(self._folder.path, self._format, "append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows whose key is not yet stored. ``df`` must be unique by key."""
        self.append(df.join(self.read().select(*keys), list(keys), "left_anti"))


class SnapshotTable:
    """A small, mutable Parquet table. Each write creates a full snapshot in a new ``version=n``.

    Readers use the latest committed version, so a write can safely be derived from the table
    itself. Cleanup of older versions is left to the storage system's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        latest_dir = self._folder.newest_version()
        if latest_dir is None:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(latest_dir.path)

    def write(self, df: DataFrame) -> None:
        conform_to_schema(df, self._schema).write.parquet(
            self._folder.next_version().path
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, which must be unique by ``keys``."""
        unchanged_df = self.read().join(df.select(*keys), list(keys), "left_anti")
        self.write(unchanged_df.unionByName(conform_to_schema(df, self._schema)))


class BatchDirectories:
    """Numbered ``batch=n`` directories, with a separate ``version=n`` for each write attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def complete(self, *batch_ids: int) -> dict[int, str]:
        """Map committed batch IDs to paths, for ``batch_ids`` or all batches in ascending order."""
        selected_ids = batch_ids or self._folder.numbers("batch")
        latest = (
            (batch_id, self._batch(batch_id).newest_version())
            for batch_id in selected_ids
        )
        return {
            batch_id: version_dir.path
            for batch_id, version_dir in latest
            if version_dir
        }

    def last(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        return next(
            filter(self.complete, reversed(self._folder.numbers("batch"))), None
        )

    def target(self, batch_id: int) -> str | None:
        """Return the output path for a batch, or ``None`` if it is already committed."""
        batch_dir = self._batch(batch_id)
        return None if batch_dir.newest_version() else batch_dir.next_version().path

    def renewal(self, batch_id: int) -> str:
        """Return a path for rewriting a batch. Readers see the old version until it commits."""
        return self._batch(batch_id).next_version().path

    def _batch(self, batch_id: int) -> Folder:
        return self._folder / f"batch={batch_id}"


class BatchLog:
    """A Parquet dataset of numbered batches. Writes are idempotent, so replays are safe."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._batches = BatchDirectories(spark, path)
        self._schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._batches.complete())

    def last_batch(self) -> int | None:
        return self._batches.last()

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        committed_paths = self._batches.complete(*batch_ids)
        paths = [committed_paths[batch_id] for batch_id in batch_ids or committed_paths]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if output_path := self._batches.target(batch_id):
            conform_to_schema(df, self._schema).write.parquet(output_path)
