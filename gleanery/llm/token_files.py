"""Write a corpus as bit-packed token files sorted by document ID, and read it back.

Each range partition becomes one file (see ``shards``). Every task attempt writes to a unique file
name, and Spark commits a manifest that lists only the files from successful attempts.
Executors access the files through Arrow filesystems: local or mounted paths, HDFS, S3 and GCS.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from gleanery.llm.arrays import Ragged, run_start_mask
from gleanery.llm.shards import ShardReader, ShardWriter
from gleanery.llm.tasks import select_id_and_bytes, rebatch_by_bytes
from gleanery.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary
from gleanery.session import get_shuffle_partitions
from gleanery.sources.folders import Folder

DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_MANIFEST_SCHEMA = (
    "shard long, file string, min_id long, max_id long, n_docs long, n_tokens long"
)
_IDS_PER_BATCH = 1 << 20


class TokenFiles:
    """A directory of token files and their manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = Folder(spark, path).path.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        block_ids: int = 1 << 16,
    ) -> None:
        """Write each text's token IDs and ``end_id`` at the vocabulary's minimum bit width.

        Every row is written; a null or empty text is stored as just ``end_id``. Null document IDs
        sort last, and ties are broken by a hash of the text. Writes at most one file per shuffle
        partition. Fails if the directory already contains a manifest.
        """
        vocabulary = Vocabulary(self._spark, tokenizer_path, end_id)
        path = self._path

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sized_batches = rebatch_by_bytes(batches, TOKEN_SLICE_BYTES)
            if (first_batch := next(sized_batches, None)) is None:
                return
            shard_id = TaskContext.get().partitionId()
            file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.tokens"
            filesystem, directory = _resolve_filesystem(path)
            filesystem.create_dir(directory)
            with filesystem.open_output_stream(f"{directory}/{file_name}") as file:
                writer = ShardWriter(file, vocabulary.bits, block_ids)
                for batch in chain([first_batch], sized_batches):
                    writer.add(batch["doc_id"], vocabulary.encode(batch["text"]))
                doc_index = writer.finish()
            yield _build_manifest_entry(shard_id, file_name, doc_index)

        sort_keys = asc_nulls_last("doc_id"), "tie"
        keyed_df = select_id_and_bytes(docs).withColumn("tie", xxhash64("text"))
        sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return one row per file, with ``start`` as the file's global token offset."""
        manifest_df = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._path}/manifest"
        )
        cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
        return manifest_df.withColumn("start", cumulative_tokens - col("n_tokens"))

    def read(self, id_range: tuple[int, int] | None = None) -> DataFrame:
        """Read each document with its global token offset ``start``, ``n_tokens`` and ``ids``.

        Token IDs are encoded as little-endian 32-bit integers. If ``id_range`` is given, only the
        files and blocks for that inclusive range of document IDs are read.
        """
        manifest_df, path = self.manifest(), self._path
        if id_range:
            manifest_df = manifest_df.filter(
                (col("max_id") >= id_range[0]) & (col("min_id") <= id_range[1])
            )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, directory = _resolve_filesystem(path)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with filesystem.open_input_file(f"{directory}/{entry['file']}") as file:
                    yield from _documents(ShardReader(file), entry["start"], id_range)

        repartitioned_df = manifest_df.repartition(get_shuffle_partitions(self._spark))
        return repartitioned_df.mapInArrow(read_shards, DOCUMENT_SCHEMA)


def _build_manifest_entry(
    shard_id: int, file_name: str, doc_index: np.ndarray
) -> pa.RecordBatch:
    doc_ids = doc_index["id"][doc_index["has_id"]].tolist() or [None]
    return pa.record_batch(
        {
            "shard": [shard_id],
            "file": [file_name],
            "min_id": pa.array(doc_ids[:1], pa.int64()),
            "max_id": pa.array(doc_ids[-1:], pa.int64()),
            "n_docs": [len(doc_index)],
            "n_tokens": [doc_index["length"].sum()],
        }
    )


def _documents(
    reader: ShardReader, base_offset: int, id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    low, high = 0, len(reader.doc_ids)
    if id_range:
        non_null_ids = reader.doc_ids.drop_null().to_numpy()
        low = non_null_ids.searchsorted(id_range[0])
        high = non_null_ids.searchsorted(id_range[1], "right")
    batch_starts = low + np.flatnonzero(
        run_start_mask(reader.starts[low:high] // _IDS_PER_BATCH)
    )
    for start, end in pairwise([*batch_starts.tolist(), int(high)]):
        offsets = reader.starts[start : end + 1]
        token_ids = Ragged(reader.ids(offsets[0], offsets[-1]), offsets - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": base_offset + offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
