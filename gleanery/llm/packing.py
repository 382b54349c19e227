"""Sequence packing: concatenate all documents' token ids and split them into fixed-size windows.

The first pass tokenises each partition and stores the ids with their partition-local offsets.
Prefix sums of the per-partition token counts convert these to global offsets, and the second pass
splits at every multiple of the window size. Neither texts nor ids are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    transform,
    when,
)

from gleanery.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from gleanery.llm.tasks import (
    select_id_and_bytes,
    rebatch_by_bytes,
    slice_by_bytes,
    store,
)
from gleanery.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

_TOKEN_SCHEMA = "doc_id long, part long, position long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, window: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    ``start`` is the piece's token offset in its document and ``offset`` is its token offset in the
    sequence; ``ids`` holds its tokens as little-endian 32-bit integers. Sequences are numbered from
    0, and all but the last are full. Documents are packed in the order the table is read.

    Every row is packed, including duplicates and rows with a null id. A null or empty text encodes
    to just ``end_id``, and a long text spans as many sequences as needed.
    """
    if window < 1:
        raise ValueError("window must be positive")
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path, end_id)
    tokens = store(_tokenize(docs, vocabulary))
    # Safe to collect: one count per partition is less than Spark's own per-task metadata.
    partition_totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    partition_ids, token_counts = np.array(partition_totals, np.int64).reshape(-1, 2).T
    partition_offsets = lengths_to_offsets(token_counts)
    dtype = vocabulary.dtype

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["ids"])
            ):
                base_offsets = partition_offsets[
                    np.searchsorted(partition_ids, rows["part"].to_numpy())
                ]
                ids = Ragged.of_binary(rows["ids"], dtype)
                yield _split_at_sequence_boundaries(
                    rows["doc_id"],
                    base_offsets + rows["position"].to_numpy(),
                    ids,
                    window,
                )

    return tokens.mapInArrow(split_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(piece)).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_bytes = (4 * (col("n_tokens") + pad_length)).cast("int")
    return grouped.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        rpad(concatenated_ids, padded_bytes, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        position = 0
        for batch in rebatch_by_bytes(batches, TOKEN_SLICE_BYTES):
            ids = vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(ids), partition_id),
                    "position": position + ids.offsets[:-1],
                    "doc_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )
            position += len(ids.values)

    return select_id_and_bytes(docs).mapInArrow(tokenize_partition, _TOKEN_SCHEMA)


def _split_at_sequence_boundaries(
    doc_ids: pa.Array, doc_starts: np.ndarray, ids: Ragged, window: int
) -> pa.RecordBatch:
    """Split documents into per-sequence pieces, given their global token offsets ``doc_starts``."""
    doc_ends = doc_starts + ids.lengths
    piece_counts = (doc_ends - 1) // window - doc_starts // window + 1
    doc_indices = np.repeat(np.arange(len(ids)), piece_counts)
    sequence_ids = concat_ranges(doc_starts // window, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * window)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * window) - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * window,
            "ids": Ragged(
                ids.values.astype("<u4"), lengths_to_offsets(lengths)
            ).to_binary(),
        }
    )
