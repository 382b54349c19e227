"""MinHash signatures and exact intersection sizes for sets of word shingles.

Text is split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer words than
the shingle size yields a single shingle of all its words, and a text with no words yields none.
"""

import hashlib

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import (
    WHITESPACE_BYTES,
    Ragged,
    SpanHashes,
    make_byte_lookup,
    combine,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_byte_runs,
    make_struct_array,
)

SIGNATURE_TOKENS = 128
SKETCH_TYPE = "struct<n_shingles: long, digest: binary, signature: binary>"

# Polynomial hash collisions can be crafted, but only for words far longer than this.
_LONG_WORD_BYTES = 128
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingle_sets(text_array: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct shingles of each text as signed 64-bit hashes."""
    texts = Ragged.of_binary(text_array)
    data, starts, ends = _split_words(texts)
    hashes = splitmix64(SpanHashes(data).of(starts, ends))
    for i in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[i] = int.from_bytes(
            hashlib.sha256(data[starts[i] : ends[i]]).digest()[:8]
        )
    columns, offsets = _build_shingles(
        Ragged(hashes, np.searchsorted(starts, texts.offsets)), shingle_size
    )
    return Ragged(combine(*columns).view(np.int64), offsets).distinct()


def compute_sketches(text_array: pa.Array, shingle_size: int) -> pa.Array:
    """Return the distinct shingle count, content digest and MinHash signature of each text."""
    texts = Ragged.of_binary(text_array)
    shingle_sets = hash_shingle_sets(text_array, shingle_size)
    signatures = np.zeros((len(shingle_sets), SIGNATURE_TOKENS), "<u2")
    non_empty = shingle_sets.lengths > 0
    hashes32 = shingle_sets.values.astype(np.uint32) | 1
    for i, multiplier in enumerate(
        splitmix64(np.arange(SIGNATURE_TOKENS)).astype(np.uint32) | 1
    ):
        min_hashes = np.minimum.reduceat(
            hashes32 * multiplier, shingle_sets.offsets[:-1][non_empty]
        )
        signatures[non_empty, i] = (min_hashes * multiplier) >> 16
    return make_struct_array(
        n_shingles=shingle_sets.lengths,
        digest=pa.array(
            [hashlib.sha256(text).digest()[:16] for text in texts], pa.binary()
        ),
        signature=pa.array([row.tobytes() for row in signatures], pa.binary()),
    )


def signatures_to_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a binary signature column to a matrix with one row per signature."""
    return Ragged.of_binary(signatures, "<u2").values.reshape(-1, SIGNATURE_TOKENS)


def count_shared_shingles(text_array: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the matrix of pairwise shingle intersection sizes, with set sizes on the diagonal.

    Shingles are compared by their words rather than by hash, so the counts are exact.
    """
    texts = Ragged.of_binary(text_array)
    data, starts, ends = _split_words(texts)
    words = Ragged(
        data[~make_byte_lookup(WHITESPACE_BYTES)[data]],
        lengths_to_offsets(ends - starts),
    )
    word_ids = Ragged(_numbers(words) + 1, np.searchsorted(starts, texts.offsets))
    columns, offsets = _build_shingles(word_ids, shingle_size)
    shingles = Ragged(
        np.column_stack(columns).ravel(), np.arange(offsets[-1] + 1) * shingle_size
    )
    shingle_sets = Ragged(_numbers(shingles), offsets).distinct()

    is_shared = np.bincount(shingle_sets.values) > 1
    shared_mask = is_shared[shingle_sets.values]
    rows = shingle_sets.rows()[shared_mask]
    cols = (np.cumsum(is_shared) - 1)[shingle_sets.values[shared_mask]]
    counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = _MAX_MATRIX_CELLS // len(shingle_sets) + 1
    for chunk_start in range(0, num_shared := int(is_shared.sum()), chunk_size):
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, num_shared - chunk_start)), np.float32
        )
        in_chunk = (cols >= chunk_start) & (cols < chunk_start + chunk_size)
        incidence[rows[in_chunk], cols[in_chunk] - chunk_start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, shingle_sets.lengths)
    return counts


def _split_words(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    return data, *find_byte_runs(texts, ~make_byte_lookup(WHITESPACE_BYTES)[data])


def _build_shingles(
    words: Ragged, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one zero-padded array of words per shingle position, and each text's offset."""
    padded_offsets = lengths_to_offsets(np.maximum(words.lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], words.values.dtype)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingle_starts = concat_ranges(padded_offsets[:-1], counts)
    return [
        padded[i:][shingle_starts] for i in range(shingle_size)
    ], lengths_to_offsets(counts)


def _numbers(items: Ragged) -> np.ndarray:
    """Dictionary-encode the rows, so two rows get the same id if and only if they are equal."""
    return items.to_binary().dictionary_encode().indices.to_numpy()
