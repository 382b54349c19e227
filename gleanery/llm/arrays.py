"""NumPy views of the Arrow batches that a task receives."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
NO_SCORE = np.iinfo(np.int64).min

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """View a binary array without nulls as rows of packed ``dtype`` values."""
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offset_dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
        bounds = np.frombuffer(offsets, offset_dtype, array.offset + len(array) + 1)[
            array.offset :
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]).astype(np.int64) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Convert a numeric list array, treating null lists as empty rows."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(array.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build ``num_rows`` rows from values that are already sorted by row index."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        return self.tally()[0]

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.append(run_start_mask(sorted_rows.values), True)
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct_rows = Ragged(
            sorted_rows.values[run_starts[:-1]], run_starts.searchsorted(self.offsets)
        )
        return distinct_rows, np.diff(run_starts)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. It must have one entry per value."""
        totals = np.zeros((len(self), *terms.shape[1:]), terms.dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return totals

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class TopKAccumulator:
    """Tracks the top ``k`` ids per query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), NO_SCORE)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        is_candidate = scores >= self.scores[queries, -1]
        updated_queries = np.unique(queries[is_candidate])
        k = self.ids.shape[1]
        queries = np.append(queries[is_candidate], updated_queries.repeat(k))
        ids = np.append(ids[is_candidate], self.ids[updated_queries])
        scores = np.append(scores[is_candidate], self.scores[updated_queries])
        order = np.lexsort((ids, ~scores, queries))
        top_k = order[
            np.flatnonzero(run_start_mask(queries[order]))[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each filled slot."""
        is_filled = self.scores > NO_SCORE
        return is_filled.nonzero()[0], self.ids[is_filled], self.scores[is_filled]


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous entry."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_byte_runs(
    texts: Ragged, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal same-class byte runs per text, skipping class 0."""
    is_boundary = np.append(run_start_mask(byte_classes), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    keep_mask = byte_classes[boundaries[:-1]] != 0
    return boundaries[:-1][keep_mask], boundaries[1:][keep_mask]


def make_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given bytes."""
    return np.bincount(np.frombuffer(byte_values, np.uint8), minlength=256) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective hash that distributes 64-bit values uniformly."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def combine(*parts: np.ndarray) -> np.ndarray:
    """Combine several hashes into one order-sensitive hash."""
    combined = np.zeros(1, np.uint64)
    for part in parts:
        combined = combined * np.uint64(_HASH_MULTIPLIER) + part.astype(
            np.uint64, copy=False
        )
    return splitmix64(combined)


class SpanHashes:
    """Computes polynomial hashes of arbitrary spans of a byte array from its prefix hashes.

    Equal spans have equal hashes. Collisions are possible, so callers that need exact matches
    must verify them.
    """

    def __init__(self, data: np.ndarray):
        self._rising = _powers(_HASH_MULTIPLIER, len(data) + 1)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        terms = splitmix64(np.arange(256)).take(data)
        terms *= _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64), len(data))
        np.cumsum(terms, out=self._prefixes[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._rising[starts]

    def of_every(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return self.of(slice(None, -length), slice(length, None))


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** i`` modulo 2 ** 64 for ``i`` from 1 to ``count``."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.append(np.uint64(1), np.full(count // 1024, low[-1])))
    return np.multiply.outer(high, low).ravel()[:count]
