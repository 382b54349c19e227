"""Suffix array construction by merge sort, with logarithmic-time comparisons.

Two suffixes are compared by binary searching their polynomial prefix hashes for the longest common
prefix (LCP), then comparing the next byte. Adjacent entries of the sorted array are verified byte
by byte, so a hash collision causes a retry with a different base, never an incorrect result.

Each suffix is stored as a length and a row of a byte matrix, truncated to the maximum comparison
depth.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np

from gleanery.llm.arrays import run_start_mask

_PRIME = (1 << 31) - 1


def sort_suffixes(
    rows: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the suffixes within each run of equal ``groups`` values.

    Returns the suffix array and the LCP array: the number of leading bytes each entry shares with
    the previous one, or -1 for the first entry of a group.
    """
    is_group_start = run_start_mask(groups)
    non_first_indices = np.flatnonzero(~is_group_start)
    for base in bases or _generate_hash_bases():
        suffixes = _HashedSuffixes(rows, lengths, base)
        order = _mergesort(suffixes, is_group_start)
        previous = order[non_first_indices - 1]
        current = order[non_first_indices]
        adjacent_lcp = suffixes.true_extension(previous, current)
        if (
            suffixes.byte_at(previous, adjacent_lcp)
            <= suffixes.byte_at(current, adjacent_lcp)
        ).all():
            lcp = np.full(len(order), -1)
            lcp[non_first_indices] = adjacent_lcp
            return order, lcp
    raise ValueError("the hashes collided for every base")


class _HashedSuffixes:
    def __init__(self, rows: np.ndarray, lengths: np.ndarray, base: int):
        self._rows = rows
        self._lengths = lengths
        self._depth = rows.shape[1]
        powers = np.array(
            [pow(base, exponent, _PRIME) for exponent in range(self._depth)], np.uint64
        )
        terms = rows * powers
        self._prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise: negative if ``a < b``, zero if equal, otherwise positive."""
        lcp = self._hashed_extension(a, b)
        return self.byte_at(a, lcp) - self.byte_at(b, lcp)

    def byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at each offset, or -1 past the end so that a prefix sorts first."""
        values = self._rows[suffixes, np.minimum(offsets, self._depth - 1)].astype(
            np.int16
        )
        return np.where(offsets < self._lengths[suffixes], values, -1)

    def true_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_mismatch = np.ones((len(a), self._depth + 1), bool)
        np.not_equal(self._rows[a], self._rows[b], out=is_mismatch[:, :-1])
        return np.minimum(
            is_mismatch.argmax(axis=1), np.minimum(self._lengths[a], self._lengths[b])
        )

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[a], self._lengths[b])
        active = np.flatnonzero(high)
        # Exact duplicates are the common case, so probe the full length first.
        probe = high[active]
        while len(active):
            hash_indices = (side[active] * self._depth + probe - 1 for side in (a, b))
            is_equal = np.equal(*map(self._prefix_hashes.take, hash_indices))
            low[active[is_equal]], high[active[~is_equal]] = (
                probe[is_equal],
                probe[~is_equal] - 1,
            )
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low


def _mergesort(suffixes: _HashedSuffixes, is_group_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups.

    Each suffix in a right run is placed by a binary search of the left run. The suffixes of the
    left run then fill the remaining positions.
    """
    order = np.arange(len(is_group_start))
    index_in_group = order - np.maximum.accumulate(np.where(is_group_start, order, 0))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = index_in_group & width != 0
        right_indices = np.flatnonzero(in_right_run)
        right_suffixes = order[right_indices]
        index_in_run = index_in_group[right_indices] % width
        low = right_indices - index_in_run - width
        high = right_indices - index_in_run
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = suffixes.compare(right_suffixes[active], order[middle]) >= 0
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
        # Insertion points only decrease after a hash collision. Force them to be monotonic so the
        # result is still a permutation that can be verified.
        positions = np.maximum.accumulate(low) + index_in_run
        merged = np.full(len(order), -1)
        merged[positions] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order


def _generate_hash_bases() -> Iterator[int]:
    return (pow(48_271, attempt, _PRIME) for attempt in count(2))
