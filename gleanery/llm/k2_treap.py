"""K2-treap (Brisaboa et al., 2014): a compressed quadtree over weighted grid points.

Each cell stores its maximum-weight point and pushes the rest down to its four quadrants. Cells are
encoded in level order as four bits marking the non-empty quadrants, the point's offset from the
cell origin, and the delta between the parent's maximum and the cell's own. Children are located by
a rank operation on the quadrant bitmap.

Rows are spaced 2 ** 8 apart in the grid, so cells up to that width contain a single row and
neighbouring rows do not inflate their maxima. The empty rows use no storage.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import TopKAccumulator, run_start_mask

_ROW_SPACING_BITS = 8
# Each step expands all ranges whose bound is at least this fraction of the query's highest bound.
_NEAR_BEST_RATIO = 0.8
_POINT = -1


class _Ranges(NamedTuple):
    """Ranges of ``2 ** height`` columns from ``first``, with upper bounds on a query's score."""

    query: np.ndarray
    first: np.ndarray
    height: np.ndarray
    bound: np.ndarray


class _Paths(NamedTuple):
    """The cell, and its maximum weight, where a query ``term``'s row intersects a ``range``.

    If an ancestor cell stores a point in that row, the point is tracked as a separate path, with
    its ``column`` set and ``cell`` equal to ``_POINT``.
    """

    range: np.ndarray
    term: np.ndarray
    cell: np.ndarray
    maximum: np.ndarray
    column: np.ndarray


class K2Treap:
    """An index of points with unique coordinates and weights in the range [0, 2 ** 31)."""

    def __init__(self, height: int, quadrants: np.ndarray, fields: np.ndarray):
        self._height = height
        self._quadrants = quadrants
        self._fields = fields
        self._shortfalls, self._rows, self._columns = fields
        self.cells_visited = 0

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "K2Treap":
        """Build from at least one point. Z-order sorting makes each cell's points contiguous."""
        height = max(
            int(rows.max()) << _ROW_SPACING_BITS, int(columns.max()), 1
        ).bit_length()
        z_codes = _interleave_zero_bits(
            rows
        ) << 2 * _ROW_SPACING_BITS + 1 | _interleave_zero_bits(columns)
        order = np.argsort(z_codes)
        z_codes = z_codes[order]
        points = weights[order].astype(np.int64) << 32 | order
        quadrants = np.zeros(4 * len(rows), bool)
        fields = np.empty((3, len(rows)), "<i4")
        offset = 0
        parents = np.zeros(1, np.uint64)
        parent_weights = np.zeros(1, np.int64)
        for level in range(height, -1, -1):
            if not len(z_codes):
                break
            cells = z_codes >> 2 * level
            starts = np.flatnonzero(run_start_mask(cells))
            cells = cells[starts]
            max_points = np.maximum.reduceat(points, starts)
            parent = parents.searchsorted(cells >> 2)
            point = max_points & 0xFFFFFFFF
            if offset:
                quadrants[
                    4 * (offset - len(parents) + parent) + (cells & 3).astype(int)
                ] = True
            out = fields[:, offset : (offset := offset + len(cells))]
            out[0] = parent_weights[parent] - (max_points >> 32)
            out[1], out[2] = (
                _row_in_cell(rows[point], level),
                columns[point] & (1 << level) - 1,
            )
            parents, parent_weights = cells, max_points >> 32
            remaining = points != max_points.repeat(np.diff(starts, append=len(points)))
            z_codes = z_codes[remaining]
            points = points[remaining]
        return cls(height, quadrants, fields)

    def to_bytes(self) -> bytes:
        """Serialize with zstd. Most values are small, so byte shuffling improves compression."""
        planes = self._fields.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
        body = pa.compress(
            planes.tobytes() + np.packbits(self._quadrants).tobytes(), "zstd", True
        )
        return np.array([self._height, len(self._rows)], "<i8").tobytes() + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "K2Treap":
        height, count = np.frombuffer(data, "<i8", 2).tolist()
        body = pa.decompress(data[16:], 12 * count + (count + 1) // 2, "zstd")
        planes, bits = np.split(np.frombuffer(body, np.uint8), [12 * count])
        fields = (
            planes.reshape(3, 4, count).transpose(0, 2, 1).copy().view("<i4")[:, :, 0]
        )
        return cls(height, np.unpackbits(bits, count=4 * count).view(bool), fields)

    def search(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
        ids: np.ndarray,
        top_k: TopKAccumulator,
    ) -> None:
        """Update ``top_k`` with the ``ids`` and scores of all columns that could rank in it.

        The first three arrays have one entry per query term. A column's score is the sum, over the
        query's terms, of the factor times the weight in that row; zero scores are ignored. A
        query's rows are traversed together over column ranges in best-first order, and a range is
        pruned when its upper bound is below the query's current k-th best score.
        """
        query_ids, range_idx = np.unique(queries, return_inverse=True)
        zeros = np.zeros(len(rows), np.int32)
        heights = np.full(len(query_ids), self._height)
        ranges = _Ranges(
            query_ids,
            np.zeros_like(heights),
            heights,
            np.full_like(heights, np.iinfo(int).max),
        )
        paths = _Paths(
            range_idx, np.arange(len(rows)), zeros, zeros - self._shortfalls[0], zeros
        )
        while len(ranges.query):
            is_active = ranges.bound >= np.maximum(top_k.scores[ranges.query, -1], 1)
            np.maximum.at(
                max_bound := np.zeros(len(top_k.scores), int),
                ranges.query,
                ranges.bound,
            )
            is_near_best = ranges.bound >= _NEAR_BEST_RATIO * max_bound[ranges.query]
            halves, child_paths = self._halved(
                *_select_ranges(ranges, paths, is_active & is_near_best), rows, factors
            )
            hits = np.flatnonzero((halves.height == 0) & (halves.bound > 0))
            top_k.offer(halves.query[hits], ids[halves.first[hits]], halves.bound[hits])
            halves.bound[hits] = 0
            ranges, paths = _select_ranges(ranges, paths, is_active & ~is_near_best)
            child_paths = child_paths._replace(
                range=child_paths.range + len(ranges.query)
            )
            ranges = _Ranges(*_concat_tables(ranges, halves))
            paths = _Paths(*_concat_tables(paths, child_paths))

    @cached_property
    def _children(self) -> np.ndarray:
        """The child cell index for each quadrant bit, or 0 if the quadrant is empty."""
        return np.cumsum(self._quadrants, dtype=np.int32) * self._quadrants

    def _halved(
        self, ranges: _Ranges, paths: _Paths, rows: np.ndarray, factors: np.ndarray
    ) -> tuple[_Ranges, _Paths]:
        points, cells = (
            _filter_table(paths, (paths.cell == _POINT) == is_point)
            for is_point in (True, False)
        )
        self.cells_visited += len(cells.cell)
        row = rows[cells.term]
        height = ranges.height[cells.range]
        matched = _filter_table(
            cells, self._rows[cells.cell] == _row_in_cell(row, height)
        )
        column = (ranges.first[matched.range] + self._columns[matched.cell]).astype(
            np.int32
        )
        matched = matched._replace(cell=np.full_like(column, _POINT), column=column)
        points = _Paths(*_concat_tables(points, matched))
        side = points.column >> ranges.height[points.range] - 1 & 1
        parts = [points._replace(range=2 * points.range + side)]

        left = 4 * cells.cell + 2 * (row << _ROW_SPACING_BITS >> height - 1 & 1)
        for side in (0, 1):
            child = cells._replace(
                range=2 * cells.range + side, cell=self._children[left + side]
            )
            child = _filter_table(child, child.cell > 0)
            parts.append(
                child._replace(maximum=child.maximum - self._shortfalls[child.cell])
            )
        child_paths = _Paths(*_concat_tables(*parts))

        query, first, height = (field.repeat(2) for field in ranges[:3])
        first[1::2] += 1 << ranges.height - 1
        np.add.at(
            bound := np.zeros_like(first),
            child_paths.range,
            factors[child_paths.term] * child_paths.maximum,
        )
        return _Ranges(query, first, height - 1, bound), child_paths


def _row_in_cell(rows: np.ndarray, height: np.ndarray | int) -> np.ndarray:
    return rows & (1 << height) - 1 >> _ROW_SPACING_BITS


def _interleave_zero_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before every bit of each value, for Morton (Z-order) encoding."""
    domain = np.arange(values.max() + 1, dtype=np.uint64)
    return sum(
        (domain >> bit & 1) << 2 * bit for bit in range(len(domain).bit_length())
    )[values]


def _filter_table[Table: (_Ranges, _Paths)](table: Table, mask: np.ndarray) -> Table:
    indices = np.flatnonzero(mask)
    return table._make(field.take(indices) for field in table)


def _select_ranges(
    ranges: _Ranges, paths: _Paths, mask: np.ndarray
) -> tuple[_Ranges, _Paths]:
    """Return the ranges selected by ``mask``, reindexed from 0, along with their paths."""
    paths = _filter_table(paths, mask[paths.range])
    return _filter_table(ranges, mask), paths._replace(
        range=(np.cumsum(mask) - 1)[paths.range]
    )


def _concat_tables(*tables: tuple) -> list[np.ndarray]:
    return [np.concatenate(fields) for fields in zip(*tables)]
