"""Fingerprints that tell which paragraphs differ between two versions of a document.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011): the digest and
size of each distinct paragraph are added into three cells. When one table is subtracted from
another, shared paragraphs cancel. A cell that is left with one paragraph gives it away, and taking
that out of its other cells uncovers the next. This peeling needs about 1.3 cells per differing
paragraph, however long the documents are.

A paragraph is a line that is not blank, without the ASCII white space around it. A line of over
2 KiB counts as several, cut at places that its own bytes choose, so that an edit changes only the
piece that it falls in. All functions here are column functions, so rows and their other columns
are left as they are.
"""

import base64
import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, try_to_binary

from gleanery.llm.arrays import Ragged, splitmix64, run_start_mask, make_struct_array
from gleanery.llm.tasks import make_text_udf, to_utf8_bytes

DEFAULT_CELLS = 24

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_LONG_LINE, _MIN_PIECE = 2048, 64
# A window of eight bytes marks a cut if its product with this odd number starts with nine zeros.
_WINDOW = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ZERO_BITS = 9
# Each field is a sum that wraps around.
_CELL_DTYPE = np.dtype(
    [("count", "<i2"), ("digest", "<i8"), ("size", "<i4"), ("check", "<i4")]
)
_DIFFERENCE_TYPE = (
    "struct<likeness: double, removed: array<long>, added: array<long>, cells: int>"
)


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """The table of a text in Base64. Null, empty and blank texts have the table of zeros."""
    _validate_cell_count(cells)

    def run(texts: pa.Array) -> pa.Array:
        tables = _tables(_hash_paragraphs(texts), len(texts), cells)
        return pa.array(
            [base64.b64encode(table.tobytes()) for table in tables], pa.string()
        )

    return make_text_udf(run, "string")(to_utf8_bytes(text))


def compare_texts(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """How two versions differ, from tables that are made larger until their difference peels.

    ``removed`` and ``added`` are the digests of the paragraphs in only one version, ``likeness`` is
    the share of the bytes of all paragraphs that are in both, and ``cells`` the size that it took.
    A null text is empty, and two texts without paragraphs have a likeness of 1.
    """
    _validate_cell_count(cells)

    def run(olds: pa.Array, news: pa.Array) -> pa.Array:
        sides = _hash_paragraphs(olds), _hash_paragraphs(news)
        waiting, size, results, rows = np.arange(len(olds)), cells, [], []
        while len(waiting) or not results:
            tables = (
                _tables(side.of_rows(waiting), len(waiting), size) for side in sides
            )
            result, peeled = _decode_difference(*tables)
            results.append(result.filter(peeled))
            rows.append(waiting[peeled])
            waiting, size = waiting[~peeled], size * _GROWTH_FACTOR
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(rows)))

    return make_text_udf(run, _DIFFERENCE_TYPE)(to_utf8_bytes(old), to_utf8_bytes(new))


def compare_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """The same from stored fingerprints. Null if they differ in too much, or are not this size."""
    size = cells * _CELL_DTYPE.itemsize

    def run(olds: pa.Array, news: pa.Array) -> pa.Array:
        sides = [Ragged.of_binary(side.fill_null(b"")) for side in (olds, news)]
        rows = np.flatnonzero((sides[0].lengths == size) & (sides[1].lengths == size))
        tables = (
            side.take(rows).values.view(_CELL_DTYPE).reshape(-1, cells)
            for side in sides
        )
        result, peeled = _decode_difference(*tables)
        places = np.full(len(olds), -1)
        places[rows[peeled]] = np.flatnonzero(peeled)
        return result.take(pa.array(places, mask=places < 0))

    tables = (try_to_binary(side, lit("base64")) for side in (old, new))
    return make_text_udf(run, _DIFFERENCE_TYPE)(*tables)


def paragraph_digest(paragraph: bytes) -> int:
    return int.from_bytes(hashlib.sha256(paragraph).digest()[:8], signed=True)


class _Paragraphs(NamedTuple):
    """Paragraphs of several texts, ordered by the row of their text."""

    row: np.ndarray
    digest: np.ndarray
    size: np.ndarray
    sign: np.ndarray

    def of_rows(self, rows: np.ndarray) -> "_Paragraphs":
        """Those of the given, ascending rows, which are numbered anew."""
        chosen = np.isin(self.row, rows)
        return _Paragraphs(
            rows.searchsorted(self.row[chosen]), *(f[chosen] for f in self[1:])
        )


def _hash_paragraphs(texts: pa.Array) -> _Paragraphs:
    found = {
        (row, paragraph_digest(paragraph)): len(paragraph)
        for row, text in enumerate(texts.to_pylist())
        for line in map(bytes.strip, text.split(b"\n"))
        for paragraph in (
            _split_into_chunks(line) if len(line) > _LONG_LINE else (line,)
        )
        if paragraph
    }
    rows, digests = np.array(list(found), np.int64).reshape(-1, 2).T
    return _Paragraphs(
        rows, digests, np.fromiter(found.values(), np.int64), np.ones_like(rows)
    )


def _split_into_chunks(line: bytes) -> list[bytes]:
    """Cut before each marked window that does not closely follow another one."""
    windows = np.ndarray(len(line) - _WINDOW + 1, "<u8", line, strides=(1,))
    marks = np.flatnonzero(windows * _MULTIPLIER < 1 << 64 - _ZERO_BITS)
    cuts = marks[np.diff(marks, prepend=0) >= _MIN_PIECE].tolist()
    return [line[start:end] for start, end in pairwise([0, *cuts, len(line)])]


def _tables(paragraphs: _Paragraphs, count: int, cells: int) -> np.ndarray:
    tables = np.zeros((count, cells), _CELL_DTYPE)
    _insert_paragraphs(tables, paragraphs)
    return tables


def _insert_paragraphs(tables: np.ndarray, paragraphs: _Paragraphs) -> None:
    """Add each paragraph, times its sign, to one cell in each third of its row's table."""
    row, digest, size, sign = paragraphs
    part = tables.shape[1] // _NUM_HASHES
    fields = {
        "count": 1,
        "digest": digest,
        "size": size,
        "check": _checksum(digest, size),
    }
    for number in range(_NUM_HASHES):
        cell = number * part + (splitmix64(digest + number) % part).astype(np.int64)
        for name, values in fields.items():
            np.add.at(
                tables[name], (row, cell), (sign * values).astype(_CELL_DTYPE[name])
            )


def _decode_difference(old: np.ndarray, new: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Subtract and peel. Returns what was recovered, and the rows in which that is everything."""
    left = old.copy()
    for name in _CELL_DTYPE.names:
        left[name] -= new[name]
    row, digest, size, sign = _peel(left)
    both = (old["size"].sum(axis=1) + new["size"].sum(axis=1)) // _NUM_HASHES
    differing = np.bincount(row, size, len(old))
    likeness = np.divide(
        both - differing, both + differing, np.ones(len(old)), where=both > 0
    )
    result = make_struct_array(
        likeness=likeness,
        removed=Ragged.of_rows(digest[sign > 0], row[sign > 0], len(old)).to_lists(),
        added=Ragged.of_rows(digest[sign < 0], row[sign < 0], len(old)).to_lists(),
        cells=np.full(len(old), old.shape[1], np.int32),
    )
    return result, ~left.view(np.uint8).any(axis=1)


def _peel(tables: np.ndarray) -> _Paragraphs:
    """Take out paragraphs that are alone in a cell for as long as there are any."""
    peeled = [np.empty((4, 0), np.int64)]
    for _ in range(tables.shape[1]):
        row, cell = np.nonzero(np.abs(tables["count"]) == 1)
        sign = tables["count"][row, cell].astype(np.int64)
        digest = sign * tables["digest"][row, cell]
        size = sign * tables["size"][row, cell]
        alone = (sign * _checksum(digest, size)).astype(np.int32) == tables["check"][
            row, cell
        ]
        if not alone.any():
            break
        peeled.append(
            _deduplicate_paragraphs(np.array([row, digest, size, sign])[:, alone])
        )
        _insert_paragraphs(tables, _Paragraphs(*peeled[-1][:3], -peeled[-1][3]))
    return _Paragraphs(*_deduplicate_paragraphs(np.hstack(peeled)))


def _deduplicate_paragraphs(paragraphs: np.ndarray) -> np.ndarray:
    ordered = paragraphs[:, np.lexsort((paragraphs[1], paragraphs[0]))]
    return ordered[:, run_start_mask(ordered[0], ordered[1])]


def _checksum(digest: np.ndarray, size: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(digest).view(np.int64) + size).astype(np.int32)


def _validate_cell_count(cells: int) -> None:
    if cells < _NUM_HASHES or cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")
