"""Extraction and comparison of snippets, the text fragments that ``repeats`` shuffles to a task.

Each window of a text selects an anchor (a minimizer): its substring of a fixed, shorter length
with the smallest hash. Identical windows select the same anchor at the same relative offset,
wherever they occur. A snippet covers the consecutive windows that select the same anchor
occurrence, so each window belongs to exactly one snippet.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gleanery.llm.arrays import Ragged, SpanHashes, lengths_to_offsets, run_start_mask
from gleanery.llm.suffix_sort import sort_suffixes

# Columns that locate a snippet or span. ``version`` distinguishes texts that share an id.
POSITION_COLUMNS = ("doc", "version", "start")


@dataclass(frozen=True)
class Anchors:
    """Anchor occurrences, each with the byte range ``[start, end)`` of its snippet."""

    hash: np.ndarray
    row: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Anchors":
        return Anchors(*(field[index] for field in vars(self).values()))


def find_anchors(texts: Ragged, window: int, anchor_length: int) -> Anchors:
    """Return the anchors of all windows, with offsets into ``texts.values``. Leftmost wins ties."""
    if len(texts.values) < window:
        return Anchors(*np.empty((5, 0), np.int64))
    hashes = SpanHashes(texts.values).of_every(anchor_length)
    keys = hashes & np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    min_positions = _sliding_minimum(keys, window - anchor_length + 1).astype(np.uint32)
    window_start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary = np.append(run_start_mask(min_positions), True)
    for positions in (texts.offsets, window_start_limits):
        is_boundary[np.minimum(positions, len(min_positions))] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    rows = texts.row_at(boundaries[:-1])
    anchor_offsets = min_positions[starts].astype(np.int64)
    anchors = Anchors(
        hashes[anchor_offsets].view(np.int64),
        rows,
        anchor_offsets,
        starts,
        boundaries[1:] - 1 + window,
    )
    return anchors[starts < window_start_limits[rows]]


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping spans of ``data`` into a binary array."""
    lengths = ends - starts
    rows = _gather_windows(data, starts, lengths.max(initial=1))
    in_span = np.arange(rows.shape[1]) < lengths[:, None]
    return Ragged(rows[in_span], lengths_to_offsets(lengths)).to_binary()


def find_duplicate_snippets(snippets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index for each text's earliest occurrence, and a mask of later occurrences."""
    text_ids = snippets["text"].dictionary_encode().indices.to_numpy()
    is_duplicate = _is_later_occurrence(text_ids, _rank_by_corpus_position(snippets))
    _, first_indices = np.unique(text_ids[~is_duplicate], return_index=True)
    return np.flatnonzero(~is_duplicate)[first_indices], is_duplicate


def find_repeated_spans(
    snippets: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the span in each snippet covered by previously seen windows.

    The batch must contain all snippets of its anchors, sorted by ``key``. Two suffix arrays are
    built: a forward one over the text starting at each anchor, and a backward one over the reversed
    text before it. Two windows that start ``lead`` bytes before their anchors are equal if they
    share a ``lead``-byte prefix in the backward array and the remaining bytes in the forward one.
    The span is empty for snippets with no repeated window.
    """
    texts = Ragged.of_binary(snippets["text"])
    keys = snippets["key"].to_numpy()
    prefix_lengths = snippets["lead"].to_numpy().astype(np.int64)
    suffix_lengths = texts.lengths - prefix_lengths
    anchor_offsets = texts.offsets[:-1] + prefix_lengths
    max_lead = int(prefix_lengths.max(initial=0))
    forward = sort_suffixes(
        _gather_windows(texts.values, anchor_offsets, window), suffix_lengths, keys
    )
    reversed_prefixes = _gather_windows(
        texts.values[::-1], len(texts.values) - anchor_offsets, max_lead + 1
    )
    backward = sort_suffixes(reversed_prefixes, prefix_lengths, keys)

    ranks = _rank_by_corpus_position(snippets)
    starts, ends = np.zeros((2, len(texts)), np.int64)
    for lead in range(max_lead + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= lead) & (suffix_lengths >= window - lead)
        )
        content_ids = _prefix_class_ids(*forward, window - lead)[candidates] * len(
            texts
        )
        content_ids += _prefix_class_ids(*backward, lead)[candidates]
        duplicates = candidates[_is_later_occurrence(content_ids, ranks[candidates])]
        starts[duplicates] = prefix_lengths[duplicates] - lead
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return starts, ends


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group; return each run's first span index and end."""
    order = np.lexsort((starts, group_ids))
    group_offsets = group_ids[order].astype(np.int64) << 32
    running_max_ends = np.maximum.accumulate(group_offsets + ends[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (group_offsets + starts[order])[1:] > running_max_ends[:-1]
    return (
        order[is_run_start],
        (running_max_ends - group_offsets)[np.roll(is_run_start, -1)],
    )


def _prefix_class_ids(
    suffix_array: np.ndarray, lcp: np.ndarray, depth: int
) -> np.ndarray:
    """Assign each suffix an id shared by the suffixes with the same first ``depth`` bytes."""
    class_ids = np.empty_like(suffix_array)
    class_ids[suffix_array] = np.cumsum(lcp < depth) - 1
    return class_ids


def _rank_by_corpus_position(snippets: pa.RecordBatch) -> np.ndarray:
    """Dense-rank anchors by corpus position. Anchors from duplicate rows get the same rank."""
    doc, version, start = (snippets[name].to_numpy() for name in POSITION_COLUMNS)
    anchor_offsets = start + snippets["lead"].to_numpy()
    order = np.lexsort((anchor_offsets, version, doc))
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(
        run_start_mask(doc[order], version[order], anchor_offsets[order])
    )
    return ranks


def _is_later_occurrence(class_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    unique_ids, inverse = np.unique(class_ids, return_inverse=True)
    min_ranks = np.full(len(unique_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, inverse, ranks)
    return ranks > min_ranks[inverse]


def _gather_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, width)), width)[starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
