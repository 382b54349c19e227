"""Exact substring deduplication across a corpus, using sparse suffix arrays.

A suffix array of the whole corpus is too large to build. However, identical text windows select
identical anchors (see ``snippets``), so the suffixes at each anchor can be sorted independently:

1. Shuffle only the anchor hashes to find the anchors that occur more than once.
2. Partition the snippets around those anchors by anchor and sort them (see ``suffix_sort``).
3. Remove every occurrence of a window except the first from its document.

Frequent anchors, such as those in boilerplate, would skew the shuffle. Their snippets are
partitioned by full text instead, and the distinct ones go through steps 1 and 2 again with whole
windows as anchors. Hashing and frequent-anchor sampling only affect partitioning; the result is
exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from gleanery.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    make_struct_array,
)
from gleanery.llm.snippets import (
    POSITION_COLUMNS,
    Anchors,
    find_duplicate_snippets,
    extract_spans,
    find_anchors,
    merge_spans,
    find_repeated_spans,
)
from gleanery.llm.tasks import (
    rebatch_by_bytes,
    store,
    make_text_udf,
    to_utf8_bytes,
    rebatch_by_key,
)

_CUT_TYPE = "struct<kept: binary, starts: array<long>, ends: array<long>>"
# Each row is either a snippet or, if text is null, a confirmed duplicate span.
_STRETCH_SCHEMA = "doc long, version long, start int, end int, text binary"
_SNIPPET_SCHEMA = f"{_STRETCH_SCHEMA}, key long, lead int, frequent boolean"

# An anchor is frequent if it has at least _PROBE_HITS hits in a _PROBE_SHARE sample of the texts.
# Only the top _MAX_FREQUENT are broadcast; any anchor beyond that cap accounts for less than a
# millionth of all occurrences.
_PROBE_SHARE = 1 / 32
_PROBE_HITS = 12
_MAX_FREQUENT = 1_000_000
_WINDOWS_PER_STRETCH = 1 << 20
_SNIPPETS_PER_COMBINE = 1 << 17
_SNIPPETS_PER_SORT = 1 << 13


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 100, whole_characters: bool = False
) -> DataFrame:
    """Add ``kept``, the remaining UTF-8 bytes of ``text``, and ``removed``, the deleted spans.

    A byte is removed if it is part of a ``min_bytes``-long substring that also starts earlier:
    in a document with a smaller id, or at a lower offset in the same document. Matching is done on
    the original input. With ``whole_characters``, a character is removed only if all of its bytes
    are, so ``kept`` is valid UTF-8.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    doc = coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc")
    version = xxhash64(to_utf8_bytes()).alias("version")
    segments_df = _split_into_segments(
        docs.select(doc, version, to_utf8_bytes().alias("text")), min_bytes
    )
    results_df = _RepeatSearch(
        segments_df, min_bytes, anchor=max(min_bytes // 3, 1)
    ).run()
    deferred_df = results_df.filter(col("text").isNotNull()).drop("end")
    if not deferred_df.isEmpty():
        results_df = results_df.union(
            _RepeatSearch(deferred_df, min_bytes, anchor=min_bytes).run()
        )
    spans_df = (
        results_df.filter(col("text").isNull())
        .groupBy("doc", "version")
        .agg(flatten(collect_list(F.array("start", "end"))).alias("spans"))
    )

    remove_spans_udf = make_text_udf(
        lambda text, spans: _cut(text, spans, whole_characters), _CUT_TYPE
    )
    joined_df = docs.select(doc, version, struct("*").alias("row")).join(
        spans_df.hint("shuffle_hash"), ["doc", "version"], "left"
    )
    deduped_df = joined_df.select(
        "row", remove_spans_udf(to_utf8_bytes("row.text"), "spans").alias("cut")
    )
    removed = arrays_zip(col("cut.starts").alias("start"), col("cut.ends").alias("end"))
    row = col("row").withField("kept", col("cut.kept")).withField("removed", removed)
    return deduped_df.select(row.alias("row")).select("row.*")


def count_removed_bytes(removed: Column | str = "removed") -> Column:
    """Return the total size in bytes of the spans removed by ``remove_repeated_substrings``."""
    return aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _split_into_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Split long texts so each window is in exactly one segment, whose offset is ``start``."""
    last_start = greatest(length("text") - window, lit(0))
    starts = explode(sequence(lit(0), last_start, lit(_WINDOWS_PER_STRETCH)))
    segment = substring("text", col("start") + 1, _WINDOWS_PER_STRETCH + window - 1)
    return texts_df.withColumn("start", starts).select(
        *POSITION_COLUMNS, segment.alias("text")
    )


class _RepeatSearch:
    """A single search pass for repeated windows in text segments, with a fixed anchor length."""

    def __init__(self, segments_df: DataFrame, window: int, anchor: int):
        # Join key collisions are harmless: colliding segments only receive some extra anchors.
        join_key = col("doc").bitwiseXOR(shiftleft(col("start").cast("long"), 32))
        self._texts = segments_df.withColumn("address", join_key)
        self._tasks = _RepeatSearchTasks(window, anchor)

    def run(self) -> DataFrame:
        """Return the duplicate spans and the distinct, unsearched snippets of frequent anchors."""
        tasks = self._tasks
        frequent_broadcast = self._texts.sparkSession.sparkContext.broadcast(
            self._frequent_anchors()
        )
        anchor_counts_df = self._texts.select("address", "text").mapInArrow(
            lambda batches: tasks.sightings(batches, frequent_broadcast.value),
            _RepeatSearchTasks.SIGHTING_SCHEMA,
        )
        shared_anchors_df = (
            anchor_counts_df.withColumn(
                "total", F.sum("times").over(Window.partitionBy("anchor"))
            )
            .filter(col("total") > 1)
            .repartition("address")
            .groupBy("address")
            .agg(collect_list("anchor").alias("shared"))
        )
        joined_df = self._texts.join(
            store(shared_anchors_df).hint("shuffle_hash"), "address", "left"
        )
        snippets_df = joined_df.mapInArrow(
            lambda batches: tasks.snippets(batches, frequent_broadcast.value),
            _SNIPPET_SCHEMA,
        )
        partition_key = (
            when(col("text").isNull(), xxhash64(*POSITION_COLUMNS))
            .when(col("frequent"), xxhash64("text"))
            .otherwise(col("key"))
        )
        partitioned_df = (
            snippets_df.withColumn("key", partition_key)
            .repartition("key")
            .sortWithinPartitions("key")
        )
        return store(partitioned_df.mapInArrow(tasks.compare, _STRETCH_SCHEMA))

    def _frequent_anchors(self) -> np.ndarray:
        tasks = self._tasks
        no_anchors = np.empty(0, np.int64)
        sample_df = self._texts.select("address", "text").sample(_PROBE_SHARE, seed=0)
        frequent_df = (
            sample_df.mapInArrow(
                lambda batches: tasks.sightings(batches, no_anchors),
                _RepeatSearchTasks.SIGHTING_SCHEMA,
            )
            .groupBy("anchor")
            .count()
            .filter(col("count") >= _PROBE_HITS)
        )
        top_anchors_df = frequent_df.orderBy(desc("count")).limit(_MAX_FREQUENT)
        return np.sort(top_anchors_df.toArrow()["anchor"].to_numpy())


class _RepeatSearchTasks:
    """Executor-side ``mapInArrow`` functions for ``_RepeatSearch``."""

    SIGHTING_SCHEMA = "anchor long, address long, times int"

    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor

    def sightings(
        self, batches: Iterator[pa.RecordBatch], frequent: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each anchor per text, excluding frequent anchors."""
        for batch in rebatch_by_bytes(batches):
            anchors = find_anchors(
                Ragged.of_binary(batch["text"]), self._window, self._anchor
            )
            anchors = anchors[~_isin_sorted(anchors.hash, frequent)]
            anchors = anchors[np.argsort(anchors.hash, kind="stable")]
            group_starts = np.flatnonzero(run_start_mask(anchors.hash, anchors.row))
            yield pa.record_batch(
                {
                    "anchor": anchors.hash[group_starts],
                    "address": batch["address"].take(anchors.row[group_starts]),
                    "times": np.diff(group_starts, append=len(anchors.hash)).astype(
                        np.int32
                    ),
                }
            )

    def snippets(
        self, batches: Iterator[pa.RecordBatch], frequent: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the snippets of shared and frequent anchors, deduplicating before the shuffle."""
        buffered: list[pa.RecordBatch] = []
        for batch in rebatch_by_bytes(batches):
            texts = Ragged.of_binary(batch["text"])
            shared_anchors = Ragged.of_lists(batch["shared"])
            anchors = find_anchors(texts, self._window, self._anchor)
            is_shared = _isin_sorted(anchors.hash, np.sort(shared_anchors.values))
            anchors = anchors[is_shared | _isin_sorted(anchors.hash, frequent)]
            for offset in range(0, len(anchors.hash), _SNIPPETS_PER_COMBINE):
                chunk = anchors[offset : offset + _SNIPPETS_PER_COMBINE]
                buffered.append(
                    _build_snippets(
                        batch, texts, chunk, _isin_sorted(chunk.hash, frequent)
                    )
                )
                if sum(map(len, buffered)) >= _SNIPPETS_PER_COMBINE:
                    yield from _deduplicate_snippets(pa.concat_batches(buffered))
                    buffered = []
        if buffered:
            yield from _deduplicate_snippets(pa.concat_batches(buffered))

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key", _SNIPPETS_PER_SORT):
            results = [batch.filter(batch["text"].is_null())]
            snippets = batch.filter(batch["text"].is_valid())
            if self._anchor < self._window:
                is_frequent = snippets["frequent"].to_numpy(zero_copy_only=False)
                results += _deduplicate_snippets(snippets.filter(is_frequent))
                snippets = snippets.filter(~is_frequent)
            starts, ends = find_repeated_spans(snippets, self._window)
            offsets = snippets["start"].to_numpy()
            results.append(
                _build_span_batch(snippets, offsets + starts, offsets + ends)
            )
            yield pa.concat_batches(results).select([*POSITION_COLUMNS, "end", "text"])


def _build_snippets(
    batch: pa.RecordBatch, texts: Ragged, anchors: Anchors, is_frequent: np.ndarray
) -> pa.RecordBatch:
    offset_delta = (batch["start"].to_numpy() - texts.offsets[:-1])[anchors.row]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(anchors.row),
            "version": batch["version"].take(anchors.row),
            "start": (anchors.start + offset_delta).astype(np.int32),
            "end": (anchors.end + offset_delta).astype(np.int32),
            "text": extract_spans(texts.values, anchors.start, anchors.end),
            "key": anchors.hash,
            "lead": (anchors.at - anchors.start).astype(np.int32),
            "frequent": is_frequent,
        }
    )


def _deduplicate_snippets(snippets: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Keep each snippet's first occurrence; emit the rest as spans, as all their windows repeat."""
    first_indices, is_duplicate = find_duplicate_snippets(snippets)
    duplicates = snippets.filter(is_duplicate)
    spans = _build_span_batch(
        duplicates, duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
    )
    return [snippets.take(first_indices), spans]


def _build_span_batch(
    snippets: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert one span per snippet to null-text rows, merged per document, skipping empty spans."""
    doc = snippets["doc"].to_numpy()
    version = snippets["version"].to_numpy()
    rows = np.flatnonzero(ends > starts)
    rows = rows[np.lexsort((version[rows], doc[rows]))]
    group_ids = np.cumsum(run_start_mask(doc[rows], version[rows]))
    first_indices, merged_ends = merge_spans(group_ids, starts[rows], ends[rows])
    selected = snippets.take(rows[first_indices])
    overrides = {
        "start": starts[rows[first_indices]].astype(np.int32),
        "end": merged_ends.astype(np.int32),
        "text": pa.nulls(len(selected), selected["text"].type),
    }
    columns = [overrides.get(name, selected[name]) for name in selected.schema.names]
    return pa.record_batch(columns, schema=selected.schema)


def _cut(
    text_array: pa.Array, span_bounds: pa.Array, whole_characters: bool
) -> pa.Array:
    """Remove spans, given as alternating start and end offsets, from each text."""
    texts = Ragged.of_binary(text_array)
    spans = Ragged.of_lists(span_bounds)
    rows, starts = spans.rows()[::2], spans.values[::2]
    first_indices, ends = merge_spans(rows, starts, spans.values[1::2])
    rows, row_offsets = rows[first_indices], texts.offsets[rows[first_indices]]
    starts, ends = row_offsets + starts[first_indices], row_offsets + ends
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )
        rows, row_offsets, starts, ends = (
            array[starts < ends] for array in (rows, row_offsets, starts, ends)
        )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed = [
        Ragged.of_rows(positions - row_offsets, rows, len(texts))
        for positions in (starts, ends)
    ]
    kept = Ragged(
        texts.values[keep_mask],
        lengths_to_offsets(texts.lengths - removed[0].sums(ends - starts)),
    )
    return make_struct_array(
        kept=kept.to_binary(), starts=removed[0].to_lists(), ends=removed[1].to_lists()
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
