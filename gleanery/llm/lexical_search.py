"""Ranked lexical search using exact integer BM25 over K2-treaps of the term-document matrix.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Let N be the number of documents with at least one term and L the total term count. A document with
n terms has relative length m = 75 + (25 n N div L), and a term with frequency tf in it has impact
10^9 tf div (1000 tf + 12 m). A term with document frequency df has IDF weight
floor(1000 ln((2 N + 2) / (2 df + 1))). The score is the sum of weight * impact over query terms.

Each batch of a few MB of documents is indexed as a shard by the task that reads it, so texts and
postings are never shuffled. IDF weights are applied at query time, from counts summed over shards.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    zeroifnull,
)

from gleanery.llm.arrays import (
    TopKAccumulator,
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    find_byte_runs,
)
from gleanery.llm.k2_treap import K2Treap
from gleanery.llm.tasks import (
    select_id_and_bytes,
    rebatch_by_bytes,
    store,
    make_text_udf,
)
from gleanery.operators.ranking import top_n_per_group
from gleanery.sources.tables import create_empty_df

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# BM25 parameters: b in hundredths and k1 in tenths.
_LENGTH_PERCENT, _SATURATION_TENTHS = 25, 12
_IS_TERM_BYTE = np.array(
    [bool(re.match(TERM_PATTERN, chr(byte))) for byte in range(256)]
)
# Approximate total number of postings per batch of queries in a treap traversal.
_POSTINGS_PER_STEP = 1 << 20

# ``terms`` is the space-separated vocabulary in treap row order; ``holders`` is each term's df.
_SHARD_SCHEMA = "doc_ids array<long>, terms binary, holders binary, treap binary"
_HIT_SCHEMA = "number long, doc_id long, score long"


class LexicalIndex:
    """An inverted index of all document terms, stored as a Parquet table of shards at ``path``.

    Null or empty texts have no terms and never match. Rows with a null id are dropped, and
    duplicate rows are indexed as separate documents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, *, shard_bytes: int = 6 << 20
    ) -> "LexicalIndex":
        """Write a new index with about ``shard_bytes`` of text per shard, never splitting a doc."""
        texts = select_id_and_bytes(docs).dropna(subset="doc_id")
        length = make_text_udf(_count_terms, "long")("text").alias("length")
        totals = count_if(col("length") > 0), F.sum("length")
        num_docs, num_terms = texts.select(length).agg(*totals).first()

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards = (
                _build_shard(batch, num_docs, num_terms)
                for batch in rebatch_by_bytes(batches, shard_bytes)
            )
            return filter(None, shards)

        # Each row is a shard of a few MB, so the writer must check its buffer size after every row.
        writer = texts.mapInArrow(build_shards, _SHARD_SCHEMA).write
        writer = writer.option("parquet.page.size.row.check.min", 1)
        writer.option("parquet.block.size", 32 << 20).parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self, items: DataFrame, k: int, *, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        Each row of ``items`` (``item_id``, ``text``) is a separate query. Only positive scores are
        returned, and ties are broken by ascending ``doc_id``. Query terms are broadcast in blocks
        of about ``block_bytes``, and the index is scanned once per block.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_id = monotonically_increasing_id().alias("number")
        items = store(items.select(query_id, "item_id", col("text").cast("string")))
        hit_dfs = [create_empty_df(self._spark, _HIT_SCHEMA)]
        for block in _blocks(_extract_terms(items), block_bytes):
            hit_dfs.append(
                self._scan(
                    partial(_search_shards, k), self._weighted(block), _HIT_SCHEMA
                )
            )
        order = [desc("score"), "doc_id"]
        top_k_df = top_n_per_group(
            reduce(DataFrame.union, hit_dfs), ["number"], k, order, name="rank"
        )
        return top_k_df.join(items, "number").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Add ``factor`` (IDF weight times query term frequency), keeping only positive values."""
        (num_docs,) = self._shards.agg(zeroifnull(F.sum(F.size("doc_ids")))).first()
        encoded = block["term"].dictionary_encode()
        counts_df = self._scan(
            _count_document_frequencies, encoded.dictionary, "term long, holders long"
        )
        terms, sums = counts_df.groupBy("term").agg(F.sum("holders")).toArrow().columns
        doc_freqs = np.bincount(
            terms.to_numpy(), sums.to_numpy(), len(encoded.dictionary)
        )
        weights = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * n + 1)))
            for n in doc_freqs
        ]
        factors = np.array(weights)[encoded.indices] * block["repeats"].to_numpy()
        return block.append_column("factor", pa.array(factors)).filter(factors > 0)

    def _scan(self, func: Callable, payload: object, schema: str) -> DataFrame:
        """Broadcast ``payload`` and call ``func`` with it and each partition's shards."""
        broadcast = self._spark.sparkContext.broadcast(payload)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield func(
                broadcast.value,
                (row for batch in batches for row in zip(*batch.columns)),
            )

        result = store(self._shards.mapInArrow(scan_partition, schema))
        broadcast.unpersist()
        return result


def _extract_terms(items: DataFrame) -> DataFrame:
    lower = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = regexp_extract_all(lower, lit(TERM_PATTERN), 0).cast("array<binary>")
    return items.dropna(subset="text").select("number", terms)


def _count_terms(array: pa.Array) -> pa.Array:
    texts = Ragged.of_binary(array)
    starts, _ = find_byte_runs(texts, _IS_TERM_BYTE[texts.values])
    return pa.array(np.diff(starts.searchsorted(texts.offsets)))


def _build_shard(
    batch: pa.RecordBatch, num_docs: int, terms: int
) -> pa.RecordBatch | None:
    """Build one shard row from the documents that have terms, or return None if there are none.

    ``num_docs`` and ``terms`` are the corpus-wide document and term counts.
    """
    vocabulary, term_ids, lengths = _dictionary_encode_terms(
        Ragged.of_binary(batch["text"])
    )
    ids, lengths = batch["doc_id"].filter(lengths > 0), lengths[lengths > 0]
    if not len(ids):
        return None
    postings = np.sort(np.arange(len(ids)).repeat(lengths) << 32 | term_ids)
    run_starts = np.flatnonzero(run_start_mask(postings))
    columns = postings[run_starts] >> 32
    term_ids = postings[run_starts] & 0xFFFFFFFF
    term_freqs = np.diff(run_starts, append=len(postings))

    scaled_lengths = np.array(
        [_LENGTH_PERCENT * n * num_docs // terms for n in lengths.tolist()]
    )
    length_norms = _SATURATION_TENTHS * (100 - _LENGTH_PERCENT + scaled_lengths)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms[columns])

    # Sort by document frequency so rare terms are in adjacent rows and large grid cells stay empty.
    doc_freqs = np.bincount(term_ids).astype("<i4")
    order = np.argsort(-doc_freqs, kind="stable")
    treap = K2Treap.build(np.argsort(order)[term_ids], columns, impacts)
    term_list = pa.ListArray.from_arrays([0, len(order)], vocabulary.take(order))
    term_cols = {
        "terms": pc.binary_join(term_list, b" "),
        "holders": [doc_freqs[order].tobytes()],
    }
    return pa.record_batch(
        {"doc_ids": [ids.to_numpy()], **term_cols, "treap": [treap.to_bytes()]}
    )


def _dictionary_encode_terms(texts: Ragged) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term id of each occurrence, and the term count of each text."""
    is_term_byte = _IS_TERM_BYTE[texts.values]
    starts, ends = find_byte_runs(texts, is_term_byte)
    term_bytes = np.frombuffer(texts.values[is_term_byte].tobytes().lower(), np.uint8)
    encoded = (
        Ragged(term_bytes, lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    lengths = np.diff(starts.searchsorted(texts.offsets))
    return encoded.dictionary, encoded.indices.to_numpy(), lengths


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ``number``, ``term`` and ``repeats`` rows, never splitting a query."""
    rows, size = [], 0
    for query_id, terms in queries.toLocalIterator():
        for term, term_freq in Counter(map(bytes, terms)).items():
            rows.append({"number": query_id, "term": term, "repeats": term_freq})
            size += len(term) + 28
        if size >= block_bytes:
            yield pa.RecordBatch.from_pylist(rows)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _look_up(
    terms: pa.Array, vocabulary: pa.Scalar, doc_freqs: pa.Scalar
) -> list[np.ndarray]:
    """Return each term's treap row and document frequency in a shard (-1 and 0 if absent)."""
    shard_terms = pc.split_pattern(vocabulary, " ").values
    rows = pc.index_in(terms, shard_terms).fill_null(-1).to_numpy().astype(np.int64)
    return [rows, np.frombuffer(doc_freqs.as_buffer(), "<i4")[rows] * (rows >= 0)]


def _count_document_frequencies(
    terms: pa.Array, shards: Iterator[tuple]
) -> pa.RecordBatch:
    totals = sum(
        (_look_up(terms, *shard[1:3])[1] for shard in shards), np.zeros(len(terms), int)
    )
    return pa.record_batch(
        {"term": np.flatnonzero(totals), "holders": totals[totals > 0]}
    )


def _search_shards(
    k: int, block: pa.RecordBatch, shards: Iterator[tuple]
) -> pa.RecordBatch:
    """Return a partition's top ``k`` hits per query. Hits from earlier shards prune later ones."""
    query_ids, queries = np.unique(block["number"], return_inverse=True)
    top_k = TopKAccumulator(len(query_ids), k)
    factors = block["factor"].to_numpy()
    for ids, vocabulary, doc_freqs, treap_bytes in shards:
        treap = K2Treap.from_bytes(treap_bytes.as_py())
        ids = ids.values.to_numpy()
        rows, counts = _look_up(block["term"], vocabulary, doc_freqs)
        matched, posting_counts = np.flatnonzero(counts), np.bincount(queries, counts)
        batch_ids = (np.cumsum(posting_counts) // _POSTINGS_PER_STEP)[queries[matched]]
        for batch in (
            matched[batch_ids == batch_id] for batch_id in np.unique(batch_ids)
        ):
            treap.search(queries[batch], rows[batch], factors[batch], ids, top_k)
    query_idx, ids, scores = top_k.listed()
    return pa.record_batch(
        {"number": query_ids[query_idx], "doc_id": ids, "score": scores}
    )
