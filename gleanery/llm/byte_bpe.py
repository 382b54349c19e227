"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Each task dictionary-encodes the words of its texts in order of first occurrence. Spark applies
the ranked merges to the bytes of each new word (see ``merges``), and the documents are then
reassembled from the words' token ids. Everything streams through one stage without a shuffle.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, get, transform

from gleanery.llm.arrays import Ragged
from gleanery.llm.expressions import let, large_literal
from gleanery.llm.merges import LONG_WORD_THRESHOLD, encode_words
from gleanery.llm.tasks import (
    select_id_and_bytes,
    coalesce_small_partitions,
    rebatch_by_bytes,
)
from gleanery.llm.tokens import (
    CACHE_BYTES,
    TOKEN_SLICE_BYTES,
    ChunkCache,
    find_chunk_boundaries,
)

# Pre-tokenization pattern for byte-level vocabularies. Merges never cross match boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A block holds documents as word indices, plus the words not yet sent since the last cache reset.
_BLOCK_SCHEMA = "restart boolean, words array<array<short>>, doc_ids array<long>, numbers array<binary>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    cache_bytes: int = CACHE_BYTES,
    table_bytes: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicate rows.

    Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. ``packed`` holds the
    same ids as little-endian 32-bit integers. A task clears its word cache when it reaches
    ``cache_bytes``, which does not affect results. If ``table_bytes`` gives the stored size of
    ``docs``, small partitions are coalesced so that they share a cache.
    """
    pre_tokenizer = _PreTokenizer(ranks)
    if table_bytes is not None:
        docs = coalesce_small_partitions(docs, table_bytes)
    blocks = select_id_and_bytes(docs).mapInArrow(
        lambda batches: _dictionary_encode_words(batches, pre_tokenizer, cache_bytes),
        _BLOCK_SCHEMA,
    )
    encoded = blocks.withColumn("words", encode_words(F.col("words"), ranks))
    return encoded.mapInArrow(
        _assemble_token_ids, "doc_id long, ids array<int>, packed binary"
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids."""
    by_rank = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    vocab = large_literal(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], "array<binary>"
    )
    # The casts only change the type: joining strings copies their bytes, even if invalid UTF-8.
    tokens = let(
        vocab.cast("array<string>"),
        lambda lookup: transform(ids, lambda i: get(lookup, i)),
    )
    return array_join(tokens, "").cast("binary")


class _PreTokenizer:
    """Splits text into words, and splits long words at byte pairs that occur in no token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._pattern = regex.compile(WORD_PATTERN)
        self._newer = _get_unsupported_characters()
        self._joinable = {pair for token in ranks for pair in pairwise(token)}

    def words(self, text: bytes) -> list[bytes]:
        words = [word.encode() for word in self._matches(text.decode(errors="replace"))]
        return (
            words
            if len(text) <= LONG_WORD_THRESHOLD
            else [p for word in words for p in self._parts(word)]
        )

    def _matches(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            "\N{REPLACEMENT CHARACTER}" if c in self._newer else c for c in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _parts(self, word: bytes) -> list[bytes]:
        split_points = (
            i for i, pair in enumerate(pairwise(word), 1) if pair not in self._joinable
        )
        return [
            word[start:end] for start, end in pairwise([0, *split_points, len(word)])
        ]


@cache
def _get_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers that tiktoken's Unicode tables lack and treat as symbols."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alnum_chars = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alnum_chars).difference(
        encoding.decode(encoding.encode_ordinary("".join(alnum_chars)))
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], pre_tokenizer: _PreTokenizer, cache_bytes: int
) -> Iterator[pa.RecordBatch]:
    num_sent, new_words = 0, {}

    def encode_chunk(chunk: bytes) -> bytes:
        words = pre_tokenizer.words(chunk)
        return struct.pack(
            f"<{len(words)}I",
            *(new_words.setdefault(w, num_sent + len(new_words)) for w in words),
        )

    chunk_cache = ChunkCache(encode_chunk, cache_bytes)
    for batch in rebatch_by_bytes(batches, TOKEN_SLICE_BYTES):
        was_reset = chunk_cache.make_room()
        num_sent, new_words = 0 if was_reset else num_sent + len(new_words), {}
        texts = Ragged.of_binary(batch["text"])
        word_indices = chunk_cache.apply(texts, find_chunk_boundaries(texts))
        words = Ragged.of_binary(pa.array(new_words, pa.binary()))
        columns = {
            "words": Ragged(words.values.astype(np.int16), words.offsets).to_lists(),
            "doc_ids": batch["doc_id"],
            "numbers": word_indices.to_binary(),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(col)], col)
            for name, col in columns.items()
        }
        yield pa.record_batch({"restart": [was_reset], **row})


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    dictionary = pa.array([], pa.binary())
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        new_entries = Ragged.of_lists(block["words"].flatten()).to_binary()
        dictionary = (
            new_entries
            if block["restart"][0].as_py()
            else pa.concat_arrays([dictionary, new_entries])
        )
        pa.default_memory_pool().release_unused()
        word_indices = Ragged.of_binary(block["numbers"].flatten(), "<u4")
        word_tokens = Ragged.of_binary(dictionary.take(word_indices.values), "<i4")
        ids = Ragged(word_tokens.values, word_tokens.offsets[word_indices.offsets])
        yield pa.record_batch(
            {
                "doc_id": block["doc_ids"].flatten(),
                "ids": ids.to_lists(),
                "packed": ids.to_binary(),
            }
        )
