"""Tokenization with the tokenizers library, caching the token IDs of each distinct word.

Byte-level tokenizers never merge tokens across certain boundaries, such as the space before a
word. Texts are split into chunks at those boundaries, and each chunk's token IDs are cached.
"""

import os
import re
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gleanery.llm.arrays import WHITESPACE_BYTES, Ragged, make_byte_lookup
from gleanery.llm.tasks import cache_per_worker

# Bytes of text chunked per batch. Larger batches need fewer cache lookups for frequent words.
TOKEN_SLICE_BYTES = 3 << 20
# Holds about 1.5 million words.
CACHE_BYTES = 48 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
# Chunking is disabled for a tokenizer if it changes the token IDs of this text.
_PROBE_TEXT = (
    "It's  one,two. A\n\n b:c; d!? é   12 345\tx \r\nΣΑΣ of the.\nab.c (d) 'll  "
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Return the text boundaries plus interior offsets that no byte-level pre-token spans."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    starts_word = (curr_byte == ord(" ")) & ~make_byte_lookup(
        WHITESPACE_BYTES + _UNICODE_SPACE_LEAD_BYTES
    )[next_byte]
    starts_whitespace = (
        make_byte_lookup(WHITESPACE_BYTES)[curr_byte]
        & (prev_byte > ord(" "))
        & (prev_byte < 127)
    )
    starts_punctuation = (
        make_byte_lookup(b",.;:!?")[curr_byte]
        & make_byte_lookup(string.ascii_letters.encode())[prev_byte]
    )
    is_boundary[
        candidates[
            (starts_word & ~is_boundary[candidates + 1])
            | starts_whitespace
            | starts_punctuation
        ]
    ] = True
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Maps text chunks to sequences of 32-bit integers, memoizing the results of ``encode_fn``."""

    def __init__(
        self, encode_fn: Callable[[bytes], bytes], max_bytes: int = CACHE_BYTES
    ):
        self._translate = encode_fn
        self._max_bytes = max_bytes
        self._chunks = self._numbers = pa.array([], pa.binary())

    def make_room(self) -> bool:
        """Clear the cache if it exceeds its size limit, and return whether it was cleared."""
        is_full = self._chunks.nbytes + self._numbers.nbytes > self._max_bytes
        if is_full:
            self._chunks = self._numbers = pa.array([], pa.binary())
        return is_full

    def apply(self, texts: Ragged, boundaries: np.ndarray) -> Ragged:
        chunks = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        encoded = Ragged.of_binary(
            self._look_up(chunks.dictionary).take(chunks.indices), "<u4"
        )
        return Ragged(
            encoded.values, encoded.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        positions = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = list(map(self._translate, misses.to_numpy(zero_copy_only=False)))
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._numbers = pa.concat_arrays(
            [self._numbers, pa.array(encoded, pa.binary())]
        )
        # The allocator would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
        return self._numbers.take(cache_indices)


class Encoder:
    """Encodes texts to the same IDs as tokenizing them whole, without adding special tokens.

    Special token strings in the input are treated as plain text. Invalid UTF-8 decodes to U+FFFD.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, _spelling(self._tokenizer)
        self._cache = ChunkCache(self._encode_chunk)
        probe = Ragged.of_binary(pa.array([_PROBE_TEXT.encode()]))
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = (
            self._cache.apply(probe, find_chunk_boundaries(probe)).values.tolist()
            == expected_ids
        )

    def encode(self, array: pa.Array) -> Ragged:
        texts = Ragged.of_binary(array)
        self._cache.make_room()
        return self._cache.apply(
            texts, find_chunk_boundaries(texts) if self._may_cut else texts.offsets
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._spelling and _PLAIN_WORD_PATTERN.fullmatch(text):
            token_ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that reproduces the tokenizer's preprocessing of plain words.

    Returns None unless that preprocessing is a per-character mapping. Translated words can be
    passed directly to the model, which is three times as fast as the full pipeline.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None or not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in f" {_LETTERS}"}
    probe_words = _LETTERS * 2, f" {_LETTERS * 2}"
    return (
        char_map
        if all(pre_tokenize(word) == [word.translate(char_map)] for word in probe_words)
        else None
    )


class Vocabulary:
    """A tokenizer for use in Spark tasks, together with its end-of-document token ID.

    The tokenizer file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text("utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.bits = max(max_token_id.bit_length(), 1)
        self.dtype = "<u2" if self.bits <= 16 else "<u4"
        self._end_id = end_id
        self._encoder = cache_per_worker(spark, Encoder, tokenizer_json)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token IDs, followed by the end-of-document ID."""
        token_ids = self._encoder().encode(texts)
        values = np.insert(
            token_ids.values.astype(self.dtype), token_ids.offsets[1:], self._end_id
        )
        return Ragged(values, token_ids.offsets + np.arange(len(token_ids.offsets)))
