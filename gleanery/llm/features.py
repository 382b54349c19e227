"""Extract sets of hashed term features from text."""

import string

import numpy as np
import pyarrow as pa

from gleanery.llm.arrays import (
    WHITESPACE_BYTES,
    Ragged,
    SpanHashes,
    make_byte_lookup,
    combine,
    lengths_to_offsets,
    concat_ranges,
    find_byte_runs,
)

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_STEM_BYTES = (4, 5, 6, 8)
_STRESSED_SHARE = 1 / 150


def words_and_stems(array: pa.Array) -> Ragged:
    """Hash each word and its byte prefixes, which approximate its stem. ASCII case is ignored.

    A term that is repeated frequently relative to the text's length adds a second feature.
    """
    texts = Ragged.of_binary(array)
    starts, ends = find_byte_runs(texts, make_byte_lookup(_WORD_BYTES)[texts.values])
    hashes = SpanHashes(_lowercase_bytes(texts))
    terms_per_word = 1 + np.searchsorted(_STEM_BYTES, ends - starts)
    term_starts = starts.repeat(terms_per_word)
    term_offsets = lengths_to_offsets(terms_per_word)
    term_ends = (
        term_starts + np.append(_STEM_BYTES, 0)[concat_ranges(0, terms_per_word)]
    )
    term_ends[term_offsets[1:] - 1] = ends
    word_offsets = starts.searchsorted(texts.offsets)
    terms, term_freqs = Ragged(
        _high_32_bits(hashes.of(term_starts, term_ends)), term_offsets[word_offsets]
    ).tally()
    is_frequent = term_freqs >= np.maximum(
        _STRESSED_SHARE * np.diff(word_offsets), 2
    ).repeat(terms.lengths)
    frequent_indices = np.flatnonzero(is_frequent)
    features = np.insert(
        terms.values, frequent_indices, ~terms.values[frequent_indices]
    )
    return Ragged(
        features, terms.offsets + frequent_indices.searchsorted(terms.offsets)
    )


def words_and_shapes(array: pa.Array) -> Ragged:
    """Hash token unigrams and bigrams, and token-shape n-grams up to trigrams.

    A token is a word or a run of punctuation. A word's shape encodes whether it is lowercase,
    uppercase or numeric, and whether it repeats one of the previous two tokens. A punctuation
    token is its own shape.
    """
    texts = Ragged.of_binary(array)
    byte_classes = (
        make_byte_lookup(_WORD_BYTES).astype(np.uint8)
        + ~make_byte_lookup(WHITESPACE_BYTES)
    )[texts.values]
    starts, ends = find_byte_runs(texts, byte_classes)
    tokens = SpanHashes(_lowercase_bytes(texts)).of(starts, ends)
    row_indices = Ragged(tokens, starts.searchsorted(texts.offsets)).rows()

    def lag(values: np.ndarray, steps: int) -> np.ndarray:
        shifted = np.zeros_like(values)
        shifted[steps:] = values[:-steps] * (
            row_indices[steps:] == row_indices[:-steps]
        )
        return shifted

    shape_lookup = make_byte_lookup(
        string.ascii_uppercase.encode()
    ) + 2 * make_byte_lookup(string.digits.encode())
    is_repeat = (tokens == lag(tokens, 1)) | (tokens == lag(tokens, 2))
    word_shapes = (1 + shape_lookup[texts.values[ends - 1]] + 3 * is_repeat).astype(
        np.uint64
    )
    shapes = np.where(byte_classes[starts] == 2, word_shapes, tokens)
    ngrams = [
        combine(*(lag(values, steps) for steps in range(n - 1, 0, -1)), values)
        for values, max_n in ((tokens, 2), (shapes, 3))
        for n in range(1, max_n + 1)
    ]
    offsets = starts.searchsorted(texts.offsets) * len(ngrams)
    return Ragged(_high_32_bits(np.column_stack(ngrams).ravel()), offsets).distinct()


def _lowercase_bytes(texts: Ragged) -> np.ndarray:
    return np.frombuffer(texts.values.tobytes().lower(), np.uint8)


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype("<u4")
