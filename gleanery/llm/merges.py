"""Rank-based byte-level BPE merges, implemented with Spark's higher-order functions."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    flatten,
    get,
    lit,
    map_from_arrays,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gleanery.llm.expressions import let, large_literal

# Spark map lookups are linear scans, so the ranks are hashed into a prime number of small maps.
_NUM_BUCKETS = 32_749
# For words longer than this many bytes, merging all occurrences of a pair in one step is cheaper.
LONG_WORD_THRESHOLD = 128

# During merging, each token is bit-packed into one long. From high to low bits: the rank of its
# merge with the previous token, its position and its id. The minimum is therefore the next merge.
_ID_BITS, _RANK_SHIFT = 24, 32
_ID_MASK = (1 << _ID_BITS) - 1
_BELOW_RANK = (1 << _RANK_SHIFT) - 1
_NO_MERGE = 1 << _ID_BITS + _RANK_SHIFT


def encode_words(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Encode an array of words, each a non-empty array of byte values, into token ids per word.

    The adjacent pair whose concatenation has the lowest rank merges first; the leftmost wins ties.
    """
    _validate_ranks(ranks)
    byte_to_id = large_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<long>"
    )

    def encode_word(word: Column, rank_map: Column) -> Column:
        return let(
            transform(word, lambda byte: byte_to_id[byte]),
            lambda ids: when(
                size(ids) > LONG_WORD_THRESHOLD, _merge_by_rank(ids, rank_map)
            )
            .otherwise(_merge_sequentially(ids, rank_map))
            .cast("array<int>"),
        )

    return let(
        _build_rank_map(ranks),
        lambda rank_map: transform(words, lambda w: encode_word(w, rank_map)),
    )


def _validate_ranks(ranks: Mapping[bytes, int]) -> None:
    """Reject a vocabulary for which the short-word and long-word strategies would disagree."""
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) > _ID_MASK
    ):
        raise ValueError(
            "a vocabulary needs a rank for each of the 256 bytes, all below 2 ** 24"
        )
    for piece, rank in ranks.items():
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(f"the piece {piece!r} ranks before its own parts")
            i = pair_ranks.index(min(pair_ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a bucketed map from each mergeable token pair to its bit-shifted rank."""
    buckets: list[dict[int, int]] = [{} for _ in range(_NUM_BUCKETS)]
    for token, rank in ranks.items():
        for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
            if left in ranks and right in ranks:
                pair_key = (ranks[left] << _ID_BITS) + ranks[right]
                buckets[pair_key % _NUM_BUCKETS][pair_key] = rank << _RANK_SHIFT
    entries = large_literal(
        [[[*b], [*b.values()]] for b in buckets], "array<array<array<long>>>"
    )
    return transform(entries, lambda bucket: map_from_arrays(bucket[0], bucket[1]))


def _lookup_rank(rank_map: Column, left: Column, right: Column) -> Column:
    pair_key = shiftleft(left, _ID_BITS).bitwiseOR(right)
    return coalesce(rank_map[pair_key % _NUM_BUCKETS][pair_key], lit(_NO_MERGE))


def _merge_sequentially(ids: Column, rank_map: Column) -> Column:
    """Apply one lowest-rank merge per step, looking up only the two new pairs it creates."""

    def pack_token(token_id: Column, index: Column) -> Column:
        position_bits = shiftleft(index.cast("long"), _ID_BITS)
        return (
            _lookup_rank(rank_map, get(ids, index - 1), token_id)
            .bitwiseOR(position_bits)
            .bitwiseOR(token_id)
        )

    def merge_at(tokens: Column, best: Column, position: Column) -> Column:
        merged_id = shiftright(best, _RANK_SHIFT)
        next_token = get(tokens, position)
        left_rank = _lookup_rank(
            rank_map, get(tokens, position - 3).bitwiseAND(_ID_MASK), merged_id
        )
        right_rank = _lookup_rank(rank_map, merged_id, next_token.bitwiseAND(_ID_MASK))
        updated = array(
            left_rank.bitwiseOR(best.bitwiseAND(_BELOW_RANK - _ID_MASK)).bitwiseOR(
                merged_id
            ),
            right_rank.bitwiseOR(next_token.bitwiseAND(_BELOW_RANK)),
        )
        prefix = F.slice(tokens, 1, position - 2)
        suffix = F.slice(tokens, position + 2, LONG_WORD_THRESHOLD)
        return flatten(array(prefix, updated, suffix))

    def merge_step(tokens: Column, _: Column) -> Column:
        def apply_merge(best: Column) -> Column:
            position = array_position(tokens, best).cast("int")
            merged = let(position, lambda pos: merge_at(tokens, best, pos))
            return when(best < _NO_MERGE, merged).otherwise(tokens)

        return let(array_min(tokens), apply_merge)

    tokens = array_compact(aggregate(ids, transform(ids, pack_token), merge_step))
    return transform(tokens, lambda token: token.bitwiseAND(_ID_MASK))


def _merge_by_rank(ids: Column, rank_map: Column) -> Column:
    """Apply all merges of the lowest rank in each step, so at most one step is needed per rank.

    The result matches sequential merging, because in a trained vocabulary no token ranks before
    its own parts.
    """

    def build_state(tokens: Column) -> Column:
        pair_ranks = transform(
            tokens,
            lambda token_id, i: _lookup_rank(rank_map, token_id, get(tokens, i + 1)),
        )
        return let(
            pair_ranks,
            lambda ranks: struct(
                tokens.alias("ids"),
                ranks.alias("ranks"),
                array_min(ranks).alias("best"),
            ),
        )

    def merge_step(state: Column, _: Column) -> Column:
        markers = transform(
            state.ranks, lambda rank: when(rank == state.best, "+").otherwise("=")
        )
        # When pairs overlap, the leftmost one merges (m) and consumes the next token (x).
        actions = split(regexp_replace(array_join(markers, ""), r"\+.", "mx"), "")
        merged_id = shiftright(state.best, _RANK_SHIFT)
        merged = zip_with(
            state.ids,
            actions,
            lambda token_id, action: when(action == "m", merged_id).when(
                action == "=", token_id
            ),
        )
        return when(
            state.best < _NO_MERGE, let(array_compact(merged), build_state)
        ).otherwise(state)

    def run_merge_steps(state: Column, exponent: Column) -> Column:
        """Run ``2 ** exponent`` steps only if merges remain, as ``aggregate`` cannot exit early."""
        num_steps = (
            when(state.best < _NO_MERGE, F.pow(2, exponent)).otherwise(0).cast("int")
        )
        return aggregate(array_repeat(exponent, num_steps), state, merge_step)

    return aggregate(
        lit(list(range(_ID_BITS + 1))),
        build_state(ids),
        run_merge_steps,
        lambda state: state.ids,
    )
