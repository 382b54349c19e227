import random
from collections import Counter

import pytest
import tiktoken

from gleanery.llm.byte_bpe import WORD_PATTERN, decode, encode, read_ranks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_FRAGMENTS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import final_plan, create_df, records

# Synthetic vocabulary: each single byte's rank is its byte value.
TINY_VOCAB = {bytes([byte]): byte for byte in range(256)} | {
    b"bc": 256,
    b"ab": 257,
    b"aa": 258,
}


def test_encode_matches_tiktoken_and_round_trips(spark, small_batches, vocabulary):
    ranks = read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(0)
    rows = [*generate_rows(30), *EDGE_CASE_ROWS, (500, generate_text(500, 20_000))]
    rows += [
        (600 + n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40))) for n in range(200)
    ]
    rows += [
        (n, "".join(rng.choices("aabeéilnst漢", k=n)))
        for n in (100, 105, 110, 400, 900)
    ]
    rows += [(n, "=" * n) for n in (127, 128, 129, 1001)]
    encoded_df = encode(create_corpus_df(spark, rows), ranks, cache_bytes=50_000)
    actual = records(encoded_df.withColumn("bytes", decode("ids", ranks)))
    reference = tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert Counter(
        (row["doc_id"], row["bytes"], *row["ids"]) for row in actual
    ) == Counter(
        (doc_id, (text or "").encode(), *reference.encode_ordinary(text or ""))
        for doc_id, text in rows
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    ranks = TINY_VOCAB | {b"'s": 259}
    # Two letters and a digit recently added to Unicode, plus a sample of every plane with letters or digits.
    code_points = [
        0x88F,
        0x323B0,
        0x11DE0,
        *range(0, 0xD800, 61),
        *range(0xE000, 0x40000, 61),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    (row,) = records(
        encode(create_corpus_df(spark, [(1, text)]), ranks, table_bytes=len(text))
    )
    reference = tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert row["ids"] == reference.encode_ordinary(text)


def test_rejects_token_ranked_before_its_parts(spark):
    with pytest.raises(ValueError, match="xyz.*before its own parts"):
        encode(create_corpus_df(spark, []), TINY_VOCAB | {b"xyz": 259, b"xy": 260})


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    docs = create_df(
        spark, "doc_id long, text string", [(1, "abc"), (2, "aaa"), (3, "a" * 201)]
    )
    encoded_df = encode(docs, TINY_VOCAB)
    assert [row["ids"] for row in records(encoded_df)] == [
        [97, 256],
        [258, 97],
        [258] * 100 + [97],
    ]
    assert "Exchange" not in final_plan(encoded_df)


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids_df = create_df(
        spark, "ids array<int>", [([0xC3, 999, None, -1, 257],), ([],), (None,)]
    )
    decoded = records(ids_df.select(decode("ids", TINY_VOCAB).alias("bytes")))
    assert [row["bytes"] for row in decoded] == [b"\xc3ab", b"", None]


def test_accepts_empty_input_and_rejects_vocabulary_with_missing_bytes(spark):
    assert encode(create_corpus_df(spark, []), TINY_VOCAB).count() == 0
    with pytest.raises(ValueError, match="256 bytes"):
        encode(create_corpus_df(spark, []), {b"a": 0})
