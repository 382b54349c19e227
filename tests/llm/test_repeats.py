import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, coalesce, lit, xxhash64

from gleanery.llm import repeats
from gleanery.llm.repeats import remove_repeated_substrings
from gleanery.llm.suffix_sort import sort_suffixes
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import records


def sorted_suffixes(entries, bases=None):
    rows = np.array(
        [list(text.ljust(6, b"\xff")) for _, text in entries], np.uint8
    ).reshape(-1, 6)
    lengths = np.array([len(text) for _, text in entries], np.int64)
    return sort_suffixes(
        rows, lengths, np.array([group for group, _ in entries]), bases
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(st.integers(0, 2), max_size=6).map(bytes))
    ),
    st.sampled_from([None, [1, 1_000_003]]),
)
def test_sorts_suffixes_despite_hash_collisions(entries, bases):
    entries.sort(key=lambda entry: entry[0])
    order, lcp = sorted_suffixes(entries, bases)
    actual = [entries[index] for index in order]
    assert actual == sorted(entries)
    assert lcp.tolist() == [
        len(os.path.commonprefix([a, b])) if group == prev_group else -1
        for (prev_group, a), (group, b) in zip([(None, b""), *actual], actual)
    ]


def test_raises_on_unresolved_hash_collision():
    # With base 1, the hash is just the sum of the bytes.
    with pytest.raises(ValueError, match="collided"):
        sorted_suffixes([(0, b"ba"), (0, b"ab")], [1])


def assert_matches_brute_force(spark, rows, window):
    result_df = remove_repeated_substrings(
        create_corpus_df(spark, rows), min_bytes=window
    )
    tiebreaker = xxhash64(coalesce("text", lit("")))
    actual = records(
        result_df.orderBy(asc_nulls_last("doc_id"), tiebreaker).limit(len(rows) + 1)
    )
    assert len(actual) == len(rows)
    documents = list(
        dict.fromkeys((row["doc_id"], (row["text"] or "").encode()) for row in actual)
    )
    expected_spans = dict(
        zip(
            documents,
            plain.find_repeated_spans([text for _, text in documents], window),
        )
    )
    for row in actual:
        text = (row["text"] or "").encode()
        spans = expected_spans[row["doc_id"], text]
        assert [(span["start"], span["end"]) for span in row["removed"]] == spans
        assert row["kept"] == plain.remove_spans(text, spans)
        assert row["spans"] == "own spans"


def rows_with_repeats():
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    rows = [
        *generate_rows(30),
        *EDGE_CASE_ROWS,
        (700, generate_text(700, 9000) * 2),
        (701, "ab" * 400),
    ]
    for doc_id in range(100, 160):
        excerpt = passage[rng.randrange(200) :][: rng.choice([90, 99, 100, 101, 300])]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 20)}{excerpt}{generate_text(-doc_id, 20)}",
            )
        )
    return rows + [(doc_id, rows[3][1]) for doc_id in (-20, 200, 201, 201)]


def test_removes_repeated_passages_after_first_occurrence(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(repeats, "_WINDOWS_PER_STRETCH", 257)
    assert_matches_brute_force(spark, rows_with_repeats(), 100)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_overlapping_repeats_in_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("aé", k=rng.randrange(60)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, window)


def test_second_search_pass_for_frequent_anchors_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(repeats, "_PROBE_HITS", 5)
    assert_matches_brute_force(spark, rows_with_repeats(), 100)


def test_whole_characters_preserves_partially_covered_characters(spark):
    docs = create_corpus_df(spark, [(1, "©abcdeé"), (2, "éabcdeè")])
    result_df = (
        remove_repeated_substrings(docs, min_bytes=5, whole_characters=True)
        .orderBy("doc_id")
        .limit(3)
    )
    assert [row["kept"].decode() for row in records(result_df)] == ["©abcdeé", "éè"]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 100)
