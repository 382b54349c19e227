import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, lower

from gleanery.llm import exact_duplicates, sieve
from gleanery.llm.exact_duplicates import ExactDuplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples

LONG_TEXT = generate_text("long", 100_000)
ROWS = [
    *generate_rows(40),
    *EDGE_CASE_ROWS,
    *[(100, LONG_TEXT + " a"), (101, LONG_TEXT + " b"), (102, LONG_TEXT + "\r\n\ta")],
    *[
        (110, "one\x0b\x0ctwo"),
        (111, "one\xa0two"),
        (112, " one two"),
        (113, "One two"),
    ],
    *[(114, " "), (None, "only without ids"), (None, "only  without ids")],
    *((1000 - n, "a heap of copies") for n in range(60)),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [sorted(ids, key=lambda n: (n is None, n or 0)) for ids in groups.values()]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_groups_and_deduplicated_rows_match_brute_force(spark, rows):
    docs = create_corpus_df(spark, rows).withColumn("a.b", lit(1))
    expected_groups = expected_duplicate_groups(rows)
    groups_df = ExactDuplicates().groups(docs)
    assert Counter(
        collect_sorted_tuples(
            groups_df, "doc_id", "keep_id", "group_size", "kept", "row"
        )
    ) == Counter(
        (doc_id, ids[0], len(ids), position == 0, "own row")
        for ids in expected_groups
        for position, doc_id in enumerate(ids)
    )
    deduped_df = ExactDuplicates().drop(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_sorted_tuples(deduped_df, "doc_id", "text")
    ) <= set(rows)
    assert Counter(collect_sorted_tuples(deduped_df, "doc_id")) == Counter(
        (ids[0],) for ids in expected_groups
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark, monkeypatch):
    original_grouped = exact_duplicates._grouped
    hashed_dfs = []
    monkeypatch.setattr(
        exact_duplicates,
        "_grouped",
        lambda df: hashed_dfs.append(df) or original_grouped(df),
    )
    rows = [(n, "x" * n) for n in range(10, 50)] + [
        (n, f"{n}same") for n in range(100, 150)
    ]
    rows += [(1, "open one"), (2, "open two"), (3, "OPEN one")]
    deduplicator = ExactDuplicates(normalize=lower, prefix_bytes=4)
    assert collect_sorted_tuples(
        deduplicator.groups(create_corpus_df(spark, rows)).filter("NOT kept"), "doc_id"
    ) == [(3,)]
    assert collect_sorted_tuples(hashed_dfs[0], "doc_id") == [(1,), (2,), (3,)]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    docs = spark.range(30_000).toDF("doc_id")
    target_ids_df = docs.filter("doc_id % 10 = 0")
    for max_words, max_matches in ((1 << 20, 3_100), (4, 30_000)):
        monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
        matched_df, unmatched_df = sieve.split_by_bloom_filter(docs, target_ids_df)
        assert target_ids_df.subtract(matched_df).isEmpty()
        assert 30_000 - unmatched_df.count() == matched_df.count() <= max_matches
