import pytest

from gleanery.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digest,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.llm.plain import split_paragraphs
from tests.support import create_df, records

LONG_TEXT = generate_text("long", 30_000)
TEXT_PAIRS = [(a, b) for _, a in EDGE_CASE_ROWS for _, b in EDGE_CASE_ROWS]
TEXT_PAIRS += [
    (
        generate_text(n, 10 * n),
        f"{generate_text(n, 6 * n)}\n{generate_text(-n - 1, 3 * n)}",
    )
    for n in range(100)
]
TEXT_PAIRS += [
    (LONG_TEXT, f"{LONG_TEXT}\nmore"),
    (LONG_TEXT, generate_text("other", 30_000)),
    ("a\nb\na\n", " b\r\n\na"),
]
SINGLE_LINE_TEXT = " ".join(generate_text("line", 2_000).split())
TEXT_PAIRS[:0] = [
    (SINGLE_LINE_TEXT, SINGLE_LINE_TEXT[5_000:]),
    ("\0" * 3_000, "\0" * 4_000),
    ("漢" * 900, SINGLE_LINE_TEXT),
]


@pytest.fixture
def versions(spark, small_batches):
    return create_df(spark, "old string, new string", TEXT_PAIRS)


def test_compare_texts_recovers_exact_paragraph_diff(versions):
    actual = records(versions.withColumn("diff", compare_texts("old", "new")))
    for row in actual:
        old, new = split_paragraphs(row["old"]), split_paragraphs(row["new"])
        assert row["diff"]["removed"] == sorted(map(paragraph_digest, old - new))
        assert row["diff"]["added"] == sorted(map(paragraph_digest, new - old))
        shared_bytes, union_bytes = (
            sum(map(len, paragraphs)) for paragraphs in (old & new, old | new)
        )
        assert row["diff"]["likeness"] == pytest.approx(
            shared_bytes / union_bytes if union_bytes else 1
        )
    small_diff_cells, large_diff_cells = (row["diff"]["cells"] for row in actual[-3:-1])
    assert small_diff_cells == 24 and large_diff_cells > 4000


def test_fingerprint_diff_matches_text_diff_or_is_null_when_over_capacity(versions):
    fingerprints_df = versions.withColumns(
        {"a": fingerprint("old"), "b": fingerprint("new")}
    )
    diff_columns = {
        "quick": compare_fingerprints("a", "b"),
        "full": compare_texts("old", "new"),
    }
    for row in records(fingerprints_df.withColumns(diff_columns)):
        assert (row["a"] == row["b"]) == (
            split_paragraphs(row["old"]) == split_paragraphs(row["new"])
        )
        assert row["quick"] == (row["full"] if row["full"]["cells"] == 24 else None)


def test_editing_long_line_changes_only_one_chunk(spark):
    edits = [
        (
            SINGLE_LINE_TEXT,
            f"{SINGLE_LINE_TEXT[:offset]}word{SINGLE_LINE_TEXT[offset:]}",
        )
        for offset in (0, 7_000, len(SINGLE_LINE_TEXT))
    ]
    diff_col = compare_fingerprints(fingerprint("old"), fingerprint("new"))
    for row in records(
        create_df(spark, "old string, new string", edits).select(diff_col.alias("d"))
    ):
        assert 0.75 < row["d"]["likeness"] < 1 and len(row["d"]["removed"]) == 1


def test_invalid_fingerprints_compare_to_null_and_empty_input_returns_no_rows(spark):
    invalid_df = create_df(spark, "a string, b string", [(None, None), ("AAAA", "?")])
    assert (
        records(invalid_df.select(compare_fingerprints("a", "b").alias("x")))
        == [{"x": None}] * 2
    )
    assert (
        invalid_df.limit(0).select(fingerprint("a"), compare_texts("a", "b")).count()
        == 0
    )
