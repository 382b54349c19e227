"""Tests for driver memory usage when fitting a classifier. All texts and labels are synthetic."""

import platform
import re
import tracemalloc
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import toxicity
from gleanery.llm.arrays import Ragged
from gleanery.llm.features import words_and_stems
from gleanery.llm.learning import Classifier, Examples, sample_examples
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import create_df


@pytest.fixture
def few_steps(monkeypatch):
    """Limit the gradient descent steps, since extra steps add runtime but no memory usage."""
    monkeypatch.setattr(toxicity, "_STEPS", 3)


def resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures what glibc holds"
)
def test_fit_releases_sample_memory(spark, few_steps):
    words_expr = "transform(sequence(1, 400), n -> md5(concat(id, '-', n)))"
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    labels = spark.range(2000).selectExpr("id AS doc_id", "id % 2 AS label")
    toxicity.fit(docs.limit(8), labels)
    rss_before = resident_bytes()
    toxicity.fit(docs, labels)
    # The sample has four million terms, or 16 MB.
    assert resident_bytes() - rss_before < 12 << 20


def test_fit_peak_memory_is_about_twice_the_training_set_size(few_steps):
    values = np.random.default_rng(0).integers(1 << 32, size=8_000_000, dtype=np.uint32)
    terms = Ragged(values, np.arange(0, len(values) + 1, 1000))
    examples = Examples(terms, np.arange(len(terms)) % 2 == 0, np.ones(len(terms)))
    tracemalloc.start()
    try:
        Classifier.fit(
            examples, words_and_stems, partial(toxicity.FactorizationMachine, factors=2)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2.2 * values.nbytes


def test_terms_are_counted_once_across_full_hash_range():
    boundaries = np.arange(0, 1 << 32, 1 << 26)
    hashes = np.union1d(boundaries, boundaries + (1 << 26) - 1).astype(np.uint32)
    terms = Ragged(np.tile(hashes, 3), np.arange(4) * len(hashes))
    counted_terms, neg_counts, pos_counts = Examples(
        terms, np.arange(3) == 1, np.ones(3)
    ).term_counts(3)
    assert counted_terms.tolist() == hashes.tolist()
    assert (set(neg_counts), set(pos_counts)) == ({2}, {1})


def test_sampled_terms_and_labels_stay_aligned_across_partitions(spark, small_batches):
    rows = [
        (0, None),
        (1, ""),
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(2, 60)),
    ]
    labels = create_df(
        spark, "doc_id long, label int", [(doc_id, doc_id % 2) for doc_id, _ in rows]
    )
    examples = sample_examples(
        create_corpus_df(spark, rows + rows[:9]), labels, words_and_stems, 200, 10**6
    )
    expected = words_and_stems(pa.array([(text or "").encode() for _, text in rows]))
    actual = zip(map(tuple, examples.terms), examples.labels)
    assert sorted(actual) == sorted(
        (tuple(terms), n % 2 == 1) for n, terms in enumerate(expected)
    )
