"""Tests for the toxicity and quality classifiers. All insults and group names are made-up words."""

import random
from itertools import combinations
from operator import eq, gt

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import quality, toxicity
from gleanery.llm.arrays import Ragged
from gleanery.llm.features import words_and_shapes, words_and_stems
from gleanery.llm.learning import Examples, TermIndex, sample_examples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import create_df, records, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, label int"


def compute_holdout_accuracy(spark, fit, examples, **options):
    """Train on the first two thirds of the examples and return the accuracy on the rest."""
    docs = create_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    train_size = len(examples) * 2 // 3
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, examples[doc_id][1]) for doc_id in range(train_size)],
    )
    scores = collect_sorted_tuples(
        fit(docs, labels, **options).score(docs), "doc_id", "score"
    )[train_size:]
    return np.mean([(score >= 0.5) == examples[doc_id][1] for doc_id, score in scores])


def test_factorization_machine_learns_interactions_a_linear_model_misses(spark):
    rng, examples = random.Random(0), []
    for seed in range(1200):
        insult, group = rng.randrange(2), rng.randrange(2)
        phrase = f"{['grumphy', 'snarkle'][insult]} {['zibbers', 'wommels'][group]}"
        examples.append((f"{generate_text(seed, 20)} {phrase}", int(insult == group)))
        examples.append((generate_text(-seed - 1, 22), 0))
    assert compute_holdout_accuracy(spark, toxicity.fit, examples) > 0.98
    assert compute_holdout_accuracy(spark, toxicity.fit, examples, factors=0) < 0.9


@pytest.mark.parametrize(
    ("insults", "contexts", "is_toxic"),
    [
        (["grumphy", "snarkle"], ["zibbers", "wommels"], eq),
        (["", "grumphy"], ["", "quoting"], gt),
    ],
    ids=["only certain pairs", "unless in context"],
)
def test_learns_interactions_of_individually_uninformative_terms(
    spark, insults, contexts, is_toxic
):
    rng, examples = random.Random(0), []
    for seed in range(1200):
        a, b = rng.randrange(2), rng.randrange(2)
        examples.append(
            (
                f"{generate_text(seed, 20)} {insults[a]} {contexts[b]}",
                int(is_toxic(a, b)),
            )
        )
    assert compute_holdout_accuracy(spark, toxicity.fit, examples) > 0.95


def make_small_training_set(featurize):
    labels = np.arange(24) % 3 == 0
    texts = [
        (generate_text(n % 10, 9) + " grumphy" * int(label)).encode()
        for n, label in enumerate(labels)
    ]
    return Examples(featurize(pa.array(texts)), labels, np.ones(len(labels)))


def test_factorization_machine_margin_sums_linear_and_pairwise_terms():
    examples = make_small_training_set(words_and_stems)
    model = toxicity.FactorizationMachine(examples, factors=4)
    indices = model._places(examples.terms)
    vectors = model._vectors.T
    inputs = Ragged(model._inputs(indices), indices.offsets)
    for margin, *row in zip(model.margins(examples.terms), indices, inputs):
        linear_sum = sum(x * model._weights[i] for i, x in zip(*row))
        feature_pairs = combinations(zip(*row), 2)
        pairwise_sum = sum(
            x * y * vectors[i] @ vectors[j] for (i, x), (j, y) in feature_pairs
        )
        assert margin == pytest.approx(
            model._bias[0] + linear_sum + pairwise_sum, abs=1e-4
        )


def test_coordinate_descent_matches_reference_dual_solver(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "_MAX_PASSES", 5_000)
    examples = make_small_training_set(words_and_shapes)
    terms = np.unique(examples.terms.values)
    has_term = np.array([np.isin(terms, row) for row in examples.terms])
    has_term, signs = has_term[:, has_term.sum(axis=0) >= 3], np.where(
        examples.labels, 1, -1
    )
    pos_counts, neg_counts = (
        has_term[signs == sign].sum(axis=0) + 1 for sign in (1, -1)
    )
    scaled = has_term * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    kernel = scaled @ scaled.T + 1
    multipliers = np.zeros(len(signs))
    for _ in range(20_000):
        margins = kernel @ (signs * multipliers)
        multipliers = np.clip(multipliers + 0.02 * (1 - signs * margins), 0, 1)
    model = quality.NaiveBayesSvm(examples, cost=1.0)
    assert model.margins(examples.terms) == pytest.approx(margins, abs=1e-3)


def test_quality_classifier_separates_junk_from_prose(spark):
    rng = random.Random(0)
    corruptions = [
        " | ".join,
        lambda words: " ".join(word.upper() for word in words),
        lambda words: " ".join(word for word in words[:8] for _ in range(9)),
    ]
    texts = [generate_text(seed, rng.randint(20, 200)) for seed in range(450)]
    examples = [
        (text, 1) if i % 5 else (rng.choice(corruptions)(text.split()), 0)
        for i, text in enumerate(texts)
    ]
    examples.append((generate_text("long", 200_000), 1))
    assert compute_holdout_accuracy(spark, quality.fit, examples) > 0.98


def test_detects_insult_at_end_of_long_text(spark):
    rows = [
        (n, text + " grumphy" * (n % 4 == 0))
        for n, text in generate_rows(200, words=600)
    ]
    labels = create_df(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    classifier = toxicity.fit(create_corpus_df(spark, rows), labels)
    long_text = generate_text("long", 300) * 100
    docs = create_corpus_df(
        spark, [(1, long_text), (2, f"{long_text} Grumphy!"), (3, None)]
    )
    filtered_df = toxicity.drop_toxic(docs, classifier)
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (1, "own score"),
        (3, "own score"),
    ]


@pytest.mark.parametrize("fit", [toxicity.fit, quality.fit])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(9001, 1)],
        [(9005, 0), (9005, 1), (9006, 0), (None, 1), (9002, None), (5, 1)],
    ],
)
def test_every_edge_case_row_gets_a_probability_with_few_labels(spark, fit, labels):
    classifier = fit(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_df(spark, LABEL_SCHEMA, labels)
    )
    scored = records(classifier.score(create_corpus_df(spark, EDGE_CASE_ROWS)))
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row["score"] < 1 if labels else row["score"] == 0.5 for row in scored
    )
    assert len({row["score"] for row in scored if not row["text"]}) == 1
    assert classifier.score(create_corpus_df(spark, [])).count() == 0


def test_sample_respects_size_limits_and_weights_sum_to_class_counts(spark):
    docs = create_corpus_df(spark, generate_rows(600))
    labels = create_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 10)) for doc_id in range(700)]
    )
    examples = sample_examples(docs, labels, words_and_stems, 60, 10**6)
    assert np.bincount(examples.labels).tolist() == [30, 10]
    assert np.bincount(examples.labels, examples.weights) == pytest.approx([590, 10])
    assert (
        500
        < len(sample_examples(docs, labels, words_and_stems, 60, 900).terms.values)
        <= 900
    )


@pytest.mark.parametrize("featurize", [words_and_stems, words_and_shapes])
def test_features_are_independent_of_other_texts_in_batch(featurize):
    texts = [(text or "").encode() for _, text in EDGE_CASE_ROWS + generate_rows(5)]
    unbatched = [featurize(pa.array([text])).values.tolist() for text in texts]
    assert [terms.tolist() for terms in featurize(pa.array(texts))] == unbatched


def test_term_index_maps_known_terms_and_drops_unknown_terms():
    index = TermIndex(np.array([0, 1, 2, 2**31, 2**32 - 2], np.uint32))
    term_sets = Ragged(
        np.array([2, 3, 2**32 - 1, 2**31, 0], np.uint32), np.array([0, 2, 3, 3, 5])
    )
    assert [row.tolist() for row in index.number(term_sets)] == [[2], [], [], [3, 0]]
