"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector. The inner product of two latent vectors models
the interaction between their terms, such as an insult co-occurring with the mention of a group.

Every term is used as a feature. Terms that are not predictive on their own share hash buckets and
are downweighted in longer texts. Terms associated with the toxic class get a dedicated feature
index and contribute regardless of text length.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gleanery.llm.arrays import Ragged, lengths_to_offsets
from gleanery.llm.features import words_and_stems
from gleanery.llm.learning import (
    Classifier,
    Examples,
    TermIndex,
    fit_to_sample,
    sigmoid,
)

# Z-score thresholds for a term's association with the toxic class: the first to get a dedicated
# feature index, the second to get the full feature value.
_LEAST_LEANING, _CLEAR_LEANING = 2.5, 8.0
_SHARED_PLACES = 1 << 14
# A term's feature value is at least this divided by the text's term count, capped at 1.
_PRESENCE = 8.0
_STEPS = 400
_BATCH = 128
_BATCH_TERMS = 40_000
_RATE = 0.3
# L2 regularization. A latent vector's penalty scales with its term's feature value, with a floor.
_SHRINK_WEIGHTS = 1e-4
_SHRINK_VECTORS = 1e-2
_LEAST_SHRINK = 0.1


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    factors: int = 8,
    max_examples: int = 16_000,
    max_terms: int = 12_000_000,
) -> Classifier:
    """Train on ``labels`` (``doc_id``, and ``label`` 1 for toxic); apply the model with ``score``.

    Training uses a sample of at most ``max_examples`` whole documents and ``max_terms`` terms in
    total. ``factors`` is the dimension of the latent vectors; 0 gives a purely linear model.
    """
    train_fn = partial(FactorizationMachine, factors=factors)
    return fit_to_sample(
        docs, labels, words_and_stems, train_fn, max_examples, max_terms
    )


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null text is scored as empty."""
    return docs.filter(classifier.column() < threshold)


class FactorizationMachine:
    """A factorization machine trained with mini-batch AdaGrad on the logistic loss."""

    def __init__(self, examples: Examples, factors: int):
        terms, feature_values = _select_discriminative_terms(examples)
        rng = np.random.default_rng(0)
        self._table = TermIndex(terms)
        self._values = np.append(feature_values, np.zeros(_SHARED_PLACES)).astype(
            np.float32
        )
        self._bias, self._weights = np.zeros(1, np.float32), np.zeros_like(self._values)
        self._vectors = rng.normal(0, 0.05, (factors, len(self._values))).astype(
            np.float32
        )
        parameters = self._bias, self._weights, self._vectors
        accumulators = [np.full_like(parameter, 1e-4) for parameter in parameters]
        features = self._places(examples.terms)
        for _ in range(_STEPS if len(features) else 0):
            batch_rows = rng.integers(len(features), size=_BATCH)
            batch_rows = batch_rows[
                lengths_to_offsets(features.lengths[batch_rows])[:-1] < _BATCH_TERMS
            ]
            gradients = self._slopes(
                features.take(batch_rows), examples.labels[batch_rows]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter -= _RATE * gradient / np.sqrt(accumulator)

    def margins(self, terms: Ragged) -> np.ndarray:
        features = self._places(terms)
        return self._forward(features, self._inputs(features))[0].astype(float)

    def _places(self, terms: Ragged) -> Ragged:
        indices = self._table.places(terms.values)
        ufunc_kwargs = {"out": indices, "where": indices < 0, "casting": "unsafe"}
        np.add(
            np.remainder(terms.values, _SHARED_PLACES, **ufunc_kwargs),
            len(self._table),
            **ufunc_kwargs,
        )
        return Ragged(indices, terms.offsets)

    def _inputs(self, features: Ragged) -> np.ndarray:
        min_values = _PRESENCE / np.maximum(
            features.lengths, _PRESENCE, dtype=np.float32
        )
        return np.maximum(
            self._values.take(features.values), min_values.repeat(features.lengths)
        )

    def _forward(
        self, features: Ragged, inputs: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the margins and per-row factor sums. Pairwise interactions take linear time."""
        indices = features.values
        squared_norms = np.square(self._vectors).sum(axis=0)
        factor_sums = [
            features.sums(inputs * factor.take(indices)) for factor in self._vectors
        ]
        unary_terms = inputs * (
            self._weights.take(indices) - inputs * squared_norms.take(indices) / 2
        )
        return (
            self._bias
            + features.sums(unary_terms)
            + sum(map(np.square, factor_sums)) / 2,
            factor_sums,
        )

    def _slopes(self, features: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        inputs = self._inputs(features)
        sum_by_feature = partial(np.bincount, minlength=len(self._values))
        margins, factor_sums = self._forward(features, inputs)
        errors = (sigmoid(margins) - labels) / len(labels)
        indices = features.values.astype(int)
        weighted_errors = errors.repeat(features.lengths) * inputs
        l2_strength = _SHRINK_VECTORS * np.maximum(self._values, _LEAST_SHRINK)
        factor_gradients = (
            l2_strength - sum_by_feature(indices, weighted_errors * inputs)
        ).astype(np.float32) * self._vectors
        for gradient, row_sums in zip(factor_gradients, factor_sums):
            gradient += sum_by_feature(
                indices, weighted_errors * row_sums.repeat(features.lengths)
            )
        return [
            errors.sum(),
            sum_by_feature(indices, weighted_errors) + _SHRINK_WEIGHTS * self._weights,
            factor_gradients,
        ]


def _select_discriminative_terms(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that get a dedicated feature index, and their feature values."""
    terms, negative, positive = examples.term_counts(at_least=2)
    counts = negative + positive
    positive_rate = (positive.sum() + 1) / ((negative + positive).sum() + 2)
    deviance = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (counts * expected_rate))
        for observed, expected_rate in (
            (positive, positive_rate),
            (negative, 1 - positive_rate),
        )
    )
    z_scores = np.sqrt(np.abs(deviance)) * (positive > counts * positive_rate)
    is_selected = z_scores > _LEAST_LEANING
    return terms[is_selected], np.interp(
        z_scores[is_selected], [_LEAST_LEANING, _CLEAR_LEANING], [0, 1]
    )
