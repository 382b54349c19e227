"""Document quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between good and bad documents. A linear
model with hinge loss is then fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from gleanery.llm.arrays import Ragged
from gleanery.llm.features import words_and_shapes
from gleanery.llm.learning import Classifier, Examples, TermIndex, fit_to_sample

_MIN_EXAMPLES_PER_TERM = 3
_MAX_PASSES, _TOLERANCE = 40, 0.05


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    max_examples: int = 16_000,
    max_terms: int = 12_000_000,
) -> Classifier:
    """Train a classifier on ``labels`` (``doc_id``, and ``label`` 1 for good); apply it with ``score``.

    Training uses a sample of at most ``max_examples`` whole documents and ``max_terms`` n-grams in
    total. ``cost`` is the SVM's C parameter, which trades margin violations against large weights.
    """
    train_model = partial(NaiveBayesSvm, cost=cost)
    return fit_to_sample(
        docs, labels, words_and_shapes, train_model, max_examples, max_terms
    )


class NaiveBayesSvm:
    """NBSVM with L2-normalised features, so that long and short documents carry equal weight."""

    def __init__(self, examples: Examples, cost: float):
        terms, negative_counts, positive_counts = examples.term_counts(
            _MIN_EXAMPLES_PER_TERM
        )
        term_probs = [
            (counts + 1) / (counts + 1).sum()
            for counts in (positive_counts, negative_counts)
        ]
        self._table = TermIndex(terms)
        self._ratios = np.log(np.divide(*term_probs), dtype=np.float32)
        self._weights = np.zeros(len(terms), np.float32)
        self._bias = 0.0
        self._descend(
            *self._scaled(examples.terms), np.where(examples.labels, 1, -1), cost
        )

    def margins(self, terms: Ragged) -> np.ndarray:
        term_indices, values = self._scaled(terms)
        return (
            term_indices.sums(values * self._weights[term_indices.values]).astype(float)
            + self._bias
        )

    def _scaled(self, terms: Ragged) -> tuple[Ragged, np.ndarray]:
        term_indices = self._table.number(terms)
        values = self._ratios[term_indices.values]
        norms = np.sqrt(term_indices.sums(values * values))
        return term_indices, values / np.maximum(norms, 1e-9).repeat(
            term_indices.lengths
        )

    def _descend(
        self, numbers: Ragged, values: np.ndarray, signs: np.ndarray, cost: float
    ) -> None:
        """Run dual coordinate descent, updating one dual variable at a time along with the weights."""
        rows = list(zip(numbers, Ragged(values, numbers.offsets), signs.tolist()))
        alphas = [0.0] * len(rows)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_PASSES):
            max_delta = 0.0
            for i in rng.permutation(len(rows)).tolist():
                indices, features, sign = rows[i]
                violation = 1 - sign * (
                    float(self._weights.take(indices) @ features) + self._bias
                )
                # Including the constant bias feature, each example's squared norm is 2.
                delta = min(max(violation / 2, -alphas[i]), cost - alphas[i])
                if delta:
                    alphas[i] += delta
                    self._weights[indices] += sign * delta * features
                    self._bias += sign * delta
                    max_delta = max(max_delta, abs(delta))
            if max_delta < _TOLERANCE:
                return
