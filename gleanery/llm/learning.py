"""Shared text classifier utilities: bounded training samples, term indexing and scoring."""

import ctypes
import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from gleanery.llm.arrays import Ragged, lengths_to_offsets
from gleanery.llm.sampling import sample_by_hash
from gleanery.llm.tasks import select_id_and_bytes, store, make_text_udf, to_utf8_bytes

Featurizer = Callable[[pa.Array], Ragged]

_NUM_FOLDS = 4
_TERMS_PER_LOOKUP = 1 << 18
# Count terms one hash range at a time to avoid making a sorted copy of the full array.
_HASHES_PER_COUNT = 1 << 29


@dataclass(frozen=True)
class Examples:
    """Sets of 32-bit term hashes, with labels and sample weights (labelled rows per example)."""

    terms: Ragged
    labels: np.ndarray
    weights: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> "Examples":
        lengths = self.terms.lengths
        terms = Ragged(
            self.terms.values[mask.repeat(lengths)], lengths_to_offsets(lengths[mask])
        )
        return Examples(terms, self.labels[mask], self.weights[mask])

    def term_counts(self, at_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return terms in ``at_least`` or more examples, with negative and positive counts."""
        values = self.terms.values
        is_positive = self.labels.repeat(self.terms.lengths)
        parts = []
        for start in range(0, 1 << 32, _HASHES_PER_COUNT):
            in_range = np.flatnonzero(
                (values >= start) & (values <= start + _HASHES_PER_COUNT - 1)
            )
            terms, counts = np.unique(values[in_range], return_counts=True)
            terms = terms[counts >= at_least]
            counts = counts[counts >= at_least]
            pos_terms = np.sort(values[in_range[is_positive[in_range]]])
            pos_counts = pos_terms.searchsorted(
                terms, "right"
            ) - pos_terms.searchsorted(terms)
            parts.append((terms, counts - pos_counts, pos_counts))
        return tuple(map(np.concatenate, zip(*parts)))


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    max_examples: int,
    max_terms: int,
) -> Examples:
    """Sample up to ``max_examples`` documents, half per class, with at most ``max_terms`` in total.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and an
    id with both is labelled 1. Texts are featurized on the executors without truncation.
    """
    texts = select_id_and_bytes(docs)
    label = col("label").cast("int")
    labels_df = store(
        labels.filter(label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    class_sizes = {0: 0, 1: 0} | dict(labels_df.groupBy("label").count().collect())
    class_samples = (
        sample_by_hash(labels_df.filter(label == c), max_examples // 2, size)
        for c, size in class_sizes.items()
    )
    terms = make_text_udf(lambda array: featurize(array).to_binary(), "binary")("text")
    sample_df = store(
        texts.join(broadcast(DataFrame.union(*class_samples)), "doc_id")
        .select(xxhash64("doc_id", "text").alias("lot"), "label", terms.alias("terms"))
        .distinct()
    )
    metadata_df = (
        sample_df.select("lot", "label", length("terms") / 4)
        .orderBy("lot")
        .limit(max_examples)
    )
    rows = np.array(
        [list(map(int, row)) for row in metadata_df.collect()], np.int64
    ).reshape(-1, 3)
    row_hashes, classes, lengths = rows[rows[:, 2].cumsum() <= max_terms].T
    weights = (
        np.array([class_sizes[0], class_sizes[1]])[classes]
        / np.bincount(classes, minlength=2)[classes]
    )
    return Examples(
        _collect_terms(sample_df, row_hashes, lengths), classes == 1, weights
    )


def _collect_terms(
    sample_df: DataFrame, row_hashes: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Collect terms into a preallocated array, one partition at a time.

    ``row_hashes`` must be the smallest values of the sample's ``lot`` column.
    """
    terms = Ragged(np.empty(lengths.sum(), "<u4"), lengths_to_offsets(lengths))
    if buffers := dict(zip(row_hashes.tolist(), terms)):
        selected_df = sample_df.filter(col("lot") <= max(buffers)).select(
            "lot", "terms"
        )
        for row_hash, packed in selected_df.toLocalIterator():
            buffers[row_hash][:] = np.frombuffer(packed, "<u4")
    return terms


class TermIndex:
    """Maps a model's vocabulary to indices in ``terms``, which must be sorted ascending."""

    def __init__(self, terms: np.ndarray):
        self._terms = np.append(terms.astype(np.int64), 1 << 32)
        self._shift = max(30 - len(terms).bit_length(), 0)
        self._first = terms.searchsorted(
            np.arange(0, 1 << 32, 1 << self._shift)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._terms) - 1

    def number(self, term_sets: Ragged) -> Ragged:
        """Encode each term set as vocabulary indices, dropping out-of-vocabulary terms."""
        indices = self.places(term_sets.values)
        is_known = indices >= 0
        counts = [np.count_nonzero(row) for row in Ragged(is_known, term_sets.offsets)]
        return Ragged(indices[is_known], lengths_to_offsets(np.array(counts)))

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's index, or -1 if it is not in the vocabulary."""
        indices = np.empty(len(terms), np.int32)
        for start in range(0, len(indices), _TERMS_PER_LOOKUP):
            batch = slice(start, start + _TERMS_PER_LOOKUP)
            indices[batch] = self._look_up(terms[batch])
        return indices

    def _look_up(self, terms: np.ndarray) -> np.ndarray:
        indices = self._first[terms >> self._shift]
        pending = np.flatnonzero(self._terms[indices] < terms)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._terms[indices[pending]] < terms[pending]]
        return np.where(self._terms[indices] == terms, indices, -1)


class Model(Protocol):
    def margins(self, terms: Ragged) -> np.ndarray:
        """Return a raw score for each term set; higher means label 1 is more likely."""


@dataclass(frozen=True)
class Classifier:
    """A fitted model whose margins are calibrated to probabilities with Platt scaling."""

    featurize: Featurizer
    model: Model
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: Examples,
        featurize: Featurizer,
        train: Callable[[Examples], Model],
    ) -> "Classifier":
        """Train on all examples and calibrate on out-of-fold margins."""
        folds = np.argsort(np.argsort(examples.labels, kind="stable")) % _NUM_FOLDS
        margins = np.zeros(len(folds))
        for fold in np.unique(folds):
            held_out = folds == fold
            margins[held_out] = _compute_margins(
                train(examples[~held_out]), examples[held_out].terms
            )
        return cls(featurize, train(examples), *_fit_platt_scaling(margins, examples))

    def chances(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.slope * self.model.margins(self.featurize(texts)) + self.intercept
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based only on ``text``.

        Null text is scored as empty. A classifier trained on no examples returns 0.5.
        """
        return docs.withColumn("score", self.column())

    def column(self, text: Column | str = "text") -> Column:
        return make_text_udf(lambda texts: pa.array(self.chances(texts)), "double")(
            to_utf8_bytes(text)
        )


def fit_to_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Featurizer,
    train: Callable[[Examples], Model],
    max_examples: int,
    max_terms: int,
) -> Classifier:
    """Fit a classifier on ``sample_examples`` output, keeping only the model in driver memory."""
    examples = sample_examples(docs, labels, featurize, max_examples, max_terms)
    classifier = Classifier.fit(examples, featurize, train)
    del examples
    _release_freed_memory()
    return classifier


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_margins(model: Model, terms: Ragged) -> np.ndarray:
    """Compute margins in batches of whole rows. Requires at least one row."""
    boundaries = np.flatnonzero(np.diff(terms.offsets[:-1] // _TERMS_PER_LOOKUP)) + 1
    batches = np.split(np.arange(len(terms)), boundaries)
    return np.concatenate([model.margins(terms.take(rows)) for rows in batches])


def _release_freed_memory() -> None:
    """Make glibc return freed memory to the OS so that the driver JVM can use it."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _fit_platt_scaling(margins: np.ndarray, examples: Examples) -> list[float]:
    """Fit the slope and intercept with damped Newton steps. Label smoothing keeps them finite."""
    positives = examples.labels.sum()
    negatives = (~examples.labels).sum()
    targets = np.where(
        examples.labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (examples.weights * (probs - targets)) + 1e-3 * params
        hessian = (
            inputs.T * examples.weights * probs * (1 - probs)
        ) @ inputs + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, gradient) / 2
    return params.tolist()
