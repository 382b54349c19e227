"""PCA whitening: transform embeddings to uncorrelated coordinates with unit variance.

The input column ``vector`` is an array of integers; see ``vectors.quantize``. Each task sums the
outer products of its centred vectors, and Spark aggregates the partial sums. Only that matrix,
whose size depends on the dimension alone, is collected to the driver, where ``qdwh`` computes its
eigendecomposition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from gleanery.llm.arrays import Ragged
from gleanery.llm.expressions import large_literal
from gleanery.llm.qdwh import leading_eigenpairs
from gleanery.llm.tasks import store
from gleanery.llm.vectors import as_matrix, is_whole

# Rounding error in a covariance matrix scales with its largest variance, so each pass accepts only
# components above this fraction of it. The rest are recomputed after projecting those out.
_MIN_VARIANCE_RATIO_PER_PASS = 1e-4
# Below this fraction of the total variance, a component is indistinguishable from rounding error
# even with extra passes.
_MIN_VARIANCE_RATIO = 1e-20


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to ``count`` vectors.

    The mean is exactly ``origin + remainders / count``. The columns of ``axes`` are unit
    eigenvectors of the covariance matrix, in descending order of ``variances``. ``identity_error``
    is the maximum absolute difference between the measured whitened covariance and the identity.
    """

    count: int
    origin: np.ndarray
    remainders: np.ndarray
    axes: np.ndarray | None = None
    variances: np.ndarray | None = None
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add a ``whitened`` column, dropping rows whose vector is null or contains a null.

        Entries beyond the fitted dimension are orthogonal to every component, so they are ignored.
        """
        # Broadcast plain values: executors would have to import the class to unpickle an instance.
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(vars(self))

        def whiten(array: pa.Array) -> pa.Array:
            whitened = Whitening(**broadcast_params.value)._whitened(array)
            offsets = np.arange(len(array) + 1) * whitened.shape[1]
            return Ragged(whitened.ravel(), offsets).to_lists()

        whitened = arrow_udf(whiten, "array<double>")(_vector_column())
        return vectors.filter(is_whole()).withColumn("whitened", whitened)

    def deviation(self) -> Column:
        """Return a vector's squared distance from the mean, multiplied by ``count`` squared.

        The result is an exact integer, or null if it overflows a long.
        """

        def null_safe_subtract(a: Column, b: Column) -> Column:
            return try_subtract(zeroifnull(a), zeroifnull(b))

        def scaled_difference(entry: Column, mean_parts: Column) -> Column:
            scaled_offset = try_multiply(
                null_safe_subtract(entry, mean_parts[0]), lit(self.count)
            )
            return try_subtract(scaled_offset, zeroifnull(mean_parts[1]))

        mean_parts = np.column_stack([self.origin, self.remainders]).tolist()
        differences = zip_with(
            _vector_column(),
            large_literal(mean_parts, "array<array<long>>"),
            scaled_difference,
        )
        zero = lit(0).cast("long")
        return aggregate(
            differences, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
        )

    def _centred(self, array: pa.Array) -> np.ndarray:
        matrix = as_matrix(array, len(self.origin))
        # Subtract the halved values as integers to avoid overflow and rounding before cancellation.
        offsets = 2.0 * ((matrix >> 1) - (self.origin >> 1)) + (
            (matrix & 1) - (self.origin & 1)
        )
        return offsets - self.remainders / max(self.count, 1)

    def _along(self, basis: np.ndarray, array: pa.Array) -> np.ndarray:
        return self._centred(array) @ basis

    def _whitened(self, array: pa.Array) -> np.ndarray:
        return self._along(self.axes / np.sqrt(self.variances), array)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit to each distinct vector once, so that a heap of copies does not sway the result.

    Vectors that are null or hold a null take no part, and shorter ones are padded with zeros.
    A direction without variance cannot be whitened: there are fewer components if the vectors
    span fewer dimensions, and none for an empty table. Components of equal variance are some
    orthonormal basis of their subspace. The largest entry of each axis is positive.

    Components far smaller than the first, as beside a huge outlier, take further passes over the
    vectors. Only a share of the total variance below 1e-20 counts as none.
    """
    if components < 1:
        raise ValueError("at least one component is needed")
    distinct_df = store(vectors.filter(is_whole()).select(_vector_column()).distinct())
    count = distinct_df.count()
    by_position = distinct_df.select(posexplode("vector")).groupBy("pos")
    sums = sorted(by_position.agg(F.sum(col("col").cast("decimal(28, 0)"))).collect())
    mean_parts = np.array(
        [divmod(int(total), count) for _, total in sums], np.int64
    ).reshape(-1, 2)
    model = Whitening(count, *mean_parts.T)

    total_variance, variances, axes = _compute_principal_components(
        distinct_df, model, min(components, len(mean_parts))
    )
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T]
    model = replace(
        model, axes=axes * signs, variances=variances, total_variance=total_variance
    )

    whitened_covariance = _compute_second_moments(
        distinct_df, model._whitened, len(signs), count
    )
    identity_error = float(
        np.abs(whitened_covariance - np.eye(len(signs))).max(initial=0)
    )
    return replace(model, identity_error=identity_error)


def _compute_principal_components(
    vectors: DataFrame, model: Whitening, max_components: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total variance, the top variances in descending order, and their axes as columns."""
    dim = len(model.origin)
    covariance = _compute_second_moments(vectors, model._centred, dim, model.count)
    residual_basis = np.eye(dim)
    total_variance = float(covariance.trace())
    variances = np.empty(0)
    axes = np.empty((dim, 0))
    while True:
        eigenvalues, eigenvectors = leading_eigenpairs(
            covariance, max_components - len(variances)
        )
        is_reliable = eigenvalues > max(
            _MIN_VARIANCE_RATIO_PER_PASS * eigenvalues.max(initial=0),
            _MIN_VARIANCE_RATIO * total_variance,
        )
        variances = np.append(variances, eigenvalues[is_reliable])
        axes = np.hstack([axes, residual_basis @ eigenvectors[:, is_reliable]])
        if len(variances) == max_components or not is_reliable.any():
            return total_variance, variances, axes
        residual_basis = np.linalg.qr(axes, "complete").Q[:, len(variances) :]
        project_residual = partial(model._along, residual_basis)
        covariance = _compute_second_moments(
            vectors, project_residual, residual_basis.shape[1], model.count
        )


def _vector_column() -> Column:
    return col("vector").cast("array<long>").alias("vector")


def _compute_second_moments(
    vectors: DataFrame,
    transform: Callable[[pa.Array], np.ndarray],
    dim: int,
    count: int,
) -> np.ndarray:
    """Compute the ``dim`` x ``dim`` second-moment matrix of ``count`` transformed vectors."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (transform(batch["vector"]) for batch in batches)
        upper_triangle = np.triu(
            sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))
        )
        flat_indices = np.flatnonzero(upper_triangle)
        yield pa.record_batch(
            {"cell": flat_indices, "total": upper_triangle.take(flat_indices)}
        )

    moments = np.zeros((dim, dim))
    if dim:
        partial_sums_df = vectors.mapInArrow(
            sum_outer_products, "cell long, total double"
        )
        flat_indices, totals = (
            partial_sums_df.groupBy("cell").agg(F.sum("total")).toArrow().columns
        )
        moments.put(flat_indices.to_numpy(), totals.to_numpy() / count)
    return moments + np.triu(moments, 1).T
