"""Helpers for embeddings quantized to integer arrays, which keeps sums and scores exact."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    forall,
    format_string,
    isnotnull,
    raise_error,
    transform,
    when,
)

from gleanery.llm.arrays import Ragged


def quantize(vector: Column | str, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null.

    Raises an error if a finite component overflows a long, so that no vector is silently dropped.
    """

    def quantize_component(component: Column) -> Column:
        magnitude = F.abs(component.cast("double"))
        scaled = component.cast("double") * scale
        overflow_error = raise_error(
            format_string("%s times the scale exceeds a long", component)
        )
        return when(magnitude * scale < 2.0**63, floor(scaled)).when(
            magnitude < float("inf"), overflow_error
        )

    return transform(vector, quantize_component)


def is_whole(vector: Column | str = "vector") -> Column:
    """Check that a vector is non-null and has no null components."""
    return forall(vector, isnotnull)


def as_matrix(array: pa.Array, dim: int) -> np.ndarray:
    """Convert null-free vectors to a matrix, truncating or zero-padding to ``dim`` columns."""
    rows = Ragged.of_lists(array)
    if rows.lengths.max(initial=0) > dim:
        rows = Ragged.of_lists(pc.list_slice(array, 0, dim))
    matrix = np.zeros((len(rows), dim), np.int64)
    matrix[np.arange(dim) < rows.lengths[:, None]] = rows.values
    return matrix
