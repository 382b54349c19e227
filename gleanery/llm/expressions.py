"""Helpers for building Spark array expressions."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark does not ensure in lambdas.

    Aggregating over an empty array binds the value without copying it or the result.
    """
    empty_array = array().cast("array<int>")
    return aggregate(empty_array, value, lambda acc, _: acc, lambda acc: body(acc))


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large constant as a single plan node; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in about log2(n) passes, doubling the stride each pass.

    0 must be the identity element of ``combine``.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    last_step = log2(greatest(size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), last_step), values, scan_step)
