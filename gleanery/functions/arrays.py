"""Array expressions for duplicate-free appends and prefix scans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    log2,
    sequence,
    transform,
    when,
)


def array_append_if_absent(items: Column, value: Column) -> Column:
    """Append ``value`` to the array unless it is null or already present.

    A null array is treated as empty. Existing elements, including nulls, are preserved.
    """
    return array_extend_if_absent(items, array(value))


def array_extend_if_absent(items: Column, values: Column) -> Column:
    """Apply ``array_append_if_absent`` to each element of ``values`` in order, in linear time."""
    items, values = (coalesce(arr, array()) for arr in (items, values))
    return concat(items, array_except(array_compact(values), items))


def array_scan(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Like ``aggregate``, but return ``initial`` followed by the accumulator after each element.

    Spark copies the accumulator at each step, so appending to an array inside it would be
    quadratic. Instead, each of log2(n) passes computes the states midway between the known ones.
    """
    # Bind the array to a lambda variable so it is evaluated once, however often it is referenced.
    return get(transform(array(items), lambda arr: _scan(arr, initial, merge)), 0)


def _scan(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    size = F.size(items)

    def fill_midpoints(states: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)

        def with_next_state(state: Column, index: Column) -> Column:
            offset = 2 * index * stride
            next_state = aggregate(F.slice(items, offset + 1, stride), state, merge)
            return when(offset + stride <= size, array(state, next_state)).otherwise(
                array(state)
            )

        return flatten(transform(states, with_next_state))

    exponents = sequence(log2(size + 1).cast("int"), lit(0))
    return aggregate(exponents, array(when(items.isNotNull(), initial)), fill_midpoints)
