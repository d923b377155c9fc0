"""Array column operations that use only built-in functions.

Spark re-evaluates a column expression at every reference, so expressions used inside a
higher-order function are first bound with ``let``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in O(n log n).

    ``combine`` must be associative and commutative, with 0 as its identity.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        max_power = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return let(values, scan)


def prefix_hashes(values: Column) -> Column:
    """Hash every prefix of an array, from the empty prefix to the full array."""
    hashes = transform(values, lambda x, i: xxhash64(i, x))
    return prefix_scan(
        array_prepend(hashes, lit(0).cast("bigint")), lambda a, b: a.bitwiseXOR(b)
    )
