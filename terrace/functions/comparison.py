"""Comparison expressions with explicit null handling."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_compact, get, lit, when

PASSED, FAILED = "PASSED", "FAILED"
SUCCESS, SKIPPED = "SUCCESS", "SKIPPED"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality. Two nulls compare equal, and the result is never null."""
    return ~left.eqNullSafe(right)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )


def map_lookup(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``value`` in ``mapping``. Missing keys give null unless ``otherwise`` is chained."""
    case_expr = F
    for key, mapped_value in mapping.items():
        case_expr = case_expr.when(value == key, lit(mapped_value))
    return case_expr


def check_status(condition: Column) -> Column:
    return when(condition, PASSED).otherwise(FAILED)


def count_below(value: Column, sorted_array: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` in an ascending array of up to ``max_size`` elements.

    Uses binary search, so the cost per row is logarithmic in the array size.
    """
    strides = array(
        *(lit(2**power) for power in reversed(range(max(max_size, 1).bit_length())))
    )

    def advance(pos: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, pos + stride - 1) < value, pos + stride
        ).otherwise(pos)

    return aggregate(strides, lit(0), advance)
