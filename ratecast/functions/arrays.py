"""Arithmetic on array columns that hold a series' values by year. A null element is a missing year."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
)

from ratecast.settings import ZERO_TOLERANCE


def array_count(values: Column) -> Column:
    """Count the non-null elements of an array."""
    return size(array_compact(values))


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null elements, or 0 if there are none."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    return try_divide(array_sum(values), array_count(values))


def nullify_non_positive(rates: Column) -> Column:
    """Replace rates at or below ``ZERO_TOLERANCE`` with null, since they have no meaningful logarithm."""
    return transform(rates, lambda rate: when(rate > ZERO_TOLERANCE, rate))


def array_log(rates: Column) -> Column:
    """Return the natural logarithm of each positive rate in an array, and null for the others."""
    return transform(nullify_non_positive(rates), lambda rate: log(rate))


def aggregate_elementwise(
    agg_fn: Callable[[Column], Column], values: Column, length: int
) -> Column:
    """Aggregate an array column across rows, applying ``agg_fn`` at each index."""
    return array(*(agg_fn(values[i]) for i in range(length)))
