"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. In a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def bucket_index(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the ascending `bounds` that are <= `value` using binary search. Returns 0 for null."""
    steps = lit([1 << bit for bit in reversed(range(max(num_bounds, 1).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            value >= get(bounds, low + step - 1), low + step
        ).otherwise(low),
    )
