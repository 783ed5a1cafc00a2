"""Arithmetic and bucketing expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_TOLERANCE = 1e-9


def round_half_up(value: Column, digits: int) -> Column:
    """Round ``value`` to ``digits`` decimal places, with ties rounded away from zero.

    Values within 1e-9 of a tie are treated as ties, so floating-point summation order cannot
    change a reported mean.
    """
    scale = 10.0**digits
    adjusted = value + F.signum(value) * HALF_TOLERANCE
    # Adding zero turns -0.0 into 0.0.
    return F.rint(adjusted * scale) / scale + 0.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def fill_null(value: Column | str, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Return the L2 norm of an array of doubles."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays of doubles."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        default
    )


def bucketize(
    column: str, thresholds: dict[str, float], default: str | None = None
) -> Column:
    """Return the first label whose threshold is met, or ``default`` for lower values and nulls."""
    return first_match(
        ((F.col(column) >= low, label) for label, low in thresholds.items()), default
    )
