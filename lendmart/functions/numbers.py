"""Arithmetic helpers for handling nulls, non-finite values and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither NaN nor infinite. Null input returns null."""
    return F.abs(as_column(number).cast("double")) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(number).cast("double")
    return F.when(is_finite(value), value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0.0 if the denominator is null, zero or negative."""
    return F.when(
        as_column(denominator) > 0, F.try_divide(numerator, denominator)
    ).otherwise(0.0)


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. An empty sum returns 0 instead of null."""
    return F.zeroifnull(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def array_sum(numbers: ColumnOrName) -> Column:
    """Return the sum of the array elements as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, number: acc + number)
