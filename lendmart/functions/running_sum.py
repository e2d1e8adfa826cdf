"""Running sums that support retracting an amount without residual error.

With plain doubles, rounding errors accumulate and a single NaN or infinity corrupts the sum permanently. Each amount
is therefore split into parts that are summed separately. Units and billionths are integers, which doubles add exactly.
Very large amounts have their own sum so that smaller ones do not lose precision, and infinities are only counted.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGE_AMOUNT_THRESHOLD = 1e13


def split_amount(amount: Column) -> dict[str, Column]:
    """Split a double into named parts, all zero for null. NaN is encoded as one infinity of each sign."""
    magnitude, units = F.abs(amount), F.rint(amount)
    is_regular = magnitude < _LARGE_AMOUNT_THRESHOLD
    is_huge = (magnitude >= _LARGE_AMOUNT_THRESHOLD) & (magnitude < math.inf)
    parts = {
        "units": F.when(is_regular, units),
        "billionths": F.when(is_regular, F.rint((amount - units) * 1e9)),
        "huge": F.when(is_huge, amount),
        "huge_count": F.when(is_huge, 1),
        "positive_infinities": F.when(amount >= math.inf, 1),
        "negative_infinities": F.when(-amount >= math.inf, 1),
    }
    return {name: F.zeroifnull(part) for name, part in parts.items()}


def combine_amount_parts(totals: Mapping[str, Column]) -> Column:
    """Reconstruct a double from the summed parts."""
    return (
        F.zeroifnull(totals["units"] + totals["billionths"] / 1e9)
        + F.zeroifnull(F.when(totals["huge_count"] > 0, totals["huge"]))
        + F.zeroifnull(F.when(totals["positive_infinities"] > 0, math.inf))
        + F.zeroifnull(F.when(totals["negative_infinities"] > 0, -math.inf))
    )
