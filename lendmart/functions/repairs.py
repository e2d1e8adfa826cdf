"""Reusable data cleaning rules, each defined by a condition and a replacement value."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Repair:
    """A cleaning rule that replaces values matching the ``fires`` predicate."""

    fires: Callable[[Column], Column]
    replacement: int | str

    def apply(self, value: Column) -> Column:
        """Return the replacement if the predicate matches, otherwise the original value."""
        return F.when(self.fires(value), self.replacement).otherwise(value)


FILL_ZERO = Repair(F.isnull, 0)


def replace_above(limit: int, replacement: int) -> Repair:
    """Replace values above the limit, preserving nulls."""
    return Repair(lambda value: value > limit, replacement)


def cap_at(limit: int) -> Repair:
    """Cap values at the limit, preserving nulls."""
    return replace_above(limit, limit)


def default_outside(min_value: int, max_value: int, default: int) -> Repair:
    """Replace nulls and values outside the inclusive range with ``default``."""
    return Repair(
        lambda value: value.isNull() | ~value.between(min_value, max_value), default
    )


def unknown_if_equal(placeholder: str) -> Repair:
    """Replace a source system's placeholder value with ``UNKNOWN``."""
    return Repair(lambda value: value == placeholder, UNKNOWN)


def unknown_if_matching(pattern: str) -> Repair:
    """Replace invalid categories that match the regex with ``UNKNOWN``."""
    return Repair(lambda value: value.rlike(pattern), UNKNOWN)
