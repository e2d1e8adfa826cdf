"""Helpers for quoting, combining and caching column expressions.

Each column operation costs about a dozen JVM calls, which adds up to seconds on wide tables. To reduce this overhead,
long column lists are passed as SQL strings and expressions shared across jobs are cached.
"""

import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce, wraps
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def cache_per_context(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a column builder per SparkContext. Its arguments must be hashable."""

    @lru_cache(maxsize=256)
    def cached_build(context: Hashable, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def as_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return F.expr(f"struct({', '.join(quote_all(names))})")


def as_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array, coercing them to their widest type."""
    return F.expr(f"array({', '.join(quote_all(names))})")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array of doubles as a single literal instead of one literal per element."""
    return F.lit(np.fromiter(values, float))


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct with one named field per keyword argument."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def lookup(mapping: dict, key: ColumnOrName) -> Column:
    """Look up each row's key in a small dictionary, returning null for missing keys."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
