"""Null-safe joins and table comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import as_struct, quote_all


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The sides are aliased ``l`` and ``r``."""
    return left.alias("l").join(
        right.alias("r"), [F.equal_null(f"l.{key}", f"r.{key}") for key in keys], how
    )


def among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``wanted``.

    ``wanted`` should be distinct. Spark broadcasts it if it is known to be small, and shuffles otherwise.
    """
    return null_safe_join(rows, wanted, wanted.columns, "left_semi")


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables. Both tables must be unique on ``keys``.

    Non-key columns are returned in the structs ``old`` and ``new``; a struct is null if its table lacks the key.
    """
    value_struct = as_struct(name for name in new.columns if name not in keys)
    joined_df = null_safe_join(
        old.select(*keys, value_struct.alias("old")),
        new.select(*keys, value_struct.alias("new")),
        keys,
        "full",
    )
    changed_df = joined_df.filter(~F.equal_null("old", "new"))
    return changed_df.select(
        *(F.coalesce(f"l.{key}", f"r.{key}").alias(key) for key in keys), "old", "new"
    )


def compare_fields(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Compare the given fields of two structs or join aliases, returning an array of null-safe equality flags."""
    return F.array(
        [
            F.equal_null(f"{left}.{name}", f"{right}.{name}")
            for name in quote_all(field_names)
        ]
    )
