"""Salting utilities that mitigate data skew by splitting large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName

MIN_SALT_BUCKETS = 512
COPIES_PER_CHUNK = 10_000
ROWS_PER_SALT = 1024
MAX_SALTED_KEYS = 2**16
ROWS_PER_SHARE = 20_000

AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def with_salt(rows: DataFrame, spread_by: ColumnOrName) -> DataFrame:
    """Add ``_salt``, a hash of ``spread_by`` with enough buckets to spread one key across the shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread_by), max(MIN_SALT_BUCKETS, 2 * num_partitions)),
    )


def with_group_totals(
    rows: DataFrame, key: str, spread_by: str, aggregates: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add group aggregates to each row, like a window over the key, but without sending a whole group to one task.

    ``aggregates`` maps each new column to a function that can merge its own partial results (``F.sum``, ``F.min`` or
    ``F.max``) and its argument. Groups are salted by a hash of ``spread_by``. Only the per-salt partial aggregates are
    merged in one task, and the totals are joined back on key and salt. Rows with a null key are dropped.

    ``rows`` is read twice, so it should be materialized.
    """
    salted_df = with_salt(rows, spread_by)
    partials_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, [key, "_salt"]).drop("_salt")


def look_up(
    rows: DataFrame, table: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left-join a lookup table that is unique on the key, using salting to spread hot keys across tasks.

    Rows are salted by a hash of ``spread_by``. Each lookup row is replicated only for the salts that occur with its
    key, so rare keys are not inflated. ``rows`` is read twice, so it should be materialized.
    """
    salted_df = with_salt(rows, spread_by)
    lookup_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(lookup_df, [key, "_salt"], "left").drop("_salt")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    count: str,
    spread_by: ColumnOrName,
) -> DataFrame:
    """Like ``look_up``, for a materialized table whose ``count`` column holds the expected row count per key.

    Only keys with over ``1 / MAX_SALTED_KEYS`` of the rows are salted, so the broadcast is small. ``rows`` is read once.
    """
    rows_per_salt = max(
        ROWS_PER_SALT,
        table.agg(F.zeroifnull(F.sum(count))).first()[0] / MAX_SALTED_KEYS,
    )
    num_salts = F.ceil(F.col(count) / rows_per_salt)
    hot_keys_df = F.broadcast(
        table.filter(num_salts > 1).select(*keys, num_salts.alias("_salts"))
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_salts", F.lit(1)))
    salted_df = (
        rows.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    lookup_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(lookup_df, [*keys, "_salt"], "left").drop("_salt")


def salt_skewed_keys(
    rows: DataFrame, other_df: DataFrame, key: str, spread_by: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both tables, splitting hot keys of ``rows`` into buckets and replicating ``other_df`` to each.

    Only keys with over ``1 / MAX_SALTED_KEYS`` of the rows are salted, so the broadcast is small. ``rows`` is counted
    first, so it should be materialized.
    """
    num_salts = F.ceil(
        F.count("*") / max(ROWS_PER_SHARE, rows.count() / MAX_SALTED_KEYS)
    )
    hot_keys_df = F.broadcast(
        rows.groupBy(key).agg(num_salts.alias("_salts")).filter("_salts > 1")
    )

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.join(hot_keys_df, key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    num_buckets = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(spread_by), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return add_salt(rows, row_salt), add_salt(other_df, all_salts)


def repeat_rows_without_shuffle(rows: DataFrame, copies: str) -> DataFrame:
    """Like ``repeat_rows`` but without a shuffle, for rows with 1 to ``COPIES_PER_CHUNK`` copies."""
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop(
        copies, "_copy"
    )


def repeat_rows(rows: DataFrame, copies: str, spread_by: Sequence[str]) -> DataFrame:
    """Repeat each row the number of times given in its ``copies`` column, then drop that column.

    Copies are split into chunks and repartitioned before exploding, so a row with millions is spread across many tasks.
    """
    count = F.col(copies)
    offsets = F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_CHUNK))
    chunks_df = (
        rows.filter(count > 0)
        .withColumn("_offset", F.explode(offsets))
        .repartition(*spread_by, "_offset")
    )
    chunk_size = F.least(count - F.col("_offset"), F.lit(COPIES_PER_CHUNK))
    return repeat_rows_without_shuffle(
        chunks_df.withColumn(copies, chunk_size).drop("_offset"), copies
    )
