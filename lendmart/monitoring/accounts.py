"""Active customer and heavy hitter reports. Both use fixed-size sketches to avoid shuffling customer IDs in bulk."""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import month_index, month_start
from lendmart.operators.reshape import union_named_tables

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6 percent.
SKETCH_BITS = 15

# The error of a frequent-items sketch is at most COUNT_ERROR * row count / number of items tracked.
COUNT_ERROR = 2.625

MERGE_GROUPS = 512


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a partition-based ``merge_group`` for two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def estimate_active_customers(
    records: Mapping[str, DataFrame], months: int = 3
) -> DataFrame:
    """Estimate distinct customers per month and over the trailing ``months`` months, by source and for ``all`` sources.

    Records are sketched once per source and month. All rollups are unions of those HyperLogLog sketches.
    """
    projected_dfs = {
        name: df.select("customer_id", "snapshot_date").dropna()
        for name, df in records.items()
    }
    record_month = F.col("own_month")
    sketches_df = (
        with_merge_group(union_named_tables(projected_dfs, "source"))
        .groupBy(
            "source", month_index("snapshot_date").alias("own_month"), "merge_group"
        )
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn("source_name", F.explode(F.array("source", F.lit("all"))))
        .withColumn(
            "month", F.explode(F.sequence(record_month, record_month + (months - 1)))
        )
    )
    is_record_month = F.col("month") == record_month
    merged_df = sketches_df.groupBy(
        "source_name", month_start("month").alias("snapshot_month")
    ).agg(
        F.sum(F.when(is_record_month, F.col("n"))).alias("row_count"),
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(is_record_month, F.col("sketch")))
        ).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"customers_{months}m"),
    )
    return merged_df.filter("row_count > 0")


def find_heavy_hitters(
    raw_tables: Mapping[str, DataFrame], min_share: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of a source's rows in a single pass, ignoring null customer IDs.

    The frequent-items sketch never undercounts, and overcounts by less than ``min_share / 2`` of the rows. No heavy
    hitter is missed, and no customer below half the threshold is reported. Counts are exact if all customers fit in
    the sketch.
    """
    max_items_tracked = F.lit(math.ceil(COUNT_ERROR / (min_share / 2)))
    top_k = F.lit(math.ceil(2 / min_share))
    ids_df = union_named_tables(
        {name: df.select("customer_id").dropna() for name, df in raw_tables.items()},
        "source_name",
    )
    partial_sketches_df = (
        with_merge_group(ids_df)
        .groupBy("source_name", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.call_function(
                "approx_top_k_accumulate", F.col("customer_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_df = partial_sketches_df.groupBy("source_name").agg(
        F.sum("n").alias("source_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    counts = F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k))
    # Use decimal arithmetic so that rounding does not drop a customer exactly at the threshold.
    is_heavy_hitter = F.col("estimated_rows") >= F.col("source_rows") * Decimal(
        str(min_share)
    )
    heavy_hitters_df = merged_df.select(
        "*", counts.alias("customer_id", "estimated_rows")
    ).filter(is_heavy_hitter)
    return heavy_hitters_df.select(
        "source_name", "customer_id", "source_rows", "estimated_rows"
    )
