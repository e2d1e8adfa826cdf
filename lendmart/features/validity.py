"""Snapshots as SCD Type 2 validity periods, which any tool can query with a simple range predicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.runs import collapse_runs

TRACKED_ATTRIBUTES = ["age", "occupation", "ssn_valid"]


def build_validity_periods(attributes: DataFrame) -> DataFrame:
    """Return one row per period of unchanged customer attributes. ``valid_to`` is exclusive, and null if open-ended."""
    return collapse_runs(
        attributes, "customer_id", "snapshot_date", TRACKED_ATTRIBUTES
    ).select(
        "customer_id",
        F.col("first_day").alias("valid_from"),
        F.col("next_day").alias("valid_to"),
        F.col("run_no").alias("version_no"),
        *TRACKED_ATTRIBUTES,
        F.col("run_rows").alias("snapshots"),
    )
