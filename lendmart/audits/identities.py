"""Detect customers linked by shared SSNs, which can indicate fraud or merged records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.labels.summary import summarize_loans
from lendmart.operators.components import connected_components
from lendmart.operators.reshape import union_tables
from lendmart.operators.salting import with_group_totals
from lendmart.sources.workspace import Scratch, materialize

PLACEHOLDER_SSN = "000-00-0000"


def _build_ssn_links(attributes: DataFrame) -> DataFrame:
    """Return one row per customer and valid SSN, replacing the SSN with its lowest customer id (``first_holder``)."""
    is_usable = (
        F.isnotnull("customer_id")
        & (F.col("ssn_valid") == 1)
        & (F.col("ssn") != PLACEHOLDER_SSN)
    )
    customer_ssns = attributes.filter(is_usable).select("customer_id", "ssn").distinct()
    return with_group_totals(
        customer_ssns, "ssn", "customer_id", {"first_holder": (F.min, "customer_id")}
    ).drop("ssn")


def cluster_by_identity(attributes: DataFrame, loans: DataFrame) -> DataFrame:
    """Return customers linked directly or transitively by SSN, with their cluster's size and default count.

    Customers sharing an SSN are each linked to the lowest customer id rather than pairwise, so the edge count grows
    linearly with the number of customers. SSNs are never returned or written to the shared directory.
    """
    with Scratch(attributes.sparkSession) as scratch:
        ssn_links = scratch.materialize(_build_ssn_links(attributes))
        edges = (
            ssn_links.filter("customer_id != first_holder")
            .select("customer_id", "first_holder")
            .toDF("a", "b")
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "customer_id"
        )

        # Attribute each SSN only to its lowest customer id so it is counted once per cluster.
        distinct_ssns = ssn_links.filter("customer_id = first_holder")
        combined = union_tables(
            [
                components,
                distinct_ssns,
                summarize_loans(loans).select("customer_id", "default_flag"),
            ]
        )
        customer_stats = combined.groupBy("customer_id").agg(
            F.max("component").alias("component"),
            F.count("first_holder").alias("own_numbers"),
            F.count("default_flag").alias("own_labels"),
            F.count_if(F.col("default_flag") == 1).alias("own_defaults"),
        )
        linked_customers = materialize(customer_stats.filter("component IS NOT NULL"))
    aggregates = {
        "cluster_id": (F.min, "customer_id"),
        "cluster_size": (F.sum, F.lit(1)),
        "ssn_count": (F.sum, "own_numbers"),
        "label_rows": (F.sum, "own_labels"),
        "default_count": (F.sum, "own_defaults"),
    }
    return with_group_totals(
        linked_customers, "component", "customer_id", aggregates
    ).select("customer_id", *aggregates)
