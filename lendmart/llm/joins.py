"""Helpers for joining small results back to documents and labeling components by their minimum ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.salting import look_up, with_group_totals
from lendmart.sources.tables import StoredTable

# A broadcast hash table with this many IDs takes tens of megabytes.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(table: StoredTable) -> DataFrame:
    """Read a narrow numeric table, with a broadcast hint if it is small enough. Otherwise Spark shuffles it."""
    return (
        F.broadcast(table.read()) if table.row_count <= BROADCAST_ROWS else table.read()
    )


def with_component_ids(
    members: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum ID in each row's connected component.

    A member's ``class_id`` is the minimum ID among its exact duplicates, and ``components`` is the materialized output
    of ``connected_components`` over those IDs. A class with no edges forms its own component.
    """
    labeled = with_group_totals(
        components, "component", "node", {"component_id": (F.min, "node")}
    )
    joined = look_up(
        members,
        labeled.selectExpr("node AS class_id", "component_id"),
        "class_id",
        id_column,
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "class_id"))
