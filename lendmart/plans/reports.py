"""Summary statistics for stored tables. Each report is a single job that scans only the columns it needs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.features.views import LABEL, feature_names
from lendmart.functions.columns import quote, struct_of
from lendmart.functions.numbers import sum_or_zero
from lendmart.operators.reshape import (
    create_literal_df,
    union_tables,
    union_named_tables,
)
from lendmart.plans.layers import Layer
from lendmart.sources.tables import StoredTable

# Stored table bytes per task when scanning only the customer ID column.
STORED_BYTES_PER_TASK = 2**30


def _select_existing_columns(table: StoredTable, *columns: str) -> DataFrame:
    """Select the given columns that exist in the table. A later union fills the missing ones with nulls."""
    return table.read().select([name for name in columns if name in table.schema.names])


def _customer_counts(layers: Mapping[str, Layer]) -> DataFrame:
    """Count the distinct ``customers`` in each table.

    The same customers appear in all tables and most files. To reduce the shuffle, each task reads many files and
    emits one row per customer, with a bitmask of the tables that contain that customer.
    """
    tables = {
        (layer, name): table
        for layer, layer_tables in layers.items()
        for name, table in layer_tables.items()
    }
    occurrences = union_tables(
        _select_existing_columns(table, "customer_id").withColumn(
            "tables", F.lit(1 << bit)
        )
        for bit, table in enumerate(tables.values())
    )
    total_bytes = sum(table.size_in_bytes for table in tables.values())
    num_partitions = max(
        occurrences.sparkSession.sparkContext.defaultParallelism,
        1 + total_bytes // STORED_BYTES_PER_TASK,
    )
    customers = (
        occurrences.dropna()
        .coalesce(num_partitions)
        .groupBy("customer_id")
        .agg(F.bit_or("tables").alias("tables"))
    )
    counts = [
        struct_of(
            layer=F.lit(layer),
            table_name=F.lit(name),
            customers=F.sum(F.getbit("tables", F.lit(bit))),
        )
        for bit, (layer, name) in enumerate(tables)
    ]
    return customers.agg(F.array(counts).alias("counts")).select(F.inline("counts"))


def summarize_tables(layers: Mapping[str, Layer]) -> DataFrame:
    """Return row, customer, feature and default counts for each table in a run."""
    feature_store = layers["gold"]["feature_store"]
    # One metadata row per table, so that empty tables also appear in the report.
    metadata_rows = [
        (
            layer,
            name,
            len(feature_names(table.read())) if table is feature_store else None,
            LABEL in table.schema.names,
        )
        for layer, tables in layers.items()
        for name, table in tables.items()
    ]
    metadata_df = create_literal_df(
        feature_store.spark,
        metadata_rows,
        "layer string, table_name string, features int, has_labels boolean",
    )

    def union_layer(tables: Layer) -> DataFrame:
        return union_named_tables(
            {
                name: _select_existing_columns(table, LABEL)
                for name, table in tables.items()
            },
            "table_name",
        )

    stored_df = union_named_tables(
        {layer: union_layer(tables) for layer, tables in layers.items()}, "layer"
    )
    combined_df = union_tables(
        [
            metadata_df,
            stored_df.withColumn("is_stored", F.lit(True)),
            _customer_counts(layers),
        ]
    )
    return combined_df.groupBy("layer", "table_name").agg(
        F.count("is_stored").alias("row_count"),
        sum_or_zero("customers").alias("customer_count"),
        F.max("features").alias("feature_count"),
        F.when(F.max("has_labels"), sum_or_zero(LABEL)).alias("default_count"),
    )


def measure_column_completeness(bronze: Layer) -> DataFrame:
    """Count rows and non-null values per source and column, plus total characters for string columns."""
    row_count = F.count("*")

    def build_column_stats(name: str, data_type: str) -> Column:
        return struct_of(
            column_name=F.lit(name),
            row_count=row_count,
            filled_count=F.count(quote(name)),
            char_count=(
                sum_or_zero(F.length(quote(name)))
                if data_type == "string"
                else F.lit(None)
            ),
        )

    def profile_table(df: DataFrame) -> DataFrame:
        column_stats = F.array([build_column_stats(*column) for column in df.dtypes])
        return df.agg(column_stats.alias("columns")).select(F.inline("columns"))

    return union_named_tables(
        {name: profile_table(table.read()) for name, table in bronze.items()},
        "source_name",
    )


def summarize_cleaning(bronze: Mapping[str, DataFrame], silver: Layer) -> DataFrame:
    """Return each table's row counts before and after cleaning, and the number of cleaned rows with a null date."""

    def compute_table_stats(name: str, table: StoredTable) -> DataFrame:
        undated_count = (
            F.count_if(F.isnull("snapshot_date"))
            if "snapshot_date" in table.schema.names
            else F.lit(None)
        )
        silver_stats = table.read().agg(
            F.count("*"), F.lit(len(table.schema)), undated_count.cast("bigint")
        )
        bronze_stats = bronze[name].agg(F.count("*"))
        return union_tables(
            [
                bronze_stats.toDF("rows_in"),
                silver_stats.toDF("rows_out", "column_count", "undated_rows"),
            ]
        )

    stats = union_named_tables(
        {name: compute_table_stats(name, table) for name, table in silver.items()},
        "table_name",
    )
    return stats.groupBy("table_name").agg(
        *(F.max(metric).alias(metric) for metric in stats.columns[1:])
    )


def summarize_gold_by_month(gold: Layer) -> DataFrame:
    """Count rows and defaults in the gold tables by application month, to reveal labels with missing features."""
    df = union_named_tables(
        {
            name: _select_existing_columns(table, "loan_start_date", LABEL)
            for name, table in gold.items()
        },
        "of",
    )
    in_labels = F.col("of") == "label_store"
    in_dataset = F.col("of") == "ml_ready_dataset"
    return df.groupBy(F.trunc("loan_start_date", "month").alias("start_month")).agg(
        F.count_if(in_labels).alias("label_rows"),
        sum_or_zero(LABEL, where=in_labels).alias("label_defaults"),
        F.count_if(F.col("of") == "feature_store").alias("feature_rows"),
        F.count_if(in_dataset).alias("ml_rows"),
        sum_or_zero(LABEL, where=in_dataset).alias("ml_defaults"),
    )
