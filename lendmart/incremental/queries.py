"""Job entry points for incremental loads from a data directory.

Each job applies records loaded on or after ``since`` to the table at ``target`` and reports the changes. Earlier
records are read only for the initial load, if the table does not exist yet. Replaying applied records is safe.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM, LOANS
from lendmart.functions.columns import quote_all
from lendmart.incremental.deliveries import loaded_between, split_deliveries
from lendmart.incremental.derivations import FEATURES, LABELS, Derivation
from lendmart.incremental.gold import GoldTable
from lendmart.incremental.silver import BY_SNAPSHOT_MONTH, SilverTable
from lendmart.inputs import Inputs
from lendmart.operators.changes import compare_fields
from lendmart.periods import FIRST_DELIVERY_DATE, SECOND_DELIVERY_DATE
from lendmart.sources.workspace import new_temp_path


def silver_loans_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: date = FIRST_DELIVERY_DATE,
    next_delivery_date: date = SECOND_DELIVERY_DATE,
) -> DataFrame:
    """Upsert two ledger deliveries into the silver table and report which rows were inserted or updated."""
    cutoffs = [since, next_delivery_date] if since < next_delivery_date else [since]
    history, *deliveries = split_deliveries(
        Inputs(spark, data_dir).records(LOANS), *cutoffs
    )
    table = SilverTable(spark, target or new_temp_path(spark, "silver-loans"), LOANS)
    if not table.exists():
        table.load(history)
    baseline = table.note_versions()
    for delivery in deliveries:
        table.merge(delivery)
    return table.compared_with(baseline)


def clickstream_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: date = FIRST_DELIVERY_DATE,
) -> DataFrame:
    """Upsert new and late clickstream records, rewriting only affected silver partitions, and report monthly stats."""
    history, delivery = split_deliveries(
        Inputs(spark, data_dir).records(CLICKSTREAM), since
    )
    table = SilverTable(
        spark, target or new_temp_path(spark, "silver-clickstream"), CLICKSTREAM
    )
    if not table.exists():
        table.load(history)
    baseline = table.note_versions()
    table.merge(delivery)

    df = BY_SNAPSHOT_MONTH.added_to(table.compared_with(baseline))
    measures = map(F.col, quote_all(CLICKSTREAM.measures_among(df.columns)))
    return df.groupBy(BY_SNAPSHOT_MONTH.column).agg(
        BY_SNAPSHOT_MONTH.among(BY_SNAPSHOT_MONTH.touched_by(delivery)).alias(
            "touched"
        ),
        F.count_if(F.col("change_kind") != "inserted").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.count_if(F.col("change_kind") == "updated").alias("rows_replaced"),
        F.sum(sum(measures, start=F.lit(0).cast("bigint"))).alias("fe_total"),
    )


def _refresh(
    spark: SparkSession,
    data_dir: str,
    derivation: Derivation,
    target: str | None,
    since: date,
) -> DataFrame:
    records = Inputs(spark, data_dir).all_records(derivation.sources)
    table = GoldTable(
        spark, target or new_temp_path(spark, derivation.name), derivation
    )
    if table.next_number() == 0:
        table.apply(
            {name: loaded_between(df, end=since) for name, df in records.items()}, 0
        )
    delivery = {name: loaded_between(df, start=since) for name, df in records.items()}
    return table.apply(delivery, table.next_number())


def _change_kind(update_kind: str) -> Column:
    kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise(update_kind)
    )
    return kind.alias("change_kind")


def label_store_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: date = FIRST_DELIVERY_DATE,
) -> DataFrame:
    """Refresh the label store with new and corrected installments and return the changed labels."""
    changes = _refresh(spark, data_dir, LABELS, target, since)
    old_flag = F.col("old.default_flag")
    new_flag = F.col("new.default_flag")
    return changes.filter(~old_flag.eqNullSafe(new_flag)).select(
        *LABELS.key,
        _change_kind("flipped"),
        old_flag.alias("old_flag"),
        new_flag.alias("new_flag")
    )


def feature_store_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: date = FIRST_DELIVERY_DATE,
) -> DataFrame:
    """Refresh the feature store with new and late-arriving records and report the changed rows."""
    changes = _refresh(spark, data_dir, FEATURES, target, since)
    field_matches = compare_fields("old", "new", changes.schema["new"].dataType.names)
    changed_count = F.when(
        F.isnotnull("old") & F.isnotnull("new"),
        F.size(F.array_remove(field_matches, True)),
    )
    return changes.select(
        *FEATURES.key, _change_kind("changed"), changed_count.alias("changed_features")
    )
