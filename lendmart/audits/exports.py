"""Audits of source exports: arrival delays, daily volumes and inconsistent customer id formatting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.reshape import union_named_tables
from lendmart.operators.salting import with_group_totals
from lendmart.sources.workspace import materialize

ARRIVAL_DELAY_DAYS = (2, 7, 30, 90)

# A daily volume is anomalous if it differs from the median of the trailing baseline window by more than this factor.
VOLUME_ANOMALY_FACTOR = 4
BASELINE_WINDOW_DAYS = 28


def measure_arrival_delays(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the share of records that arrived within each delay threshold, per source and snapshot month.

    Use this to decide how long to wait before closing a month. Redelivered records are counted once.
    """
    metadata_dfs = {
        name: df.select("record_id", "snapshot_date", "load_date")
        for name, df in source_dfs.items()
    }
    arrivals = (
        union_named_tables(metadata_dfs, "source_name")
        .dropna(subset=["snapshot_date"])
        .distinct()
    )
    delay = F.datediff("load_date", "snapshot_date")
    count = F.count("*")
    return arrivals.groupBy(
        "source_name", F.trunc("snapshot_date", "month").alias("snapshot_month")
    ).agg(
        count.alias("records"),
        *(
            (F.count_if(delay <= limit) / count).alias(f"share_within_{limit}_days")
            for limit in ARRIVAL_DELAY_DAYS
        ),
        F.max(delay).alias("max_days"),
    )


def check_daily_volumes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each source's daily row count with its rolling median baseline, starting from its first load.

    Days with no load are marked ``silent``, up to the latest load date of any source. Downstream steps do not detect
    these gaps because lookups fall back to older snapshots. Such days are excluded from the baseline. Rows are
    aggregated by day before any window function is applied.
    """
    loads = union_named_tables(
        {name: df.select("load_date") for name, df in raw.items()}, "source_name"
    )
    window = Window.partitionBy("source_name").orderBy("load_date")
    daily_counts = materialize(
        loads.groupBy("source_name", "load_date").agg(F.count("*").alias("delivered"))
    )
    max_load_date = F.lit(daily_counts.agg(F.max("load_date")).first()[0])
    gap_days = F.datediff(
        F.coalesce(F.date_sub(F.lead("load_date").over(window), 1), max_load_date),
        "load_date",
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = F.when(row_count * VOLUME_ANOMALY_FACTOR < baseline, "low").when(
        row_count > baseline * VOLUME_ANOMALY_FACTOR, "high"
    )
    return (
        daily_counts.withColumn("silent_days", gap_days)
        .withColumn("days_after", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "source_name",
            F.date_add("load_date", "days_after").alias("load_date"),
            F.when(F.col("days_after") == 0, F.col("delivered"))
            .otherwise(0)
            .alias("row_count"),
        )
        .withColumn(
            "usual_rows",
            F.percentile(F.nullifzero(row_count), 0.5).over(
                window.rowsBetween(-BASELINE_WINDOW_DAYS, -1)
            ),
        )
        .withColumn(
            "status",
            F.when(row_count == 0, "silent").otherwise(status.otherwise("normal")),
        )
    )


def find_id_variants(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Find customer ids that differ only in case or leading/trailing spaces, with their raw row counts per source.

    Joins match ids exactly, so variants are treated as separate customers and may lose an application or their latest
    snapshot.
    """
    customer_ids = union_named_tables(
        {name: df.select("customer_id").dropna() for name, df in raw.items()},
        "source_name",
    )
    count_exprs = {
        f"{name}_rows": F.count_if(F.col("source_name") == name) for name in raw
    }
    id_counts = customer_ids.groupBy("customer_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    normalized_ids = materialize(
        id_counts.withColumn("tidy_id", F.upper(F.trim("customer_id")))
    )
    variant_counts = with_group_totals(
        normalized_ids, "tidy_id", "customer_id", {"spellings": (F.sum, F.lit(1))}
    )
    return variant_counts.filter("spellings > 1").select(
        "tidy_id", "customer_id", "spellings", *count_exprs
    )
