"""Audits of point-in-time lookups: snapshots that were stale or not yet loaded on the application date.

Both audits need only the dates and export metadata of the selected records. These are running maxima, so the sources
are aggregated per day instead of being deduplicated.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.features.known import known_from
from lendmart.features.lookup import SPINE_KEY, applications
from lendmart.features.views import SNAPSHOT_KEY
from lendmart.functions.columns import struct_of
from lendmart.functions.numbers import sum_or_zero
from lendmart.operators.asof import LookbackAggregate, with_lookback_aggregates
from lendmart.operators.reshape import union_tables

STALE_AFTER_DAYS = 90


def _running_maxima(loans: DataFrame, event_dfs: Iterable[DataFrame]) -> DataFrame:
    """Compute the running maximum of every event column except ``customer_id`` and ``day``, as of each application."""
    events = union_tables(event_dfs)
    value_cols = [name for name in events.columns if name not in ("customer_id", "day")]
    daily_max = events.groupBy("customer_id", "day").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
    aggregates = {name: LookbackAggregate(F.max(name)) for name in value_cols}
    return with_lookback_aggregates(
        applications(loans),
        daily_max,
        aggregates,
        key="customer_id",
        point_date="application_date",
        event_date="day",
    )


def measure_staleness(
    loans: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize the age in days of the snapshots used for features, per source and application month.

    Exact percentiles are computed from a histogram of ages, whose size is bounded by the date range.
    """
    snapshot_date = F.col("snapshot_date")
    age = F.col("age")
    count = F.col("count")
    event_dfs = (
        df.select("customer_id", snapshot_date.alias("day"), snapshot_date.alias(name))
        for name, df in source_dfs.items()
    )
    lookups = _running_maxima(loans, event_dfs).unpivot(
        "application_date", list(source_dfs), "source_name", "snapshot_date"
    )
    ages = lookups.dropna().withColumns(
        {
            "application_month": F.trunc("application_date", "month"),
            "age": F.datediff("application_date", snapshot_date),
        }
    )
    report_key = ["source_name", "application_month"]
    month_window = Window.partitionBy(report_key)
    histogram = ages.groupBy(*report_key, "age").count()
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum(count).over(month_window.orderBy("age")),
            "total": F.sum(count).over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, age))

    return cumulative_histogram.groupBy(report_key).agg(
        F.sum(count).alias("applications"),
        sum_or_zero(count, where=age == 0).alias("same_day"),
        sum_or_zero(count, where=age > STALE_AFTER_DAYS).alias(
            f"over_{STALE_AFTER_DAYS}_days"
        ),
        (F.sum(age * count) / F.sum(count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(age).alias("max_days"),
    )


def find_late_arrivals(
    loans: DataFrame, source_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Find lookups that used a record loaded after the application date, along with the record known on that date.

    Each record is placed on two timelines: effective from its snapshot date, and known once it has also been loaded.
    On both, the current record is the one with the latest snapshot date, with ties broken by the highest record id.
    """
    record = F.struct("snapshot_date", "record_id", "load_date")
    timeline = F.col("reading")
    timeline_dates = F.posexplode(F.array("snapshot_date", known_from())).alias(
        "reading", "day"
    )
    used_record = F.when(timeline == 0, record)
    known_record = F.when(timeline == 1, record)
    event_dfs = (
        df.dropna(subset=SNAPSHOT_KEY)
        .select("*", timeline_dates)
        .select(
            "customer_id",
            "day",
            used_record.alias(f"{name}_used"),
            known_record.alias(f"{name}_known"),
        )
        for name, df in source_dfs.items()
    )
    source_structs = (
        struct_of(source_name=F.lit(name), used=f"{name}_used", known=f"{name}_known")
        for name in source_dfs
    )
    lookups = _running_maxima(loans, event_dfs).select(
        *SPINE_KEY, F.inline(F.array(*source_structs))
    )
    return lookups.filter("used.load_date > application_date").select(
        "source_name",
        *SPINE_KEY,
        F.col("used.record_id").alias("used_record_id"),
        F.col("used.snapshot_date").alias("used_snapshot_date"),
        F.datediff("used.load_date", "application_date").alias("days_late"),
        F.col("known.record_id").alias("known_record_id"),
        F.col("known.snapshot_date").alias("known_snapshot_date"),
    )
