"""Current and historical month-start features for all customers, with or without loans.

Both tables need only the last snapshot of a period, so they read all versions of the cleaned records and reduce
them before the first shuffle, instead of first deduplicating per day.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.cleaning.steps import get_version_order
from lendmart.features.lookup import flatten_snapshots
from lendmart.features.views import feature_names, build_feature_views
from lendmart.functions.columns import as_struct
from lendmart.functions.dates import index_range, month_index, month_start
from lendmart.operators.dedup import latest_per_key
from lendmart.operators.reshape import union_tables
from lendmart.periods import HISTORY_START, LAST_BACKFILL_MONTH, REPORTING_DATE


def filter_as_of(records: DataFrame, as_of: date) -> DataFrame:
    """Keep records with a non-null customer id and a snapshot date on or before ``as_of``."""
    return records.filter(
        F.isnotnull("customer_id") & (F.col("snapshot_date") <= as_of)
    )


def _get_recency_order(records: DataFrame) -> list[str]:
    """Return the columns that order a customer's records by recency: snapshot date, then version."""
    return ["snapshot_date", *get_version_order(records)]


def get_latest_per_customer(
    records: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the newest version of each customer's latest snapshot on or before ``as_of``."""
    return latest_per_key(
        filter_as_of(records, as_of), ["customer_id"], _get_recency_order(records)
    )


def _union_views_as_structs(
    views: Mapping[str, DataFrame], *extra_columns: Column
) -> DataFrame:
    """Union the views, keeping ``customer_id`` and packing each snapshot into a struct named after its view."""
    return union_tables(
        view.select(
            "customer_id",
            *extra_columns,
            as_struct(["snapshot_date", *feature_names(view)]).alias(name),
        )
        for name, view in views.items()
    )


def build_current_profiles(
    records: Mapping[str, DataFrame], as_of: date = REPORTING_DATE
) -> DataFrame:
    """Combine each customer's latest snapshot from every source into one row. Missing snapshots yield nulls."""
    views = build_feature_views(
        {name: get_latest_per_customer(df, as_of) for name, df in records.items()}
    )
    snapshots = (F.any_value(name, ignoreNulls=True).alias(name) for name in views)
    return flatten_snapshots(
        _union_views_as_structs(views).groupBy("customer_id").agg(*snapshots),
        ["customer_id"],
        views,
        dated=True,
    )


def build_monthly_profiles(
    records: Mapping[str, DataFrame],
    first_month: date = HISTORY_START,
    last_month: date = LAST_BACKFILL_MONTH,
) -> DataFrame:
    """Build each customer's features as of every month start by which all three sources have a snapshot for them.

    Only months with a change are shuffled; each is then forward-filled until the customer's next change.
    """
    first_index = month_index(F.lit(first_month))
    last_index = month_index(F.lit(last_month))
    # A snapshot takes effect at the first month start on or after its date.
    from_month = F.greatest(
        month_index(F.date_sub("snapshot_date", 1)) + 1, first_index
    ).alias("from_month")

    def get_latest_per_month(df: DataFrame) -> DataFrame:
        with_from_month = filter_as_of(df, last_month.replace(day=1)).select(
            "*", from_month
        )
        return latest_per_key(
            with_from_month, ["customer_id", "from_month"], _get_recency_order(df)
        ).drop("from_month")

    views = build_feature_views(
        {name: get_latest_per_month(df) for name, df in records.items()}
    )
    customer_window = Window.partitionBy("customer_id").orderBy("from_month")
    periods = _union_views_as_structs(views, from_month).select(
        "customer_id",
        "from_month",
        F.coalesce(F.lead("from_month").over(customer_window) - 1, last_index).alias(
            "to_month"
        ),
        *(
            F.last(name, ignorenulls=True).over(customer_window).alias(name)
            for name in views
        ),
    )
    monthly = periods.dropna(subset=list(views)).withColumn(
        "month", F.explode(index_range("from_month", "to_month"))
    )
    return flatten_snapshots(
        monthly.withColumn("as_of_date", month_start("month")),
        ["customer_id", "as_of_date"],
        views,
    )
