"""Point-in-time feature lookups for loan applications."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendmart.catalog import CUSTOMER_SOURCES, Source
from lendmart.features.views import APPLICATION_KEY, feature_names, build_feature_views
from lendmart.functions.columns import quote, quote_all
from lendmart.labels.rule import is_application
from lendmart.operators.asof import asof_candidates, asof_join

SPINE_KEY = ["customer_id", "application_date"]

# Maximum age per source before a snapshot is considered stale.
MAX_AGE_DAYS = {"clickstream": 90, "attributes": 730, "financials": 365}


def count_applications(
    loans: DataFrame, date_column: str = "application_date"
) -> DataFrame:
    """Count the ledger's application rows per customer and application date. Null keys are kept."""
    return (
        loans.filter(is_application())
        .groupBy(APPLICATION_KEY)
        .count()
        .toDF("customer_id", date_column, "loan_rows")
    )


def applications(loans: DataFrame, date_column: str = "application_date") -> DataFrame:
    """Return the distinct pairs of customer and application date."""
    return count_applications(loans, date_column).drop("loan_rows")


def join_latest_snapshots(
    spine: DataFrame,
    views: Mapping[str, DataFrame],
    date_column: str,
    how: str = "inner",
    max_age_days: Mapping[str, int] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join the customer's latest snapshot of each view as of ``date_column``, as a struct; see ``asof_join``."""
    return asof_join(
        spine,
        views,
        key="customer_id",
        point_date=date_column,
        snapshot_date="snapshot_date",
        how=how,
        max_age_days=max_age_days,
        spread_by=spread_by,
    )


def flatten_snapshots(
    joined: DataFrame,
    keep_columns: Sequence[str],
    views: Mapping[str, DataFrame],
    dated: bool = False,
) -> DataFrame:
    """Select ``keep_columns``, then the snapshot dates if ``dated``, then the features from each view's struct."""
    dates = (
        [f"{source}.snapshot_date AS {source}_date" for source in views]
        if dated
        else []
    )
    features = (
        f"{source}.{quote(name)}"
        for source, view in views.items()
        for name in feature_names(view)
    )
    return joined.selectExpr(*quote_all(keep_columns), *dates, *features)


def attach_features(spine: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """Add features as of ``loan_start_date``, keeping only rows that have a snapshot in every view."""
    return flatten_snapshots(
        join_latest_snapshots(spine, views, "loan_start_date"), spine.columns, views
    )


def application_features(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Build the feature store rows from the four silver tables."""
    return attach_features(
        applications(silver["loans"], "loan_start_date"), build_feature_views(silver)
    )


def prune_snapshots(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Filter out most stored silver snapshots that no application uses. The resulting feature store is unchanged."""
    spine = applications(silver["loans"])
    source_names = {source.name for source in CUSTOMER_SOURCES}
    join_columns = {
        "key": "customer_id",
        "point_date": "application_date",
        "snapshot_date": "snapshot_date",
    }
    return {
        name: asof_candidates(spine, df, **join_columns) if name in source_names else df
        for name, df in silver.items()
    }


def attach_snapshot(spine: DataFrame, silver: DataFrame, source: Source) -> DataFrame:
    """Return the date and features of one source's as-of snapshot for each application that has one."""
    joined = join_latest_snapshots(
        spine, build_feature_views({source.name: silver}), "application_date"
    )
    return joined.select(*SPINE_KEY, f"{source.name}.*")


def build_fresh_application_features(
    silver: Mapping[str, DataFrame], max_age_days: Mapping[str, int] = MAX_AGE_DAYS
) -> DataFrame:
    """Build features for every application from fresh snapshots only. Stale or missing sources yield nulls."""
    views = build_feature_views(silver)
    joined = join_latest_snapshots(
        applications(silver["loans"]), views, "application_date", "left", max_age_days
    )
    return flatten_snapshots(joined, SPINE_KEY, views, dated=True)
