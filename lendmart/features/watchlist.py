"""Training dataset for early warning models, which predict near-term default on active loans."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.catalog import LOANS
from lendmart.features.lookup import join_latest_snapshots, flatten_snapshots
from lendmart.features.views import build_feature_views
from lendmart.functions.columns import quote_all
from lendmart.labels.rule import LABEL_KEY, in_arrears
from lendmart.labels.timing import mark_defaults
from lendmart.periods import REPORTING_DATE
from lendmart.sources.workspace import Scratch

WARNING_MONTHS = 3

_LOAN_STATE_COLUMNS = [
    *LOANS.key,
    "customer_id",
    "installment_num",
    "loan_amt",
    "overdue_amt",
    "balance",
    "overdue_rows",
]


def _get_pre_default_installments(
    loans: DataFrame, as_of: date, horizon_months: int
) -> DataFrame:
    """Return ledger rows before any default, labelled with ``default_soon`` (null until the horizon has elapsed)."""
    loan_window = Window.partitionBy(LABEL_KEY)
    snapshot_date = F.col("snapshot_date")
    history_columns = {
        "overdue_rows": F.count_if(in_arrears()).over(
            loan_window.orderBy(snapshot_date)
        ),
        "default_date": F.min(F.when(F.isnotnull("cause"), snapshot_date)).over(
            loan_window
        ),
    }
    installments = mark_defaults(
        loans.dropna(subset=["loan_id", "customer_id"]).filter(snapshot_date <= as_of)
    ).withColumns(history_columns)
    horizon_end = F.last_day(F.add_months(snapshot_date, horizon_months))
    default_soon = F.when(
        horizon_end <= as_of,
        F.when(F.col("default_date") <= horizon_end, 1).otherwise(0),
    )
    pre_default = installments.filter(
        "default_date IS NULL OR snapshot_date < default_date"
    )
    return pre_default.select(*_LOAN_STATE_COLUMNS, default_soon.alias("default_soon"))


def build_early_warning_dataset(
    silver: Mapping[str, DataFrame],
    scratch: Scratch,
    as_of: date = REPORTING_DATE,
    horizon_months: int = WARNING_MONTHS,
) -> DataFrame:
    """Return each pre-default installment with features as of its snapshot date, or nulls where there are none.

    Installments are co-located with their customer's snapshots, so the wide result needs no shuffle. The join is
    salted by loan id to spread a broker's loans across tasks and avoid skew.
    """
    installments = scratch.materialize(
        _get_pre_default_installments(silver["loans"], as_of, horizon_months)
    )
    views = build_feature_views(silver)
    joined = join_latest_snapshots(
        installments, views, "snapshot_date", "left", spread_by="loan_id"
    )
    dataset = flatten_snapshots(joined, ["default_soon", *_LOAN_STATE_COLUMNS], views)
    return dataset.select(*quote_all(dataset.columns[1:]), "default_soon")
