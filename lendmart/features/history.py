"""Features aggregated over a customer's history rather than taken from a single snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM
from lendmart.features.lookup import SPINE_KEY, applications
from lendmart.features.views import APPLICATION_KEY
from lendmart.functions.columns import quote, quote_all, struct_of
from lendmart.functions.running_sum import combine_amount_parts, split_amount
from lendmart.labels.rule import in_arrears, is_application
from lendmart.operators.asof import LookbackAggregate, with_lookback_aggregates


def compute_recent_activity(
    loans: DataFrame, clickstream: DataFrame, long_days: int = 90, short_days: int = 30
) -> DataFrame:
    """Compute clickstream snapshot counts and each measure's ``long_days`` mean as of each application date."""
    measures = CLICKSTREAM.measures_among(clickstream.columns)
    snapshot_count = F.count("snapshot_date")
    counts = {"snapshots_all": LookbackAggregate(snapshot_count)}
    counts |= {
        f"snapshots_{days}d": LookbackAggregate(snapshot_count, days)
        for days in (long_days, short_days)
    }
    totals = with_lookback_aggregates(
        applications(loans).dropna(),
        clickstream.select(*CLICKSTREAM.key, *quote_all(measures)),
        counts
        | {name: LookbackAggregate(F.sum(quote(name)), long_days) for name in measures},
        key="customer_id",
        point_date="application_date",
        event_date="snapshot_date",
    )
    means = (
        F.try_divide(quote(name), f"snapshots_{long_days}d").alias(f"{name}_mean")
        for name in measures
    )
    return totals.select(*SPINE_KEY, *counts, *means)


def _compute_ledger_deltas(loans: DataFrame) -> DataFrame:
    """Add the date each ledger row becomes visible in its customer's history, and the loan's old and new balance.

    A row is visible from the later of its snapshot date and the day after the loan started. Rows without a loan id or
    date are never visible. If a row is the loan's latest when it becomes visible, its balance replaces the previous one.
    """
    has_key = F.isnotnull("loan_id") & F.isnotnull("snapshot_date")
    loan_window = Window.partitionBy("loan_id", "customer_id").orderBy(
        "visible_from", "snapshot_date"
    )
    return (
        loans.dropna(subset=APPLICATION_KEY)
        .withColumn(
            "visible_from",
            F.when(
                has_key, F.greatest("snapshot_date", F.date_add("loan_start_date", 1))
            ),
        )
        .withColumn(
            "new_balance", F.max_by("balance", "snapshot_date").over(loan_window)
        )
        .withColumn("old_balance", F.lag("new_balance").over(loan_window))
    )


def _aggregate_customer_days(loans: DataFrame) -> DataFrame:
    """Aggregate ledger deltas per customer and day, flagging the days with an application."""
    # Each row emits a delta event when it becomes visible. Installment 0 also emits an application event with null values.
    event_dates = F.array(
        "visible_from", F.when(is_application(), F.col("loan_start_date"))
    )
    is_delta = F.col("event_no") == 0
    delta_columns = ("overdue_amt", "loan_start_date", "new_balance", "old_balance")
    events = (
        _compute_ledger_deltas(loans)
        .select(
            "customer_id",
            *delta_columns,
            F.posexplode(event_dates).alias("event_no", "day"),
        )
        .filter("day IS NOT NULL")
        .withColumns({name: F.when(is_delta, F.col(name)) for name in delta_columns})
    )
    new_parts = split_amount(F.col("new_balance"))
    old_parts = split_amount(F.col("old_balance"))
    return events.groupBy("customer_id", "day").agg(
        F.bool_or(~is_delta).alias("applied"),
        (F.count("new_balance") - F.count("old_balance")).alias("opened_loans"),
        F.count_if(in_arrears()).alias("rows_in_arrears"),
        F.max("overdue_amt").alias("peak_arrears"),
        F.max("loan_start_date").alias("latest_start"),
        struct_of(
            **{part: F.sum(new_parts[part] - old_parts[part]) for part in new_parts}
        ).alias("balance_change"),
    )


def compute_repayment_history(loans: DataFrame) -> DataFrame:
    """Compute repayment features for each application from the customer's loans that started before its date.

    The ledger is aggregated in one pass to a row per customer and day, then accumulated with a running window. This
    avoids a many-to-many join between a broker's thousands of loans and the same broker's applications.
    """
    daily_totals = _aggregate_customer_days(loans)
    running_window = Window.partitionBy("customer_id").orderBy("day")
    parts = daily_totals.schema["balance_change"].dataType.names
    open_balance = combine_amount_parts(
        {part: F.sum(f"balance_change.{part}").over(running_window) for part in parts}
    )
    history = daily_totals.select(
        "customer_id",
        F.col("day").alias("application_date"),
        F.sum("opened_loans").over(running_window).alias("prior_loans"),
        F.sum("rows_in_arrears").over(running_window).alias("overdue_rows"),
        F.max("peak_arrears").over(running_window).alias("max_overdue"),
        F.round(open_balance, 2).alias("open_balance"),
        F.datediff("day", F.max("latest_start").over(running_window)).alias(
            "days_since_last_loan"
        ),
        "applied",
    )
    return history.filter("applied").drop("applied")
