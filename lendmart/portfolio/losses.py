"""Loss given default (LGD) for defaulted loans and expected credit loss (ECL) for open loans."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import double_array_literal
from lendmart.functions.numbers import finite_or_null, sum_or_zero
from lendmart.labels.rule import tenure_of
from lendmart.labels.timing import mark_defaults
from lendmart.parallel import run_concurrently
from lendmart.periods import REPORTING_DATE
from lendmart.portfolio.cohorts import survival_curves
from lendmart.sources.workspace import materialize


def _get_loan_outcomes(loans: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan, even for split loans, with its ``at_default`` and ``latest`` snapshots and recoveries."""
    ledger = loans.filter(
        F.isnotnull("loan_id") & (F.col("snapshot_date") <= as_of)
    ).repartition("loan_id")
    snapshot_date = F.col("snapshot_date")
    default_date = F.col("default_date")
    first_default = F.min(F.when(F.isnotnull("cause"), snapshot_date)).over(
        Window.partitionBy("loan_id")
    )
    flagged = mark_defaults(ledger).withColumns(
        {"default_date": first_default, "tenure": tenure_of(loans)}
    )
    return flagged.groupBy("loan_id", "default_date").agg(
        F.max(
            F.when(snapshot_date == default_date, F.struct("customer_id", "balance"))
        ).alias("at_default"),
        F.max_by(
            F.struct("customer_id", "balance", "installment_num", "tenure"),
            snapshot_date,
        ).alias("latest"),
        F.round(
            sum_or_zero(finite_or_null("paid_amt"), where=snapshot_date > default_date),
            2,
        ).alias("recovered_amt"),
        (F.count_if(F.col("installment_num") >= F.col("tenure")) > 0).alias("finished"),
    )


def _compute_losses(outcomes: DataFrame) -> DataFrame:
    exposure = finite_or_null("at_default.balance")
    loss = F.round(
        F.least(F.greatest(exposure - F.col("recovered_amt"), F.lit(0)), exposure), 2
    )
    return outcomes.filter(exposure > 0).select(
        "loan_id",
        "at_default.customer_id",
        "default_date",
        exposure.alias("exposure"),
        "recovered_amt",
        loss.alias("loss_amt"),
        (loss / exposure).alias("loss_rate"),
        "finished",
    )


def compute_loss_given_default(
    loans: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the recovered amount and loss rate for each loan with positive exposure at its first default."""
    return _compute_losses(_get_loan_outcomes(loans, as_of))


def _pooled_hazards(loans: DataFrame, as_of: date) -> dict[int, float]:
    """Return default hazard rates by month on book, pooled over origination years. Collects only one row per month."""
    exits = (
        survival_curves(loans, as_of)
        .groupBy("months_on_book")
        .sum("default_count", "censored_count")
    )
    hazards, at_risk = {}, 0
    for month, defaults, censored in sorted(exits.collect(), reverse=True):
        at_risk += defaults + censored
        hazards[month] = defaults / at_risk
    return hazards


def _probability_of_default(hazards: dict[int, float]) -> Column:
    """Return the probability of default after ``installment_num`` and within ``tenure``. Null bounds are ignored."""

    def monthly_survival(month: Column, hazard: Column) -> Column:
        return F.when(
            (month <= F.col("installment_num")) | (month > F.col("tenure")), 1.0
        ).otherwise(1 - hazard)

    survival_probs = F.zip_with(
        double_array_literal(hazards),
        double_array_literal(hazards.values()),
        monthly_survival,
    )
    return 1 - F.aggregate(survival_probs, F.lit(1.0), lambda acc, prob: acc * prob)


def compute_expected_losses(
    loans: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each open loan's expected loss as balance * remaining probability of default * historical loss rate.

    Defaulted loans that have reached their tenure are marked ``lost``, with a loss rate of 1. Their realized losses
    determine the loss rate for all other loans, which is null if there are no such loans.
    """
    outcomes, hazards = run_concurrently(
        loans.sparkSession,
        lambda: materialize(_get_loan_outcomes(loans, as_of)),
        lambda: _pooled_hazards(loans, as_of),
    )
    historical_lgd = (
        _compute_losses(outcomes)
        .filter("finished")
        .agg(F.sum("loss_amt") / F.sum("exposure"))
        .first()[0]
    )
    is_lost = F.col("finished") & (finite_or_null("at_default.balance") > 0)
    has_defaulted = F.isnotnull("default_date")
    open_loans = outcomes.select("*", "latest.*").filter("balance > 0")
    return open_loans.select(
        "loan_id",
        "customer_id",
        F.when(is_lost, "lost")
        .when(has_defaulted, "defaulted")
        .otherwise("performing")
        .alias("loan_status"),
        "balance",
        F.when(has_defaulted, 1.0)
        .otherwise(_probability_of_default(hazards))
        .alias("default_probability"),
        F.when(is_lost, 1.0).otherwise(F.lit(historical_lgd)).alias("loss_rate"),
    ).withColumn("expected_loss", F.expr("balance * default_probability * loss_rate"))
