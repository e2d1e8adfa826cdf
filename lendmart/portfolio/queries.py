"""Entry points for running the portfolio reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import LOANS
from lendmart.inputs import Inputs
from lendmart.periods import HISTORY_START, REPORTING_DATE
from lendmart.portfolio.arrears import DEFAULT_TOP_N, find_arrears_spells, rank_debtors
from lendmart.portfolio.book import book_at_month_ends
from lendmart.portfolio.cohorts import cohort_curves, survival_curves
from lendmart.portfolio.losses import (
    compute_expected_losses,
    compute_loss_given_default,
)
from lendmart.portfolio.settlement import allocate_payments
from lendmart.portfolio.stages import project_book, roll_rates


def portfolio_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: date = HISTORY_START,
    last_month: date = REPORTING_DATE,
) -> DataFrame:
    """Summarize the open loan book and its arrears at each month end."""
    return book_at_month_ends(
        Inputs(spark, data_dir).silver(LOANS, ["balance"]), first_month, last_month
    )


def vintage_default_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cumulative defaults by month on book for each monthly cohort."""
    return cohort_curves(Inputs(spark, data_dir).silver(LOANS), as_of=as_of)


def default_survival_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute monthly default hazard rates and survival probabilities, censoring recent and repaid loans."""
    return survival_curves(Inputs(spark, data_dir).silver(LOANS), as_of)


def top_overdue_customers(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the customers with the largest reported arrears in each month."""
    return rank_debtors(Inputs(spark, data_dir).silver(LOANS), top_n)


def overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in arrears with its peak overdue amount and cure date."""
    return find_arrears_spells(Inputs(spark, data_dir).silver(LOANS))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency states."""
    return roll_rates(Inputs(spark, data_dir).silver(LOANS, ["balance"]))


def delinquency_projection(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project the open loan book by delinquency state over the next twelve installments."""
    return project_book(Inputs(spark, data_dir).silver(LOANS, ["balance"]), as_of=as_of)


def installment_days_past_due(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each installment's settlement date and days past due, using FIFO payment allocation."""
    return allocate_payments(
        Inputs(spark, data_dir).silver(LOANS, ["due_amt", "paid_amt"]), as_of
    )


def loss_given_default(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the exposure at default, recovered amount and loss rate for each defaulted loan."""
    return compute_loss_given_default(
        Inputs(spark, data_dir).silver(LOANS, ["balance", "paid_amt"]), as_of
    )


def expected_credit_loss(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the expected credit loss provision for each open loan."""
    return compute_expected_losses(
        Inputs(spark, data_dir).silver(LOANS, ["balance", "paid_amt"]), as_of
    )
