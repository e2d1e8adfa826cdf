"""Vintage default curves and survival curves by origination cohort."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import index_range, month_index, month_start
from lendmart.functions.numbers import sum_or_zero
from lendmart.labels.rule import LABEL_KEY, STANDARD_RULE, DefaultRule
from lendmart.labels.timing import mark_defaults
from lendmart.periods import REPORTING_DATE


def _get_loan_outcomes(loans: DataFrame, rule: DefaultRule) -> DataFrame:
    """Return the first default date, if any, and the last snapshot date for each label key with a start date."""
    flagged = mark_defaults(loans.filter("loan_start_date IS NOT NULL"), rule)
    return flagged.groupBy(LABEL_KEY).agg(
        F.min(F.when(F.isnotnull("cause"), F.col("snapshot_date"))).alias(
            "default_date"
        ),
        F.max("snapshot_date").alias("last_date"),
    )


def cohort_curves(
    loans: DataFrame,
    max_months: int = 24,
    as_of: date = REPORTING_DATE,
    rule: DefaultRule = STANDARD_RULE,
) -> DataFrame:
    """Compute cumulative defaults for each monthly origination cohort at each month on book it has reached."""
    ages = index_range(
        F.lit(0),
        F.least(F.lit(max_months), month_index(F.lit(as_of)) - F.col("cohort")),
    )
    by_default_month = (
        _get_loan_outcomes(loans, rule)
        .groupBy(
            month_index("loan_start_date").alias("cohort"),
            month_index("default_date").alias("default_month"),
        )
        .agg(F.count("*").alias("labels"), F.sum("loan_amt").alias("amount"))
        .withColumn("months_on_book", F.explode(ages))
    )
    has_defaulted = F.col("default_month") <= F.col("cohort") + F.col("months_on_book")
    label_count = F.sum("labels")
    default_count = sum_or_zero("labels", where=has_defaulted)
    return by_default_month.groupBy(
        month_start("cohort").alias("cohort_month"), "months_on_book"
    ).agg(
        label_count.alias("label_rows"),
        default_count.alias("default_count"),
        (default_count / label_count).alias("default_rate"),
        sum_or_zero("amount", where=has_defaulted).alias("defaulted_amount"),
    )


def survival_curves(
    loans: DataFrame, as_of: date = REPORTING_DATE, rule: DefaultRule = STANDARD_RULE
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of default-free survival by origination year and month on book.

    A loan is at risk until it defaults or is censored at its last ledger row, so recent and repaid loans do not dilute
    later hazard rates. Only months with at least one default or censored loan are returned.
    """
    age = month_index(F.coalesce("default_date", "last_date")) - month_index(
        "loan_start_date"
    )
    exits = (
        _get_loan_outcomes(loans.filter(F.col("snapshot_date") <= as_of), rule)
        .groupBy(
            F.year("loan_start_date").alias("start_year"),
            F.greatest(age, F.lit(0)).alias("months_on_book"),
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count("default_date").alias("default_count"),
        )
    )
    year_window = Window.partitionBy("start_year")
    at_risk = F.sum("leaving").over(year_window.orderBy(F.desc("months_on_book")))
    hazards = exits.select(
        "start_year",
        "months_on_book",
        at_risk.alias("loans_at_risk"),
        "default_count",
        (F.col("leaving") - F.col("default_count")).alias("censored_count"),
        (F.col("default_count") / at_risk).alias("hazard"),
    )
    return hazards.withColumn(
        "survival",
        F.product(1 - F.col("hazard")).over(year_window.orderBy("months_on_book")),
    )
