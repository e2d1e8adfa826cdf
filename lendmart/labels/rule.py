"""The rule that defines a loan default."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName, as_column

# The label grain. A loan whose customer, start date or amount differs across rows gets multiple labels.
LABEL_KEY = ["loan_id", "customer_id", "loan_start_date", "loan_amt"]


def in_arrears() -> Column:
    """Return whether a ledger row has a positive overdue amount."""
    return F.col("overdue_amt") > 0


def is_application() -> Column:
    """Return whether a ledger row is the loan application (installment 0)."""
    return F.col("installment_num") == 0


def tenure_of(loans: DataFrame) -> Column:
    """Return the tenure (agreed number of installments), or a null literal if the export lacks the column."""
    return F.col("tenure") if "tenure" in loans.columns else F.lit(None).cast("double")


@dataclass(frozen=True)
class DefaultRule:
    """Flags a default when arrears exceed a share of the principal or the overdue payment count reaches a minimum.

    If the principal is null, only the count condition applies. Pass the thresholds as columns to vary them per row.
    """

    overdue_share: float | Column = 0.1
    min_overdue_payments: int | Column = 3

    def by_amount(self, arrears: ColumnOrName) -> Column:
        return F.coalesce(
            as_column(arrears) > F.col("loan_amt") * self.overdue_share, F.lit(False)
        )

    def by_count(self, overdue_payments: ColumnOrName) -> Column:
        return as_column(overdue_payments) >= self.min_overdue_payments

    def holds(self, arrears: ColumnOrName, overdue_payments: ColumnOrName) -> Column:
        return self.by_amount(arrears) | self.by_count(overdue_payments)


STANDARD_RULE = DefaultRule()
