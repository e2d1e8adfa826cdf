"""Delinquency state transitions: roll rates and Markov chain projections."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.reshape import create_literal_df
from lendmart.periods import REPORTING_DATE

CLOSED = "closed"
STATES = ("current", "early", "late", "severe", CLOSED)

# Arrears above these fractions of the principal are classified as late and severe, respectively.
LATE_SHARE = 0.1
SEVERE_SHARE = 0.3


def _with_states(loans: DataFrame) -> DataFrame:
    """Keep rows with a loan ID, snapshot date and positive principal, and add their delinquency ``state``."""
    arrears = F.col("overdue_amt")
    principal = F.col("loan_amt")
    state = (
        F.when(arrears > principal * SEVERE_SHARE, "severe")
        .when(arrears > principal * LATE_SHARE, "late")
        .when(arrears > 0, "early")
        .otherwise("current")
    )
    return loans.filter(
        "loan_id IS NOT NULL AND snapshot_date IS NOT NULL AND loan_amt > 0"
    ).withColumn("state", state)


def _lead_by_loan(column: str) -> Column:
    return F.lead(column).over(Window.partitionBy("loan_id").orderBy("snapshot_date"))


def roll_rates(loans: DataFrame) -> DataFrame:
    """Compute the monthly count and balance of each state transition, and its share within the source state."""
    group_cols = {
        "move_month": F.trunc(_lead_by_loan("snapshot_date"), "month"),
        "from_state": F.col("state"),
        "to_state": _lead_by_loan("state"),
    }
    transitions = (
        _with_states(loans).withColumns(group_cols).filter("to_state IS NOT NULL")
    )
    totals = transitions.groupBy(*group_cols).agg(
        F.count("*").alias("moves"), F.sum("balance").alias("balance_moved")
    )
    roll_rate = F.col("moves") / F.sum("moves").over(
        Window.partitionBy("move_month", "from_state")
    )
    return totals.select(
        *group_cols, "moves", roll_rate.alias("move_share"), "balance_moved"
    )


def _count_transitions(
    loans: DataFrame, as_of: date
) -> dict[tuple[str, str | None], int]:
    """Count transitions from open states. A loan's last row has next state None. Collects at most 24 rows."""
    transitions = (
        _with_states(loans.filter(F.col("snapshot_date") <= as_of))
        .withColumn(
            "state", F.when(F.col("balance") <= 0, CLOSED).otherwise(F.col("state"))
        )
        .withColumn("next_state", _lead_by_loan("state"))
        .filter(F.col("state") != CLOSED)
    )
    return {
        (state, next_state): n
        for state, next_state, n in transitions.groupBy("state", "next_state")
        .count()
        .collect()
    }


def project_book(
    loans: DataFrame, steps: int = 12, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project expected loan counts per state for future installments, using a Markov chain of past transitions.

    ``closed`` starts empty. Like any state with no observed outgoing transitions, it is absorbing.
    """
    counts = _count_transitions(loans, as_of)
    count_matrix = np.array(
        [
            [counts.get((from_state, to_state), 0) for to_state in STATES]
            for from_state in STATES
        ],
        dtype=float,
    )
    row_totals = count_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        count_matrix, row_totals, out=np.identity(len(STATES)), where=row_totals > 0
    )

    state_vectors = [
        np.array([counts.get((state, None), 0) for state in STATES], dtype=float)
    ]
    for _ in range(steps):
        state_vectors.append(state_vectors[-1] @ transition_matrix)
    rows = [
        (step, *entry)
        for step, vector in enumerate(state_vectors)
        for entry in zip(STATES, vector.tolist())
    ]
    return create_literal_df(
        loans.sparkSession,
        rows,
        "step_no int, loan_state string, expected_loans double",
    )
