-- Every ledger row against the one before it.
WITH gaps AS (
    SELECT
        cur.loan_id,
        cur.snapshot_date,
        cur.installment_num,
        prev.snapshot_date AS previous_date,
        cur.balance - prev.balance + cur.paid_amt AS balance_gap,
        cur.overdue_amt - prev.overdue_amt - cur.due_amt + cur.paid_amt AS overdue_gap
    FROM silver_loans AS cur
    ASOF JOIN silver_loans AS prev ON prev.loan_id = cur.loan_id AND cur.snapshot_date > prev.snapshot_date
    WHERE cur.installment_num - prev.installment_num = 1
)
SELECT * REPLACE (round(balance_gap, 2) AS balance_gap, round(overdue_gap, 2) AS overdue_gap)
FROM gaps
WHERE isfinite(balance_gap) AND isfinite(overdue_gap) AND (abs(balance_gap) > 0.005 OR abs(overdue_gap) > 0.005)
