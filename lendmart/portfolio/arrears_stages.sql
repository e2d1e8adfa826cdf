-- The stage of every ledger row that has one.
SELECT
    loan_id,
    snapshot_date,
    balance,
    CASE
        WHEN overdue_amt > loan_amt * 0.3 THEN 'severe'
        WHEN overdue_amt > loan_amt * 0.1 THEN 'late'
        WHEN overdue_amt > 0 THEN 'early'
        ELSE 'current'
    END AS stage
FROM silver_loans
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL AND loan_amt > 0
