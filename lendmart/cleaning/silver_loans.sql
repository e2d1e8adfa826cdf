-- The newest ledger record of each loan and day, with missing amounts set to zero.
SELECT * REPLACE (
    coalesce(due_amt, 0) AS due_amt,
    coalesce(paid_amt, 0) AS paid_amt,
    coalesce(overdue_amt, 0) AS overdue_amt,
    coalesce(balance, 0) AS balance
)
FROM parsed_loans
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY record_id DESC) = 1
