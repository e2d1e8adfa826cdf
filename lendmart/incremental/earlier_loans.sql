-- The ledger as it was cleaned before the first delivery.
SELECT * REPLACE (coalesce(overdue_amt, 0) AS overdue_amt)
FROM parsed_loans
WHERE load_date < DATE '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY record_id DESC) = 1
