-- The earliest ledger row of each loan at which the default rule holds.
WITH judged AS (
    SELECT
        *,
        coalesce(overdue_amt > loan_amt * 0.1, false) AS by_amount,
        count(*) FILTER (overdue_amt > 0) OVER (
            PARTITION BY loan_id, customer_id, loan_start_date, loan_amt ORDER BY snapshot_date
        ) >= 3 AS by_count
    FROM silver_loans
    WHERE snapshot_date IS NOT NULL
)
SELECT
    loan_id,
    customer_id,
    loan_start_date,
    loan_amt,
    snapshot_date AS default_date,
    installment_num,
    overdue_amt,
    CASE WHEN NOT by_count THEN 'amount' WHEN NOT by_amount THEN 'count' ELSE 'both' END AS cause,
    (snapshot_date - loan_start_date)::INTEGER AS days_to_default
FROM judged
WHERE by_amount OR by_count
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id, customer_id, loan_start_date, loan_amt)
