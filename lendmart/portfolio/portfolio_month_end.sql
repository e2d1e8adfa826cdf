-- The latest row of every loan at every month end.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2023-01-01', DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
),
standing AS (
    FROM month_ends JOIN silver_loans ON snapshot_date <= month_end
    WHERE loan_id IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY month_end, loan_id) AND balance > 0
)
SELECT
    month_end,
    count(loan_id) AS open_loans,
    count(DISTINCT customer_id) AS borrowers,
    coalesce(sum(balance), 0) AS total_balance,
    coalesce(sum(overdue_amt), 0) AS total_overdue,
    coalesce(sum(balance) FILTER (overdue_amt > 0), 0) AS balance_at_risk,
    if(open_loans = 0, 0, balance_at_risk / total_balance) AS at_risk_share
FROM month_ends LEFT JOIN standing USING (month_end)
GROUP BY month_end
