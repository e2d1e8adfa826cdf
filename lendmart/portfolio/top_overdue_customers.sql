-- The twenty largest arrears of each month.
WITH latest AS (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS snapshot_month
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY loan_id, snapshot_month) AND overdue_amt > 0
),
totals AS (
    SELECT snapshot_month, customer_id, round(sum(overdue_amt), 2) AS overdue_total, count(*) AS overdue_loans
    FROM latest
    GROUP BY ALL
)
SELECT
    snapshot_month,
    (row_number() OVER (PARTITION BY snapshot_month ORDER BY overdue_total DESC, customer_id))::INTEGER AS place,
    customer_id,
    overdue_total,
    overdue_loans
FROM totals
QUALIFY place <= 20
