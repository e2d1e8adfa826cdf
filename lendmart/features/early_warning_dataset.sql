-- Every installment before its loan's default, with the latest snapshot of each source.
WITH counted AS (
    SELECT
        *,
        count(*) FILTER (overdue_amt > 0) OVER (
            PARTITION BY loan_id, customer_id, loan_start_date, loan_amt ORDER BY snapshot_date
        ) AS overdue_rows
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
),
watched AS (
    SELECT l.*, default_date
    FROM counted AS l
    LEFT JOIN first_default_date AS d
        ON (d.loan_id, d.customer_id, d.loan_start_date, d.loan_amt)
        IS NOT DISTINCT FROM (l.loan_id, l.customer_id, l.loan_start_date, l.loan_amt)
    WHERE default_date IS NULL OR snapshot_date < default_date
)
SELECT
    loan_id,
    w.snapshot_date,
    w.customer_id,
    installment_num,
    loan_amt,
    overdue_amt,
    balance,
    overdue_rows,
    c.* EXCLUDE (customer_id, snapshot_date),
    a.* EXCLUDE (customer_id, snapshot_date),
    f.* EXCLUDE (customer_id, snapshot_date),
    CASE WHEN w.snapshot_date <= DATE '2024-12-31'
        THEN if(default_date < date_trunc('month', w.snapshot_date) + INTERVAL 4 MONTH, 1, 0)
    END AS default_soon
FROM watched AS w
ASOF LEFT JOIN clickstream_features AS c ON c.customer_id = w.customer_id AND c.snapshot_date <= w.snapshot_date
ASOF LEFT JOIN attribute_features AS a ON a.customer_id = w.customer_id AND a.snapshot_date <= w.snapshot_date
ASOF LEFT JOIN financial_features AS f ON f.customer_id = w.customer_id AND f.snapshot_date <= w.snapshot_date
