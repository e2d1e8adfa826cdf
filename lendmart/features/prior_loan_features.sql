-- Every application against all earlier ledger rows of its customer.
WITH history AS (
    SELECT
        a.customer_id,
        application_date,
        h.* EXCLUDE (customer_id),
        snapshot_date = max(snapshot_date) OVER (PARTITION BY a.customer_id, application_date, loan_id) AS is_latest
    FROM application_spine AS a
    LEFT JOIN silver_loans AS h
        ON h.customer_id = a.customer_id AND loan_id IS NOT NULL
        AND loan_start_date < application_date AND snapshot_date <= application_date
    WHERE a.customer_id IS NOT NULL AND application_date IS NOT NULL
)
SELECT
    customer_id,
    application_date,
    count(DISTINCT loan_id) AS prior_loans,
    count(*) FILTER (overdue_amt > 0) AS overdue_rows,
    max(overdue_amt) AS max_overdue,
    round(coalesce(sum(balance) FILTER (is_latest), 0), 2) AS open_balance,
    (application_date - max(loan_start_date))::INTEGER AS days_since_last_loan
FROM history
GROUP BY customer_id, application_date
