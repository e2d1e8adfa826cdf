-- Every due against all later days of its loan.
WITH cents AS (
    SELECT
        loan_id,
        snapshot_date,
        if(due_amt BETWEEN 0 AND 1e12, round(due_amt * 100), 0)::BIGINT AS due,
        if(paid_amt BETWEEN 0 AND 1e12, round(paid_amt * 100), 0)::BIGINT AS paid
    FROM silver_loans
    WHERE loan_id IS NOT NULL AND snapshot_date <= DATE '2025-03-31'
),
totals AS (
    SELECT *, sum(due) OVER so_far AS all_due, sum(paid) OVER so_far AS all_paid
    FROM cents
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
SELECT
    d.loan_id,
    d.snapshot_date AS due_date,
    d.due AS due_cents,
    min(p.snapshot_date) FILTER (p.all_paid >= d.all_due) AS settled_date,
    least(d.due, greatest(d.all_due - max(p.all_paid), 0))::BIGINT AS unpaid_cents,
    (coalesce(settled_date, DATE '2025-03-31') - d.snapshot_date)::INTEGER AS days_past_due
FROM totals AS d
JOIN totals AS p ON p.loan_id = d.loan_id AND p.snapshot_date >= d.snapshot_date
WHERE d.due > 0
GROUP BY d.loan_id, d.snapshot_date, d.due, d.all_due
