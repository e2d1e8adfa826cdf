-- The row on which each loan first defaulted, against all its rows.
WITH used AS (FROM silver_loans WHERE snapshot_date <= DATE '2025-03-31'),
defaults AS (SELECT loan_id, min(default_date) AS default_date FROM first_default_date GROUP BY loan_id)
SELECT
    d.loan_id,
    e.customer_id,
    default_date,
    e.balance AS exposure,
    round(coalesce(sum(r.paid_amt) FILTER (r.snapshot_date > default_date AND isfinite(r.paid_amt)), 0), 2)
        AS recovered_amt,
    round(least(greatest(e.balance - recovered_amt, 0), e.balance), 2) AS loss_amt,
    loss_amt / e.balance AS loss_rate,
    count(*) FILTER (r.installment_num >= r.tenure) > 0 AS finished
FROM defaults AS d
JOIN used AS e ON e.loan_id = d.loan_id AND e.snapshot_date = default_date
JOIN used AS r ON r.loan_id = d.loan_id
WHERE isfinite(e.balance) AND e.balance > 0
GROUP BY d.loan_id, e.customer_id, default_date, e.balance
