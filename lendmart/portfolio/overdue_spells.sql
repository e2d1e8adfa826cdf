-- Rows in arrears belong to one spell if the same later row cures them.
SELECT
    late.loan_id,
    (row_number() OVER (PARTITION BY late.loan_id ORDER BY min(late.snapshot_date)))::INTEGER AS spell_no,
    min(late.snapshot_date) AS first_date,
    max(late.snapshot_date) AS last_date,
    count(*) AS spell_rows,
    max(late.overdue_amt) AS peak_overdue,
    cure.snapshot_date AS cured_date
FROM (FROM silver_loans WHERE overdue_amt > 0 AND loan_id IS NOT NULL AND snapshot_date IS NOT NULL) AS late
ASOF LEFT JOIN (FROM silver_loans WHERE overdue_amt <= 0) AS cure
    ON cure.loan_id = late.loan_id AND late.snapshot_date < cure.snapshot_date
GROUP BY late.loan_id, cure.snapshot_date
