-- Weekly totals of the newest punctual version of each ledger row, and the late records.
WITH dated AS (
    SELECT *, load_date - snapshot_date > 30 AS late FROM parsed_loans WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY late OR row_number() OVER (PARTITION BY loan_id, snapshot_date, late ORDER BY record_id DESC) = 1
)
SELECT
    date_trunc('week', snapshot_date)::DATE AS week_start,
    count(*) FILTER (NOT late) AS installments,
    count(*) FILTER (NOT late AND overdue_amt > 0) AS overdue_installments,
    round(coalesce(sum(due_amt) FILTER (NOT late), 0), 2) AS due_total,
    round(coalesce(sum(paid_amt) FILTER (NOT late), 0), 2) AS paid_total,
    count(DISTINCT record_id) FILTER (late) AS late_records
FROM dated
GROUP BY week_start
