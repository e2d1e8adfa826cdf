-- All labels under each pair of thresholds.
WITH settings AS (
    SELECT *, unnest([1, 2, 3, 4, 6]) AS min_overdue_payments FROM (SELECT unnest([5, 10, 20, 30]) AS overdue_percent)
),
judged AS (
    SELECT
        settings.*,
        default_flag,
        if(max_overdue > loan_amt * (overdue_percent / 100) OR num_overdue_payments >= min_overdue_payments, 1, 0) AS flag
    FROM settings LEFT JOIN loan_summary ON true
)
SELECT
    overdue_percent,
    min_overdue_payments,
    count(default_flag) AS label_rows,
    count(*) FILTER (flag = 1) AS default_count,
    default_count / nullif(label_rows, 0) AS default_rate,
    count(*) FILTER (flag > default_flag) AS newly_flagged,
    count(*) FILTER (flag < default_flag) AS newly_cleared
FROM judged
GROUP BY overdue_percent, min_overdue_payments
