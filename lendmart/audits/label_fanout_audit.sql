-- The customers and start dates with several labels.
WITH joined AS (SELECT customer_id, loan_start_date, count(*) AS n FROM ml_ready_dataset GROUP BY ALL)
SELECT
    customer_id,
    loan_start_date,
    count(*) AS label_rows,
    count(DISTINCT loan_id) AS loan_count,
    sum(default_flag)::BIGINT AS default_rows,
    count(DISTINCT default_flag) = 2 AS conflicting,
    coalesce(max(n), 0) AS ml_rows
FROM loan_summary LEFT JOIN joined USING (customer_id, loan_start_date)
WHERE customer_id IS NOT NULL AND loan_start_date IS NOT NULL
GROUP BY customer_id, loan_start_date
HAVING count(*) > 1
