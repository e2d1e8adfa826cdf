-- The labels of all records against those before the first delivery.
WITH flags AS (
    SELECT loan_id, customer_id, loan_start_date, loan_amt, default_flag AS new_flag FROM loan_summary
    UNION ALL BY NAME
    SELECT
        loan_id,
        customer_id,
        loan_start_date,
        loan_amt,
        if(max(overdue_amt) > loan_amt * 0.1 OR count(*) FILTER (overdue_amt > 0) >= 3, 1, 0) AS old_flag
    FROM earlier_loans
    GROUP BY loan_id, customer_id, loan_start_date, loan_amt
)
SELECT
    loan_id,
    customer_id,
    loan_start_date,
    loan_amt,
    CASE WHEN count(old_flag) = 0 THEN 'added' WHEN count(new_flag) = 0 THEN 'removed' ELSE 'flipped' END AS change_kind,
    max(old_flag) AS old_flag,
    max(new_flag) AS new_flag
FROM flags
GROUP BY loan_id, customer_id, loan_start_date, loan_amt
HAVING max(flags.old_flag) IS DISTINCT FROM max(flags.new_flag)
