-- The default rule on the first 3, 6 and 12 installments.
SELECT
    loan_id,
    customer_id,
    loan_start_date,
    loan_amt,
    horizon,
    count(*) FILTER (observed) AS observed_rows,
    count(*) FILTER (installment_num >= horizon OR installment_num >= tenure) > 0 AS mature,
    CASE
        WHEN count(*) FILTER (observed AND overdue_amt > loan_amt * 0.1) > 0 THEN 1
        WHEN count(*) FILTER (observed AND overdue_amt > 0) >= 3 THEN 1
        WHEN mature THEN 0
    END AS default_flag
FROM (
    SELECT *, installment_num BETWEEN 0 AND horizon AS observed
    FROM (SELECT *, unnest([3, 6, 12]) AS horizon FROM silver_loans)
)
GROUP BY loan_id, customer_id, loan_start_date, loan_amt, horizon
