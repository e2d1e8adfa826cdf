-- The days on which a customer applied.
SELECT customer_id, loan_start_date AS application_date, count(*) AS loan_rows
FROM silver_loans
WHERE installment_num = 0
GROUP BY customer_id, loan_start_date
