-- The figures behind the label of each loan.
SELECT
    loan_id,
    customer_id,
    loan_start_date,
    loan_amt,
    max(overdue_amt) AS max_overdue,
    sum(overdue_amt) AS total_overdue,
    max(installment_num) AS max_installment,
    count(*) FILTER (overdue_amt > 0) AS num_overdue_payments,
    if(max_overdue > loan_amt * 0.1 OR num_overdue_payments >= 3, 1, 0) AS default_flag
FROM silver_loans
GROUP BY loan_id, customer_id, loan_start_date, loan_amt
