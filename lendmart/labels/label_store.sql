-- One label per loan.
SELECT customer_id, loan_start_date, default_flag FROM loan_summary
