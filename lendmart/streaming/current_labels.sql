-- The labels of the whole ledger.
SELECT * EXCLUDE (total_overdue, max_installment) FROM loan_summary
