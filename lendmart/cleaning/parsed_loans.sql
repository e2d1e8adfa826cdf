-- Every ledger record, read but not repaired.
SELECT
    loan_id,
    read_date(snapshot_date) AS snapshot_date,
    customer_id,
    read_date(loan_start_date) AS loan_start_date,
    read_double(tenure) AS tenure,
    read_double(installment_num) AS installment_num,
    read_double(loan_amt) AS loan_amt,
    read_double(due_amt) AS due_amt,
    read_double(paid_amt) AS paid_amt,
    read_double(overdue_amt) AS overdue_amt,
    read_double(balance) AS balance,
    record_id,
    load_date
FROM raw_loans
