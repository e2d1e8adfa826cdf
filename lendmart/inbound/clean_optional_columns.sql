-- The last record of each loan and day in every usable ledger file.
WITH parsed AS (
    SELECT
        file_id,
        fields[list_position(names, 'loan_id')] AS loan_id,
        read_date(fields[list_position(names, 'snapshot_date')]) AS snapshot_date,
        fields[list_position(names, 'customer_id')] AS customer_id,
        read_date(fields[list_position(names, 'loan_start_date')]) AS loan_start_date,
        read_double(fields[list_position(names, 'tenure')]) AS tenure,
        read_double(fields[list_position(names, 'installment_num')]) AS installment_num,
        read_double(fields[list_position(names, 'loan_amt')]) AS loan_amt,
        read_double(fields[list_position(names, 'due_amt')]) AS due_amt,
        read_double(fields[list_position(names, 'paid_amt')]) AS paid_amt,
        read_double(fields[list_position(names, 'overdue_amt')]) AS overdue_amt,
        read_double(fields[list_position(names, 'balance')]) AS balance,
        names,
        record_no
    FROM file_records JOIN csv_header_validation USING (file_id)
    WHERE source_name = 'loans' AND status = 'ok'
)
SELECT * EXCLUDE (names, record_no) REPLACE (
    if(list_contains(names, 'due_amt'), coalesce(due_amt, 0), NULL) AS due_amt,
    if(list_contains(names, 'paid_amt'), coalesce(paid_amt, 0), NULL) AS paid_amt,
    coalesce(overdue_amt, 0) AS overdue_amt,
    if(list_contains(names, 'balance'), coalesce(balance, 0), NULL) AS balance
)
FROM parsed
QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, loan_id, snapshot_date)
