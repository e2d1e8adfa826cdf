-- Every file against the columns that its source requires.
WITH required(source_name, needed) AS (
    VALUES
        ('clickstream', ['customer_id', 'snapshot_date']),
        ('attributes', ['customer_id', 'snapshot_date', 'age', 'ssn', 'occupation']),
        ('financials', [
            'customer_id', 'snapshot_date', 'annual_income', 'monthly_inhand_salary', 'num_bank_accounts',
            'num_credit_card', 'num_of_loan', 'num_of_delayed_payment', 'changed_credit_limit', 'num_credit_inquiries',
            'credit_mix', 'outstanding_debt', 'credit_history_age', 'payment_of_min_amount', 'total_emi_per_month',
            'amount_invested_monthly', 'payment_behaviour', 'monthly_balance'
        ]),
        ('loans', [
            'loan_id', 'customer_id', 'loan_start_date', 'snapshot_date', 'installment_num', 'loan_amt', 'overdue_amt'
        ])
),
headers AS (
    SELECT
        file_id,
        [lower(name) FOR name IN arg_min(fields, line_no) IF name IS NOT NULL] AS names,
        count(*) - 1 AS record_count
    FROM file_lines
    GROUP BY file_id
),
compared AS (
    SELECT *, list_sort([name FOR name IN needed IF NOT list_contains(names, name)]) AS missing
    FROM inbound_files LEFT JOIN required USING (source_name) LEFT JOIN headers USING (file_id)
)
SELECT
    file_id,
    CASE
        WHEN needed IS NULL THEN 'unknown_source'
        WHEN names IS NULL THEN 'empty'
        WHEN list_unique(names) < len(names) THEN 'repeated_column'
        WHEN len(missing) > 0 THEN 'missing_column'
        ELSE 'ok'
    END AS status,
    if(needed IS NULL OR names IS NULL, NULL, coalesce(array_to_string(missing, ','), '')) AS missing_columns,
    coalesce(record_count, 0) AS record_count
FROM compared
