-- The features of every application that any version of a ledger row announces.
SELECT
    p.*,
    c.* EXCLUDE (customer_id, snapshot_date),
    a.* EXCLUDE (customer_id, snapshot_date),
    f.* EXCLUDE (customer_id, snapshot_date)
FROM (SELECT DISTINCT customer_id, loan_start_date FROM parsed_loans WHERE installment_num = 0) AS p
ASOF JOIN clickstream_features AS c ON c.customer_id = p.customer_id AND p.loan_start_date >= c.snapshot_date
ASOF JOIN attribute_features AS a ON a.customer_id = p.customer_id AND p.loan_start_date >= a.snapshot_date
ASOF JOIN financial_features AS f ON f.customer_id = p.customer_id AND p.loan_start_date >= f.snapshot_date
