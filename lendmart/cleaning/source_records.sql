-- The customer, day and stamps of every raw row of every source.
SELECT source_name, customer_id, read_date(snapshot_date) AS snapshot_date, record_id, load_date
FROM (
    SELECT 'clickstream' AS source_name, * FROM raw_clickstream
    UNION ALL BY NAME SELECT 'attributes' AS source_name, * FROM raw_attributes
    UNION ALL BY NAME SELECT 'financials' AS source_name, * FROM raw_financials
    UNION ALL BY NAME SELECT 'loans' AS source_name, * FROM raw_loans
)
