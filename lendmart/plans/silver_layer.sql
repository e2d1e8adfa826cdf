-- Rows into and out of cleaning.
SELECT
    'clickstream' AS table_name,
    (SELECT count(*) FROM raw_clickstream) AS rows_in,
    count(*) AS rows_out,
    24 AS column_count,
    count(*) - count(snapshot_date) AS undated_rows
FROM silver_clickstream
UNION ALL
SELECT 'attributes', (SELECT count(*) FROM raw_attributes), count(*), 9, count(*) - count(snapshot_date)
FROM silver_attributes
UNION ALL
SELECT 'financials', (SELECT count(*) FROM raw_financials), count(*), 24, count(*) - count(snapshot_date)
FROM silver_financials
UNION ALL
SELECT 'loans', (SELECT count(*) FROM raw_loans), count(*), 13, count(*) - count(snapshot_date)
FROM silver_loans
UNION ALL
SELECT 'inbound_files', count(*), count(*), 5, NULL
FROM inbound_files
