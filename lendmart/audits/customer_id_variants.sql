-- The ids that equal another once trimmed and in upper case.
SELECT
    upper(trim(customer_id, ' ')) AS tidy_id,
    customer_id,
    count(*) OVER (PARTITION BY tidy_id) AS spellings,
    count(*) FILTER (source_name = 'clickstream') AS clickstream_rows,
    count(*) FILTER (source_name = 'attributes') AS attributes_rows,
    count(*) FILTER (source_name = 'financials') AS financials_rows,
    count(*) FILTER (source_name = 'loans') AS loans_rows
FROM source_records
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY spellings > 1
