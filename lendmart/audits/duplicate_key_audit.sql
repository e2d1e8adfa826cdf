-- The keys with several raw rows.
WITH raw AS (
    SELECT 'clickstream' AS source_name, * RENAME (customer_id AS entity_id) FROM raw_clickstream
    UNION ALL BY NAME SELECT 'attributes' AS source_name, * RENAME (customer_id AS entity_id) FROM raw_attributes
    UNION ALL BY NAME SELECT 'financials' AS source_name, * RENAME (customer_id AS entity_id) FROM raw_financials
    UNION ALL BY NAME SELECT 'loans' AS source_name, * RENAME (loan_id AS entity_id) FROM raw_loans
),
keyed AS (
    SELECT
        source_name,
        entity_id,
        read_date(snapshot_date) AS day,
        snapshot_date AS spelling,
        record_id,
        row(*COLUMNS(* EXCLUDE (record_id, load_date, snapshot_date))) AS content
    FROM raw
)
SELECT
    source_name,
    entity_id,
    day AS snapshot_date,
    count(*) AS raw_rows,
    count(DISTINCT record_id) AS versions,
    count(DISTINCT spelling) AS date_spellings,
    max(record_id) AS kept_record_id,
    count(DISTINCT content) > 1 AS conflicting
FROM keyed
GROUP BY source_name, entity_id, day
HAVING count(*) > 1
