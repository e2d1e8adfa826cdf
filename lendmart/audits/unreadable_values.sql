-- The raw cells that have no counterpart once they are read. Unpivoting leaves nulls out.
WITH raw AS (
    SELECT 'clickstream' AS source_name, record_id, snapshot_date FROM raw_clickstream
    UNION ALL BY NAME SELECT 'attributes' AS source_name, * EXCLUDE (load_date) FROM raw_attributes
    UNION ALL BY NAME SELECT 'financials' AS source_name, * EXCLUDE (load_date) FROM raw_financials
    UNION ALL BY NAME SELECT 'loans' AS source_name, * EXCLUDE (load_date) FROM raw_loans
),
parsed AS (
    SELECT source_name, record_id, COLUMNS(* EXCLUDE (source_name, record_id))::VARCHAR
    FROM (
        SELECT 'clickstream' AS source_name, record_id, read_date(snapshot_date) AS snapshot_date FROM raw_clickstream
        UNION ALL BY NAME SELECT 'attributes' AS source_name, * FROM parsed_attributes
        UNION ALL BY NAME
        SELECT 'financials' AS source_name, * RENAME (credit_history_age_months AS credit_history_age)
        FROM parsed_financials
        UNION ALL BY NAME SELECT 'loans' AS source_name, * FROM parsed_loans
    )
)
SELECT DISTINCT *
FROM (FROM raw UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_name, record_id)))))
ANTI JOIN (FROM parsed UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_name, record_id)))))
    USING (source_name, record_id, column_name)
