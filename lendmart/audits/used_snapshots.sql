-- The date of the snapshot that each application takes from each source.
SELECT 'clickstream' AS source_name, customer_id, application_date, snapshot_date FROM asof_clickstream
UNION ALL SELECT 'attributes', customer_id, application_date, snapshot_date FROM asof_attributes
UNION ALL SELECT 'financials', customer_id, application_date, snapshot_date FROM asof_financials
