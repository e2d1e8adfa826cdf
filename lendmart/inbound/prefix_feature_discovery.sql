-- Every measure of every record in the usable activity files.
WITH cells AS (
    SELECT *, unnest(header) AS feature_name, generate_subscripts(header, 1) AS column_no
    FROM file_records JOIN csv_header_validation USING (file_id)
    WHERE source_name = 'clickstream' AND status = 'ok'
)
SELECT
    file_id,
    record_no,
    feature_name,
    fields[list_position(names, 'customer_id')] AS customer_id,
    read_date(fields[list_position(names, 'snapshot_date')]) AS snapshot_date,
    coalesce(read_double(fields[column_no]), 0) AS feature_value
FROM cells
WHERE starts_with(feature_name, 'fe_')
