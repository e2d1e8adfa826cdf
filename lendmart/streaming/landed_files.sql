-- All files by source and status, with the records of the usable ones.
SELECT
    f.source_name,
    status,
    count(DISTINCT f.file_id) AS file_count,
    count(record_no) AS landed_rows,
    count(DISTINCT fields[list_position(names, 'customer_id')]) AS customer_count
FROM inbound_files AS f
JOIN csv_header_validation AS v USING (file_id)
LEFT JOIN file_records AS r ON r.file_id = f.file_id AND status = 'ok'
GROUP BY f.source_name, status
