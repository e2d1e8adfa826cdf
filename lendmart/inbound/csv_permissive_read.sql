-- All records of personal details, by header name.
SELECT
    file_id,
    record_no,
    fields[list_position(names, 'customer_id')] AS customer_id,
    fields[list_position(names, 'snapshot_date')] AS snapshot_date,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'age')] AS age,
    fields[list_position(names, 'ssn')] AS ssn,
    fields[list_position(names, 'occupation')] AS occupation,
    len(fields) != len(header) AS ragged
FROM file_records
WHERE source_name = 'attributes'
