-- Every record beside the header of its file.
SELECT
    file_id,
    source_name,
    r.line_no AS record_no,
    r.fields,
    h.fields AS header,
    list_transform(h.fields, lambda name: lower(name)) AS names
FROM file_lines AS r
JOIN file_lines AS h USING (file_id)
JOIN inbound_files USING (file_id)
WHERE h.line_no = 0 AND r.line_no > 0
