-- The first type that fits all values of a column.
WITH header_fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS column_name
    FROM file_lines
    WHERE line_no = 0
),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell FROM file_records
),
types AS (
    SELECT
        file_id,
        column_no,
        count(*) AS filled_count,
        CASE
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(read_double(cell) IS NOT NULL) THEN 'double'
            WHEN bool_or(read_date(cell) IS NULL) THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
            WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')) THEN 'timestamp'
        END AS inferred_type
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY file_id, column_no
)
SELECT h.*, coalesce(filled_count, 0) AS filled_count, coalesce(inferred_type, 'string') AS inferred_type
FROM header_fields AS h LEFT JOIN types USING (file_id, column_no)
